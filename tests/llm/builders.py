"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from plantseries.llm.corpus import TABLE_SCHEMAS
from tests.builders import make_df

SYLLABLES = {
    "aa": "ka lo mi na su te ro pi".split(),
    "bb": "bru dge öst vez qüi wya chd fjö".split(),
}

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row key fingerprint kept language host path shares words node root repeat ids score weight bucket count "
    "n_words digest prefix held_out part turns shard n item_id quality odd.name"
).split()


def prose(seed: int, n_words: int = 120, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_words(text: str, positions, replacement: str = "changed") -> str:
    positions = set(positions)
    return " ".join(
        f"{replacement}{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def documents(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return make_df(
        spark,
        TABLE_SCHEMAS["documents"],
        [dict(zip(("doc_id", "text", "lang", "source"), row)) for row in rows],
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.create_map(F.lit("own"), F.lit(name)) for name in CONFLICTING_COLUMNS}
    )


def collect_by_id(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def stored(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(
        config={"memory_limit": "8GB", "temp_directory": ""}
    ) as connection:
        for table in TABLE_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_native_plan(df) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        name in plan
        for name in (
            "EvalPython",
            "InPandas",
            "InArrow",
            "CartesianProduct",
            "NestedLoop",
        )
    )
