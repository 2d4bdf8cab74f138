from collections import Counter

import pytest

import corpus_pipeline
from plantseries.llm.bpe import decode_documents
from plantseries.llm.corpus import TABLE_SCHEMAS
from plantseries.storage.scratch import materialize
from tests.builders import make_df
from tests.llm.builders import documents, replace_words, prose, with_conflicting_columns

BENCHMARK_ITEM = prose(500, 40, "bb")


def write_corpus(spark, corpus_dir, rows):
    tables = {
        "documents": documents(spark, rows),
        "labels": make_df(
            spark, TABLE_SCHEMAS["labels"], [(row[0], 1, 0) for row in rows[:20]]
        ),
        "benchmark": make_df(spark, TABLE_SCHEMAS["benchmark"], [(1, BENCHMARK_ITEM)]),
    }
    for name, table in tables.items():
        table.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_rows(spark, tmp_path, codec):
    clean_rows = [
        (seed, prose(seed, 120, lang), lang)
        for seed, lang in enumerate(["aa", "bb"] * 20)
    ]
    clean_rows += [
        (None, prose(50), None),
        (3, prose(51), "aa"),
        (52, prose(52, 20_000), "aa"),
    ]
    # Deliberately injected bad rows, keyed by the stage that should remove them.
    bad_rows_by_stage = {
        "language_id": [
            (100, None, None),
            (101, "", "aa"),
            (None, "1 2 3 4 5 6 7 8 9 10 11", "aa"),
        ],
        "quality_rules": [
            (102, "ka lo", "aa"),
            (103, "ka lo " * 50, "aa"),
            (104, prose(60).replace(" ", "!! "), "aa"),
        ],
        "near_dedup": [
            clean_rows[0],
            (105, clean_rows[1][1], "bb"),
            (106, replace_words(clean_rows[2][1], [60]), "aa"),
        ],
        "decontamination": [
            (
                107,
                f"{prose(61, 120, 'bb')} {replace_words(BENCHMARK_ITEM, [9, 20])}",
                "bb",
            )
        ],
    }
    rows = clean_rows + [
        row for bad_rows in bad_rows_by_stage.values() for row in bad_rows
    ]
    corpus_dir = write_corpus(spark, tmp_path, rows)

    docs = with_conflicting_columns(documents(spark, rows))
    expected = Counter(rows)
    *filters, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filters:
        filtered = materialize(stage(spark, docs, corpus_dir))
        expected -= Counter(bad_rows_by_stage[name])
        assert filtered.dtypes == docs.dtypes
        assert Counter(row[:3] for row in filtered.collect()) == expected, name
        docs = filtered
    decoded = decode_documents(encode(spark, docs, corpus_dir), codec).drop("ids")
    assert Counter(map(tuple, decoded.collect())) == Counter(
        row[:2] for row in clean_rows
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", []),
        ("near_dedup", [20]),
        ("decontamination", [20, 20, 21, None]),
        ("bpe_encoding", None),
    ],
)
def test_downstream_stages_handle_null_and_empty_texts(spark, tmp_path, name, kept):
    clean_rows = [(seed, prose(seed), "aa") for seed in range(20)]
    rows = [*clean_rows, (20, None), (20, None), (21, ""), (None, None)]
    result = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, rows), write_corpus(spark, tmp_path, rows)
    )
    if kept is None:
        assert Counter(
            row.doc_id for row in result.filter("n_tokens = 0").collect()
        ) == Counter([20, 20, 21, None])
    else:
        assert Counter(row.doc_id for row in result.collect()) == Counter(
            [*range(20), *kept]
        )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert (result.columns, result.count()) == (["doc_id", "ids", "n_tokens"], 0)
