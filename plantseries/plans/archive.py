"""Date-partitioned sample tables: one for raw samples, and one deduplicated by series and timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantseries.functions.numbers import finite
from plantseries.functions.times import as_utc, utc_date
from plantseries.operators.groups import descending, deduplicate_by_key
from plantseries.operators.joins import join_lookup
from plantseries.operators.signals import DEDUPLICATED_METADATA
from plantseries.schemas import SERIES_KEY, TABLES
from plantseries.session import is_small
from plantseries.sources.folder import DataFolder
from plantseries.storage.tables import DAY_COLUMN, DailyTable

STORED = "stored"
QUARANTINE_REASONS = ("unknown", "superseded")
_OUTCOMES = (STORED, *QUARANTINE_REASONS)


class RawSampleTable:
    """Raw samples exactly as received, partitioned by the UTC date of their measurement."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = DailyTable(spark, path, TABLES["tag_samples"], "ts")

    def add(self, samples: DataFrame, load_id: str | None = None) -> None:
        """Append samples to their date partitions. Idempotent per ``load_id``, which defaults to a content hash."""
        if load_id is None:
            content_hash = F.sum(
                F.xxhash64(*self.table.schema.names).cast("decimal(38, 0)")
            )
            load_id = str(samples.agg(content_hash).first()[0])
        load_ids = self.table.progress.get("loads", [])
        if load_id in load_ids:
            return
        existing = self.table.read_days(self.table.days_touched_by(samples))
        merged = self.table.with_day(
            existing.unionByName(samples.select(existing.columns))
        )
        self.table.replace_days(
            merged.hint("rebalance", DAY_COLUMN),
            progress={"loads": [*load_ids, load_id]},
        )

    def read(self, start: datetime, end: datetime) -> DataFrame:
        """Read the date partitions that overlap ``[start, end)``."""
        return self.table.read_days(self.table.days_between(start, end))


class SampleArchive:
    """One sample per known series and timestamp, partitioned by UTC date and sorted by series within a partition.

    Samples of unknown series, and duplicates superseded by a lower ``sample_id``, are quarantined alongside
    each day's stored samples in the same commit. Loads are idempotent: the content depends only on the set of
    rows ever loaded, regardless of batching or order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = DailyTable(
            spark, path, TABLES["tag_samples"], "ts", section_column="outcome"
        )
        self.closings = DailyTable(
            spark, f"{path}/closings", TABLES["tag_samples"], "ts"
        )

    @classmethod
    def of(cls, data_folder: DataFolder) -> SampleArchive:
        """Return the archive of a data folder."""
        return cls(data_folder.spark, f"{data_folder.path}/archive")

    def load(self, raw_samples: DataFrame, catalog: DataFrame) -> None:
        """Merge raw samples into the archive, reading and rewriting only the affected date partitions."""
        columns = self.table.schema.names
        incoming = _flag_unknown_series(
            raw_samples.select(columns), catalog
        ).withColumn("value_num", finite(F.col("value_num")))
        existing = self._with_outcome(
            self.table.days_touched_by(raw_samples), *_OUTCOMES
        )
        # Including the timestamp in the range partitioning splits skewed series and keeps file min/max stats narrow.
        # It also co-locates duplicates, so the samples need no further shuffle.
        partition_keys = [DAY_COLUMN, *SERIES_KEY, "ts"]
        distinct_samples = (
            self.table.with_day(incoming.unionByName(existing))
            .repartitionByRange(*partition_keys)
            .groupBy(DAY_COLUMN, *columns)
            .agg(F.expr("nvl(bool_or(outcome != 'unknown'), false) as is_known"))
        )
        outcome = (
            F.when(~F.col("is_known"), "unknown")
            .when(
                F.row_number().over(
                    Window.partitionBy(*partition_keys).orderBy("sample_id")
                )
                > 1,
                "superseded",
            )
            .otherwise(STORED)
        )
        classified = distinct_samples.withColumn("outcome", outcome)
        self.table.replace_days(
            classified.sortWithinPartitions(DAY_COLUMN, "outcome", *SERIES_KEY, "ts")
        )

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the stored samples, optionally limited to the date partitions that overlap ``[start, end)``."""
        days = self.table.days_between(start, end)
        return self.table.read_days(days, STORED).withMetadata(
            "sample_id", DEDUPLICATED_METADATA
        )

    def record_closings(self) -> None:
        """Save each series' closing (last) sample for every changed day, to speed up ``read_with_carry_in``."""
        if stale_days := self._days_without_closings():
            samples = self.table.with_day(self.table.read_days(stale_days, STORED))
            last_samples = deduplicate_by_key(
                samples, [DAY_COLUMN, *SERIES_KEY], descending(F.unix_micros("ts"))
            )
            self.closings.replace_days(
                last_samples.hint("rebalance", DAY_COLUMN),
                stale_days,
                self.table.day_versions,
            )

    def read_with_carry_in(self, start: datetime, end: datetime) -> DataFrame:
        """Read the samples needed to evaluate every signal in ``[start, end)``, including carry-in values of any age.

        For earlier days, only the closing samples are read, falling back to the full partition if those are stale.
        """
        prior_days = {day for day in self.table.days if day < as_utc(start).date()}
        stale_days = prior_days.intersection(self._days_without_closings())
        full_partitions = self.table.read_days(
            [*stale_days, *self.table.days_between(start, end)], STORED
        )
        return full_partitions.union(
            self.closings.read_days(prior_days - stale_days)
        ).withMetadata("sample_id", DEDUPLICATED_METADATA)

    def quarantine(self) -> DataFrame:
        """Return the quarantined samples, each with its ``reason``."""
        return self._with_outcome(
            self.table.days, *QUARANTINE_REASONS
        ).withColumnRenamed("outcome", "reason")

    def account_for(self, received: DataFrame) -> DataFrame:
        """Reconcile row counts by outcome per server and day. ``received`` must contain all rows loaded so far."""
        archived = self._with_outcome(self.table.days, *_OUTCOMES)
        series_counts = (
            received.select(*SERIES_KEY, "ts", F.lit("received").alias("outcome"))
            .unionByName(archived, allowMissingColumns=True)
            .groupBy(*SERIES_KEY, utc_date("ts").alias("sample_day"))
            .agg(
                *[
                    F.count_if(F.col("outcome") == outcome).alias(outcome)
                    for outcome in ("received", *_OUTCOMES)
                ],
                F.expr(
                    f"count_if(outcome = '{STORED}' and is_good and value_num is not null) as usable"
                ),
            )
        )
        return series_counts.groupBy("server_name", "sample_day").agg(
            F.expr("sum(received) as n_received"),
            F.expr("sum(received - unknown - superseded - stored) as n_repeated"),
            F.expr("sum(unknown) as n_unknown"),
            F.expr("sum(superseded) as n_superseded"),
            F.expr("sum(stored) as n_stored"),
            F.expr("sum(usable) as n_usable"),
            F.expr("count_if(stored > 0) as n_series"),
        )

    def _days_without_closings(self) -> list[date]:
        changed = self.table.day_versions.items() - self.closings.progress.items()
        return [date.fromisoformat(day) for day, _ in changed]

    def _with_outcome(self, days: Sequence[date], *outcomes: str) -> DataFrame:
        sections = [
            self.table.read_days(days, outcome).withColumn("outcome", F.lit(outcome))
            for outcome in outcomes
        ]
        return reduce(DataFrame.union, sections)


def _flag_unknown_series(samples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add an ``outcome`` column: ``unknown`` for series missing from the catalog, and ``stored`` otherwise."""
    known_series = catalog.select(*SERIES_KEY).distinct()
    if is_small(known_series):
        lookup_keys = known_series
        match_outcome = STORED
        default_outcome = "unknown"
    else:
        # Even with a large catalog, the unknown series are usually few enough to broadcast.
        unknown_series = (
            samples.select(*SERIES_KEY)
            .distinct()
            .join(known_series, list(SERIES_KEY), "left_anti")
        )
        lookup_keys = unknown_series
        match_outcome = "unknown"
        default_outcome = STORED
    lookup = lookup_keys.withColumn("outcome", F.lit(match_outcome))
    return join_lookup(
        samples, lookup, SERIES_KEY, "left", null_safe=match_outcome != STORED
    ).fillna({"outcome": default_outcome})
