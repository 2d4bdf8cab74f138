"""Tests for the cost of an export's scan filter, which runs on every sample whether or not it is exported."""

from pyspark.sql import functions as F

from plantseries.operators.reach import MAX_NAME_RANGES, NameRange, ScanScope
from plantseries.plans.export import ExportJob
from plantseries.plans.historians import SampleHistorian
from plantseries.profiles import SOLAR
from plantseries.session import METHOD_BYTES
from plantseries.streaming.export import ExportStream
from tests.builders import (
    MINUTES_PER_DAY,
    at,
    catalog,
    channels,
    configured,
    collect_sorted_rows,
    samples,
)


def test_stream_skips_tag_name_filter_for_plant_with_earlier_start(
    spark, tmp_path, monkeypatch
):
    channels_df = channels(spark, ["A"]).union(
        channels(spark, ["B", "C"], plant="Sun Two", cod=2 * MINUTES_PER_DAY)
    )
    batch = samples(
        spark,
        dict.fromkeys(
            "ABC",
            [(-5, 1), (2 * MINUTES_PER_DAY - 5, 2), (2 * MINUTES_PER_DAY + 70, 3)],
        ),
    )
    scopes = []
    monkeypatch.setattr(
        SampleHistorian,
        "signal_for",
        lambda self, scope: scopes.append(scope) or self.signal,
    )
    job = ExportJob(str(tmp_path), SOLAR, channels_df)
    ExportStream(job, catalog(spark, *"ABC")).process_batch(batch, 0)
    assert scopes == [ScanScope(at(0), at(2 * MINUTES_PER_DAY + 10))]
    exported = collect_sorted_rows(
        job.read_back(job.manifest()), "tag_name", "export_value"
    )
    assert exported == [("A", 1)] * 287 + [("A", 1.5), ("A", 2), ("B", 2), ("C", 2)]


def test_many_name_ranges_set_codegen_method_limit_unless_configured(spark):
    ranges = spark.range(2000).select(
        F.expr("format_string('P%04d', id) as tag_name"),
        F.timestamp_seconds(
            at(0).timestamp() + 86400 * F.expr("if(id % 10 < 2, 0, 9)")
        ).alias("range_start"),
        F.lit(at(10 * MINUTES_PER_DAY)).alias("range_end"),
    )
    with configured(spark, {METHOD_BYTES: "60000"}):
        ScanScope.of(ranges, max_named=300)
        assert spark.conf.get(METHOD_BYTES) == "60000"
        spark.conf.unset(METHOD_BYTES)
        scope = ScanScope.of(ranges, max_named=300)
        assert spark.conf.get(METHOD_BYTES) == "8000"
        assert (
            sum(isinstance(names, NameRange) for names in scope.backfills[at(0)])
            == MAX_NAME_RANGES
        )
        assert (
            ranges.withColumn("ts", F.lit(at(0))).filter(scope.contains()).count()
            == 400
        )
