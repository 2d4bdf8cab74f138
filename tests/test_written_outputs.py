"""Tests for the reports, quarantine tables and models that queries write as side outputs."""

import pytest

from plantseries.analytics.solar import CENTRES_SCHEMA
from plantseries.analytics.wind import prediction_errors
from plantseries.queries import all_queries
from plantseries.sinks.reports import latest_version_path
from plantseries.sources.folder import DataFolder
from plantseries.storage.tables import SnapshotTable
from tests.builders import read_report, collect_sorted_rows
from tests.comparison import assert_same_rows


@pytest.fixture
def query(spark, data_dir, tmp_path):
    return lambda name: all_queries()[name](spark, data_dir, str(tmp_path))


def test_loaded_channel_list_is_written_in_export_order(spark, tmp_path, query):
    channel_rows = collect_sorted_rows(
        query("load_channel_lists"),
        "profile",
        "plant_name",
        "asset_name",
        "tag_order",
        "tag_name",
    )
    assert [line[3] for line in read_report(spark, tmp_path)["."][1:]] == [
        row[-1] for row in channel_rows
    ]


def test_every_ledger_line_is_imported_or_quarantined(spark, data_dir, tmp_path, query):
    imported_count = sum(collect_sorted_rows(query("read_ledger"), "n_lines"))
    reasons = collect_sorted_rows(
        spark.read.parquet(
            latest_version_path(spark, str(tmp_path / "rejected_lines"))
        ),
        "reason",
    )
    assert (
        all(reasons)
        and imported_count + len(reasons)
        == DataFolder(spark, data_dir).ledger_lines.count()
    )


def test_delivered_files_are_listed_for_removal_and_undelivered_for_retry(
    spark, data_dir, tmp_path, query
):
    query("commit_deliveries")
    delivered_ids = set(
        collect_sorted_rows(
            DataFolder(spark, data_dir).table("upload_receipts").filter("delivered"),
            "file_id",
        )
    )
    reports = read_report(spark, tmp_path / "files")
    outcomes = {
        partition: {int(line[0]) in delivered_ids for line in lines[1:]}
        for partition, lines in reports.items()
    }
    assert outcomes == {"disposition=removable": {True}, "disposition=retry": {False}}


def test_all_cluster_centres_are_saved(spark, tmp_path, query):
    assigned_clusters = set(
        collect_sorted_rows(query("tracker_day_clusters"), "cluster_no")
    )
    assert assigned_clusters <= set(
        collect_sorted_rows(
            SnapshotTable(spark, str(tmp_path), CENTRES_SCHEMA).read(), "cluster_no"
        )
    )


def test_power_curve_prediction_errors_are_reported(spark, tmp_path, query):
    expected_df = prediction_errors(query("wind_power_curve_model"))
    report_df = spark.read.csv(
        latest_version_path(spark, str(tmp_path / "held_out_errors")),
        expected_df.schema,
        header=True,
    )
    assert not report_df.isEmpty()
    # CSV does not distinguish nulls from empty strings.
    assert_same_rows(report_df.fillna(""), expected_df.fillna(""))
