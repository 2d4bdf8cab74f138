"""Tests for reading channel lists directly from spreadsheets in every layout, and for the resulting reports."""

from datetime import datetime

import pytest

from plantseries.operators import sheets
from plantseries.plans.validation import validate_lists
from plantseries.queries.exports import workbook_export_run
from plantseries.schemas import CHANNEL_KEY
from plantseries.sources.folder import DataFolder
from tests.builders import (
    at,
    catalog,
    cells,
    read_csv_file,
    read_report,
    collect_sorted_rows,
)

PLANT_HEADINGS = ["PlantName", "PI Server Name", "Plant Start (COD)"]


def make_block_sheet(plant, server, *tags):
    return [
        ["Title"],
        [None, None, "Inverter Power Tag"],
        ["PlantName", plant, tags[0]],
        [PLANT_HEADINGS[1], server, *tags[1:]],
    ]


def test_reordered_tag_columns_are_read_and_row_ids_are_unique(spark):
    storage_df = cells(
        spark,
        [["Storage Tags", *PLANT_HEADINGS], ["A", "One", "srv", "45292", "B"]],
        "Storage_Tags",
    )
    solar_df = cells(
        spark,
        [
            ["Revenue Energy Tag", *PLANT_HEADINGS, "Pad"],
            ["C", "One", "srv", "45292", "pad 1"],
        ],
    )
    rows = sheets.extract_flat_channel_rows(storage_df.union(solar_df)).collect()
    assert {row.profile: row.tag_cells for row in rows} == {
        "storage": ["A", "B"],
        "solar": [None, "C"],
    }
    assert len({row.row_id for row in rows}) == 2


def test_block_layout_validation_writes_one_report_per_server(spark, tmp_path):
    workbooks = [
        make_block_sheet("One", "srv", "a"),
        make_block_sheet("Two", None, "B", "A"),
        [["no heading"]],
    ]
    for workbook_id, rows in enumerate(workbooks):
        cells(spark, rows, workbook_id=workbook_id).write.parquet(
            str(tmp_path / "sheet_cells.parquet"), "append"
        )
    catalog(spark, "A").write.parquet(str(tmp_path / "tag_catalog.parquet"))
    validation_df = validate_lists(
        DataFolder(spark, str(tmp_path)), "block", str(tmp_path)
    )

    assert collect_sorted_rows(validation_df) == [
        (0, "srv", "a", True, 1),
        (1, "", "A", False, 1),
        (1, "", "B", False, 1),
    ]
    reports = read_report(spark, tmp_path / "missing_tags")
    assert reports.pop("server_name=srv") == [["Missing Tags"]]
    ((blank_server_partition, lines),) = reports.items()
    assert "HIVE" not in blank_server_partition and lines == [
        ["Missing Tags"],
        ["A"],
        ["B"],
    ]
    assert read_report(spark, tmp_path / "counts")["."][1:] == [
        ["", "0", "2"],
        ["srv", "1", "0"],
    ]
    assert read_report(spark, tmp_path / "sheet_errors")["."][1:] == [
        ["2", "Channel_Tags", "No known heading found"]
    ]
    assert [
        line[2] for line in read_report(spark, tmp_path / "converted")["."][1:]
    ] == ["a", "B", "A"]


def test_workbook_export_totals_match_written_files(spark, data_dir, tmp_path):
    totals_pdf = (
        workbook_export_run(spark, data_dir, str(tmp_path)).toArrow().to_pandas()
    )
    fields = [
        field
        for path in tmp_path.glob("staging/*/*")
        for line in read_csv_file(path)[1:]
        for field in line[1:]
    ]
    assert (totals_pdf.n_cells.sum(), totals_pdf.n_values.sum()) == (
        len(fields),
        sum(map(bool, fields)),
    )
    assert (
        set(totals_pdf.profile) == {"solar", "tracker", "wind", "storage"}
        and not totals_pdf.duplicated(list(CHANNEL_KEY)).any()
    )
    assert (
        totals_pdf.groupby(["profile", "plant_name"]).workbook_id.nunique() == 1
    ).all()

    for profile, profile_pdf in totals_pdf.groupby("profile"):
        lines = [
            line
            for path in tmp_path.glob(f"staging/{profile}/*")
            for line in read_csv_file(path)[1:]
        ]
        timestamps = [datetime.fromisoformat(line[0]) for line in lines]
        assert (profile_pdf.first_ts.min(), profile_pdf.last_ts.max()) == (
            min(timestamps),
            max(timestamps),
        )
        # For wind channels, n_values counts four statistics but avg_value covers only one.
        if profile != "wind":
            written_sum = sum(
                float(field) for line in lines for field in line[1:] if field
            )
            assert (
                profile_pdf.avg_value * profile_pdf.n_values
            ).sum() == pytest.approx(written_sum, rel=1e-9)
