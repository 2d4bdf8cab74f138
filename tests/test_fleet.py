"""End-to-end CLI tests using operator-maintained input files: a workbook, a tag map and a ledger."""

import pytest

from plantseries.__main__ import main
from plantseries.sources.folder import DataFolder
from tests.builders import (
    at,
    catalog,
    make_df,
    read_csv_file,
    read_report,
    receipts,
    collect_sorted_rows,
    samples,
    make_sheet_xml,
    staged_files,
    workbook,
)

PLANT_HEADINGS = ["PlantName", "PI Server Name", "Plant Start (COD)"]


@pytest.fixture
def fleet(spark, tmp_path):
    folder = tmp_path / "fleet"
    samples(spark, {tag: [(0, 1)] for tag in ("INV", "TRK", "SOC")}).write.parquet(
        str(folder / "tag_samples.parquet")
    )
    catalog(spark, "INV", "TRK", "SOC", "QUIET").write.parquet(
        str(folder / "tag_catalog.parquet")
    )
    plant = ["One", "srv", "45292"]
    sheets = {
        "Channel_Tags": [
            [*PLANT_HEADINGS, "Notes", "Inverter Power Tag"],
            [*plant, None, "INV", "QUIET", "GHOST"],
        ],
        "Tracker_Tags": [[*PLANT_HEADINGS, "Tracker Position Tags"], [*plant, "TRK"]],
        "Storage_Tags": [[*PLANT_HEADINGS, "Storage Tags"], [*plant, "SOC"]],
    }
    input_files = {
        "channel_lists/fleet.xlsx": workbook(
            {name: make_sheet_xml(rows) for name, rows in sheets.items()}
        ),
        "channel_lists/~$fleet.xlsx": b"lock",
        "tag_map/solar.csv": b"old tags,new tags\nINV,Inverter 1\n",
        "upload_ledger/storage/One_log.csv": (
            b"Plant Name,Tag Name,Last Upload Time,Run Time\nOne,SOC,2024-01-01 23:50:00,\n"
        ),
    }
    for name, content in input_files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return folder


def test_cli_exports_using_settings_file(spark, fleet, tmp_path):
    settings = tmp_path / "settings.toml"
    settings.write_text(f"""
        output_dir = "{tmp_path}/out"
        transfer_to = "{tmp_path}/receiver"
        as_of = 2024-01-03T06:00:00Z
        historian = "archive"
        performance_only = true
        profiles.solar = {{ interval_minutes = 60, days_per_file = 1 }}
        profiles.tracker = {{}}
        """)
    main(["ingest", str(fleet)])
    main(["export", str(fleet), str(settings)])
    received = sorted((tmp_path / "receiver").glob("*/*"))
    assert [
        (path.parent.name, read_csv_file(path)[0], len(read_csv_file(path)))
        for path in received
    ] == [("solar", ["timestamp", "Inverter 1", "QUIET"], 25)] * 2
    (plant_ledger,) = read_report(spark, tmp_path / "out/plant_ledgers/solar").values()
    assert plant_ledger[:2] == [
        ["Plant Name", "Tag Name", "Last Upload Time", "Run Time"],
        ["One", "INV", "2024-01-02 23:00:00", "2024-01-03 06:00:00"],
    ]


def test_cli_indexes_extracts_and_repairs(spark, fleet, tmp_path):
    searches = make_df(spark, "tag_searches", [{"search_id": 7, "name_pattern": "i*"}])
    searches.write.parquet(f"{fleet}/tag_searches.parquet")
    staged_df = staged_files(spark, (1, 0, 10, ["SOC"]), (2, 40, 50, ["SOC"]))
    staged_df.replace({"solar": "storage", "Sun One": "One"}).write.parquet(
        f"{fleet}/staged_files.parquet"
    )
    receipts(spark, (1, True), (2, True)).write.parquet(
        f"{fleet}/upload_receipts.parquet"
    )
    settings = tmp_path / "settings.toml"
    settings.write_text(
        f'output_dir = "{tmp_path}/out"\ntransfer_to = "{tmp_path}/receiver"\nprofiles.storage = {{}}'
    )

    main(["index", str(fleet)])
    assert DataFolder(spark, str(fleet)).index.seen_until == at(0)
    main(
        [
            "extract",
            str(fleet),
            str(tmp_path / "extracts"),
            "2024-01-01",
            "2024-01-01T02",
            "--statistics",
            "MAXIMUM",
        ]
    )
    extract = spark.read.parquet(f"{tmp_path}/extracts/000001/search_id=7")
    assert collect_sorted_rows(extract, "value_kind", "ts") == [
        ("MAXIMUM", 0),
        ("MAXIMUM", 60),
        ("RECORDED", 0),
    ]
    main(["repair", str(fleet), str(settings)])
    (received,) = (tmp_path / "receiver").glob("*/*")
    assert read_csv_file(received)[1:] == [
        [f"2024-01-01 00:{minute}:00+00:00", "1"] for minute in (20, 30)
    ]


def test_cli_writes_validation_reports(spark, fleet, tmp_path):
    main(
        [
            "validate",
            str(fleet),
            str(tmp_path / "out"),
            "--as-of",
            "2024-01-03T06:07:00",
        ]
    )
    assert read_report(spark, tmp_path / "out/missing_tags") == {
        "server_name=srv": [["Missing Tags"], ["GHOST"]]
    }
    assert read_report(spark, tmp_path / "out/counts")["."][1] == [
        "fleet",
        "",
        "5",
        "4",
        "1",
        "1",
        "3",
    ]
    assert len(read_report(spark, tmp_path / "out/health")["."]) == 6


def test_cli_lists_and_runs_queries(spark, fleet, tmp_path, capsys):
    main(["queries"])
    assert "read_tag_map: One new name" in capsys.readouterr().out
    main(["query", str(fleet), "read_tag_map", "--save-to", str(tmp_path / "out")])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "new_tag"
    ) == ["Inverter 1"]
