import pytest

from plantseries.operators import sheets
from plantseries.operators.channels import load_channel_lists
from plantseries.sources import workbooks
from tests.builders import (
    MINUTES_PER_DAY,
    cells,
    make_df,
    collect_sorted_rows,
    make_sheet_xml,
    workbook,
)

BLOCK_SHEET = [
    ["Channel list"],
    ["PlantName", "(name goes here)"],
    [
        None,
        None,
        "Inverter Group Name",
        "DCCap (MW)",
        "Inverter Power Tag",
        "Revenue Power Tag",
        "Revenue Power Tag",
    ],
    [None, None, None, None, "ABOVE.ALL.BLOCKS"],
    [" PlantName", "Sun One ", "G1", "2.5", "S1.INV1", "S1.REV", "REPEATED.COLUMN"],
    ["PI Server Name", "retired", "G2", "2.5", " S1.INV2\t"],
    ["PI Server Name", "srv0", None, None, "S1.REV"],
    ["Plant Start (COD)", "2024-01-01", None, None, " "],
    [],
    ["PlantName", "Sun Two", "G1", "4.0", "S2.INV1"],
    ["Plant Start (COD)", "45293"],
    ["PlantName", "Units"],
    ["Plant meter unit", "MW", None, None, "kW"],
    ["PlantName", "Sun One", None, None, "S1.INV3"],
    ["PI Server Name", "srv9"],
]


def row(
    row_id,
    profile,
    tags,
    plant=None,
    server=None,
    start=None,
    asset=None,
    power=None,
    workbook_id=1,
):
    return row_id, workbook_id, profile, plant, server, start, asset, power, tags


def test_flat_lists_forward_fill_plants_and_keep_first_tag_occurrence(spark, any_size):
    rows = [
        row(1, "solar", ["ABOVE.ALL.PLANTS"], server="srv0"),
        row(2, "solar", ["A ", "B"], plant="\tOne", start="45292"),
        row(3, "solar", ["B", None, "\xa0", "c\\"], plant=" "),
        row(4, "solar", None),
        row(5, "solar", ["X"], plant="Two"),
        row(6, "solar", ["a"], plant="One", server="srv1", start="2024-02-02"),
        row(7, "tracker", ["\\T\\1 "], plant="One"),
        row(8, "solar", ["OTHER.WORKBOOK"], workbook_id=2),
    ]
    channels_df = load_channel_lists(make_df(spark, "channel_rows", rows[::-1]))
    assert collect_sorted_rows(
        channels_df,
        "profile",
        "plant_name",
        "tag_order",
        "tag_name",
        "cell_pos",
        "server_name",
        "cod",
    ) == [
        ("solar", "One", 1, "A", 0, "srv0", 0),
        ("solar", "One", 2, "B", 0, "srv0", 0),
        ("solar", "One", 3, "a", 0, "srv0", 0),
        ("solar", "One", 4, "c\\", 3, "srv0", 0),
        ("solar", "Two", 1, "X", 0, "srv0", None),
        ("tracker", "One", 1, "T1", 0, None, None),
    ]


def test_wind_lists_assign_roles_and_forward_fill_start_date(spark, any_size):
    rows = [
        row(
            1,
            "wind",
            ["S1", "P1", "NET", "MAST"],
            plant="Gale",
            server="srv",
            start="1/2/2024",
            asset="T1",
        ),
        row(2, "wind", [None, "P2", "MAST"], asset=" T2", power="NET"),
        row(3, "wind", [], asset="T3", power="SECOND"),
        row(4, "wind", ["S"], plant="Gust", start="TBD"),
    ]
    channels_df = load_channel_lists(make_df(spark, "channel_rows", rows))
    assert collect_sorted_rows(
        channels_df,
        "plant_name",
        "asset_name",
        "tag_order",
        "tag_name",
        "tag_role",
        "cod",
    ) == [
        ("Gale", "PlantLevel", 1, "NET", "plant", MINUTES_PER_DAY),
        ("Gale", "T1", 1, "S1", "state", MINUTES_PER_DAY),
        ("Gale", "T1", 2, "P1", "measure", MINUTES_PER_DAY),
        ("Gale", "T1", 3, "MAST", "measure", MINUTES_PER_DAY),
        ("Gale", "T2", 1, "P2", "measure", MINUTES_PER_DAY),
        ("Gale", "T2", 2, "MAST", "measure", MINUTES_PER_DAY),
        ("Gust", "", 1, "S", "state", MINUTES_PER_DAY),
    ]


def test_header_detection_uses_first_exact_match(spark, any_size):
    misspelled_df = cells(
        spark, [["revenue power tag", "Revenue Power Tag "]], workbook_id=2
    )
    cells_df = cells(spark, [*BLOCK_SHEET, ["Revenue Energy Tag"]]).union(misspelled_df)
    assert collect_sorted_rows(
        sheets.detect_header(cells_df), "heading_order", "header_row_no", "col_no"
    ) == [
        (1, 2, 2),
        (2, 2, 3),
        (3, 2, 5),
        (6, 2, 4),
    ]
    assert collect_sorted_rows(
        sheets.find_sheets_without_header(cells_df), "workbook_id"
    ) == [2]


def test_blocks_span_empty_rows_and_skip_units(spark, any_size):
    assert collect_sorted_rows(
        sheets.extract_plant_blocks(cells(spark, BLOCK_SHEET)).drop("workbook_id")
    ) == [
        (4, 8, "Sun One", "srv0", 0),
        (9, 10, "Sun Two", "", MINUTES_PER_DAY),
        (13, 14, "Sun One", "srv9", None),
    ]


def test_block_lists_convert_to_channels(spark, any_size):
    duplicate_plant_df = cells(
        spark,
        [[], [], ["PlantName", "Sun Two", "Revenue Power Tag"], [None, None, "LATER"]],
        workbook_id=2,
    )
    converted_df = sheets.select_block_channels(
        sheets.convert_block_channel_list(
            cells(spark, BLOCK_SHEET).union(duplicate_plant_df)
        )
    )
    assert collect_sorted_rows(
        converted_df, "plant_name", "tag_order", "tag_name", "cell_pos", "server_name"
    ) == [
        ("Sun One", 1, "S1.REV", 0, "srv0"),
        ("Sun One", 2, "S1.INV1", 3, "srv0"),
        ("Sun One", 3, "S1.INV2", 3, "srv0"),
        ("Sun One", 4, "S1.INV3", 3, "srv0"),
        ("Sun Two", 1, "S2.INV1", 3, ""),
    ]


def test_titled_lists_forward_fill_across_rows_without_tags(spark, any_size):
    sheet = [
        ["Trackers", "Title plant"],
        ["Tracker Position Tags", "PlantName", "Plant Start (COD)"],
        ["FIRST"],
        ["\\ ", "One", "45292"],
        ["A\\1"],
        ["A1", " "],
    ]
    converted_df = sheets.convert_titled_lists(cells(spark, sheet, "Tracker_Tags"))
    assert collect_sorted_rows(
        converted_df, "row_no", "plant_name", "server_name", "plant_start", "tag_name"
    ) == [
        (2, None, None, None, "FIRST"),
        (4, "One", None, None, "A1"),
        (5, "One", None, None, "A1"),
    ]


def test_flat_sheet_extraction_excludes_metadata_columns(spark):
    plant_headers = ["PlantName", "PI Server Name", "Plant Start (COD)"]
    solar = [
        [*plant_headers, "Notes", "DCCap (MW)", "Inverter Power Tag", "Extra"],
        ["Sun", "srv", "45292", "note", "2.5", "INV", "MET"],
    ]
    tracker = [
        [*plant_headers, "Inverter Name", "Tracker Position Tags"],
        ["Sun", "srv", "45292", "I1", "TRK"],
    ]
    wind = [
        [
            "Turbine Name",
            *plant_headers,
            "Plant Active Power",
            "Wind Turbine Operating State",
        ],
        ["T1", "Gale", "srv", None, "NET", "ST", "KW"],
    ]
    cells_df = (
        cells(spark, solar)
        .union(cells(spark, tracker, "Tracker_Tags"))
        .union(cells(spark, wind, workbook_id=2))
    )
    channels_df = load_channel_lists(sheets.extract_flat_channel_rows(cells_df))
    assert collect_sorted_rows(
        channels_df, "profile", "asset_name", "tag_order", "tag_name", "tag_role"
    ) == [
        ("solar", "", 1, "INV", "measure"),
        ("solar", "", 2, "MET", "measure"),
        ("tracker", "", 1, "TRK", "measure"),
        ("wind", "PlantLevel", 1, "NET", "plant"),
        ("wind", "T1", 1, "ST", "state"),
        ("wind", "T1", 2, "KW", "measure"),
    ]
    assert collect_sorted_rows(channels_df.filter("tag_name = 'INV'"), "cell_pos") == [
        3
    ]


def unpack(spark, *contents):
    rows = [
        {"workbook_id": n, "file_name": f"{n}.xlsx", "file_bytes": content}
        for n, content in enumerate(contents)
    ]
    return workbooks.unpack_workbooks(make_df(spark, "draft_workbooks", rows))


def test_parses_all_cell_types(spark):
    shared_strings = '<si><t xml:space="preserve"> a &amp; b </t></si><si/>'
    shared_strings += "<si><r><t>ri</t></r><r><rPr><b/></rPr><t> ch</t></r></si>"
    sheet_xml = """
        <row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c><c r="D1"/></row>
        <row r="3"><c r="Z3"><v>45292.50</v></c><c r="AA3" t="b"><v>1</v></c><c r="XFD3" t="b"><v>0</v></c></row>
        <row r="4"><c t="str"><f>A1&amp;"x"</f><v>007</v></c>
            <c t="e"><v>#REF!</v></c><c t="inlineStr"><is><t> </t></is></c></row>"""
    content = workbook(
        {
            "First & last": sheet_xml,
            "Ünits": make_sheet_xml([["null", "two\nlines"]]),
            "Blank": "",
        },
        shared_strings,
    )
    assert collect_sorted_rows(
        workbooks.read_sheet_cells(unpack(spark, content)).drop("workbook_id")
    ) == [
        ("First & last", 0, 0, " a & b ", "text"),
        ("First & last", 0, 2, "ri ch", "text"),
        ("First & last", 2, 25, "45292.50", "number"),
        ("First & last", 2, 26, "TRUE", "boolean"),
        ("First & last", 2, 16383, "FALSE", "boolean"),
        ("First & last", 3, 0, "007", "text"),
        ("First & last", 3, 2, " ", "text"),
        ("Ünits", 0, 0, "null", "text"),
        ("Ünits", 0, 1, "two\nlines", "text"),
    ]


# These corrupt files are synthetic test data.
@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (b"", "empty"),
        (b"locked for editing", "unreadable_zip"),
        (workbook({"S": make_sheet_xml([["x"]])})[:-30], "unreadable_zip"),
        (
            workbook(
                {"S": make_sheet_xml([["x"]]), "T": ""}, without="worksheets/sheet1.xml"
            ),
            "missing_part",
        ),
        (workbook({"S": make_sheet_xml([["x"]]), "T": "<row>"}), "malformed_xml"),
    ],
    ids=["empty", "text", "cut_off", "sheet_missing", "unclosed_element"],
)
def test_corrupt_workbook_returns_only_rejection_reason(spark, content, reason):
    assert collect_sorted_rows(unpack(spark, content), "xml", "reason") == [
        (None, reason)
    ]
