"""Parsing of channel sheets stored as one row per cell: header detection and conversion of each layout to flat rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantseries.functions.names import lookup
from plantseries.functions.text import clean_cell, clean_tag, null_to_empty, strip
from plantseries.functions.times import to_utc
from plantseries.operators.groups import (
    forward_fill,
    deduplicate_by_key,
    with_row_number,
    with_group_aggregates,
)
from plantseries.operators.joins import join_lookup
from plantseries.schemas import SHEET_KEY

# Sheet names, headings and keys exactly as they appear in channel lists.
CHANNEL_SHEET = "Channel_Tags"
TRACKER_SHEET = "Tracker_Tags"
STORAGE_SHEET = "Storage_Tags"
PLANT_NAME = "PlantName"
SERVER_NAME = "PI Server Name"
PLANT_START = "Plant Start (COD)"
INVERTER_GROUP = "Inverter Group Name"
DC_CAPACITY = "DCCap (MW)"
SOLAR_TAG_HEADINGS = (
    "Revenue Power Tag",
    "Revenue Energy Tag",
    "Revenue Reactive Tag",
    "Inverter Power Tag",
    "Inverter Energy Tag",
    "Inverter Reactive Tag",
)
INVERTER_NAME = "Inverter Name"
TRACKER_TAGS = "Tracker Position Tags"
STORAGE_TAGS = "Storage Tags"
TURBINE_NAME = "Turbine Name"
PLANT_POWER = "Plant Active Power"
TURBINE_STATE = "Wind Turbine Operating State"
UNIT_KEYS = ("Plant meter unit", "Inverter meter unit")

KNOWN_HEADINGS = {
    CHANNEL_SHEET: [INVERTER_GROUP, DC_CAPACITY, *SOLAR_TAG_HEADINGS],
    TRACKER_SHEET: [PLANT_NAME, SERVER_NAME, PLANT_START, INVERTER_NAME, TRACKER_TAGS],
    STORAGE_SHEET: [PLANT_NAME, SERVER_NAME, PLANT_START, STORAGE_TAGS],
}
SHEET_PROFILES = {
    CHANNEL_SHEET: "solar",
    TRACKER_SHEET: "tracker",
    STORAGE_SHEET: "storage",
}

_ASSET_HEADINGS = (TURBINE_NAME, INVERTER_NAME, INVERTER_GROUP)
_DESCRIPTIVE_HEADINGS = (
    PLANT_NAME,
    SERVER_NAME,
    PLANT_START,
    PLANT_POWER,
    DC_CAPACITY,
    *_ASSET_HEADINGS,
)
_TAG_HEADINGS = (*SOLAR_TAG_HEADINGS, TRACKER_TAGS, STORAGE_TAGS)
# Default index of the first tag column, for flat lists with no known tag heading.
_FIRST_TAG_COLUMN = {"solar": 4, "tracker": 3, "storage": 3}
# First data row of the block layout; earlier rows are titles.
_FIRST_BLOCK_ROW = 2
_MAX_SHEET_ROWS = 1 << 20


def detect_header(
    cells: DataFrame, headings: Mapping[str, Sequence[str]] = KNOWN_HEADINGS
) -> DataFrame:
    """Return the known columns of each sheet, using the first row that contains a known heading as the header.

    ``headings`` lists the known headings per sheet name; ``heading_order`` is the 1-based position in
    that list. Duplicate headings resolve to the leftmost column.
    """
    known_headings = lookup(
        "sheet_name", {sheet: list(names) for sheet, names in headings.items()}
    )
    candidates = cells.withColumn(
        "heading_order",
        F.array_position(known_headings, F.col("cell_text")).cast("int"),
    )
    first_occurrences = (
        candidates.filter("heading_order > 0")
        .groupBy(*SHEET_KEY, F.col("cell_text").alias("heading"), "heading_order")
        .agg(F.min(F.struct("row_no", "col_no")).alias("place"))
    )
    return (
        with_group_aggregates(
            first_occurrences, SHEET_KEY, header_row_no=F.min("place.row_no")
        )
        .filter("place.row_no = header_row_no")
        .select(*SHEET_KEY, "heading", "header_row_no", "place.col_no", "heading_order")
    )


def find_sheets_without_header(
    cells: DataFrame, sheet_names: Sequence[str] = tuple(KNOWN_HEADINGS)
) -> DataFrame:
    """Return the sheets in ``sheet_names`` that contain no known heading, each with an ``error_text``."""
    is_heading = F.array_contains(
        lookup("sheet_name", KNOWN_HEADINGS), F.col("cell_text")
    )
    sheets = (
        _filter_sheets(cells, *sheet_names)
        .groupBy(*SHEET_KEY)
        .agg(F.bool_or(is_heading).alias("has_header"))
    )
    return sheets.filter("not has_header").select(
        *SHEET_KEY, F.lit("No known heading found").alias("error_text")
    )


def promote_header(cells: DataFrame, row_no: int = 0) -> DataFrame:
    """Return the cells below the header row, each with its column's ``heading``, or null if it has none."""
    header = cells.filter(F.col("row_no") == row_no).select(
        *SHEET_KEY, "col_no", F.col("cell_text").alias("heading")
    )
    return _join_column_metadata(cells.filter(F.col("row_no") > row_no), header, "left")


def extract_plant_blocks(cells: DataFrame) -> DataFrame:
    """Extract the plant blocks and their row ranges from block-layout sheets.

    Columns 0 and 1 hold keys and values, and the plant name key starts a new block. Blocks that only declare
    meter units are skipped. A missing plant or server name defaults to the empty string.
    """
    return _aggregate_plant_blocks(_extract_block_rows(cells))


def convert_block_channel_list(cells: DataFrame) -> DataFrame:
    """Return each tag in block-layout solar sheets with the plant whose block contains its row.

    Blocks with the same plant name in a workbook are merged, using the first block's metadata. Tags
    are numbered by heading and then by row, and deduplicated by keeping the first occurrence.
    """
    cells = _filter_sheets(cells, CHANNEL_SHEET)
    block_rows = _extract_block_rows(cells)
    plant_keys = ["workbook_id", "plant_name"]
    plants = with_group_aggregates(
        _aggregate_plant_blocks(block_rows).filter("plant_name != ''"),
        plant_keys,
        server_name=F.min_by("server_name", "first_row_no"),
        cod=F.min_by("cod", "first_row_no"),
    )
    tags = (
        _get_cells_below_header(cells)
        .filter(F.col("heading").isin(*SOLAR_TAG_HEADINGS))
        .select(
            "workbook_id",
            "row_no",
            "heading",
            "heading_order",
            clean_cell("cell_text").alias("tag_name"),
        )
        .filter("tag_name is not null")
        .join(
            block_rows.select("workbook_id", "row_no", "first_row_no"),
            ["workbook_id", "row_no"],
        )
    )
    tags = join_lookup(
        tags, plants, ["workbook_id", "first_row_no"], split_by=["row_no"]
    )
    sort_keys = ["heading_order", "row_no"]
    ordered = with_row_number(
        deduplicate_by_key(tags, [*plant_keys, "tag_name"], *sort_keys),
        plant_keys,
        sort_keys,
        "tag_order",
    )
    return ordered.select(
        *plant_keys,
        "tag_name",
        "server_name",
        "cod",
        "heading",
        F.col("tag_order").cast("int"),
    )


def select_block_channels(block_tags: DataFrame) -> DataFrame:
    """Return converted block lists as solar channels, keeping only the first workbook that lists each plant."""
    with_first_workbook = with_group_aggregates(
        block_tags, ["plant_name"], first_workbook=F.min("workbook_id")
    )
    return as_solar_channels(
        with_first_workbook.filter("workbook_id = first_workbook")
    ).drop("workbook_id")


def as_solar_channels(block_tags: DataFrame) -> DataFrame:
    """Project converted block lists to the output schema of ``load_channel_lists``, plus ``workbook_id``."""
    return block_tags.select(
        "workbook_id",
        F.lit("solar").alias("profile"),
        "plant_name",
        F.lit("").alias("asset_name"),
        "tag_name",
        "server_name",
        "cod",
        F.lit("measure").alias("tag_role"),
        _solar_position().alias("cell_pos"),
        "tag_order",
    )


def convert_titled_lists(cells: DataFrame) -> DataFrame:
    """Convert tracker and storage sheets to flat rows, allowing for title rows and any column order."""
    data_cells = _get_cells_below_header(
        _filter_sheets(cells, TRACKER_SHEET, STORAGE_SHEET)
    )
    rows = (
        data_cells.withColumn(
            "cell_text", clean_tag("cell_text", F.col("heading") == TRACKER_TAGS)
        )
        .groupBy(*SHEET_KEY, "row_no")
        .agg(
            _first_cell_value(PLANT_NAME).alias("plant_name"),
            _first_cell_value(SERVER_NAME).alias("server_name"),
            _first_cell_value(PLANT_START).alias("plant_start"),
            _first_cell_value(INVERTER_NAME).alias("asset_name"),
            _first_cell_value(TRACKER_TAGS, STORAGE_TAGS).alias("tag_name"),
        )
    )
    filled = forward_fill(rows, SHEET_KEY, "row_no", ["plant_name", "server_name"])
    return filled.filter("tag_name is not null").select(*rows.columns)


def find_flat_sheets(cells: DataFrame) -> DataFrame:
    """Return the sheets whose row 0 is the header of a flat list."""

    def has_any_heading(*headings: str) -> Column:
        return F.bool_or(F.col("cell_text").isin(*headings))

    is_flat = has_any_heading(TURBINE_STATE) | (
        has_any_heading(PLANT_NAME) & has_any_heading(SERVER_NAME, *_TAG_HEADINGS)
    )
    return (
        cells.filter("row_no = 0")
        .groupBy(*SHEET_KEY)
        .agg(is_flat.alias("is_flat"))
        .filter("is_flat")
        .select(*SHEET_KEY)
    )


def extract_flat_channel_rows(
    cells: DataFrame, sheet_profiles: Mapping[str, str] = SHEET_PROFILES
) -> DataFrame:
    """Convert sheets matched by ``find_flat_sheets`` to ``channel_rows`` plus ``sheet_name``, for ``load_channel_lists``.

    ``sheet_profiles`` maps sheet names to profiles. A solar sheet with a turbine state column is treated as
    a wind list, with tags starting at that column. In other lists, the tag columns are those with a known tag
    heading in any position, the columns with unknown headings that directly follow them, and all later columns
    with no heading. Descriptive columns are never treated as tags.
    """
    cells = _filter_sheets(cells, *sheet_profiles)
    column_metadata = _describe_flat_columns(cells, sheet_profiles).join(
        find_flat_sheets(cells), list(SHEET_KEY), "left_semi"
    )
    data_cells = _join_column_metadata(cells.filter("row_no > 0"), column_metadata)
    tag_entry = F.when(F.isnotnull("cell_pos"), F.struct("cell_pos", "cell_text"))
    rows = data_cells.groupBy(*SHEET_KEY, "profile", "row_no").agg(
        _first_cell_value(PLANT_NAME).alias("plant_name"),
        _first_cell_value(SERVER_NAME).alias("server_name"),
        _first_cell_value(PLANT_START).alias("plant_start"),
        _first_cell_value(*_ASSET_HEADINGS).alias("asset_name"),
        _first_cell_value(PLANT_POWER).alias("plant_power_tag"),
        F.map_from_entries(F.collect_list(tag_entry)).alias("tags"),
    )
    sheet_no = lookup(
        "sheet_name", {name: index for index, name in enumerate(sheet_profiles)}
    )
    row_id = (
        F.col("workbook_id") * len(sheet_profiles) + sheet_no
    ) * _MAX_SHEET_ROWS + F.col("row_no")
    tag_cells = F.expr(
        "transform(sequence(0, array_max(map_keys(tags))), cell_pos -> tags[cell_pos]) as tag_cells"
    )
    passthrough_cols = rows.drop("sheet_name", "row_no", "tags").columns
    return rows.select(
        row_id.alias("row_id"), *passthrough_cols, tag_cells, "sheet_name"
    )


def extract_wind_sheet_tags(cells: DataFrame) -> DataFrame:
    """Extract the distinct tags per workbook and server from flat wind sheets, with the first row that lists each."""
    cells = _filter_sheets(cells, CHANNEL_SHEET)
    headers = cells.filter("row_no = 0").withColumnRenamed("cell_text", "heading")
    wind_sheets = (
        headers.groupBy("workbook_id")
        .agg(
            _leftmost_column(TURBINE_STATE).alias("state_col"),
            _leftmost_column(SERVER_NAME).alias("server_col"),
        )
        .filter("state_col is not null")
    )
    rows = (
        join_lookup(
            cells.filter("row_no > 0"),
            wind_sheets,
            ["workbook_id"],
            split_by=["row_no"],
        )
        .withColumn("cell_text", clean_cell("cell_text"))
        .groupBy("workbook_id", "row_no")
        .agg(
            F.expr("max(if(col_no = server_col, cell_text, null)) as server_name"),
            F.expr("collect_list(if(col_no >= state_col, cell_text, null)) as tags"),
        )
    )
    return (
        forward_fill(rows, ["workbook_id"], "row_no", ["server_name"])
        .withColumn("tag_name", F.explode("tags"))
        .groupBy(
            "workbook_id", null_to_empty("server_name").alias("server_name"), "tag_name"
        )
        .agg(F.min("row_no").alias("first_row_no"))
    )


def _filter_sheets(cells: DataFrame, *sheet_names: str) -> DataFrame:
    return cells.filter(F.col("sheet_name").isin(*sheet_names))


def _join_column_metadata(
    cells: DataFrame, column_metadata: DataFrame, how: str = "inner"
) -> DataFrame:
    return join_lookup(
        cells, column_metadata, [*SHEET_KEY, "col_no"], how, split_by=["row_no"]
    )


def _get_cells_below_header(cells: DataFrame) -> DataFrame:
    return _join_column_metadata(cells, detect_header(cells)).filter(
        "row_no > header_row_no"
    )


def _describe_flat_columns(
    cells: DataFrame, sheet_profiles: Mapping[str, str]
) -> DataFrame:
    """Return each flat-sheet column with its ``heading``, ``profile`` and, for tag columns, ``cell_pos``."""
    columns = cells.groupBy(*SHEET_KEY, "col_no").agg(
        F.expr("max(if(row_no = 0, cell_text, '')) as heading")
    )
    # A sheet has at most 16,384 columns, so these window partitions stay small.
    sheet_window = Window.partitionBy(*SHEET_KEY)
    ordered_window = sheet_window.orderBy("col_no")
    heading = F.col("heading")
    col_no = F.col("col_no")
    sheet_profile = lookup("sheet_name", sheet_profiles)
    is_tag_heading = F.when(heading.isin(*_TAG_HEADINGS), True).when(
        heading.isin(*_DESCRIPTIVE_HEADINGS), False
    )
    state_col = _leftmost_column(TURBINE_STATE).over(sheet_window)
    first_tag_col = F.min(F.when(is_tag_heading, col_no)).over(sheet_window)
    is_wind = (sheet_profile == "solar") & state_col.isNotNull()
    is_tag_column = (
        F.when(~is_tag_heading, False)
        .when(is_wind, col_no >= state_col)
        .when(
            first_tag_col.isNull(), col_no >= lookup(sheet_profile, _FIRST_TAG_COLUMN)
        )
        .when(strip(heading) == "", col_no > first_tag_col)
        .otherwise(F.last(is_tag_heading, ignorenulls=True).over(ordered_window))
    )
    classified = columns.withColumns(
        {
            "profile": F.when(is_wind, "wind").otherwise(sheet_profile),
            "holds_tags": is_tag_column,
        }
    )

    tag_pos = F.count_if("holds_tags").over(ordered_window) - 1
    # Solar columns with a known heading keep their standard position; any others are appended after them.
    is_leftmost = col_no == F.min("col_no").over(
        Window.partitionBy(*SHEET_KEY, "heading")
    )
    solar_pos = F.coalesce(
        F.when(is_leftmost, _solar_position()), tag_pos + len(SOLAR_TAG_HEADINGS)
    )
    profile = F.col("profile")
    cell_pos = (
        F.when(profile == "wind", col_no - state_col)
        .when(profile == "solar", solar_pos)
        .otherwise(tag_pos)
    )
    return classified.withColumn(
        "cell_pos", F.when(F.col("holds_tags"), cell_pos.cast("int"))
    )


def _solar_position() -> Column:
    return lookup(
        "heading", {heading: index for index, heading in enumerate(SOLAR_TAG_HEADINGS)}
    )


def _leftmost_column(heading: str) -> Column:
    """Return an aggregate expression for the index of a sheet's leftmost column with ``heading``."""
    return F.min(F.when(F.col("heading") == heading, F.col("col_no")))


def _first_cell_value(*headings: str) -> Column:
    """Return an aggregate expression for a sheet row's leftmost cell value under any of ``headings``."""
    return F.min_by(
        "cell_text", F.when(F.col("heading").isin(*headings), F.col("col_no"))
    )


def _extract_block_rows(cells: DataFrame) -> DataFrame:
    """Return the sheet rows that belong to a block, each with its key, value and the block's ``first_row_no``."""
    data_cells = _filter_sheets(cells, CHANNEL_SHEET).filter(
        F.col("row_no") >= _FIRST_BLOCK_ROW
    )
    data_cells = data_cells.withColumn("cell_text", strip("cell_text"))
    # A block ends just before the next one, even if that row is empty, so each block start also emits the preceding row.
    is_block_start = (F.col("col_no") == 0) & (F.col("cell_text") == PLANT_NAME)
    exploded = data_cells.withColumn(
        "rows_up", F.explode(F.sequence(F.lit(0), is_block_start.cast("int")))
    )
    rows = (
        exploded.groupBy("workbook_id", F.expr("row_no - rows_up as row_no"))
        .agg(
            F.expr("max(if(rows_up = 0 and col_no = 0, cell_text, null)) as key"),
            F.expr("max(if(col_no = 1, cell_text, null)) as value"),
        )
        .withColumn("first_row_no", F.when(F.col("key") == PLANT_NAME, F.col("row_no")))
    )
    return forward_fill(rows, ["workbook_id"], "row_no", ["first_row_no"]).filter(
        "first_row_no is not null"
    )


def _aggregate_plant_blocks(block_rows: DataFrame) -> DataFrame:
    def last_value(key: str) -> Column:
        return F.max_by("value", F.when(F.col("key") == key, F.col("row_no")))

    blocks = block_rows.groupBy("workbook_id", "first_row_no").agg(
        F.max("row_no").alias("last_row_no"),
        null_to_empty(last_value(PLANT_NAME)).alias("plant_name"),
        null_to_empty(last_value(SERVER_NAME)).alias("server_name"),
        last_value(PLANT_START).alias("cod"),
        F.bool_or(F.col("key").isin(*UNIT_KEYS)).alias("declares_units"),
    )
    return (
        blocks.filter("not declares_units")
        .withColumn("cod", to_utc(F.col("cod")))
        .drop("declares_units")
    )
