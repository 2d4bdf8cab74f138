"""Flatten manually maintained channel spreadsheets into one row per exported tag.

A *channel* is a tag listed for a specific plant, or for a specific turbine of a wind plant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantseries.functions.text import clean_cell, clean_tag, null_to_empty
from plantseries.functions.times import to_utc
from plantseries.operators.groups import (
    forward_fill,
    deduplicate_by_key,
    with_row_number,
    with_group_aggregates,
)
from plantseries.schemas import ASSET_KEY, CHANNEL_KEY, PLANT_KEY

# Asset name used to export a wind plant's plant-level power tag.
PLANT_LEVEL = "PlantLevel"


def load_channel_lists(
    channel_rows: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per channel with its plant's server and start date, its role, and its export order.

    ``tag_order`` starts at 1 for each plant or turbine, ordered by column and then by row. Duplicate
    tags keep their first position. Each combination of ``extra_keys`` is loaded as a separate list.
    """
    plant_rows = with_group_aggregates(
        forward_fill_plant_rows(channel_rows),
        [*extra_keys, *PLANT_KEY],
        **_plant_aggregates(),
    )
    tags = deduplicate_by_key(
        classify_roles(unpivot_tags(plant_rows)),
        [*extra_keys, *CHANNEL_KEY],
        "cell_pos",
        "row_id",
    )
    ordered = with_row_number(
        tags, [*extra_keys, *ASSET_KEY], ["cell_pos", "row_id"], "tag_order"
    )
    return ordered.select(
        *extra_keys,
        *CHANNEL_KEY,
        "server_name",
        "cod",
        "tag_role",
        "cell_pos",
        F.col("tag_order").cast("int"),
    )


def forward_fill_plant_rows(channel_rows: DataFrame) -> DataFrame:
    """Clean the metadata cells and forward-fill blank plant and server names.

    The start date ``cod`` is forward-filled for wind lists only. Rows before the first plant are dropped.
    """
    cleaned = channel_rows.withColumns(
        {
            "plant_name": clean_cell("plant_name"),
            "server_name": clean_cell("server_name"),
            "plant_start": clean_cell("plant_start"),
            "asset_name": null_to_empty(F.when(_is_wind(), clean_cell("asset_name"))),
            "plant_power_tag": F.when(_is_wind(), clean_cell("plant_power_tag")),
        }
    )
    with_cod = cleaned.withColumn("cod", to_utc(F.col("plant_start"))).withColumn(
        "_cod_above", F.col("cod")
    )
    sheet_keys = [
        name
        for name in ("workbook_id", "profile", "sheet_name")
        if name in channel_rows.columns
    ]
    filled = forward_fill(
        with_cod, sheet_keys, "row_id", ["plant_name", "server_name", "_cod_above"]
    )
    cod = F.when(_is_wind(), F.col("_cod_above")).otherwise(F.col("cod"))
    return (
        filled.filter("plant_name is not null")
        .withColumn("cod", cod)
        .drop("_cod_above", "plant_start")
    )


def get_plant_attributes(plant_rows: DataFrame) -> DataFrame:
    """Return the server and start date from each plant's first row, plus the first ``plant_tag`` for wind plants."""
    return plant_rows.groupBy(*PLANT_KEY).agg(
        *[aggregate.alias(name) for name, aggregate in _plant_aggregates().items()]
    )


def unpivot_tags(plant_rows: DataFrame) -> DataFrame:
    """Unpivot to one row per non-empty tag cell with its ``cell_pos``, which is null for plant power cells."""
    cells = F.concat(F.array("plant_power_tag"), F.coalesce("tag_cells", F.array()))
    return (
        plant_rows.select("*", F.posexplode(cells).alias("_position", "_cell"))
        .withColumns(
            {
                "cell_pos": F.nullif(F.col("_position") - 1, F.lit(-1)),
                "tag_name": clean_tag("_cell", F.col("profile") == "tracker"),
            }
        )
        .filter("tag_name is not null")
        .drop("tag_cells", "plant_power_tag", "_position", "_cell")
    )


def classify_roles(tags: DataFrame) -> DataFrame:
    """Assign each unpivoted tag a ``tag_role``: wind plant power, turbine state, or measurement.

    The ``plant_tag`` is assigned to the plant level wherever it is listed. Other plant power cells are dropped.
    """
    is_plant_cell = F.isnull("cell_pos")
    role = (
        F.when(is_plant_cell, "plant")
        .when(_is_wind() & (F.col("cell_pos") == 0), "state")
        .otherwise("measure")
    )
    return (
        tags.filter(is_plant_cell == F.col("tag_name").eqNullSafe(F.col("plant_tag")))
        .withColumns(
            {
                "tag_role": role,
                "asset_name": F.when(is_plant_cell, PLANT_LEVEL).otherwise(
                    F.col("asset_name")
                ),
            }
        )
        .drop("plant_tag")
    )


def first_per_position(channels: DataFrame) -> DataFrame:
    """Return the first channel listed in each tag column of a plant or turbine."""
    return deduplicate_by_key(channels, [*ASSET_KEY, "cell_pos"], "tag_order")


def _is_wind() -> Column:
    return F.col("profile") == "wind"


def _plant_aggregates() -> dict[str, Column]:
    return {
        "server_name": F.min_by("server_name", "row_id"),
        "cod": F.min_by("cod", "row_id"),
        "plant_tag": F.min_by(
            "plant_power_tag", F.when(F.isnotnull("plant_power_tag"), F.col("row_id"))
        ),
    }
