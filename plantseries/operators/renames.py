"""Map tags to their export names using each profile's rename file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantseries.operators.chains import resolve_chain_ends
from plantseries.operators.groups import with_group_aggregates
from plantseries.profiles import PROFILES, Profile
from plantseries.schemas import ASSET_KEY, CHANNEL_KEY


def build_tag_map(lines: DataFrame) -> DataFrame:
    """Return the ``new_tag`` from the last line per profile and ``old_tag``, ignoring lines with either tag empty."""
    return (
        lines.filter("old_tag != '' and new_tag != ''")
        .groupBy("profile", "old_tag")
        .agg(
            F.max_by("new_tag", "line_id").alias("new_tag"),
            F.max("line_id").alias("line_id"),
            F.count("*").alias("n_lines"),
        )
    )


def rename_tags(channels: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Return each channel's ``export_name`` after one rename step, flagging name collisions within an asset."""
    excluded_profiles = [
        profile.name for profile in PROFILES.values() if not profile.renames
    ]
    applicable_map = tag_map.filter(~F.col("profile").isin(excluded_profiles))
    renamed = _join_tag_map(
        channels, applicable_map, F.col("tag_name"), "new_tag"
    ).select(*CHANNEL_KEY, F.coalesce("new_tag", "tag_name").alias("export_name"))
    with_counts = with_group_aggregates(
        renamed, [*ASSET_KEY, "export_name"], n_holders=F.count("*")
    )
    return with_counts.selectExpr(
        *CHANNEL_KEY,
        "export_name",
        "export_name != tag_name as is_renamed",
        "n_holders > 1 as name_clash",
    )


def exported_statistics(profile: Profile) -> Column:
    """Return the array of a channel's statistics. If the profile has several, state tags get only the average."""
    statistics = F.lit(list(profile.statistics))
    if len(profile.statistics) == 1:
        return statistics
    return F.when(F.col("tag_role") == "state", F.lit(["Avg"])).otherwise(statistics)


def label_statistics(
    channels: DataFrame, tag_map: DataFrame | None, profile: Profile
) -> DataFrame:
    """Return one row per channel and exported ``statistic``, with its ``column_name`` in export files.

    If the profile has several statistics, names get a suffix such as ``_Avg`` and state tags get only the
    average. A rename of the suffixed name takes precedence over a rename of the unsuffixed tag.
    """
    is_suffixed = len(profile.statistics) > 1
    labelled = channels.withColumn("statistic", F.explode(exported_statistics(profile)))
    suffix = F.concat(F.lit("_"), "statistic") if is_suffixed else F.lit("")
    default_name = F.concat("tag_name", suffix)
    if tag_map is None or not profile.renames:
        return labelled.withColumn("column_name", default_name)

    labelled = _join_tag_map(labelled, tag_map, F.col("tag_name"), "_bare")
    candidate_names = [F.concat("_bare", suffix), default_name]
    if is_suffixed:
        labelled = _join_tag_map(labelled, tag_map, default_name, "_suffixed")
        candidate_names.insert(0, F.col("_suffixed"))
    return labelled.withColumn("column_name", F.coalesce(*candidate_names)).drop(
        "_bare", "_suffixed"
    )


def column_position(profile: Profile) -> Column:
    """Return the sort key that puts rows of ``label_statistics`` in file column order.

    Tags sort as listed, with state tags last. Within a tag, statistics follow the profile's order.
    """
    tag_position = F.col("tag_order") + F.when(
        F.col("tag_role") == "state", 1 << 32
    ).otherwise(0)
    statistics = list(profile.statistics)
    return tag_position * len(statistics) + F.array_position(
        F.lit(statistics), F.col("statistic")
    )


def resolve_rename_chains(tag_map: DataFrame) -> DataFrame:
    """Resolve transitive renames to a ``final_tag``, which is null for tags that lead into a cycle."""
    edges = tag_map.filter("old_tag != new_tag").selectExpr(
        "profile", "old_tag as node", "new_tag as target"
    )
    resolved = resolve_chain_ends(edges, ["profile"])
    unchanged = tag_map.filter("old_tag = new_tag").selectExpr(
        "profile", "old_tag", "new_tag", "0L"
    )
    return resolved.union(unchanged).selectExpr(
        "profile",
        "node as old_tag",
        "target as final_tag",
        "int(n_steps) as n_steps",
        "target is null as in_cycle",
    )


def _join_tag_map(
    df: DataFrame, tag_map: DataFrame, old_name: Column, output_col: str
) -> DataFrame:
    mappings = tag_map.select("profile", "old_tag", F.col("new_tag").alias(output_col))
    return (
        df.withColumn("old_tag", old_name)
        .join(mappings, ["profile", "old_tag"], "left")
        .drop("old_tag")
    )
