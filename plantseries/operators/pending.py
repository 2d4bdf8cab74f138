"""Incremental export planning: where each tag resumes, and how the pending ranges are split into files."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from string import Formatter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantseries.functions import times
from plantseries.functions.names import safe_file_name, short_name
from plantseries.functions.times import (
    DAY,
    floor_div,
    as_timestamp_column,
    to_micros,
    micros_between,
    add_duration,
)
from plantseries.operators.channels import PLANT_LEVEL
from plantseries.operators.groups import with_row_number, with_group_aggregates
from plantseries.profiles import PROFILES, Profile, ResumePolicy, per_profile
from plantseries.schemas import ASSET_KEY, LEDGER_KEY

BATCH_KEY = (*ASSET_KEY, "range_start", "batch_no")
WATERMARK_COLUMNS = ("last_upload_ts", "group_mark")


def get_export_cutoff(as_of: datetime) -> datetime:
    """Return the end of the UTC day before ``as_of``, a cutoff that allows for late-arriving samples."""
    return times.floor_datetime(as_of, DAY)


def with_marks(channels: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add the nullable ``WATERMARK_COLUMNS``: each channel's watermark and the latest one of its plant or turbine."""
    watermarked = channels.join(
        ledger.select(*LEDGER_KEY, "last_upload_ts"), list(LEDGER_KEY), "left"
    )
    return with_group_aggregates(
        watermarked, ASSET_KEY, group_mark=F.max("last_upload_ts")
    )


def compute_resume_points(
    channels: DataFrame, ledger: DataFrame, profiles: Mapping[str, Profile] = PROFILES
) -> DataFrame:
    """Add each channel's watermark, its ``own_start``, and the ``frontier`` of its plant or turbine.

    ``own_start`` is one interval after the channel's watermark. ``frontier`` is the latest such start among
    the channels of the same asset. Without a watermark, both default to the plant's start date.
    """
    return _with_resume_points(with_marks(channels, ledger), profiles).drop(
        "group_mark"
    )


def compute_pending_ranges(
    channels: DataFrame,
    ledger: DataFrame,
    cutoff: datetime,
    profiles: Mapping[str, Profile] = PROFILES,
) -> DataFrame:
    """Return the half-open ranges of whole buckets that each channel still has to export."""
    return (
        compute_ranges_after_watermarks(with_marks(channels, ledger), cutoff, profiles)
        .filter("n_buckets > 0")
        .drop(*WATERMARK_COLUMNS)
    )


def compute_ranges_after_watermarks(
    watermarked: DataFrame, cutoff: datetime, profiles: Mapping[str, Profile] = PROFILES
) -> DataFrame:
    """Return both ranges for every row of ``with_marks``, without filtering out empty ones by ``n_buckets``.

    The ``regular`` range runs from ``frontier`` to the cutoff. The ``backfill`` range of a new or
    lagging tag runs from ``own_start`` to ``frontier``, so the two never overlap.
    """

    def build_range(kind: str, start: Column, limit: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("range_kind"),
            start.alias("range_start"),
            limit.alias("limit"),
        )

    can_backfill = F.isnotnull("last_upload_ts") | per_profile(
        profiles, lambda profile: profile.backfills_new_tags
    )
    ranges = F.array(
        build_range("regular", F.col("frontier"), as_timestamp_column(cutoff)),
        build_range(
            "backfill",
            F.when(can_backfill, F.col("own_start")),
            F.least("frontier", as_timestamp_column(cutoff)),
        ),
    )
    return (
        _with_resume_points(watermarked, profiles)
        .select(
            *watermarked.columns,
            _interval_micros(profiles).alias("step"),
            F.inline(ranges),
        )
        .withColumn(
            "n_buckets",
            floor_div(micros_between("range_start", "limit"), F.col("step")),
        )
        .withColumn(
            "range_end", add_duration("range_start", F.col("n_buckets") * F.col("step"))
        )
        .drop("limit", "step")
    )


def batch_tags(
    ranges: DataFrame,
    profiles: Mapping[str, Profile] = PROFILES,
    start_col: str = "range_start",
) -> DataFrame:
    """Split an asset's channels with the same ``start_col`` into file-sized batches, with a 1-based ``batch_no``."""
    numbered = with_row_number(ranges, [*ASSET_KEY, start_col], ["tag_order"], "_place")
    batch_size = per_profile(profiles, lambda profile: profile.batch_size)
    batch_no = F.coalesce(floor_div(F.col("_place") - 1, batch_size), F.lit(0)) + 1
    return numbered.withColumn("batch_no", batch_no.cast("int")).drop("_place")


def split_into_export_windows(
    ranges: DataFrame, profiles: Mapping[str, Profile] = PROFILES
) -> DataFrame:
    """Split each range into consecutive file windows ``[window_start, window_end)``."""
    span_micros = per_profile(profiles, lambda profile: to_micros(profile.file_span))
    window_starts = F.sequence(
        F.unix_micros("range_start"),
        F.unix_micros("range_end") - 1,
        span_micros.cast("long"),
    )
    return (
        ranges.withColumn("window_start", F.explode(window_starts))
        .withColumn("window_start", F.timestamp_micros("window_start"))
        .withColumn(
            "window_end",
            F.least(add_duration("window_start", span_micros), "range_end"),
        )
    )


def assign_export_files(
    batched: DataFrame, profiles: Mapping[str, Profile] = PROFILES
) -> DataFrame:
    """Return one row per channel and export file, with the file's window, stem and relative path."""
    return with_file_paths(
        split_into_export_windows(with_tag_list_hash(batched), profiles), profiles
    )


def with_tag_list_hash(batched: DataFrame, start_col: str = "range_start") -> DataFrame:
    """Add ``tag_list``, a hash of the tag names in each row's batch."""
    batch_window = Window.partitionBy(*ASSET_KEY, start_col, "batch_no")
    return batched.withColumn(
        "tag_list", F.bit_xor(F.xxhash64("tag_name")).over(batch_window)
    )


def with_file_paths(
    windows: DataFrame,
    profiles: Mapping[str, Profile] = PROFILES,
    version: Column | None = None,
) -> DataFrame:
    """Derive each row's ``file_stem`` and relative ``file_path`` from its ``tag_list`` and ``window_start``.

    A path depends only on the plant or turbine, the tag list, the window start and the optional ``version``.
    Restaging the same file therefore overwrites it, while a file with different tags gets a different path.
    """
    extension = per_profile(
        profiles, lambda profile: "zip" if profile.zipped else "csv"
    )
    short_stem = per_profile(
        profiles, lambda profile: export_file_stem(profile, short_name)
    )
    version_cols = [] if version is None else [version.alias("edition")]
    file_name = safe_file_name(
        short_stem, F.struct(*ASSET_KEY, "window_start", "tag_list", *version_cols)
    )
    path = F.format_string("%s/%s.%s", "profile", file_name, extension)
    with_paths = windows.withColumns(
        {"file_stem": per_profile(profiles, export_file_stem), "file_path": path}
    )
    return with_paths.drop("tag_list")


def export_file_stem(
    profile: Profile, shown: Callable[[Column], Column] = lambda name: name
) -> Column:
    """Build the readable part of a file name from the profile's template. ``shown`` formats user-entered names."""
    field_builders = {
        "plant": lambda: shown(F.translate("plant_name", " ", "_")),
        "plant_name": lambda: shown(F.col("plant_name")),
        "asset": lambda: shown(
            F.when(F.col("asset_name") == PLANT_LEVEL, "Plant").otherwise(
                F.col("asset_name")
            )
        ),
        "batch": lambda: F.format_string("%02d", "batch_no"),
        "time": lambda: times.format_utc("window_start", times.FILE_TIME_FORMAT),
        "day": lambda: times.format_utc("window_start", times.FILE_DAY_FORMAT),
    }
    parts = []
    for text, field, _, _ in Formatter().parse(profile.file_stem):
        parts += [F.lit(text), field_builders[field]()] if field else [F.lit(text)]
    return F.concat(*parts)


def describe_files(
    assignments: DataFrame, profiles: Mapping[str, Profile] = PROFILES
) -> DataFrame:
    """Aggregate the output of ``assign_export_files`` to one row per file, with its tag and row counts."""
    files = assignments.groupBy(
        *BATCH_KEY, "window_start", "window_end", "file_stem", "file_path"
    ).agg(
        F.count("*").alias("n_tags"),
        F.min_by("tag_name", "tag_order").alias("first_tag"),
        F.max_by("tag_name", "tag_order").alias("last_tag"),
    )
    n_rows = floor_div(
        micros_between("window_start", "window_end"), _interval_micros(profiles)
    ).alias("n_rows")
    return files.select(
        *BATCH_KEY,
        "window_start",
        "window_end",
        "n_tags",
        "first_tag",
        "last_tag",
        n_rows,
        "file_stem",
        "file_path",
    )


def compute_export_backlog(
    channels: DataFrame,
    ledger: DataFrame,
    as_of: datetime,
    profiles: Mapping[str, Profile] = PROFILES,
) -> DataFrame:
    """Return each plant's or turbine's resume timestamp, pending point count and tag-days since its start date."""
    assets = (
        channels.join(ledger, list(LEDGER_KEY), "left")
        .groupBy(*ASSET_KEY, "server_name", "cod")
        .agg(
            F.count("*").alias("n_tags"),
            F.count_if(F.isnull("last_upload_ts")).alias("n_new_tags"),
            F.coalesce(
                add_duration(F.max("last_upload_ts"), _interval_micros(profiles)), "cod"
            ).alias("resume_ts"),
        )
    )

    def scale_by_tag_count(count: Column, min_count: int) -> Column:
        return F.col("n_tags") * F.when(count < min_count, min_count).otherwise(count)

    pending_intervals = floor_div(
        micros_between("resume_ts", as_timestamp_column(get_export_cutoff(as_of))),
        _interval_micros(profiles),
    )
    days_in_service = floor_div(
        micros_between("cod", as_timestamp_column(as_of)), to_micros(DAY)
    )
    return assets.withColumns(
        {
            "pending_points": scale_by_tag_count(pending_intervals, 1),
            "tag_days": scale_by_tag_count(days_in_service, 0),
        }
    )


def _with_resume_points(
    watermarked: DataFrame, profiles: Mapping[str, Profile]
) -> DataFrame:
    own_start, asset_start = (
        F.coalesce(add_duration(watermark_col, _interval_micros(profiles)), "cod")
        for watermark_col in WATERMARK_COLUMNS
    )
    frontier = per_profile(
        profiles,
        lambda profile: (
            own_start if profile.resume == ResumePolicy.PER_TAG else asset_start
        ),
    )
    return watermarked.withColumns({"own_start": own_start, "frontier": frontier})


def _interval_micros(profiles: Mapping[str, Profile]) -> Column:
    return per_profile(profiles, lambda profile: to_micros(profile.interval))
