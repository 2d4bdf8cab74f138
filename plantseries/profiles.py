"""Export profiles that define the statistics and file layout for each plant type."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta
from enum import StrEnum
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantseries.functions.times import DAY, MINUTE
from plantseries.operators.summaries import Weighting

# Maps each statistic's suffix in file headers to its summary column.
STATISTIC_COLUMNS = {
    "Avg": "avg_value",
    "Min": "min_value",
    "Max": "max_value",
    "StD": "std_value",
}

STEM_FIELDS = ("plant", "plant_name", "asset", "batch", "time", "day")


class ResumePolicy(StrEnum):
    """Whether a tag's regular export range resumes from its group's watermark or its own."""

    TOGETHER = "together"
    PER_TAG = "per_tag"


@dataclass(frozen=True)
class Profile:
    """Configuration for a single export.

    Attributes:
        name: the ``profile`` value of its channels, renames and ledger rows.
        interval: bucket duration. Each bucket is one row in a file.
        file_span: maximum time span covered by one file.
        batch_size: maximum number of tags per file, or ``None`` for all tags of a plant or turbine.
        statistics: keys of ``STATISTIC_COLUMNS``, in file order.
        basis: whether statistics are time-weighted or event-weighted.
        max_hold: maximum time a value is forward-filled without a new sample; unlimited by default.
        zipped: whether each CSV is written as a ZIP archive.
        renames: whether to apply the profile's rename file.
        backfills_new_tags: whether a tag without history is backfilled from the plant's start date.
        resume: ``TOGETHER`` keeps a plant's or turbine's tags in the same files and backfills
            lagging tags separately; ``PER_TAG`` resumes each tag from its own watermark.
        file_stem: file name template using ``STEM_FIELDS``. ``plant`` is the plant name with spaces
            replaced by underscores, and ``time`` and ``day`` are the start of the file's window.
    """

    name: str
    interval: timedelta = 10 * MINUTE
    file_span: timedelta = 2 * DAY
    batch_size: int | None = 1000
    statistics: tuple[str, ...] = ("Avg",)
    basis: Weighting = Weighting.TIME
    max_hold: timedelta | None = None
    zipped: bool = True
    renames: bool = True
    backfills_new_tags: bool = True
    resume: ResumePolicy = ResumePolicy.TOGETHER
    file_stem: str = "{plant}_{time}"

    def __post_init__(self) -> None:
        fields = {
            field
            for _, field, _, _ in Formatter().parse(self.file_stem)
            if field is not None
        }
        rules = {
            "the name must be a plain word": self.name.isidentifier(),
            "the file span must be a positive multiple of a positive interval": (
                timedelta(0) < self.interval <= self.file_span
                and not self.file_span % self.interval
            ),
            "the longest hold must be positive": self.max_hold is None
            or self.max_hold > timedelta(0),
            "the batch size must be positive": self.batch_size is None
            or self.batch_size > 0,
            f"statistics must be distinct and among {', '.join(STATISTIC_COLUMNS)}": (
                0
                < len(self.statistics)
                == len(set(self.statistics) & set(STATISTIC_COLUMNS))
            ),
            f"the basis must be one of {', '.join(Weighting)}": self.basis
            in list(Weighting),
            f"resume must be one of {', '.join(ResumePolicy)}": self.resume
            in list(ResumePolicy),
            f"the file stem may use only {', '.join(STEM_FIELDS)}": fields
            <= set(STEM_FIELDS),
        }
        if violations := [rule for rule, is_valid in rules.items() if not is_valid]:
            raise ValueError(f"Profile {self.name!r}: {'; '.join(violations)}.")


SOLAR = Profile("solar")
TRACKER = Profile("tracker", interval=DAY, statistics=("StD",), renames=False)
WIND = Profile(
    "wind",
    batch_size=None,
    statistics=("Avg", "Min", "Max", "StD"),
    file_stem="{plant}_{asset}_{time}",
)
STORAGE = Profile(
    "storage",
    batch_size=500,
    zipped=False,
    backfills_new_tags=False,
    file_stem="{plant_name}Storage-File{batch}_{day}",
)
PROFILES = {profile.name: profile for profile in (SOLAR, TRACKER, WIND, STORAGE)}


def per_profile(
    profiles: Mapping[str, Profile], get_setting: Callable[[Profile], object]
) -> Column:
    """Build an expression that selects a setting (a literal or a column) by each row's ``profile``.

    Unknown profiles fall back to the first profile's setting.
    """
    default_profile, *other_profiles = profiles.values()
    setting_expr = F.lit(get_setting(default_profile))
    for profile in other_profiles:
        setting_expr = F.when(
            F.col("profile") == profile.name, get_setting(profile)
        ).otherwise(setting_expr)
    return setting_expr
