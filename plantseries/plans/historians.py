"""Historian data sources that supply the values for an export."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantseries.functions.times import DAY, as_timestamp_column, add_duration
from plantseries.operators.catalog import (
    get_last_point_samples_before,
    get_signal_for_points,
    with_catalog_points,
)
from plantseries.operators.grid import TimeGrid
from plantseries.operators.joins import bloom_prefilter
from plantseries.operators.layout import cells_per_window, expand_runs
from plantseries.operators.page_series import (
    PAGE_INTERVAL,
    select_export_points,
    align_points_to_range_grids,
)
from plantseries.operators.pending import split_into_export_windows
from plantseries.operators.reach import ScanScope
from plantseries.operators.signals import limit_hold, to_signal
from plantseries.operators.spans import SPAN, spans_contain, times_to_spans
from plantseries.operators.summaries import (
    Weighting,
    compute_summaries,
    time_weighted_runs,
)
from plantseries.operators.workload import Workload
from plantseries.plans.archive import SampleArchive
from plantseries.plans.carry_ins import CarryIns
from plantseries.profiles import STATISTIC_COLUMNS, Profile
from plantseries.schemas import FILE_COLUMN_KEY, SERIES_KEY
from plantseries.session import repartition_for_parallelism, min_tasks_for_input
from plantseries.sources.sample_index import SampleIndex
from plantseries.storage.scratch import materialize

_RANGE_COLUMNS = ("range_start", "range_end")


class ExportPlan(NamedTuple):
    """Plan for one run: pending ``ranges``, their scan scope (``reach``), and their rows per statistic (``columns``).

    For sources with gaps, ``written`` holds the spans of those ranges that earlier runs already exported.
    """

    profile: Profile
    ranges: DataFrame
    columns: DataFrame
    reach: ScanScope
    written: DataFrame | None = None


class Historian(ABC):
    """A source of export values.

    Attributes:
        fills_grid: whether files have a row for every bucket, or only for timestamps present in the source.
        column_fields: additional columns from ``fill`` to include in the manifest.
    """

    fills_grid: ClassVar[bool] = True
    column_fields: ClassVar[tuple[str, ...]] = ()

    def check(self, profile: Profile) -> None:
        """Raise ``ValueError`` if this source does not support the profile."""

    def prepare_next_run(self, cutoff: datetime) -> None:
        """Save state that speeds up a later run starting at ``cutoff``. One call covers all profiles."""

    @abstractmethod
    def locate(self, channels: DataFrame) -> DataFrame:
        """Add ``is_known`` (false for tags missing from the source) and any columns that ``fill`` needs."""

    @abstractmethod
    def reach(self, ranges: DataFrame) -> ScanScope | None:
        """Return the scan scope for the ranges of known channels, or ``None`` if there are none."""

    @abstractmethod
    def fill(self, plan: ExportPlan) -> DataFrame:
        """Split the plan's columns into file windows, and add ``times``, ``values`` and ``last_ts`` to each."""


class SummarizingHistorian(Historian):
    """A source of raw samples that the export aggregates itself, using the slices of ``index`` if one is set."""

    catalog: DataFrame
    index: SampleIndex | None = None

    def locate(self, channels: DataFrame) -> DataFrame:
        return with_catalog_points(channels, self.catalog).withColumn(
            "is_known", F.isnotnull("point_id")
        )

    def reach(self, ranges: DataFrame) -> ScanScope | None:
        return ScanScope.of(ranges, "point_name")

    @abstractmethod
    def signal_for(self, scope: ScanScope) -> DataFrame:
        """Return a signal that is valid from each tag's own start time to the end of the scan scope."""

    def fill(self, plan: ExportPlan) -> DataFrame:
        windows = split_into_export_windows(
            plan.columns, {plan.profile.name: plan.profile}
        )
        filled = self._with_runs(plan._replace(columns=windows))
        return filled.withColumn(
            "last_ts", add_duration("window_end", -plan.profile.interval)
        )

    def fill_windows(self, plan: ExportPlan) -> DataFrame:
        """Add the ``times`` and ``values`` of the covered buckets to columns that already have a ``window_start``."""
        return (
            self._with_runs(plan)
            .withColumns(expand_runs(plan.profile.interval))
            .drop("repeats")
        )

    def _with_runs(self, plan: ExportPlan) -> DataFrame:
        """Return the run-length encoded form of ``fill_windows``, with each run's bucket count in ``repeats``."""
        profile, ranges, columns, scope, _ = plan
        signal = self.signal_for(scope)
        if max_hold := profile.max_hold:
            unexpired = signal.filter(
                scope.from_own_start(
                    lambda start: F.col("ts") >= as_timestamp_column(start - max_hold)
                )
            )
            signal = limit_hold(unexpired, max_hold, scope.earliest)
        in_scope = signal.filter(scope.contains())
        recent = get_signal_for_points(
            self.index.sliced(in_scope) if self.index else in_scope,
            ranges,
            _RANGE_COLUMNS,
        )
        carry_in = get_last_point_samples_before(
            signal.filter(~scope.has_begun()), ranges, scope.start, _RANGE_COLUMNS
        )
        grid = TimeGrid(*_RANGE_COLUMNS, profile.interval)
        if profile.basis == Weighting.TIME:
            # The profile's samples are read several times, so materialize them to filter the fleet's data only once.
            recent = materialize(recent)
            history = recent.unionByName(carry_in, allowMissingColumns=True)
            workload = Workload.of(recent.filter(grid.contains("ts")), ["point_id"])
            runs = time_weighted_runs(
                recent,
                grid,
                profile.file_span,
                ["point_id"],
                history=history,
                workload=workload,
            )
        else:
            runs = compute_summaries(
                recent, grid, profile.basis, ["point_id"]
            ).withColumn("n_buckets", F.lit(1))
        keys = ["point_id", *_RANGE_COLUMNS]
        stat_columns = {
            statistic: STATISTIC_COLUMNS[statistic] for statistic in profile.statistics
        }
        windows = cells_per_window(
            runs,
            keys,
            profile.file_span,
            "range_start",
            [*stat_columns.values(), "n_buckets"],
        )
        windows = repartition_for_parallelism(
            windows, *keys, "window_start", min_tasks=min_tasks_for_input(windows)
        )
        value_exprs = [
            F.when(F.col("statistic") == statistic, F.col(f"cells.{name}"))
            for statistic, name in stat_columns.items()
        ]
        return columns.join(windows, [*keys, "window_start"], "left").withColumns(
            {
                "times": F.col("cells.bucket_ts"),
                "values": F.coalesce(*value_exprs),
                "repeats": F.col("cells.n_buckets"),
            }
        )


@dataclass(frozen=True)
class SampleHistorian(SummarizingHistorian):
    """A source backed by any table of samples. Scans the full history for carry-in values."""

    signal: DataFrame
    catalog: DataFrame

    def signal_for(self, scope: ScanScope) -> DataFrame:
        return self.signal


@dataclass(frozen=True)
class IncrementalHistorian(SummarizingHistorian):
    """A source backed by a growing raw table. After the first run, reads only recent days and late-arriving samples."""

    samples: DataFrame
    catalog: DataFrame
    carry_ins: CarryIns
    index: SampleIndex | None = None

    def signal_for(self, scope: ScanScope) -> DataFrame:
        return self.carry_ins.signal_for(self.samples, scope)

    def prepare_next_run(self, cutoff: datetime) -> None:
        # A plant whose buckets do not start at midnight resumes up to a day before the cutoff.
        self.carry_ins.record(self.samples, cutoff - DAY)


@dataclass(frozen=True)
class ArchiveHistorian(SummarizingHistorian):
    """A source backed by the sample archive. Reads only the pending days and the closing samples of earlier days."""

    archive: SampleArchive
    catalog: DataFrame

    def signal_for(self, scope: ScanScope) -> DataFrame:
        samples = self.archive.read_with_carry_in(scope.start, scope.end)
        if scope.backfills:
            backfill = self.archive.read_with_carry_in(scope.earliest, scope.end)
            is_backfilled = scope.is_backfilled()
            samples = samples.filter(~is_backfilled).union(
                backfill.filter(is_backfilled)
            )
        return to_signal(samples)


@dataclass(frozen=True)
class PageHistorian(Historian):
    """A source of decoded points pre-aggregated by the web historian. Tags match by exact name.

    Pages must have been requested at ``interval``, and only profiles with that interval are supported. A tag with no
    new points in a window has no column in that file. Its watermark stops before the first pending bucket missing
    from any of its statistics, but later points are still exported exactly once, as soon as they arrive.

    For each column, the manifest records its timestamps as ``spans``, its gap-filled points as ``filled_times``, and
    its null-valued points as ``null_times``, since a file cannot distinguish null points from missing ones.
    """

    points: DataFrame
    interval: timedelta = PAGE_INTERVAL

    fills_grid: ClassVar[bool] = False
    column_fields: ClassVar[tuple[str, ...]] = ("filled_times", "null_times", "spans")

    def check(self, profile: Profile) -> None:
        if profile.interval != self.interval:
            raise ValueError(
                f"Pages of {self.interval} do not fit the {profile.name} interval of {profile.interval}."
            )

    def locate(self, channels: DataFrame) -> DataFrame:
        return channels.withColumn("is_known", F.isnotnull("server_name"))

    def reach(self, ranges: DataFrame) -> ScanScope | None:
        # Tag names are inside the page bodies, so filtering by name would not prune the scan.
        return ScanScope.of(ranges, max_named=0)

    def fill(self, plan: ExportPlan) -> DataFrame:
        keys = [*SERIES_KEY, "statistic", *_RANGE_COLUMNS]
        points = self.pending_points(
            plan, plan.ranges.select(*SERIES_KEY, *_RANGE_COLUMNS).distinct()
        )
        windows = cells_per_window(
            points,
            keys,
            plan.profile.file_span,
            "range_start",
            ["point_value", "is_filled"],
        )
        written_spans = plan.written.groupBy(*FILE_COLUMN_KEY).agg(
            F.collect_list(F.struct(*SPAN)).alias("written")
        )

        def overlaps_window(span: Column) -> Column:
            return (span["span_start"] < F.col("window_end")) & (
                span["span_end"] > F.col("window_start")
            )

        def drop_written_cells(spans: Column) -> Column:
            return F.filter(
                "cells",
                lambda cell: ~spans_contain(spans, cell["bucket_ts"], self.interval),
            )

        # Wrap the filtered spans in a single-element array so they are evaluated once per window, not once per cell.
        new_cells = F.explode(
            F.transform(
                F.array(F.filter("written", overlaps_window)), drop_written_cells
            )
        )
        columns = (
            plan.columns.join(windows, keys)
            .join(written_spans, list(FILE_COLUMN_KEY), "left")
            .withColumn(
                "window_end",
                F.least(
                    add_duration("window_start", plan.profile.file_span), "range_end"
                ),
            )
            .withColumn("cells", new_cells)
        )
        return columns.filter("size(cells) > 0").withColumns(
            {
                "times": F.col("cells.bucket_ts"),
                "values": F.col("cells.point_value"),
                "last_ts": F.array_max("cells.bucket_ts"),
                "spans": times_to_spans(F.col("cells.bucket_ts"), self.interval),
                "filled_times": F.filter("cells", lambda cell: cell["is_filled"])[
                    "bucket_ts"
                ],
                "null_times": F.filter(
                    "cells", lambda cell: cell["point_value"].isNull()
                )["bucket_ts"],
            }
        )

    def pending_points(self, plan: ExportPlan, ranges: DataFrame) -> DataFrame:
        """Return the repaired points for each distinct series and range."""
        points = select_export_points(
            bloom_prefilter(self.points, ranges, SERIES_KEY),
            plan.profile.statistics,
            self.interval,
        )
        in_scope = points.filter(plan.reach.contains("bucket_ts"))
        # Each series has about one point per bucket here, so the join has no skewed keys.
        return in_scope.join(ranges, list(SERIES_KEY)).filter(
            TimeGrid(*_RANGE_COLUMNS, self.interval).contains("bucket_ts")
        )


@dataclass(frozen=True)
class DailyPageHistorian(PageHistorian):
    """A page source with daily buckets aligned to each plant's start time instead of midnight, as for trackers."""

    interval: timedelta = DAY

    def pending_points(self, plan: ExportPlan, ranges: DataFrame) -> DataFrame:
        return align_points_to_range_grids(self.points, ranges, self.interval)
