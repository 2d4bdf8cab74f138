"""Estimate a signal's size and skew to balance its samples across tasks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantseries.storage.scratch import materialize_with_metrics

SAMPLES_PER_TASK = 1 << 18
_SAMPLED_ROWS_PER_TASK = 1 << 10
_HOT_SERIES_MIN_SAMPLED_ROWS = _SAMPLED_ROWS_PER_TASK // 8


@dataclass(frozen=True)
class Workload:
    """A signal's task count and the keys of any hot series (``busy``) that should be split across tasks.

    This only affects row routing. Every sample is summarized regardless of which series are marked as hot.
    """

    n_tasks: int
    busy: DataFrame | None = None

    @classmethod
    def of(
        cls,
        signal: DataFrame,
        keys: Sequence[str],
        samples_per_task: int = SAMPLES_PER_TASK,
    ) -> Workload:
        """Estimate the workload by random sampling, as exact counts of many cold series would shuffle most of their rows.

        A series is hot if it would fill at least an eighth of a task. This bounds the hot key list, which is broadcast.
        """
        fraction = min(_SAMPLED_ROWS_PER_TASK / samples_per_task, 1.0)
        sampled_counts = (
            signal.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
        )
        counts, metrics = materialize_with_metrics(
            sampled_counts, total=F.sum("count"), most=F.max("count")
        )
        n_tasks = 1 + int((metrics["total"] or 0) / fraction) // samples_per_task
        if (metrics["most"] or 0) < _HOT_SERIES_MIN_SAMPLED_ROWS:
            return cls(n_tasks)
        return cls(
            n_tasks,
            F.broadcast(
                counts.filter(F.col("count") >= _HOT_SERIES_MIN_SAMPLED_ROWS).select(
                    *keys
                )
            ),
        )

    def split(self, signal: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split the signal into cold-series and hot-series samples. The latter is ``None`` if no series is hot."""
        if self.busy is None:
            return signal, None
        keys = self.busy.columns
        return signal.join(self.busy, keys, "left_anti"), signal.join(
            self.busy, keys, "left_semi"
        )
