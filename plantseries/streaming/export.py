"""Streaming version of the file export job."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from plantseries.operators.reach import ScanScope
from plantseries.plans.export import ExportJob
from plantseries.plans.historians import SampleHistorian
from plantseries.sinks.delivery import Transport
from plantseries.streaming.feeds import ALLOWED_LATENESS
from plantseries.streaming.settling import WatermarkedStream


class _BatchHistorian(SampleHistorian):
    """Historian over a micro-batch. Filters are not pushed down, so listing lagging tags would not reduce the scan."""

    def reach(self, ranges: DataFrame) -> ScanScope | None:
        return ScanScope.of(ranges, "point_name", max_named=0)


class ExportStream(WatermarkedStream):
    """Stages the buckets finalized by each micro-batch as files, then advances the ledger.

    A replayed batch either stages the same files again or finds them already recorded. Undelivered files
    stay staged and are retried with every later batch. The stream keeps no history, so a tag added
    later is reported in ``waiting_tags`` until a batch run on the same root directory has
    backfilled it to the stream's watermark.
    """

    def __init__(
        self,
        job: ExportJob,
        catalog: DataFrame,
        transport: Transport | None = None,
        lateness: timedelta = ALLOWED_LATENESS,
        until: datetime | None = None,
    ):
        super().__init__(
            job.spark,
            f"{job.root}/stream/{job.profile.name}",
            job.profile.interval,
            lateness,
            until,
        )
        self.job = job
        self.catalog = catalog
        self.transport = transport

    def settle(
        self,
        signal: DataFrame,
        prev_watermark: datetime | None,
        watermark: datetime,
        batch_id: int,
    ) -> None:
        history_start = prev_watermark - self.look_back if prev_watermark else None
        historian = _BatchHistorian(signal, self.catalog)
        self.job.run(
            historian,
            watermark + self.lateness,
            self.transport,
            cutoff=watermark,
            horizon=history_start,
        )
