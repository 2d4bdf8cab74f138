"""Load a fleet's input tables from a single folder."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plantseries.operators.channels import load_channel_lists
from plantseries.operators.ledger import parse_ledger
from plantseries.operators.renames import build_tag_map
from plantseries.operators.sheets import SHEET_PROFILES, extract_flat_channel_rows
from plantseries.operators.signals import to_signal
from plantseries.schemas import TABLES
from plantseries.sources import csv_files, workbooks
from plantseries.sources.sample_index import SampleIndex
from plantseries.storage.paths import SharedPath
from plantseries.storage.scratch import materialize
from plantseries.storage.tables import create_empty_df


class DataFolder:
    """Lazy access to the tables in ``schemas.TABLES``, each stored as ``<name>.parquet`` under ``path``.

    Missing control tables fall back to the manually maintained files: ``channel_lists/*.xlsx``,
    ``tag_map/<profile>.csv`` and ``upload_ledger/<profile>/*.csv``. ``sheet_profiles`` maps each worksheet that
    contains a channel list to its profile. Tables stored elsewhere can be supplied by name in ``overrides``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sheet_profiles: Mapping[str, str] = SHEET_PROFILES,
        overrides: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.sheet_profiles = sheet_profiles
        self.given = overrides or {}
        self.path = SharedPath(spark, path)

    def table(self, name: str) -> DataFrame:
        """Return the table's override if there is one, otherwise read it from Parquet with its declared schema."""
        if name in self.given:
            return self.given[name]
        return self.spark.read.schema(TABLES[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    @cached_property
    def samples(self) -> DataFrame:
        """Raw tag samples."""
        return self.table("tag_samples")

    @cached_property
    def signal(self) -> DataFrame:
        """The numeric signal for all series."""
        return to_signal(self.samples)

    @cached_property
    def index(self) -> SampleIndex:
        """The index over the raw samples. Until it is built, it returns samples unchanged."""
        return SampleIndex(self.spark, f"{self.path}/sample_index")

    @cached_property
    def sliced_signal(self) -> DataFrame:
        """The signal used for aggregations, with slice boundaries from the index if it exists."""
        return self.index.sliced(self.signal)

    @cached_property
    def catalog(self) -> DataFrame:
        """The tags available on each server."""
        return self.table("tag_catalog")

    @cached_property
    def pages(self) -> DataFrame:
        """Raw API responses from the web historian."""
        return self.table("api_pages")

    @cached_property
    def sheet_cells(self) -> DataFrame:
        """The worksheet cells of all channel lists, regardless of layout."""
        return (
            self.table("sheet_cells")
            if self.has("sheet_cells")
            else self._workbook_cells
        )

    @cached_property
    def channel_rows(self) -> DataFrame:
        """The data rows of the flat channel lists."""
        if self.has("channel_rows"):
            return self.table("channel_rows")
        return extract_flat_channel_rows(self._workbook_cells, self.sheet_profiles)

    @cached_property
    def workbooks(self) -> DataFrame:
        """The workbook files containing the plants' channel lists."""
        if self.has("site_workbooks"):
            return self.table("site_workbooks")
        return workbooks.read_workbook_files(self.spark, f"{self.path}/channel_lists")

    @cached_property
    def channels(self) -> DataFrame:
        """The flat channel lists, with one row per exported tag."""
        return load_channel_lists(self.channel_rows)

    @cached_property
    def tag_map(self) -> DataFrame:
        """The tag mapping, with one new name per profile and old tag."""
        return build_tag_map(self._table_or_csv("tag_map", csv_files.read_tag_map_csv))

    @cached_property
    def ledger_lines(self) -> DataFrame:
        """Unparsed rows from the per-plant ledgers."""
        return self._table_or_csv("upload_ledger", csv_files.read_ledger_csv)

    @cached_property
    def ledger(self) -> DataFrame:
        """The parsed ledger, with one watermark per tag."""
        return parse_ledger(self.ledger_lines)

    @cached_property
    def _workbook_cells(self) -> DataFrame:
        parts_df = materialize(workbooks.unpack_workbooks(self.workbooks))
        # Fail fast: skipping an unreadable channel list would silently drop its plants from every export.
        if (
            unreadable_files := parts_df.filter("reason is not null")
            .select("file_name", "reason")
            .take(10)
        ):
            raise ValueError(f"Unreadable channel lists: {dict(unreadable_files)}")
        return materialize(workbooks.read_sheet_cells(parts_df))

    def has(self, name: str) -> bool:
        """Return whether the table has an override or exists as Parquet in the folder."""
        return name in self.given or (self.path / f"{name}.parquet").exists()

    def _table_or_csv(
        self, name: str, read_csv: Callable[[SparkSession, str, str], DataFrame]
    ) -> DataFrame:
        if self.has(name):
            return self.table(name)
        folder = self.path / name
        profile_dfs = [
            read_csv(self.spark, f"{folder}/{entry}", entry.removesuffix(".csv"))
            for entry in folder.names()
        ]
        return reduce(
            DataFrame.unionByName,
            profile_dfs,
            create_empty_df(self.spark, StructType.fromDDL(TABLES[name])),
        )
