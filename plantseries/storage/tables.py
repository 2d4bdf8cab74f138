"""Versioned Parquet tables with atomic commits.

Each write goes to a new directory, followed by a small commit file listing the directories that
make up the table. A failed write leaves no commit, so the previous version stays readable,
and a job can read a table while writing its next version. This module never deletes data:
``superseded_folders`` lists what a retention job can remove. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantseries.functions.times import MICROSECOND, as_utc, utc_date
from plantseries.storage.paths import SharedPath

DAY_COLUMN = "utc_day"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self._data = SharedPath(spark, f"{path}/data")
        self._commits = SharedPath(spark, f"{path}/commits")
        self.schema = StructType.fromDDL(schema)

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if there are no commits."""

        def is_missing(version: int) -> bool:
            return not (self._commits / _format_commit_filename(version)).exists()

        # Versions are contiguous, so an exponential search finds the latest without listing the whole commit log.
        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    @property
    def progress(self) -> dict:
        """Progress metadata stored with the latest commit, such as the writer's input offset."""
        return self._latest_commit()["progress"]

    def read(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there are no commits."""
        return self._read_folders(self._parts().values())

    def superseded_folders(self) -> list[str]:
        """List data directories not referenced by the latest version, including that of any write in progress."""
        referenced_dirs = {
            directory.split("/")[0] for directory in self._parts().values()
        }
        return [
            f"{self._data}/{name}"
            for name in self._data.names()
            if name not in referenced_dirs
        ]

    def _parts(self) -> dict[str, str]:
        return self._latest_commit()["parts"]

    def _latest_commit(self) -> dict:
        return (
            self._read_commit(version)
            if (version := self.version)
            else {"parts": {}, "progress": {}}
        )

    def _read_commit(self, version: int) -> dict:
        return json.loads(
            (self._commits / _format_commit_filename(version)).read_text()
        )

    def _commit(
        self, parts: Mapping[str, str], progress: Mapping | None, **metadata
    ) -> None:
        content = json.dumps({"parts": parts, "progress": progress or {}, **metadata})
        self._commits.publish_text(_format_commit_filename(self.version + 1), content)

    def _write_folder(self, df: DataFrame, *partition_by: str) -> str:
        directory = f"{self.version + 1:010d}-{uuid.uuid4().hex[:8]}"
        output_df = df.select(*self.schema.names, *partition_by)
        output_df.write.parquet(
            f"{self._data}/{directory}", partitionBy=list(partition_by)
        )
        return directory

    def _read_folders(self, directories: Iterable[str]) -> DataFrame:
        paths = [f"{self._data}/{directory}" for directory in directories]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )


class SnapshotTable(_VersionedTable):
    """A table that is fully overwritten on each write, intended for state with about one row per tag."""

    def replace(self, df: DataFrame, progress: Mapping | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the committed snapshot."""
        self.publish(self.draft(df), progress)
        return self.read()

    def draft(self, df: DataFrame) -> str:
        """Stage the next snapshot without committing it, and return its directory name."""
        return self._write_folder(df)

    def publish(self, staged_dir: str, progress: Mapping | None = None) -> None:
        """Commit a snapshot staged by ``draft``."""
        self._commit({"all": staged_dir}, progress)

    def clear(self, progress: Mapping | None = None) -> None:
        """Truncate the table by committing an empty snapshot."""
        self._commit({}, progress)


class LogTable(_VersionedTable):
    """A table built by appending named parts.

    Each commit records its own part. Every second commit also summarizes the previous one, every fourth the previous
    three, and so on. Readers therefore open only a few commit files rather than one per append.
    """

    def append(self, df: DataFrame, part_name: str | None = None) -> DataFrame:
        """Append a part and return the written data. Reusing a name replaces that part, so replays are idempotent."""
        directory = self._write_folder(df)
        self._commit_part(part_name or directory, directory)
        return self._read_folders([directory])

    def append_unless_empty(self, df: DataFrame) -> DataFrame:
        """Append a part and return the written data, skipping the commit if ``df`` is empty."""
        directory = self._write_folder(df)
        if not (written_df := self._read_folders([directory])).isEmpty():
            self._commit_part(directory, directory)
        return written_df

    def read_since(self, version: int) -> DataFrame:
        """Read the parts appended after ``version``."""
        return self._read_folders(self._parts(version).values())

    def _commit_part(self, part_name: str, directory: str) -> None:
        latest_version = self.version
        since_version = latest_version & (latest_version + 1)
        self._commit(
            {part_name: directory},
            None,
            recap=self._parts(since_version),
            recap_since=since_version,
        )

    def _parts(self, since_version: int = 0) -> dict[str, str]:
        parts, version = {}, self.version
        while version > since_version:
            commit = self._read_commit(version)
            parts = commit["parts"] | parts
            version = version - 1
            if commit.get("recap_since", -1) >= since_version:
                parts = commit["recap"] | parts
                version = commit["recap_since"]
        return parts


class DailyTable(_VersionedTable):
    """A table partitioned by the UTC date of ``time_column``. Reads and writes access only the partitions they need.

    If ``section_column`` is set, each day is subpartitioned by that column, whose values must be plain words.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time_column: str,
        section_column: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.time_column = time_column
        self.section_column = section_column

    @property
    def days(self) -> list[date]:
        """The sorted dates of all non-empty partitions."""
        return sorted({_parse_partition_date(part) for part in self._parts()})

    @property
    def day_versions(self) -> dict[str, str]:
        """A mapping from ISO date to a version token that changes whenever that partition is rewritten."""
        return {
            _parse_partition_date(part).isoformat(): path.split("/")[0]
            for part, path in self._parts().items()
        }

    def days_between(self, start: datetime | None, end: datetime | None) -> list[date]:
        """Return the dates of existing partitions that overlap ``[start, end)``. ``None`` means unbounded."""
        first_day = as_utc(start).date() if start else date.min
        last_day = as_utc(end - MICROSECOND).date() if end else date.max
        return [day for day in self.days if first_day <= day <= last_day]

    def days_touched_by(self, df: DataFrame) -> list[date]:
        """Return the existing partition dates that also occur in ``df``."""
        if not (existing_days := self.days):
            return []
        input_days = {
            day for (day,) in df.select(utc_date(self.time_column)).distinct().collect()
        }
        return [day for day in existing_days if day in input_days]

    def with_day(self, df: DataFrame) -> DataFrame:
        """Add the partition column if it is missing, so that a writer can cluster rows by it."""
        return (
            df
            if DAY_COLUMN in df.columns
            else df.withColumn(DAY_COLUMN, utc_date(self.time_column))
        )

    def read_days(self, days: Iterable[date], section: str | None = None) -> DataFrame:
        """Read the given days, optionally limited to one section. Other partitions are pruned before file listing."""
        requested_days = set(days)
        return self._read_folders(
            path
            for part, path in self._parts().items()
            if _parse_partition_date(part) in requested_days
            and (section is None or part.endswith(f"={section}"))
        )

    def replace_days(
        self,
        df: DataFrame,
        cleared: Iterable[date] = (),
        progress: Mapping | None = None,
    ) -> None:
        """Overwrite the date partitions present in ``df``, and drop any ``cleared`` days that have no new rows."""
        directory = self._write_folder(
            self.with_day(df), *filter(None, [DAY_COLUMN, self.section_column])
        )
        written = (self._data / directory).names()
        if self.section_column:
            written = [
                f"{day}/{section}"
                for day in written
                for section in (self._data / f"{directory}/{day}").names()
            ]
        replaced = {*cleared, *map(_parse_partition_date, written)}
        unchanged = {
            part: path
            for part, path in self._parts().items()
            if _parse_partition_date(part) not in replaced
        }
        self._commit(
            unchanged | {part: f"{directory}/{part}" for part in written}, progress
        )


def _format_commit_filename(version: int) -> str:
    return f"{version:010d}.json"


def _parse_partition_date(part: str) -> date:
    return date.fromisoformat(part.split("/")[0].removeprefix(f"{DAY_COLUMN}="))
