"""Access directories and small metadata files using Spark's Hadoop filesystems and credentials."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A path on shared storage, for use on the driver. Its string form is fully qualified."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._filesystem.makeQualified(hadoop_path)
        self._text = self._location.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._filesystem.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._filesystem.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._filesystem.open(self._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file in this directory."""
        temp_path = self / f".{uuid.uuid4().hex}.part"
        stream = self._filesystem.create(temp_path._location)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.publish_as(self / name)

    def publish_as(self, target: SharedPath) -> None:
        """Rename a fully written file or directory to ``target``, which must not exist."""
        if target.exists() or not self._filesystem.rename(
            self._location, target._location
        ):
            raise OSError(f"Could not publish {self} as {target}.")

    def discard_at_exit(self) -> None:
        """Mark a scratch directory written by this application for deletion on exit."""
        self._filesystem.deleteOnExit(self._location)

    def discard_now(self) -> None:
        """Delete this scratch directory immediately if ``discard_at_exit`` marked it. Otherwise do nothing."""
        if self._filesystem.cancelDeleteOnExit(self._location):
            self._filesystem.delete(self._location, True)
