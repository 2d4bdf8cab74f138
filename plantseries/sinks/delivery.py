"""Delivery of staged files from the executors to the receiver."""

from __future__ import annotations

import shutil
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plantseries.session import repartition_for_parallelism
from plantseries.storage.files import atomic_write, open_file, register_pickle_by_value
from plantseries.storage.paths import SharedPath

register_pickle_by_value(__name__)

RECEIPT_SCHEMA = "file_path string, attempt_no int, attempted_at timestamp, delivered boolean, error_text string"

Send = Callable[[str, BinaryIO], None]


@dataclass(frozen=True)
class Transport:
    """A file transfer function and its retry policy.

    Attributes:
        send: called on executors with a file's relative path and an open binary stream, and raises ``OSError``
            if delivery fails. It must be idempotent, because a task can run more than once.
        attempts: the maximum number of attempts per file in one run.
        pause_seconds: the delay before each retry.
    """

    send: Send
    attempts: int = 3
    pause_seconds: float = 0.0

    def deliver(self, manifest: DataFrame, staging: str) -> DataFrame:
        """Return one receipt per attempt. Each evaluation sends the files, so materialize the result and reuse it."""
        staging = str(SharedPath(manifest.sparkSession, staging))
        send_file = partial(
            _send_with_retries, self.send, self.attempts, self.pause_seconds, staging
        )
        schema = to_arrow_schema(StructType.fromDDL(RECEIPT_SCHEMA))

        def send_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                receipts = [
                    receipt
                    for path in batch["file_path"].to_pylist()
                    for receipt in send_file(path)
                ]
                yield pa.RecordBatch.from_pylist(receipts, schema)

        return repartition_for_parallelism(
            manifest.select("file_path"), "file_path"
        ).mapInArrow(send_files, RECEIPT_SCHEMA)


def folder_transport(spark: SparkSession, target_dir: str) -> Transport:
    """Create a transport that copies files to a directory, such as the receiver's bucket or a mounted drop folder."""
    target_dir = str(SharedPath(spark, target_dir))

    def copy_file(file_path: str, content: BinaryIO) -> None:
        with atomic_write(f"{target_dir}/{file_path}") as stream:
            shutil.copyfileobj(content, stream)

    return Transport(copy_file)


def _send_with_retries(
    send: Send, attempts: int, pause_seconds: float, staging: str, file_path: str
) -> Iterator[dict]:
    for attempt_no in range(1, attempts + 1):
        if attempt_no > 1:
            time.sleep(pause_seconds)
        receipt = {
            "file_path": file_path,
            "attempt_no": attempt_no,
            "attempted_at": datetime.now(UTC),
        }
        try:
            with open_file(f"{staging}/{file_path}") as content:
                send(file_path, content)
        except OSError as error:
            yield receipt | {"delivered": False, "error_text": str(error)}
        else:
            yield receipt | {"delivered": True}
            return
