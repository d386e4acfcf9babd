"""Stage checkpoints that let a long-running job resume after the Spark application fails."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.files import Folder

_SOURCE_FILE = "source.txt"


class CheckpointStore:
    """A checkpoint directory for the input at `source`. Rejects a directory created for a different input.

    Only the input path is compared, so use a new directory if the tables under that path have changed.
    """

    def __init__(self, spark: SparkSession, path: str, source: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        source = source.rstrip("/")
        if not self._folder.exists(_SOURCE_FILE):
            self._folder.publish_text(_SOURCE_FILE, source)
        if (recorded_source := self._folder.read_text(_SOURCE_FILE)) != source:
            raise ValueError(f"{path} holds work on {recorded_source}, not on {source}")

    def result(self, stage_name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage's checkpointed result, calling `compute` only if no attempt has completed yet.

        Each attempt writes to its own directory, and a marker file then records the one that completed.
        Partial output is therefore never read, and nothing has to be deleted.
        """
        marker_file = f"{stage_name}/finished.txt"
        if not self._folder.exists(marker_file):
            attempt_dir = f"{stage_name}/attempt-{uuid4().hex}"
            compute().write.parquet(self._folder / attempt_dir, compression="zstd")
            self._folder.publish_text(marker_file, attempt_dir)
        return self._spark.read.parquet(
            self._folder / self._folder.read_text(marker_file)
        )
