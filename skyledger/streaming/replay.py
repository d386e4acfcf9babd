"""Replay a stored table through a streaming job for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.columns import ColumnOrName
from skyledger.operators.ordered import with_balanced_blocks
from skyledger.sources.files import Folder
from skyledger.sources.scratch import create_scratch_folder
from skyledger.sources.topics import read_file_stream

DEFAULT_BATCHES = 3


class Replay:
    """A table partitioned into numbered slices that are moved into an inbox directory one at a time.

    The table is written once, in parallel; landing a slice only renames its directory.
    """

    def __init__(
        self, df: DataFrame, slice_number: Column, columns: list[str] | None = None
    ):
        self._spark = df.sparkSession
        self._folder = Folder(self._spark, create_scratch_folder(self._spark, "replay"))
        sliced_df = df.select(
            *(columns or df.columns), slice_number.cast("int").alias("slice")
        )
        self._schema = sliced_df.drop("slice").schema
        sliced_df.write.partitionBy("slice").parquet(self._folder / "waiting")
        partition_dirs = self._folder.list("waiting")
        self._waiting = sorted(
            int(name.removeprefix("slice=")) for name in partition_dirs
        )
        self._folder.make("inbox")
        self.inbox = self._folder / "inbox"

    @classmethod
    def in_order(
        cls, df: DataFrame, order: ColumnOrName, num_batches: int = DEFAULT_BATCHES
    ) -> Replay:
        """Split `df` into `num_batches` slices of roughly equal size, ascending by `order`."""
        return cls(
            with_balanced_blocks(df, order, num_batches), F.col("block"), df.columns
        )

    def stream(self) -> DataFrame:
        """Read the inbox directory as a streaming DataFrame."""
        return read_file_stream(self._spark, self.inbox, self._schema)

    def land(self, slice_number: int) -> None:
        """Move a pending slice into the inbox. This is a no-op for an empty slice."""
        if slice_number in self._waiting:
            self._waiting.remove(slice_number)
            self._folder.rename(
                f"waiting/slice={slice_number}", f"inbox/slice-{slice_number}"
            )

    def feed(self, query: StreamingQuery, slice_number: int) -> None:
        """Land one slice and block until the running `query` has processed it."""
        self.land(slice_number)
        # The first call can return based on a file listing that started before the slice landed.
        query.processAllAvailable()
        query.processAllAvailable()

    def landings(self) -> Iterator[int]:
        """Land the pending slices in order, yielding each slice number after it lands."""
        for slice_number in list(self._waiting):
            self.land(slice_number)
            yield slice_number

    def run(
        self, start_job: Callable[..., StreamingQuery], restart: bool = True
    ) -> None:
        """Run a job over all slices, one micro-batch per slice, then stop it.

        The job is started as `start_job(stream, every=...)`. With `restart`, it is stopped after
        the first slice and resumed from its checkpoint.
        """
        restart_index = 1 if restart else 0
        for slice_numbers in filter(
            None, (self._waiting[:restart_index], self._waiting[restart_index:])
        ):
            query = start_job(self.stream(), every=timedelta(0))
            try:
                for slice_number in slice_numbers:
                    self.feed(query, slice_number)
            finally:
                query.stop()
