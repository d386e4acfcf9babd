"""Helpers for measuring a job's work by rows read rather than wall-clock time."""

from pyspark.sql import functions as F


def track_row_reads(df):
    """Return the same rows, plus an accumulator that is incremented each time a row is read."""
    read_count = df.sparkSession.sparkContext.accumulator(0)

    def record_read():
        read_count.add(1)
        return True

    return (
        df.filter(F.udf(record_read, "boolean", useArrow=False).asNondeterministic()()),
        read_count,
    )
