"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Nothing is kept on an executor's own disk, so losing one loses no intermediate result.
"""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import is_single_machine
from skyledger.sources.files import Folder


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="skyledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a unique scratch directory that is deleted when the application exits."""
    root = Folder(spark, shared_root(spark))
    name = f"skyledger-{label}-{uuid4().hex}"
    root.make(name)
    root.remove_on_exit(name)
    return root / name


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, truncating its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet to a new scratch directory and read it back.

    Unlike a checkpoint, the result is compressed, supports column pruning and has a known size.
    """
    path = f"{create_scratch_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
