"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory, which is shared by all executors and survives executor loss.

    It may be left unset only in local mode, where a temporary directory is created instead.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if scratch_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="barwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/barwright/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the scratch directory so that it survives executor loss."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Run :func:`checkpoint` and return the result with its row count."""
    checkpointed_df = checkpoint(df)
    return checkpointed_df, checkpointed_df.count()


def checkpoint_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Checkpoint a DataFrame as Parquet so that downstream reads can prune columns."""
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
