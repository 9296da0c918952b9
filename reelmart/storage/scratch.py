"""Intermediate results in the folder that ``spark.checkpoint.dir`` names, where they outlive executors."""

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="reelmart-"))
    return configured_dir or sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subdirectory of the shared checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark).rstrip('/')}/reelmart-{app_id}/{prefix}-{uuid.uuid4().hex}"


def write_with_count(
    df: DataFrame, path: str, file_format: str = "parquet", **options: str
) -> int:
    """Write a DataFrame to a new directory and return the row count observed during the write."""
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).write.format(file_format).save(
        path, **options
    )
    return observation.get["rows"]


def materialize_with_count(df: DataFrame, **options: str) -> tuple[DataFrame, int]:
    """Materialize a DataFrame as a scratch table and return the table and its row count.

    Besides truncating the lineage, this gives Spark accurate size statistics, so a downstream join can
    broadcast a small result and avoid shuffling the other side.
    """
    path = scratch_path(df.sparkSession, "table")
    row_count = write_with_count(df, path, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path), row_count


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Materialize a DataFrame as in ``materialize_with_count``, discarding the row count."""
    return materialize_with_count(df, **options)[0]


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint, preserving row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
