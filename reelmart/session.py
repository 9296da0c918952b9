"""Spark session setup and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Result = TypeVar("Result")

# Defaults the jobs are designed for. Values set through spark-submit or spark-defaults.conf take precedence.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with a hot key compress unusually well, so split skewed partitions at lower thresholds than the defaults.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def get_session() -> SparkSession:
    """Return the active session, or create one with ``SETTINGS`` as defaults."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    # Let Spark detect skew at any shuffle partition count, so ``lookup`` can skip the extra salting pass.
    builder = SparkSession.builder.appName("reelmart").config(
        "spark.shuffle.accurateBlockSkewedFactor", "5"
    )
    spark = builder.getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in SETTINGS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable[[], Result]],
    max_workers: int | None = None,
) -> list[Result]:
    """Run jobs concurrently, so that straggler tasks do not leave the cluster idle, and return their results.

    All jobs finish before the first error, if any, is raised.
    """
    jobs = list(jobs)
    with ThreadPoolExecutor(max_workers or max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as one row per job, via Arrow so that reading it needs no Python worker."""
    rows, schema = list(rows), StructType.fromDDL(schema_ddl)
    column_values = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(column_values), schema)
