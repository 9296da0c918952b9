"""Backfill a streaming job with historical data by replaying archived raw tables."""

import json
import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmart.session import run_concurrently
from reelmart.storage.files import Folder
from reelmart.storage.warehouse import Warehouse
from reelmart.streaming.landing import LandingZone

_MANIFEST_FILE = "written.json"


def in_arrival_order(raw: DataFrame, batches: int) -> list[DataFrame]:
    """Split raw rows by line number into consecutive batches of roughly equal size."""
    percentiles = [i / batches for i in range(1, batches)]
    boundaries = (
        raw.agg(F.percentile_approx("line_no", [*percentiles, 1.0], 100)).first()[0]
        or [0] * batches
    )
    return _split_at_boundaries(raw, F.col("line_no"), boundaries[:-1])


def in_name_order(lines: DataFrame, batches: int) -> list[DataFrame]:
    """Split lines by file name into consecutive batches, each with roughly the same number of whole files."""
    file_names_df = lines.select("file_name").distinct()
    batched_df = file_names_df.withColumn(
        "batch", F.ntile(batches).over(Window.orderBy("file_name"))
    )
    boundaries = sorted(
        row.name
        for row in batched_df.groupBy("batch")
        .agg(F.max("file_name").alias("name"))
        .collect()
    ) or [""]
    return _split_at_boundaries(
        lines,
        F.col("file_name"),
        (boundaries + boundaries[-1:] * batches)[: batches - 1],
    )


def _split_at_boundaries(
    df: DataFrame, split_col: Column, boundaries: list
) -> list[DataFrame]:
    lower_filters = [F.lit(True), *(split_col > boundary for boundary in boundaries)]
    upper_filters = [*(split_col <= boundary for boundary in boundaries), F.lit(True)]
    return [
        df.filter(lower & upper)
        for lower, upper in zip(lower_filters, upper_filters, strict=True)
    ]


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def backfill(
    name: str,
    archives: Mapping[str, DataFrame],
    warehouse: Warehouse,
    job: Callable[[LandingZone], list[StreamingQuery]],
    batches: int,
    split_fn: Callable[[DataFrame, int], list[DataFrame]] = in_arrival_order,
) -> None:
    """Replay each table's raw rows through a job one batch at a time, resuming from its checkpoint on each run.

    All batches are written once, before the job starts, so an interrupted backfill is safe to rerun.
    """
    if batches < 1:
        raise ValueError(f"batches must be at least 1, not {batches}")
    spark = warehouse.spark
    backfill_dir = Folder(spark, warehouse.path("backfills", name))
    if not backfill_dir.has(_MANIFEST_FILE):
        attempt_id = uuid.uuid4().hex
        landing = LandingZone(f"{backfill_dir.path}/{attempt_id}", warehouse)
        write_tasks = [
            partial(
                batch_df.write.parquet, f"{landing.path(table)}/batch-{batch_index}"
            )
            for table, raw_df in archives.items()
            for batch_index, batch_df in enumerate(split_fn(raw_df, batches))
        ]
        run_concurrently(spark, write_tasks)
        backfill_dir.create_text(
            _MANIFEST_FILE, json.dumps({"attempt": attempt_id, "batches": batches})
        )

    manifest = json.loads(backfill_dir.read_text(_MANIFEST_FILE))
    for batch_count in range(1, manifest["batches"] + 1):
        batch_glob = "batch-{" + ",".join(map(str, range(batch_count))) + "}"
        await_all(
            job(
                LandingZone(
                    f"{backfill_dir.path}/{manifest['attempt']}",
                    warehouse,
                    subfolders=batch_glob,
                )
            )
        )
