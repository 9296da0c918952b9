"""Entry points for the streaming jobs.

``inputs`` is either a landing zone, with Parquet files arriving in ``raw_<table>/``, or a directory of
archived raw tables, which are backfilled in a few batches in arrival order. A job processes the available
data, stops, and returns everything it has written so far to ``warehouse`` (by default a new one in the shared
scratch directory). The next run resumes from the checkpoint. With an ``interval`` such as '1 minute', a job
reading a landing zone keeps running instead. The load jobs can also ingest raw TSV files from a drop folder.
"""

import logging
import warnings
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmart.errors import DataProblem
from reelmart.exports.messages import Topic
from reelmart.marts.catalog import MARTS, REFRESHED_AT
from reelmart.marts.matches import build_title_index
from reelmart.operators.joins import union_by_name
from reelmart.plans.tables import open_tables
from reelmart.sources.inputs import LINES_TABLE, Inputs
from reelmart.staging.rules import (
    AKAS,
    BASICS,
    DIARY,
    DUMPS,
    PRINCIPALS,
    RATINGS,
    StagingSpec,
)
from reelmart.storage.files import Folder
from reelmart.storage.scratch import materialize
from reelmart.storage.warehouse import Warehouse
from reelmart.streaming import drop_folder, jobs
from reelmart.streaming.backfill import await_all, backfill, in_name_order
from reelmart.streaming.landing import LandingZone

log = logging.getLogger(__name__)

BACKFILL_BATCHES = 3


def _run(
    name: str,
    job: Callable[[LandingZone], list[StreamingQuery]],
    specs: Sequence[StagingSpec],
    inputs: str,
    warehouse: Warehouse,
    interval: str | None,
) -> None:
    source = Inputs(warehouse.spark, inputs)
    landing_subdir = specs[0].layout.raw_table
    if Folder(warehouse.spark, inputs).has(landing_subdir):
        source.refuse_files_beside(
            f"the landing folder {landing_subdir}", drop_folder.file_patterns(specs)
        )
        await_all(job(LandingZone(inputs, warehouse, interval)))
    else:
        archives = {spec.table: source.archive(spec.table) for spec in specs}
        backfill(name, archives, warehouse, job, BACKFILL_BATCHES)


def _run_on_files(
    name: str,
    dumps: Sequence[StagingSpec],
    inputs: str,
    warehouse: Warehouse,
    interval: str | None,
) -> None:
    source = Inputs(warehouse.spark, inputs)
    rejection_log = warehouse.log(drop_folder.REJECTED_FILES)
    initial_rejected_count = rejection_log.row_count()
    ignored_files = {}
    if source.is_archived(LINES_TABLE):
        archives = {
            LINES_TABLE: source.archived_lines(*drop_folder.file_patterns(dumps))
        }
        job = partial(
            drop_folder.follow_dump_lines, name=f"archived_{name}", dumps=dumps
        )
        backfill(name, archives, warehouse, job, BACKFILL_BATCHES, in_name_order)
    else:
        landing = LandingZone(inputs, warehouse, interval)
        for file_name, reason in (
            ignored_files := drop_folder.find_ignored_files(landing, dumps)
        ).items():
            log.error("%s is refused: %s", file_name, reason)
        await_all(drop_folder.start_dump_file_streams(landing, name, dumps))
    if (
        rejected_count := len(ignored_files)
        + rejection_log.row_count()
        - initial_rejected_count
    ):
        warnings.warn(f"{rejected_count} files were refused", DataProblem, stacklevel=3)


def stream_dump_files(
    spark: SparkSession,
    inputs: str,
    warehouse: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Load incoming TSV files for all seven dumps and return the union of the staging tables.

    The first row for each key is kept permanently. Files that are unreadable or lack a column are logged and skipped.
    """
    target = Warehouse.at(spark, warehouse)
    _run_on_files("dump_files", DUMPS, inputs, target, interval)
    combined_df = union_by_name(
        _read_table_or_empty(target, dump).select(
            F.lit(dump.table).alias("table_name"), "*"
        )
        for dump in DUMPS
    )
    return combined_df.select(
        *dict.fromkeys(
            [
                "table_name",
                "tconst",
                "title_id",
                "nconst",
                "ordering",
                *combined_df.columns,
            ]
        )
    )


def _read_table_or_empty(warehouse: Warehouse, dump: StagingSpec) -> DataFrame:
    return (
        warehouse[dump.table]
        if dump.table in warehouse
        else dump.empty(warehouse.spark)
    )


def stream_load_principals(
    spark: SparkSession,
    inputs: str,
    warehouse: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Load incoming credits from raw rows or TSV files. The first row for each key is kept permanently."""
    target = Warehouse.at(spark, warehouse)
    if Folder(spark, inputs).names(f"{PRINCIPALS.layout.raw_table}*"):
        _run(
            "principals",
            partial(jobs.follow_dump, dump=PRINCIPALS),
            [PRINCIPALS],
            inputs,
            target,
            interval,
        )
    else:
        _run_on_files("principals_files", [PRINCIPALS], inputs, target, interval)
    return _read_table_or_empty(target, PRINCIPALS)


def stream_messages(
    spark: SparkSession,
    inputs: str,
    warehouse: str | None = None,
    interval: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Publish incoming alternative titles to ``topic`` (a kafka:// URL or a directory)."""
    target = Warehouse.at(spark, warehouse)
    destination = Topic.at(topic or target.path("topics", AKAS.table))
    job = partial(jobs.follow_as_messages, dump=AKAS, topic=destination)
    _run("messages", job, [AKAS], inputs, target, interval)
    return destination.read(spark)


def stream_document_upserts(
    spark: SparkSession,
    inputs: str,
    warehouse: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each title's latest rating row as a search document."""
    target = Warehouse.at(spark, warehouse)
    _run(
        "documents",
        partial(jobs.follow_as_documents, dump=RATINGS),
        [RATINGS],
        inputs,
        target,
        interval,
    )
    return target.index(RATINGS.table).read().drop("stored_id")


def stream_titles_enriched(
    spark: SparkSession,
    inputs: str,
    warehouse: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the titles mart. A title and its rating may arrive in either order."""
    target = Warehouse.at(spark, warehouse)
    _run("titles", jobs.follow_titles, [BASICS, RATINGS], inputs, target, interval)
    return target["mart_titles_enriched"].drop(REFRESHED_AT)


def stream_diary_rollup(
    spark: SparkSession,
    inputs: str,
    warehouse: str | None = None,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Incrementally update the diary mart with incoming entries, no matter how late they arrive."""
    target = Warehouse.at(spark, warehouse)
    job = partial(jobs.follow_diary_rollup, state_partitions=state_partitions)
    _run("diary_rollup", job, [DIARY], inputs, target, interval)
    return target["mart_diary_rollup"].drop(REFRESHED_AT)


def stream_movie_matches(
    spark: SparkSession,
    inputs: str,
    warehouse: str | None = None,
    interval: str | None = None,
    catalogue: str | None = None,
) -> DataFrame:
    """Match incoming diary entries against a snapshot of the titles in ``catalogue``, taken at job start.

    The catalogue defaults to the warehouse if it contains titles, and otherwise to the raw tables in ``inputs``.
    """
    target = Warehouse.at(spark, warehouse)
    tables = open_tables(
        spark, catalogue or (target.root if BASICS.table in target else inputs)
    )
    ratings_df = MARTS["mart_movie_matches"].read_input(tables, RATINGS.table)
    job = partial(
        jobs.follow_movie_matches,
        index=materialize(build_title_index(tables[BASICS.table], ratings_df)),
    )
    _run("movie_matches", job, [DIARY], inputs, target, interval)
    return target["mart_movie_matches"].drop(REFRESHED_AT)
