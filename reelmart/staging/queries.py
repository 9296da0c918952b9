"""Entry points for the staging loads.

Each reads a folder of raw inputs, loads the warehouse at ``warehouse`` (by default a new one in the
shared scratch folder), logs a profile of the table and returns its stored rows. Dump loads keep the first
row per key and never update it. With ``strict``, rejected rows fail the load.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmart.quality.profiles import report_profile
from reelmart.session import run_concurrently, create_small_dataframe
from reelmart.sources.inputs import Inputs
from reelmart.staging.history import RATING_HISTORY, extend_rating_history
from reelmart.staging.loads import load_deliveries, load_dump_files, load_input
from reelmart.staging.rules import BASICS, DUMPS, RATINGS, StagingSpec
from reelmart.storage.warehouse import Warehouse


def _load(
    spark: SparkSession, inputs: str, table: str, root: str | None, **options: bool
) -> DataFrame:
    warehouse = Warehouse.at(spark, root)
    load_input(Inputs(spark, inputs), table, warehouse, **options)
    report_profile(table, warehouse)
    return warehouse[table]


def load_basics(
    spark: SparkSession, inputs: str, warehouse: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the titles. A year or runtime of 0 becomes null; rows with an unparseable adult flag are rejected."""
    return _load(spark, inputs, "basics", warehouse, strict=strict)


def load_ratings(
    spark: SparkSession, inputs: str, warehouse: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the audience ratings. A rating outside 0 to 10 becomes null and its row is kept."""
    return _load(spark, inputs, "ratings", warehouse, strict=strict)


def load_akas(
    spark: SparkSession, inputs: str, warehouse: str | None = None
) -> DataFrame:
    """Load the alternative titles, keyed by title and ordering."""
    return _load(spark, inputs, "akas", warehouse)


def load_names(
    spark: SparkSession, inputs: str, warehouse: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the people, keyed by ID so that people with the same name remain separate records."""
    return _load(spark, inputs, "names", warehouse, strict=strict)


def load_crew(
    spark: SparkSession, inputs: str, warehouse: str | None = None, strict: bool = False
) -> DataFrame:
    """Load each title's directors and writers, kept as comma-separated strings."""
    return _load(spark, inputs, "crew", warehouse, strict=strict)


def load_episodes(
    spark: SparkSession, inputs: str, warehouse: str | None = None
) -> DataFrame:
    """Load each episode's parent series, season number and episode number."""
    return _load(spark, inputs, "episodes", warehouse)


def load_principals(
    spark: SparkSession, inputs: str, warehouse: str | None = None
) -> DataFrame:
    """Load the credits, the largest input, keyed by title and ordering."""
    return _load(spark, inputs, "principals", warehouse)


def load_diary(
    spark: SparkSession,
    inputs: str,
    warehouse: str | None = None,
    strict: bool = False,
    serial_ids: bool = False,
) -> DataFrame:
    """Overwrite the stored watch diary with the export. Duplicates are kept; rows with invalid dates are rejected.

    An entry's ID is its line number or, with ``serial_ids``, a sequence number that is unique across loads.
    """
    return _load(
        spark, inputs, "diary", warehouse, strict=strict, serial_ids=serial_ids
    ).drop("loaded_at")


def load_basics_from_files(
    spark: SparkSession, inputs: str, warehouse: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the titles from a landing folder, skipping files whose header is missing a required column."""
    target = Warehouse.at(spark, warehouse)
    load_dump_files(
        Inputs(spark, inputs).tsv_files(*BASICS.layout.file_patterns),
        BASICS,
        target,
        strict,
    )
    return target[BASICS.table]


def rating_history(
    spark: SparkSession, inputs: str, warehouse: str | None = None
) -> DataFrame:
    """Apply the archive's new deliveries to each title's rating and vote history, and return the full history."""
    target = Warehouse.at(spark, warehouse)
    extend_rating_history(
        Inputs(spark, inputs).archive(RATINGS.table, verify=True), target
    )
    return target[RATING_HISTORY]


def load_deliveries_in_turn(
    spark: SparkSession, inputs: str, warehouse: str | None = None
) -> DataFrame:
    """Load every archived delivery of the seven dumps in date order, and return metrics per table and delivery."""
    source = Inputs(spark, inputs)
    target = Warehouse.at(spark, warehouse)

    def load_with_metrics(dump: StagingSpec) -> list[tuple]:
        loads = load_deliveries(source.archive(dump.table, verify=True), dump, target)
        return [
            (
                dump.table,
                dump_date,
                load.rows_read,
                load.rejected,
                load.inserted,
                load.skipped,
                load.stored_rows,
            )
            for dump_date, load in loads.items()
        ]

    metrics_per_table = run_concurrently(
        spark, [partial(load_with_metrics, dump) for dump in DUMPS]
    )
    return create_small_dataframe(
        spark,
        [row for rows in metrics_per_table for row in rows],
        "table_name STRING, dump_date DATE, rows_read BIGINT, rejected BIGINT, inserted BIGINT, "
        "skipped BIGINT, stored_rows BIGINT",
    )
