"""SCD Type 2 history of ratings across deliveries, capturing the updates that the insert-only ratings table ignores."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.errors import PipelineError
from reelmart.operators.dedupe import aggregate_first_per_key
from reelmart.operators.joins import union_by_name
from reelmart.staging.loads import list_delivery_dates
from reelmart.staging.rules import RATINGS
from reelmart.storage.warehouse import Warehouse

RATING_HISTORY = "rating_history"

_KEY = ["tconst", "valid_from"]
_TRACKED_COLUMNS = ["average_rating", "num_votes"]


def get_rating_snapshots(raw_df: DataFrame) -> DataFrame:
    """Return the rating and vote count from each title's first row in each delivery."""
    valid_df = RATINGS.accepted(raw_df, "dump_date AS valid_from")
    return aggregate_first_per_key(valid_df, _KEY, ["line_no"])


def build_scd2_versions(snapshots_df: DataFrame) -> DataFrame:
    """Keep snapshots that differ from the title's previous one, setting ``valid_to`` to the next version's start.

    A title has at most one snapshot per delivery, so window partitions stay small.
    """
    title_window = Window.partitionBy("tconst").orderBy("valid_from")
    values = F.struct(*_TRACKED_COLUMNS)
    changes_df = snapshots_df.withColumn(
        "same", values.eqNullSafe(F.lag(values).over(title_window))
    ).filter("NOT same")
    return changes_df.select(
        *_KEY,
        F.lead("valid_from").over(title_window).alias("valid_to"),
        *_TRACKED_COLUMNS,
    )


def extend_rating_history(raw_df: DataFrame, warehouse: Warehouse) -> None:
    """Apply all unprocessed deliveries to the stored history in one pass.

    Only new or newly closed versions are upserted, along with the list of delivery dates applied so far. A
    late-arriving delivery older than the latest applied one cannot be merged and fails the job.
    """
    table = warehouse.table(RATING_HISTORY)
    applied_dates = (
        list(map(date.fromisoformat, table.last_part().label.split()[1:]))
        if table.exists()
        else []
    )
    new_dates = [
        dump_date
        for dump_date in list_delivery_dates(raw_df)
        if dump_date not in applied_dates
    ]
    if new_dates and applied_dates and new_dates[0] < applied_dates[-1]:
        raise PipelineError(
            f"the history has reached {applied_dates[-1]}; build it anew to take in the delivery of {new_dates[0]}"
        )
    if table.exists() and not new_dates:
        return
    is_new = F.col("valid_from").isin(new_dates)
    snapshot_dfs = [get_rating_snapshots(raw_df).filter(is_new)]
    if table.exists():
        snapshot_dfs.append(table.read().filter("valid_to IS NULL").drop("valid_to"))
    changes_df = build_scd2_versions(union_by_name(snapshot_dfs)).filter(
        is_new | F.col("valid_to").isNotNull()
    )
    table.upsert(
        changes_df, _KEY, " ".join(map(str, ["deliveries", *applied_dates, *new_dates]))
    )
