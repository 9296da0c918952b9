"""Export results as CSV."""

import logging

from pyspark.sql import DataFrame

from reelmart.storage.scratch import checkpoint, scratch_path

log = logging.getLogger(__name__)


def write_csv(df: DataFrame, path: str) -> None:
    """Write RFC 4180 CSV files with a header to a new folder. Reading them in file name order preserves row order."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    log.info("CSV written to %s", path)


def export_csv(df: DataFrame, path: str | None) -> DataFrame:
    """Write CSV to ``path`` (default: the shared scratch folder). Return the data checkpointed to avoid recomputing it."""
    checkpointed_df = checkpoint(df)
    write_csv(checkpointed_df, path or scratch_path(df.sparkSession, "csv"))
    return checkpointed_df
