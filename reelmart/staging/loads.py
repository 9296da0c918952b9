"""Load raw rows into the warehouse's staging tables."""

import logging
import warnings
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from itertools import takewhile

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelmart.errors import DataProblem, RejectedRowsError
from reelmart.operators.joins import lookup, probe
from reelmart.operators.ranking import sort_order, add_row_numbers
from reelmart.session import run_concurrently
from reelmart.sources.inputs import Inputs
from reelmart.sources.layouts import require_columns
from reelmart.sources.tsv import TsvFiles
from reelmart.staging.rules import DIARY, STAGING, StagingSpec
from reelmart.storage.table import Part, Table
from reelmart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Below this ratio of incoming to stored rows, look up a delivery's keys without shuffling the stored table.
_SMALL_DELIVERY_RATIO = 0.01


@dataclass(frozen=True)
class Load:
    """Load metrics for one delivery, including the table's row count after the load."""

    rows_read: int
    rejected: int
    inserted: int
    stored_rows: int

    @property
    def skipped(self) -> int:
        """Number of duplicate rows, whose key was already stored or appeared earlier in the delivery."""
        return self.rows_read - self.rejected - self.inserted

    @classmethod
    def recorded_in(cls, table: Table, part: Part) -> "Load":
        previous_parts = takewhile(
            lambda other: other.folder != part.folder, table.version().parts
        )
        stored_rows = sum(other.rows for other in previous_parts) + part.rows
        return cls(
            part.notes["rows_read"], part.notes["rejected"], part.rows, stored_rows
        )


def load_input(
    inputs: Inputs, table: str, warehouse: Warehouse, **options: bool
) -> Load:
    """Load one staging table from an input folder, unless the same files have already been loaded.

    Options are passed to ``load_dump`` or, for the diary, to ``load_diary_export``.
    """
    delivery_label = f"files {inputs.fingerprint(table)}"
    if existing_part := warehouse.table(table).part_labelled(delivery_label):
        return Load.recorded_in(warehouse.table(table), existing_part)
    raw_df = inputs.raw(table, verify=True)
    if table == DIARY.table:
        return load_diary_export(raw_df, warehouse, delivery_label, **options)
    return load_dump(raw_df, STAGING[table], warehouse, delivery_label, **options)


def load_dump(
    raw_df: DataFrame,
    dump: StagingSpec,
    warehouse: Warehouse,
    delivery_label: str | None = None,
    strict: bool = False,
) -> Load:
    """Insert rows with new keys into a staging table, creating it if needed. Existing rows are never updated.

    Rejected rows are quarantined; a strict load then fails and inserts nothing. Passing a
    ``delivery_label`` makes the load idempotent: a rerun only returns the original load's metrics.
    """
    require_columns(dump.layout.raw_table, raw_df.columns, dump.layout.cells)
    table = warehouse.table(dump.table)
    version = table.version()
    if existing_part := table.part_labelled(delivery_label):
        return Load.recorded_in(table, existing_part)
    valid_df = dump.accepted(raw_df)
    if stored_count := table.row_count():
        leading_key = F.col(dump.key[0])
        valid_count, min_key, max_key = valid_df.agg(
            F.count("*"), F.min(leading_key), F.max(leading_key)
        ).first()
        # New IDs are mostly high, so filtering on their range lets the scan skip most row groups.
        existing_keys_df = (
            table.read().filter(leading_key.between(min_key, max_key)).select(*dump.key)
        )
        join_fn = (
            probe if valid_count < _SMALL_DELIVERY_RATIO * stored_count else lookup
        )
        unmatched_df = join_fn(valid_df, existing_keys_df, dump.key, "left_anti")
        inserts_df = dump.first_rows(unmatched_df.select(*valid_df.columns))
    else:
        inserts_df = dump.first_rows_in_place(valid_df)
    part = _write_unpublished(
        raw_df, inserts_df, dump, warehouse, delivery_label, strict
    )
    return Load.recorded_in(
        table, table.publish(part, inserts_df.schema, on_top_of=version)
    )


def load_deliveries(
    raw_df: DataFrame, dump: StagingSpec, warehouse: Warehouse
) -> dict[date, Load]:
    """Load an archive's deliveries sequentially, oldest first, skipping those already loaded."""
    return {
        dump_date: load_dump(
            raw_df.filter(F.col("dump_date") == dump_date),
            dump,
            warehouse,
            f"dump of {dump_date}",
        )
        for dump_date in list_delivery_dates(raw_df)
    }


def list_delivery_dates(raw_df: DataFrame) -> list[date]:
    return sorted(
        row.dump_date for row in raw_df.select("dump_date").distinct().collect()
    )


def load_dump_files(
    files: TsvFiles, dump: StagingSpec, warehouse: Warehouse, strict: bool = False
) -> Load:
    """Load the dump files that have the required header, and log each rejected file."""
    rejected_count = log_rejected_files(files.refused_by(dump.layout))
    load = load_dump(files.raw_rows(dump.layout), dump, warehouse, strict=strict)
    if rejected_count:
        warnings.warn(f"{rejected_count} files were refused", DataProblem, stacklevel=2)
    return load


def log_rejected_files(rejected_df: DataFrame) -> int:
    """Log each rejected file's name and reason, and return the file count."""
    count = 0
    for count, file in enumerate(rejected_df.coalesce(1).toLocalIterator(), start=1):
        log.error("%s is refused: %s", file.file_name, file.reason)
    return count


def load_diary_export(
    raw_df: DataFrame,
    warehouse: Warehouse,
    delivery_label: str | None = None,
    strict: bool = False,
    serial_ids: bool = False,
) -> Load:
    """Overwrite the stored diary with an export, giving all rows the same load timestamp.

    An empty export is treated as a failed download and leaves an existing diary unchanged. An export whose
    rows are all rejected does overwrite it, and emits a ``DataProblem`` warning.
    ``diary_id`` is the row's line number or, with ``serial_ids``, a sequence that continues across
    loads so that an ID is never reused for another entry.
    """
    require_columns(DIARY.layout.raw_table, raw_df.columns, DIARY.layout.cells)
    table = warehouse.table(DIARY.table)
    if existing_part := table.part_labelled(delivery_label):
        return Load.recorded_in(table, existing_part)
    previous_part = table.last_part()
    next_id = previous_part.notes.get("next_id", 1) if previous_part else 1

    entries_df = DIARY.accepted(raw_df)
    if serial_ids:
        numbered_df = add_row_numbers(
            entries_df, sort_order("line_no"), "diary_id", start=next_id
        )
        entries_df = numbered_df.select("diary_id", *entries_df.columns)
    else:
        entries_df = DIARY.first_rows(entries_df)
    snapshot_df = entries_df.withColumn("loaded_at", F.lit(datetime.now(UTC)))

    part = _write_unpublished(
        raw_df, snapshot_df, DIARY, warehouse, delivery_label, strict
    )
    if previous_part and not part.notes["rows_read"]:
        log.warning("the diary export has no rows; the stored diary is kept")
    else:
        metadata = {
            **part.notes,
            "next_id": next_id + part.rows if serial_ids else next_id,
        }
        table.publish(replace(part, notes=metadata), snapshot_df.schema)
    if part.notes["rows_read"] and not part.rows:
        message = f"all {part.notes['rows_read']} rows of the diary export are rejected, so the diary is now empty"
        warnings.warn(
            f"{message}; see {warehouse.quarantine(DIARY.table).path}",
            DataProblem,
            stacklevel=2,
        )
    return Load.recorded_in(table, part)


def quarantine(
    raw_df: DataFrame, spec: StagingSpec, table: Table, delivery_label: str | None
) -> Part:
    """Quarantine rejected rows once per labelled delivery, recording the total rows read in the part's metadata."""
    version = table.version()
    if existing_part := table.part_labelled(delivery_label):
        return existing_part
    observation = Observation()
    rejected_df = spec.rejected(
        raw_df.observe(observation, F.count("*").alias("rows_read"))
    )
    rejected_df = rejected_df.withColumn(
        "delivery", F.lit(delivery_label).cast("string")
    )
    part = table.write_part(rejected_df, delivery_label)
    return table.publish(
        replace(part, notes=observation.get), rejected_df.schema, on_top_of=version
    )


def _write_unpublished(
    raw_df: DataFrame,
    staged_df: DataFrame,
    spec: StagingSpec,
    warehouse: Warehouse,
    delivery_label: str | None,
    strict: bool,
) -> Part:
    """Write the staged and quarantined rows concurrently, and return the unpublished part with its load metrics."""
    quarantine_table = warehouse.quarantine(spec.table)
    rejected_part, part = run_concurrently(
        raw_df.sparkSession,
        [
            lambda: quarantine(raw_df, spec, quarantine_table, delivery_label),
            lambda: warehouse.table(spec.table).write_part(staged_df, delivery_label),
        ],
    )
    if strict and rejected_part.rows and not spec.expects_keyless_rows:
        raise RejectedRowsError(
            f"{rejected_part.rows} rows of {spec.table} are rejected; see {quarantine_table.path}"
        )
    return replace(part, notes={**rejected_part.notes, "rejected": rejected_part.rows})
