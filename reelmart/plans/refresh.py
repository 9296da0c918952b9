"""Orchestration of a warehouse refresh in dependency order."""

import logging
from collections.abc import Callable, Collection
from concurrent.futures import Future
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from reelmart.errors import PipelineError, first_line
from reelmart.exports.documents import export_mart
from reelmart.marts.build import refresh_mart
from reelmart.marts.catalog import MARTS
from reelmart.quality.profiles import report_profile
from reelmart.session import run_concurrently
from reelmart.sources.inputs import Inputs
from reelmart.staging.loads import load_input
from reelmart.staging.rules import STAGING
from reelmart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

ALL_TABLES = (*STAGING, *MARTS)

WRITTEN = "written"
UP_TO_DATE = "up to date"
FAILED = "failed"
HELD_BACK = "held back"


@dataclass(frozen=True)
class RefreshResult:
    """The result of one table's refresh job."""

    status: str
    error: str | None = None

    @property
    def ok(self) -> bool:
        return self.status in (WRITTEN, UP_TO_DATE)


def with_upstream(table_names: Collection[str]) -> list[str]:
    """Return the given tables and all their upstream dependencies in topological order."""
    required = set(table_names)
    if unknown := required - set(ALL_TABLES):
        raise ValueError(f"unknown tables: {', '.join(sorted(unknown))}")
    for mart in reversed(MARTS.values()):
        if mart.name in required:
            required.update(mart.inputs)
    return [name for name in ALL_TABLES if name in required]


def refresh(
    warehouse: Warehouse,
    inputs: Inputs | None = None,
    tables: Collection[str] = ALL_TABLES,
    export: bool = True,
    profile: bool = True,
    strict: bool = False,
) -> dict[str, RefreshResult]:
    """Load new data from ``inputs``, if given, then rebuild and export the marts whose inputs changed.

    Each table's job starts as soon as its upstream tables are ready. Work already recorded in the
    warehouse is skipped, so a rerun resumes an interrupted run. A failure blocks only the table's
    downstream marts. The one exception is a missing optional input, which blocks nothing.
    """
    table_names = with_upstream(tables)
    write_futures: dict[str, Future[RefreshResult]] = {
        name: Future() for name in table_names
    }

    def write_table(name: str) -> RefreshResult:
        if name in STAGING:
            state_before = warehouse.state_of([name])
            if inputs:
                load_input(inputs, name, warehouse, strict=strict)
            return RefreshResult(
                UP_TO_DATE if warehouse.state_of([name]) == state_before else WRITTEN
            )
        mart = MARTS[name]
        failed_upstream = [
            table for table in mart.inputs if not write_futures[table].result().ok
        ]
        if blocking := [
            table
            for table in failed_upstream
            if table in mart.required or not inputs or table in inputs
        ]:
            return RefreshResult(HELD_BACK, f"needs {', '.join(blocking)}")
        return RefreshResult(WRITTEN if refresh_mart(mart, warehouse) else UP_TO_DATE)

    def run_post_write_steps(name: str, result: RefreshResult) -> RefreshResult:
        steps = []
        if export and name in MARTS and result.ok:
            steps.append(partial(export_mart, MARTS[name], warehouse))
        if profile and result.status == WRITTEN:
            steps.append(partial(report_profile, name, warehouse))
        run_concurrently(warehouse.spark, steps)
        return result

    def refresh_table(name: str) -> RefreshResult:
        write_result = _run_step(name, partial(write_table, name))
        write_futures[name].set_result(write_result)
        result = _run_step(name, partial(run_post_write_steps, name, write_result))
        log.log(
            logging.INFO if result.ok else logging.ERROR, "%s: %s", name, result.status
        )
        return result

    results = run_concurrently(
        warehouse.spark, [partial(refresh_table, name) for name in table_names]
    )
    return dict(zip(table_names, results, strict=True))


def require_success(results: dict[str, RefreshResult]) -> None:
    """Raise ``PipelineError`` if any job did not succeed, listing every affected table."""
    failures = [
        f"{name} {result.status} ({result.error})"
        for name, result in results.items()
        if not result.ok
    ]
    if failures:
        raise PipelineError("; ".join(failures))


def stored_warehouse(
    spark: SparkSession, location: str, tables: Collection[str]
) -> Warehouse:
    """Open the warehouse at ``location`` or, if it holds raw inputs, build ``tables`` in a scratch warehouse.

    Tables that fail to build are omitted; the caller's checks are expected to detect them.
    """
    warehouse = Warehouse(spark, location)
    if not warehouse.exists():
        warehouse = Warehouse.at(spark, None)
        refresh(warehouse, Inputs(spark, location), tables, export=False, profile=False)
    return warehouse


def _run_step(name: str, step: Callable[[], RefreshResult]) -> RefreshResult:
    try:
        return step()
    except Exception as error:
        log.error(
            "%s: %s",
            name,
            first_line(error),
            exc_info=not isinstance(error, PipelineError),
        )
        return RefreshResult(FAILED, first_line(error))
