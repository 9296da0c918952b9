"""Load a drop folder into document targets or publish it to a topic."""

import logging
import uuid
import warnings
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.dropfolder.rows import (
    TOO_MANY_CELLS,
    rows_with_doc_id,
    target_name,
    with_json,
)
from reelmart.dropfolder.targets import (
    DOCUMENT_KEY,
    GENERATION_KEY,
    STORE_NAME,
    TargetStore,
)
from reelmart.errors import DataProblem
from reelmart.exports.messages import Topic
from reelmart.operators.dedupe import top_n_per_key
from reelmart.operators.joins import probe, union_by_name
from reelmart.operators.ranking import sort_order
from reelmart.session import run_concurrently
from reelmart.sources.tsv import TsvFiles
from reelmart.storage.scratch import materialize
from reelmart.storage.table import Table
from reelmart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

TARGET_MODES = ("append", "create", "recreate")
ID_EXISTS, NO_TARGET = "id_exists", "no_target"
MAX_ERRORS_SHOWN_PER_FILE = 10

_ERROR_LOG_COLUMNS = ["line_no", "file_name", "target", "doc_id"]


@dataclass(frozen=True)
class FolderLoadResult:
    """The result of a drop folder load.

    ``per_file`` has each file's target, status, row_count, indexed and errors. The status is 'ok', 'partial' if rows
    were rejected, or 'failed' if the file is unreadable. An unreadable file counts as one error and appears in
    ``refused`` with a null line number.
    """

    per_file: DataFrame
    refused: DataFrame
    refused_count: int
    unreadable: Mapping[str, str]

    @property
    def exit_status(self) -> int:
        return 2 if self.refused_count or self.unreadable else 0

    def report(self) -> DataFrame:
        """Return one row per file, plus a grand total row with null file name, target and status."""
        sums = [F.sum(name).alias(name) for name in ("row_count", "indexed", "errors")]
        group_cols = ["file_name", "target", "status"]
        return self.per_file.groupingSets([group_cols, []], *group_cols).agg(
            F.count("*").alias("files"), *sums
        )

    def log_summary(self, max_per_file: int = MAX_ERRORS_SHOWN_PER_FILE) -> None:
        """Log the report, each file's first rejected rows and a count of the rest. Warn if there were errors."""
        for name, reason in self.unreadable.items():
            log.error("%s failed: %s", name, reason)
        sample_df = top_n_per_key(
            self.refused.filter("line_no IS NOT NULL"),
            ["file_name"],
            ["line_no"],
            max_per_file,
        )
        for row in sample_df.sortWithinPartitions(
            "file_name", "line_no"
        ).toLocalIterator():
            log.info(
                "%s line %d refused: %s (id %s)",
                row.file_name,
                row.line_no,
                row.reason,
                row.doc_id,
            )
        for row in (
            self.report()
            .sortWithinPartitions(sort_order("file_name"))
            .toLocalIterator()
        ):
            name = (
                f"{row.file_name} into {row.target}, {row.status}"
                if row.file_name
                else "all files"
            )
            log.info(
                "%s: %d rows, %d stored, %d errors",
                name,
                row.row_count,
                row.indexed,
                row.errors,
            )
            if row.status == "partial" and row.errors > max_per_file:
                log.info(
                    "%s: %d more refused rows are in the error log",
                    row.file_name,
                    row.errors - max_per_file,
                )
        if self.exit_status:
            message = f"{self.refused_count} rows and {len(self.unreadable)} files were not loaded"
            warnings.warn(
                f"{message} (status {self.exit_status})", DataProblem, stacklevel=2
            )


def load_documents(
    files: TsvFiles,
    warehouse: Warehouse,
    id_column: str | None = None,
    prefix: str = "movies",
    replace: bool = True,
    targets: str = "create",
) -> FolderLoadResult:
    """Store each row as a JSON document in the target named after its file. Other targets are unchanged.

    Args:
        id_column: the header column that holds the document id. Rows without an id are always inserted, with a
            surrogate id built from the load number, file name and line number. Surrogate ids start with a tab,
            which no cell can contain, so they never collide with source ids.
        replace: whether a later row with an existing id is upserted (True) or rejected (False).
        targets: 'append' writes only to existing targets, 'create' also creates missing ones, and 'recreate'
            truncates the target before loading each file.
    """
    if targets not in TARGET_MODES:
        raise ValueError(
            f"targets must be one of {', '.join(TARGET_MODES)}, not {targets!r}"
        )
    store = TargetStore(warehouse)
    load_no = F.lit(store.next_load_no())
    files = TsvFiles(
        _with_generations(files.files, store, prefix, targets),
        files.unreadable,
        lines=files.lines,
    )
    df = rows_with_doc_id(
        files, id_column, **{name: F.col(name) for name in (*GENERATION_KEY, "lasts")}
    )
    error_dfs = [_to_error_rows(df.filter("NOT fits"), TOO_MANY_CELLS)]
    if targets == "append":
        error_dfs.append(
            _to_error_rows(df.filter("fits AND generation IS NULL"), NO_TARGET)
        )

    surrogate_id = F.concat_ws("\t", F.lit(""), load_no, "file_name", "line_no")
    df = df.filter("fits AND generation IS NOT NULL").withColumn(
        "stored_id", F.coalesce("doc_id", surrogate_id)
    )
    if replace:
        accepted_df = top_n_per_key(
            df, DOCUMENT_KEY, sort_order("-file_name", "-line_no")
        )
    else:
        accepted_df, duplicates_df = _split_duplicate_ids(df, store.stored_keys())
        error_dfs.append(_to_error_rows(duplicates_df, ID_EXISTS))
    docs_df = with_json(accepted_df.filter("lasts"), files, "document")
    docs_df = docs_df.select(
        load_no.alias("load_no"),
        *_ERROR_LOG_COLUMNS,
        "generation",
        "stored_id",
        "document",
    )
    generations_df = (
        files.files.filter("lasts AND generation IS NOT NULL")
        .select(*GENERATION_KEY)
        .distinct()
    )

    _, result = run_concurrently(
        warehouse.spark,
        [
            lambda: store.store(docs_df, generations_df),
            lambda: _log_errors_and_summarize(
                files,
                target_name(prefix),
                union_by_name(error_dfs),
                warehouse.log(STORE_NAME),
            ),
        ],
    )
    if targets == "recreate":
        store.drop_old_generations()
    return result


def publish_messages(
    files: TsvFiles,
    topic: Topic,
    warehouse: Warehouse,
    key_column: str | None = None,
    id_column: str | None = None,
) -> FolderLoadResult:
    """Publish each row as a JSON message keyed by ``key_column``, or by ``id_column`` if that is not set."""
    topic_name = F.lit(topic.options.get("topic") or topic.options["path"])
    df = rows_with_doc_id(files, key_column or id_column)
    messages_df = with_json(df.filter("fits"), files, "message_value")
    topic.publish(
        messages_df.selectExpr(
            "line_no", "file_name", "doc_id AS message_key", "message_value"
        )
    )
    rejected_df = _to_error_rows(
        df.filter(~F.col("fits")).withColumn("target", topic_name), TOO_MANY_CELLS
    )
    return _log_errors_and_summarize(
        files, topic_name, rejected_df, warehouse.log(STORE_NAME)
    )


def _with_generations(
    files: DataFrame, store: TargetStore, prefix: str, mode: str
) -> DataFrame:
    """Add each file's ``target``, ``generation`` (null if none) and ``lasts`` (whether its documents are retained)."""
    files = files.withColumn("target", target_name(prefix))
    load_uuid = F.lit(uuid.uuid4().hex)
    if mode == "recreate":
        is_last = F.expr("file_name = max(file_name) OVER (PARTITION BY target)")
        return materialize(
            files.withColumns(
                {
                    "generation": F.md5(F.concat(load_uuid, "file_name")),
                    "lasts": is_last,
                }
            )
        )
    generation = (
        F.coalesce("generation", load_uuid) if mode == "create" else F.col("generation")
    )
    return files.join(store.current(), "target", "left").withColumns(
        {"generation": generation, "lasts": F.lit(True)}
    )


def _split_duplicate_ids(
    df: DataFrame, stored_keys_df: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Split rows into the first occurrence of each new id per target, and duplicates of an earlier or stored id."""
    accepted_df = top_n_per_key(df, DOCUMENT_KEY, sort_order("file_name", "line_no"))
    if stored_keys_df is not None:
        accepted_df = probe(accepted_df, stored_keys_df, DOCUMENT_KEY, "left_anti")
    join_keys = ["file_name", "line_no"]
    return accepted_df, df.filter("doc_id IS NOT NULL").join(
        accepted_df.select(*join_keys), join_keys, "left_anti"
    )


def _to_error_rows(df: DataFrame, reason: str) -> DataFrame:
    return df.select(*_ERROR_LOG_COLUMNS, F.lit(reason).alias("reason"))


def _log_errors_and_summarize(
    files: TsvFiles, target: Column, rejected_df: DataFrame, error_log: Table
) -> FolderLoadResult:
    """Write rejected rows and failed files to the error log, then read it back to compute per-file load counts."""
    failed_df = files.failed().withColumn("target", target)
    part = error_log.replace(union_by_name([rejected_df, failed_df]))
    errors_df = error_log.read_part(part)
    error_counts_df = errors_df.groupBy("file_name").agg(F.count("*").alias("errors"))
    all_files_df = union_by_name(
        [
            files.files.select("file_name", target.alias("target"), "row_count"),
            failed_df,
        ]
    )
    per_file_df = all_files_df.join(error_counts_df, "file_name", "left").selectExpr(
        "file_name",
        "target",
        "CASE WHEN reason IS NOT NULL THEN 'failed' WHEN errors > 0 THEN 'partial' ELSE 'ok' END AS status",
        "coalesce(row_count, 0) AS row_count",
        "coalesce(row_count - errors, row_count, 0) AS indexed",
        "coalesce(errors, 0) AS errors",
    )
    return FolderLoadResult(
        per_file_df, errors_df, part.rows - len(files.unreadable), files.unreadable
    )
