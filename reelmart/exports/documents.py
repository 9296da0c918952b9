"""Export marts as keyed JSON documents for a search engine."""

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from reelmart.errors import ExportError
from reelmart.marts.catalog import Mart
from reelmart.operators.joins import union_by_name
from reelmart.operators.sieve import split_duplicate_candidates
from reelmart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def document_id(mart: Mart) -> Column:
    """Return the document id expression. The id is null if any of its components is null."""
    return F.expr(" || '::' || ".join(f"string({part})" for part in mart.document_id))


def build_mart_documents(df: DataFrame, mart: Mart) -> DataFrame:
    """Build one JSON document per id from all columns, along with the number of rows that share the id.

    Composite ids can collide, for example when one row's job is null and another's is empty. In that case the row
    that sorts first is kept. These rare duplicates are found by shuffling hashes, and only their rows are
    aggregated. No shuffle is needed when the id is the mart's single key column.
    """
    docs_df = df.select(
        document_id(mart).alias("doc_id"), F.struct(*df.columns).alias("row")
    )
    docs_df = docs_df.withColumn("mart_rows", F.lit(1).cast("long"))
    if len(mart.key) > 1:
        unique_df, candidates_df = split_duplicate_candidates(docs_df, ["doc_id"])
        deduped_df = candidates_df.groupBy("doc_id").agg(
            F.count("*").alias("mart_rows"), F.min("row").alias("row")
        )
        docs_df = union_by_name([unique_df, deduped_df])
    return docs_df.select(
        "doc_id", "mart_rows", F.to_json("row", _JSON_OPTIONS).alias("document")
    )


def export_mart(
    mart: Mart, warehouse: Warehouse, max_id_bytes: int | None = None
) -> int:
    """Fully rebuild a mart's index if it is stale, and return its document count.

    An empty mart leaves the index unchanged. If any document has a null id or an id longer than the
    search engine's ``max_id_bytes``, the index is also left unchanged and ``ExportError`` is raised.
    """
    index = warehouse.index(mart.name)
    mart_state = warehouse.state_of([mart.name])
    if index.part_labelled(mart_state):
        return index.row_count()
    mart_df = warehouse[mart.name]
    if not warehouse.has_rows(mart.name):
        log.warning("%s is empty; its index is left as it is", mart.name)
        return index.row_count()

    is_invalid_id = F.col("doc_id").isNull()
    if max_id_bytes is not None:
        is_invalid_id |= F.octet_length("doc_id") > max_id_bytes
    observation = Observation()
    docs_df = build_mart_documents(mart_df, mart).observe(
        observation, F.count_if(is_invalid_id).alias("failed")
    )
    part = index.write_part(docs_df, mart_state)
    if failed_count := observation.get["failed"]:
        raise ExportError(
            f"{mart.name}: {failed_count} of {part.rows} documents failed; the index is unchanged"
        )
    index.publish(part, docs_df.schema)
    log.info("%s: %d documents stored, 0 failed", mart.name, part.rows)
    return part.rows


def write_bulk_requests(docs_df: DataFrame, index_name: Column, path: str) -> None:
    """Write documents to a new folder as newline-delimited JSON for a search engine's bulk API.

    Each request includes its document id, so resending a file is idempotent.
    """
    metadata = F.struct(index_name.alias("_index"), F.col("doc_id").alias("_id"))
    action = F.to_json(F.struct(metadata.alias("index")))
    docs_df.select(F.concat_ws("\n", action, "document")).write.text(path)
