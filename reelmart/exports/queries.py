"""Entry point for the search export."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.exports.documents import export_mart, write_bulk_requests
from reelmart.marts.catalog import MARTS
from reelmart.operators.joins import union_by_name
from reelmart.plans.refresh import stored_warehouse
from reelmart.session import run_concurrently


def export_mart_documents(
    spark: SparkSession,
    location: str,
    max_id_bytes: int | None = None,
    bulk_files: str | None = None,
    index_prefix: str = "",
) -> DataFrame:
    """Refresh each mart's index and return all documents.

    If ``bulk_files`` is set, the documents are also written to that new folder as search engine bulk requests.
    """
    warehouse = stored_warehouse(spark, location, MARTS)
    run_concurrently(
        spark,
        [
            partial(export_mart, mart, warehouse, max_id_bytes)
            for mart in MARTS.values()
        ],
    )
    docs_df = union_by_name(
        warehouse.index(name).read().select(F.lit(name).alias("mart_name"), "*")
        for name in MARTS
        if warehouse.index(name).exists()
    )
    if bulk_files:
        write_bulk_requests(
            docs_df, F.concat(F.lit(index_prefix), "mart_name"), bulk_files
        )
    return docs_df
