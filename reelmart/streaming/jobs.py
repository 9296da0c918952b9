"""Streaming jobs. Each job starts its queries and returns them.

No job uses a watermark, because late data must never be dropped: a rating can arrive years after its title, and
a diary entry long after the viewing. Results are independent of micro-batch boundaries and replays.
The titles mart can alternate between streaming updates and batch builds. A diary mart holds only what its single
writer has processed, so a stream rejects a mart owned by batch builds or another stream, and vice versa.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmart.exports.messages import Topic, to_kafka_records, with_row_json
from reelmart.functions.cells import identifier
from reelmart.functions.labels import activity_date
from reelmart.marts.build import is_current, with_refresh_timestamp, write_mart
from reelmart.marts.catalog import MARTS
from reelmart.marts.diary import explode_by_metric, film_key
from reelmart.marts.matches import match_entries
from reelmart.operators.dedupe import top_n_per_key
from reelmart.operators.joins import probe, union_by_name
from reelmart.operators.ranking import sort_order
from reelmart.session import run_concurrently, temporary_settings
from reelmart.staging.loads import load_dump, quarantine
from reelmart.staging.rules import BASICS, DIARY, RATINGS, StagingSpec
from reelmart.storage.files import Folder
from reelmart.storage.warehouse import Warehouse
from reelmart.streaming.landing import LandingZone
from reelmart.streaming.upkeep import (
    compact_old_batches,
    require_sole_writer,
    stream_of,
)

_BYTES_PER_STATE_PARTITION = 128 * 2**20

# State is never evicted, so use RocksDB to keep it on executor disks instead of the JVM heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def load_batch(
    batch: DataFrame, warehouse: Warehouse, label: str, dump: StagingSpec
) -> None:
    """Insert a micro-batch's rows with new keys into a staging table, exactly as a batch load does."""
    compact_old_batches(warehouse.table(dump.table), label, dump.key)
    compact_old_batches(warehouse.quarantine(dump.table), label)
    load_dump(batch, dump, warehouse, label)


def _quarantine_diary_entries(
    batch: DataFrame, warehouse: Warehouse, label: str, mart_name: str
) -> None:
    compact_old_batches(warehouse.quarantine(mart_name), label)
    quarantine(batch, DIARY, warehouse.quarantine(mart_name), label)


def follow_dump(landing: LandingZone, dump: StagingSpec) -> list[StreamingQuery]:
    """Insert incoming rows with new keys into a staging table."""
    return [
        landing.for_each_batch(
            f"load_{dump.table}",
            landing.stream(dump.table),
            partial(load_batch, dump=dump),
        )
    ]


def follow_as_messages(
    landing: LandingZone, dump: StagingSpec, topic: Topic
) -> list[StreamingQuery]:
    """Publish each incoming row as a JSON message keyed by its title or person ID.

    Delivery is exactly-once for a file sink and at-least-once for Kafka, where replays can produce duplicates.
    """
    keyed_df = landing.stream(dump.table).withColumn(
        "message_key", F.expr(identifier(dump.key[0]))
    )
    messages_df = with_row_json(
        keyed_df.drop("dump_date"), dump.layout, "message_value"
    )
    writer = (
        to_kafka_records(messages_df)
        .writeStream.format(topic.sink)
        .options(**topic.options)
    )
    return [landing.start(f"{dump.table}_messages", writer)]


def follow_as_documents(
    landing: LandingZone, dump: StagingSpec
) -> list[StreamingQuery]:
    """Upsert the latest row for each title or person as a document in the index named after the dump.

    Rows without an ID get a surrogate key derived from their line number. The key starts with a tab, which no
    dump field can contain, so it cannot collide with a real ID.
    """

    def upsert_batch(batch_df: DataFrame, warehouse: Warehouse, label: str) -> None:
        keyed_df = batch_df.withColumn("doc_id", F.expr(identifier(dump.key[0])))
        keyed_df = keyed_df.withColumn(
            "stored_id", F.coalesce("doc_id", F.concat(F.lit("\tline "), "line_no"))
        )
        latest_df = with_row_json(
            top_n_per_key(keyed_df, ["stored_id"], sort_order("-line_no")),
            dump.layout,
            "document",
        )
        documents_df = latest_df.select(
            "line_no", "doc_id", "dump_date", "stored_id", "document"
        )
        warehouse.index(dump.table).upsert(documents_df, ["stored_id"], label)

    return [
        landing.for_each_batch(
            f"{dump.table}_documents", landing.stream(dump.table), upsert_batch
        )
    ]


def follow_titles(landing: LandingZone) -> list[StreamingQuery]:
    """Load incoming titles and ratings, and upsert the titles mart for the newly inserted keys only.

    Both inputs share one query to avoid a race between a title and its rating. If the mart is stale relative to
    its staging tables, after a batch load or an interrupted run, it is fully rebuilt instead.
    """
    mart = MARTS["mart_titles_enriched"]
    dumps = (BASICS, RATINGS)

    def update_mart(batch_df: DataFrame, warehouse: Warehouse, label: str) -> None:
        def load_new_keys(dump: StagingSpec) -> DataFrame:
            load_batch(
                batch_df.filter(F.col("dump") == dump.table), warehouse, label, dump
            )
            table = warehouse.table(dump.table)
            return table.read_part(table.part_labelled(label)).select("tconst")

        was_current = is_current(mart, warehouse)
        new_keys_df = union_by_name(
            run_concurrently(
                warehouse.spark, [partial(load_new_keys, dump) for dump in dumps]
            )
        )
        if not was_current:
            write_mart(mart, warehouse, warehouse)
            return
        basics_df, ratings_df = (
            warehouse[dump.table].join(new_keys_df, "tconst", "left_semi")
            for dump in dumps
        )
        updates_df = with_refresh_timestamp(mart.transform(basics_df, ratings_df))
        warehouse.table(mart.name).upsert(
            updates_df, mart.key, warehouse.state_of(mart.inputs)
        )

    stream_df = union_by_name(
        landing.stream(dump.table).withColumn("dump", F.lit(dump.table))
        for dump in dumps
    )
    return [landing.for_each_batch(mart.name, stream_df, update_mart)]


def build_streaming_diary_rollup(entries_df: DataFrame) -> DataFrame:
    """Build the diary mart as a streaming aggregation.

    Structured Streaming does not support distinct counts, so the entries are unioned with one marker row per
    distinct (metric, title) pair. The state store tracks those pairs, distributed across partitions by title.
    """
    metric_cols = ["metric_type", "metric_key"]
    exploded_df = explode_by_metric(entries_df)
    viewings_df = exploded_df.select(
        *metric_cols, "rating", "rewatch", activity_date().alias("day")
    )
    titles_df = exploded_df.select(*metric_cols, film_key().alias("new_title")).filter(
        "new_title IS NOT NULL"
    )
    return (
        union_by_name([viewings_df, titles_df.dropDuplicates()])
        .groupBy(*metric_cols)
        .agg(
            F.count_if(F.col("new_title").isNull()).alias("films_logged"),
            F.count("new_title").alias("unique_titles"),
            F.avg("rating").alias("avg_rating"),
            F.count_if("rewatch").alias("rewatch_count"),
            F.min("day").alias("first_watch_date"),
            F.max("day").alias("last_watch_date"),
        )
    )


def follow_diary_rollup(
    landing: LandingZone, state_partitions: int | None = None
) -> list[StreamingQuery]:
    """Incrementally update the diary mart by upserting the metrics affected by each micro-batch.

    The state partition count is fixed permanently by the first run, and every micro-batch processes all partitions.
    The default is therefore based on core count and input size, not on the session's batch-oriented setting.
    """
    spark = landing.warehouse.spark
    mart = MARTS["mart_diary_rollup"]
    raw_df = landing.stream(DIARY.table)
    require_sole_writer(landing.warehouse.table(mart.name), f"stream {mart.name}")
    if state_partitions is None:
        input_bytes = Folder(spark, landing.path(DIARY.table)).total_bytes()
        state_partitions = max(
            spark.sparkContext.defaultParallelism,
            input_bytes // _BYTES_PER_STATE_PARTITION,
        )

    def upsert_batch(updates_df: DataFrame, warehouse: Warehouse, label: str) -> None:
        table = warehouse.table(mart.name)
        require_sole_writer(table, stream_of(label))
        if table.part_labelled(label):
            # A replayed micro-batch must still be evaluated so that the stream's state is committed.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.upsert(with_refresh_timestamp(updates_df), mart.key, label)

    quarantine_batch = partial(_quarantine_diary_entries, mart_name=mart.name)
    with temporary_settings(
        spark,
        {"spark.sql.shuffle.partitions": state_partitions, **_ROCKSDB_STATE_CONFIG},
    ):
        rollup_query = landing.for_each_batch(
            mart.name,
            build_streaming_diary_rollup(DIARY.stage(raw_df)),
            upsert_batch,
            "update",
        )
    return [
        rollup_query,
        landing.for_each_batch(f"{mart.name}_quarantine", raw_df, quarantine_batch),
    ]


def follow_movie_matches(
    landing: LandingZone, index: DataFrame
) -> list[StreamingQuery]:
    """Match incoming diary entries against a materialized ``build_title_index`` result and append to the match mart."""
    mart_name = "mart_movie_matches"
    require_sole_writer(landing.warehouse.table(mart_name), f"stream {mart_name}")

    def append_matches(batch_df: DataFrame, warehouse: Warehouse, label: str) -> None:
        table = warehouse.table(mart_name)
        require_sole_writer(table, stream_of(label))
        compact_old_batches(table, label)
        matched_df = with_refresh_timestamp(
            match_entries(DIARY.stage(batch_df), index, join=probe)
        )
        write_tasks = [
            partial(table.append, matched_df, label),
            partial(_quarantine_diary_entries, batch_df, warehouse, label, mart_name),
        ]
        run_concurrently(warehouse.spark, write_tasks)

    return [
        landing.for_each_batch(mart_name, landing.stream(DIARY.table), append_matches)
    ]
