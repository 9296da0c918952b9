"""Key salting for sessions in which Spark does not handle skewed joins automatically."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.storage.scratch import materialize

ROWS_PER_TASK = 2_000_000

# Expected number of rows sampled per ROWS_PER_TASK input rows when detecting hot keys.
_SAMPLES_PER_TASK = 100

# Caps the broadcast size. Any key excluded by this limit accounts for less than 1/100,000 of the rows.
_MAX_HOT_KEYS = 100_000


def aqe_handles_skew(spark: SparkSession) -> bool:
    """Return whether adaptive query execution (AQE) has skew join handling enabled and can detect skew.

    Above 2000 partitions Spark records only the average size of a task's shuffle blocks, unless it was
    configured at startup to record skewed block sizes accurately.
    """
    get_conf = spark.conf.get
    if "false" in (
        get_conf("spark.sql.adaptive.enabled"),
        get_conf("spark.sql.adaptive.skewJoin.enabled"),
    ):
        return False
    initial_partitions = get_conf(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(initial_partitions or get_conf("spark.sql.shuffle.partitions"))
    compression_threshold = int(
        get_conf("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )
    return (
        num_partitions <= compression_threshold
        or float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
    )


def salted(
    facts: DataFrame, dimension: DataFrame, key: str, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column to both sides of a join to distribute each hot key across enough tasks.

    This requires an extra scan of the fact keys. Only dimension rows with hot keys are replicated. The salt
    hashes a fact row's values and partition ID, so it distributes both keys confined to one partition and
    identical rows. It is deterministic, so a retried task assigns its rows the same salts.
    """
    sampled_keys = facts.select(key).sample(_SAMPLES_PER_TASK / ROWS_PER_TASK, seed=0)
    tasks_per_key = sampled_keys.groupBy(key).agg(
        F.ceil(F.count("*") / _SAMPLES_PER_TASK).cast("int").alias("_tasks")
    )
    hot_keys = F.broadcast(
        materialize(
            tasks_per_key.filter("_tasks > 1")
            .orderBy(F.desc("_tasks"))
            .limit(_MAX_HOT_KEYS)
        )
    )

    num_salts = F.coalesce("_tasks", F.lit(1))
    salt_expr = F.pmod(
        F.xxhash64(F.spark_partition_id(), *facts.columns), num_salts
    ).cast("int")
    facts = facts.join(hot_keys, key, "left").withColumn(salt_col, salt_expr)
    dimension = dimension.join(hot_keys, key, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return facts.drop("_tasks"), dimension.drop("_tasks")
