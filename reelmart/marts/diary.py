"""Viewing statistics mart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.labels import activity_date
from reelmart.functions.text import explode_list, is_non_empty
from reelmart.operators.joins import lookup

METRIC_TYPES = ("overall", "watched_month", "film_year", "tag")
MAX_KEY_LENGTH = 100


def explode_tags(diary: DataFrame) -> DataFrame:
    """Explode each entry into one row per trimmed, lowercased ``tag``. Duplicate tags are preserved."""
    return (
        explode_list(diary, "tags", "tag")
        .filter(is_non_empty("tag"))
        .withColumn("tag", F.lower("tag"))
    )


def film_key() -> Column:
    """Return the key that identifies a logged film: its URI, falling back to its name."""
    return F.coalesce("entry_uri", "film_name")


def viewing_measures() -> dict[str, Column]:
    """Return the aggregate expressions for a group of diary entries, keyed by output column name."""
    return {
        "films_logged": F.count("*"),
        "unique_titles": F.count_distinct(film_key()),
        "avg_rating": F.avg("rating"),
        "rewatch_count": F.count_if("rewatch"),
        "first_watch_date": F.min(activity_date()),
        "last_watch_date": F.max(activity_date()),
    }


def explode_by_metric(diary: DataFrame) -> DataFrame:
    """Explode each entry into one row per (metric_type, metric_key) group it contributes to."""
    month = F.substring(activity_date().cast("string"), 1, len("YYYY-MM"))
    scalar_keys = F.array(F.lit("all"), month, F.col("film_year").cast("string"))
    keys = F.concat(scalar_keys, F.split(F.coalesce("tags", F.lit("")), ","))
    # Key positions follow METRIC_TYPES; the last type (tag) can have any number of keys.
    metric_type = F.lit(list(METRIC_TYPES))[
        F.least("position", F.lit(len(METRIC_TYPES) - 1))
    ]
    tag = F.substring(F.lower(F.trim("key")), 1, MAX_KEY_LENGTH)
    return (
        diary.select("*", F.posexplode(keys).alias("position", "key"))
        .withColumn("metric_type", metric_type)
        .withColumn(
            "metric_key",
            F.when(F.col("metric_type") == "tag", tag).otherwise(F.col("key")),
        )
        .filter(F.trim("key") != "")
        .drop("position", "key")
    )


def diary_rollup(diary: DataFrame) -> DataFrame:
    """Aggregate viewing statistics overall and by month, release year and tag in a single pass over the diary."""
    measures = [column.alias(name) for name, column in viewing_measures().items()]
    return explode_by_metric(diary).groupBy("metric_type", "metric_key").agg(*measures)


def find_tag_collisions(diary: DataFrame) -> DataFrame:
    """Return distinct tags that truncate to the same rollup key, with their usage counts."""
    long_tags = explode_tags(diary).filter(F.length("tag") >= MAX_KEY_LENGTH)
    tag_counts = long_tags.groupBy(
        F.substring("tag", 1, MAX_KEY_LENGTH).alias("metric_key"), "tag"
    ).agg(F.count("*").alias("uses"))
    colliding_keys = (
        tag_counts.groupBy("metric_key")
        .agg(F.count("*").alias("merged_tags"))
        .filter("merged_tags > 1")
    )
    return lookup(tag_counts, colliding_keys, "metric_key", "inner")
