"""Reports over ``mart_episode_credits`` and ``mart_series_people_rollup``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.measures import round_stable
from reelmart.operators.ranking import sort_order, rank_top_n
from reelmart.reports.tv_episodes import series_filter

# A HyperLogLog sketch with 2 ** 14 registers has a 0.8% standard error and stays compact for small groups.
_HLL_PRECISION = 14


def credit_totals(credits: DataFrame) -> DataFrame:
    """Return a single-row summary of credit counts and distinct series, episodes and people."""
    return credits.agg(
        F.count("*").alias("credit_rows"),
        F.count_distinct("series_tconst").alias("series_count"),
        F.count_distinct("episode_tconst").alias("episode_count"),
        F.count_distinct("person_nconst").alias("people_count"),
        F.count("average_rating").alias("rows_with_rating"),
    )


def rollup_totals(rollup: DataFrame) -> DataFrame:
    """Return a single-row summary of the rollup. Its series and people counts must match ``credit_totals``."""
    return rollup.agg(
        F.count("*").alias("rollup_rows"),
        F.count_distinct("series_tconst").alias("rollup_series"),
        F.count_distinct("person_nconst").alias("rollup_people"),
        round_stable(F.avg("episode_count")).alias("avg_episode_coverage"),
        round_stable(F.avg("avg_episode_rating")).alias("avg_episode_rating"),
    )


def credit_type_mix(credits: DataFrame, per_series: bool = False) -> DataFrame:
    """Count credits and distinct episodes per credit type, optionally also grouped by series title."""
    group_keys = ["series_title", "credit_type"] if per_series else ["credit_type"]
    return credits.groupBy(*group_keys).agg(
        F.count("*").alias("credit_rows"),
        F.count_distinct("episode_tconst").alias("episode_count"),
    )


def credit_cardinality(credits: DataFrame) -> DataFrame:
    """Estimate distinct episodes and people per series and credit type. A null series marks an all-series total.

    The totals are computed by merging the per-series HLL sketches, so the credits are scanned only once.
    """
    series_sketches = credits.groupBy("series_tconst", "credit_type").agg(
        F.count("*").alias("credit_rows"),
        F.hll_sketch_agg("episode_tconst", _HLL_PRECISION).alias("episodes"),
        F.hll_sketch_agg("person_nconst", _HLL_PRECISION).alias("people"),
    )
    grouping_sets = [["series_tconst", "credit_type"], ["credit_type"]]
    return series_sketches.groupingSets(
        grouping_sets, "series_tconst", "credit_type"
    ).agg(
        F.sum("credit_rows").alias("credit_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("episodes")).alias("approx_episodes"),
        F.hll_sketch_estimate(F.hll_union_agg("people")).alias("approx_people"),
    )


def top_contributors(credits: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top (name, credit type) pairs by episode count.

    People who share a name are grouped together, as are all people with a null name.
    """
    per_series = credits.groupBy("person_name", "credit_type", "series_tconst").agg(
        F.count_distinct("episode_tconst").alias("episodes")
    )
    contributors = per_series.groupBy("person_name", "credit_type").agg(
        F.sum("episodes").alias("episode_count"), F.count("*").alias("series_count")
    )
    return rank_top_n(
        contributors,
        sort_order("-episode_count", "-series_count", "person_name", "credit_type"),
        limit,
    )


def longest_engagements(rollup: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top (series, person, credit type) combinations by episode count."""
    projected = rollup.select(
        "series_tconst",
        "series_title",
        "person_nconst",
        "person_name",
        "credit_type",
        "episode_count",
        "season_count",
        "avg_episode_rating",
        "total_episode_votes",
    )
    order = sort_order(
        "-episode_count",
        "-total_episode_votes",
        "series_tconst",
        "person_nconst",
        "credit_type",
    )
    return rank_top_n(projected, order, limit)


def recurring_people(rollup: DataFrame, series_tconst: str | None = None) -> DataFrame:
    """Return the maximum single-series episode count per name and credit type, optionally filtered to one series."""
    if series_tconst is not None:
        rollup = rollup.filter(F.col("series_tconst") == series_tconst)
    named_people = rollup.filter("person_name IS NOT NULL")
    return named_people.groupBy("person_name", "credit_type").agg(
        F.max("episode_count").alias("max_episode_count")
    )


def impact_points(rollup: DataFrame) -> DataFrame:
    """Return the people-impact bubble chart data: episode count against average rating, sized by votes."""
    return rollup.filter("avg_episode_rating IS NOT NULL").select(
        "series_tconst",
        "person_nconst",
        "person_name",
        "credit_type",
        "episode_count",
        "avg_episode_rating",
        "total_episode_votes",
    )


def series_totals(credits: DataFrame, series_title: str) -> DataFrame:
    """Return a single row of episode, people and credit counts across all series with the given title."""
    return credits.filter(series_filter(series_title)).agg(
        F.count_distinct("episode_tconst").alias("all_episodes"),
        F.count_distinct("person_nconst").alias("all_people"),
        F.count("*").alias("all_credit_rows"),
    )


def top_series_contributors(
    credits: DataFrame, rollup: DataFrame, series_title: str, limit: int = 20
) -> DataFrame:
    """Return a series' top contributors, with the ``series_totals`` columns added to each row."""
    totals = series_totals(credits, series_title).select(F.struct("*")).scalar()
    contributors = longest_engagements(
        rollup.filter(series_filter(series_title)), limit
    )
    return contributors.withColumn("totals", totals).select(
        *contributors.columns, "totals.*"
    )
