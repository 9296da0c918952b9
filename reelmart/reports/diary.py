"""Reports over the staged diary and over ``mart_diary_rollup``.

Throughout this module, ``year`` is the viewing year and ``film_year`` is the release year.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.labels import activity_date
from reelmart.functions.measures import percentage, round_stable
from reelmart.marts.catalog import REFRESHED_AT
from reelmart.marts.diary import METRIC_TYPES, explode_tags, viewing_measures
from reelmart.operators.ranking import sort_order, first_rows, sample, rank_top_n
from reelmart.reports.parameters import (
    validate_choice,
    validate_text,
    validate_year,
    year_filter,
)
from reelmart.sources.layouts import DIARY_LAYOUT

SORT_MEASURES = (
    "films_logged",
    "unique_titles",
    "avg_rating",
    "rewatch_count",
    "metric_key",
)
LATEST_FIRST = ("-activity_date", "-diary_id")

_FILM_KEY = ("film_name", "film_year")
_COUNTS_AND_RATING = ("films_logged", "unique_titles", "avg_rating", "rewatch_count")
_DATE_MEASURES = ("first_watch_date", "last_watch_date")


def _measures(*names: str) -> list[Column]:
    """Return the named rollup measures, with the average rating rounded for display."""
    measures = {
        **viewing_measures(),
        "avg_rating": round_stable(F.avg("rating")),
        "diary_entries": F.count("*"),
    }
    return [measures[name].alias(name) for name in names]


def filter_entries(
    diary: DataFrame, year: int | None = None, film_year: int | None = None
) -> DataFrame:
    """Return the entries matching the optional year filters, with their activity date."""
    entries = diary.select(
        "diary_id", activity_date().alias("activity_date"), *DIARY_LAYOUT.cells
    )
    return entries.filter(
        year_filter(F.year("activity_date"), year)
        & year_filter(F.col("film_year"), film_year)
    )


def year_overview(diary: DataFrame, year: int) -> DataFrame:
    """Summarize a viewing year in one row. Films are identified by name and release year, ignoring links."""
    return filter_entries(diary, validate_year(year)).agg(
        F.lit(str(year)).alias("watched_year"),
        *_measures("films_logged"),
        F.count_distinct(F.struct(*_FILM_KEY)).alias("unique_titles"),
        *_measures("avg_rating", "rewatch_count", *_DATE_MEASURES),
    )


def top_tags(diary: DataFrame, year: int | None = None, limit: int = 20) -> DataFrame:
    """Return the most used tags, without truncating the tag text."""
    tags = explode_tags(filter_entries(diary, year))
    return rank_top_n(
        tags.groupBy("tag").agg(*_measures(*_COUNTS_AND_RATING)),
        sort_order("-films_logged", "tag"),
        limit,
    )


def best_film_years(
    diary: DataFrame, year: int | None = None, limit: int = 20
) -> DataFrame:
    """Return the release years with the highest average rating, with no minimum film count."""
    entries = filter_entries(diary, year).filter("film_year IS NOT NULL")
    film_years = entries.groupBy("film_year").agg(*_measures(*_COUNTS_AND_RATING))
    return rank_top_n(
        film_years, sort_order("-avg_rating", "-films_logged", "film_year"), limit
    )


def recent_entries(
    diary: DataFrame,
    year: int | None = None,
    film_year: int | None = None,
    limit: int = 20,
) -> DataFrame:
    """Return the latest diary entries."""
    columns = ["diary_id", "activity_date", *_FILM_KEY, "rating", "rewatch", "tags"]
    return rank_top_n(
        filter_entries(diary, year, film_year).select(columns),
        sort_order(*LATEST_FIRST),
        limit,
    )


def movie_entries(
    diary: DataFrame, title: str, film_year: int | None = None
) -> DataFrame:
    """Return all entries matching a title (case-insensitive), latest first."""
    title_filter = F.lower("film_name") == F.lower(
        F.lit(validate_text(title, "the title"))
    )
    return (
        filter_entries(diary, film_year=film_year)
        .filter(title_filter)
        .orderBy(sort_order(*LATEST_FIRST))
    )


def _aggregate_by_film(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*_FILM_KEY).agg(
        *_measures("diary_entries", "avg_rating", "rewatch_count", *_DATE_MEASURES)
    )


def most_logged(diary: DataFrame, limit: int = 15) -> DataFrame:
    """Return the films with the most diary entries."""
    return rank_top_n(
        _aggregate_by_film(diary), sort_order("-diary_entries", *_FILM_KEY), limit
    )


def never_rewatched(
    diary: DataFrame,
    year: int | None = None,
    film_year: int | None = None,
    limit: int = 20,
) -> DataFrame:
    """Return the most recently watched films that have no rewatch among the filtered entries."""
    films = _aggregate_by_film(
        filter_entries(diary, year, film_year).filter("film_name IS NOT NULL")
    )
    not_rewatched = films.filter("rewatch_count = 0").drop("rewatch_count")
    return rank_top_n(
        not_rewatched,
        sort_order("-last_watch_date", "-diary_entries", *_FILM_KEY),
        limit,
    )


def top_film_entries(diary: DataFrame) -> DataFrame:
    """Return all entries for the most logged film, latest first, or no rows if its name is null."""
    top_film = first_rows(
        diary.groupBy(*_FILM_KEY).count(), sort_order("-count", *_FILM_KEY), 1
    )
    top_film = top_film.selectExpr("film_name AS top_name", "film_year AS top_year")
    is_top_film = F.expr("film_name = top_name AND film_year <=> top_year")
    return (
        filter_entries(diary)
        .join(F.broadcast(top_film), is_top_film, "left_semi")
        .orderBy(sort_order(*LATEST_FIRST))
    )


def overview(rollup: DataFrame) -> DataFrame:
    """Summarize the whole diary in one row."""
    overall = rollup.filter("metric_type = 'overall'").withColumn(
        "avg_rating", round_stable("avg_rating")
    )
    return overall.drop(REFRESHED_AT)


def _filter_monthly_metrics(rollup: DataFrame, year: int | None) -> DataFrame:
    months = rollup.filter("metric_type = 'watched_month'").withColumnRenamed(
        "metric_key", "watched_month"
    )
    if year is None:
        return months
    return months.filter(F.col("watched_month").startswith(f"{validate_year(year)}-"))


def monthly_stats(
    rollup: DataFrame, year: int | None = None, limit: int = 20
) -> DataFrame:
    """Return viewing statistics per month, latest first."""
    months = _filter_monthly_metrics(rollup, year).withColumn(
        "avg_rating", round_stable("avg_rating")
    )
    return rank_top_n(
        months.select("watched_month", *_COUNTS_AND_RATING),
        sort_order("-watched_month"),
        limit,
    )


def rewatch_months(
    rollup: DataFrame, year: int | None = None, limit: int = 20
) -> DataFrame:
    """Return the months with the most rewatches, including rewatches as a percentage of each month's entries."""
    rewatch_pct = percentage("rewatch_count", "films_logged", 1).alias("rewatch_pct")
    months = _filter_monthly_metrics(rollup, year).select(
        "watched_month", "films_logged", "rewatch_count", rewatch_pct
    )
    return rank_top_n(months, sort_order("-rewatch_count", "-watched_month"), limit)


def metric_slice(
    rollup: DataFrame,
    metric_type: str | None = None,
    metric_key: str | None = None,
    sort_by: str = "films_logged",
    ascending: bool = False,
    limit: int = 25,
    sample_seed: int | None = None,
) -> DataFrame:
    """Return the top rollup rows by one of ``SORT_MEASURES``, sorting null measures as -1.

    If ``sample_seed`` is set, rows are sampled at random instead and the sort only affects display order.
    """
    metrics = rollup.drop(REFRESHED_AT)
    if metric_type is not None:
        metrics = metrics.filter(
            F.col("metric_type")
            == validate_choice(metric_type, METRIC_TYPES, "metric_type")
        )
    if metric_key is not None:
        metrics = metrics.filter(F.col("metric_key") == metric_key)
    if sample_seed is not None:
        metrics = sample(metrics, ["metric_type", "metric_key"], limit, sample_seed)
    sort_keys = [F.lower("metric_key")]
    if validate_choice(sort_by, SORT_MEASURES, "sort_by") != "metric_key":
        sort_keys.insert(0, F.coalesce(sort_by, F.lit(-1)))
    return rank_top_n(
        metrics,
        [*map(F.asc if ascending else F.desc, sort_keys), F.asc("metric_type")],
        limit,
    )
