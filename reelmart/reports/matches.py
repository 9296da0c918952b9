"""Reports over ``mart_movie_matches``, and second chances for the films it left unmatched."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.labels import is_movie
from reelmart.functions.measures import percentage, round_stable
from reelmart.marts.matches import CONFIDENT_MATCH_METHODS, UNMATCHED
from reelmart.operators.joins import lookup
from reelmart.operators.ranking import sort_order, first_rows, rank_top_n
from reelmart.operators.similarity import find_nearest_texts
from reelmart.reports.diary import LATEST_FIRST, filter_entries
from reelmart.reports.parameters import validate_year, year_filter
from reelmart.storage.scratch import materialize


def _is_matched() -> Column:
    return F.col("match_confidence") != UNMATCHED


def overview(matches: DataFrame) -> DataFrame:
    """Summarize matched and unmatched entry counts and the match rate in one row."""
    totals = matches.agg(
        F.count("*").alias("total_rows"),
        F.count_if(_is_matched()).alias("matched_rows"),
        F.count_if(~_is_matched()).alias("unmatched_rows"),
    )
    return totals.withColumn(
        "match_rate_pct", percentage("matched_rows", "total_rows", 2)
    )


def confidence_distribution(matches: DataFrame) -> DataFrame:
    """Return the entry count and percentage for each of the few confidence labels, with overall totals."""
    label_counts = matches.groupBy("match_confidence").agg(
        F.count("*").alias("row_count")
    )
    window = Window.partitionBy()
    matched_count = F.when(_is_matched(), F.col("row_count")).otherwise(0)
    totals = {
        "total_rows": F.sum("row_count").over(window),
        "matched_rows": F.sum(matched_count).over(window),
    }
    return label_counts.withColumns(totals).select(
        "match_confidence",
        "row_count",
        percentage("row_count", "total_rows", 2).alias("pct_of_total"),
        *totals,
        (F.col("total_rows") - F.col("matched_rows")).alias("unmatched_rows"),
        percentage("matched_rows", "total_rows", 2).alias("match_rate_pct"),
    )


def _avg_rating_columns() -> list[Column]:
    return [
        round_stable(F.avg(name)).alias(f"avg_{name}")
        for name in ("diary_rating", "catalog_rating")
    ]


def rating_gap_monthly(matches: DataFrame, limit: int | None = None) -> DataFrame:
    """Compare diary and catalog ratings per month, optionally for only the latest ``limit`` months.

    The rating scales (out of 5 and out of 10, respectively) are not normalized.
    """
    months = (
        matches.filter(
            F.col("match_confidence").isin(*CONFIDENT_MATCH_METHODS)
            & F.col("activity_date").isNotNull()
        )
        .groupBy(F.trunc("activity_date", "month").alias("activity_month"))
        .agg(
            *_avg_rating_columns(),
            round_stable(F.avg("diary_rating") - F.avg("catalog_rating")).alias(
                "rating_gap"
            ),
            F.count("*").alias("matched_entries"),
        )
    )
    return (
        months
        if limit is None
        else first_rows(months, sort_order("-activity_month"), limit)
    )


def most_watched(matches: DataFrame, limit: int = 20) -> DataFrame:
    """Return the catalog movies with the most diary entries, regardless of how the entries spell the title."""
    movies = (
        matches.filter(_is_matched())
        .groupBy("matched_tconst", "matched_primary_title", "matched_start_year")
        .agg(
            F.count("*").alias("diary_watches"),
            *_avg_rating_columns(),
            F.max("catalog_votes").alias("catalog_votes"),
        )
    )
    return rank_top_n(
        movies, sort_order("-diary_watches", "-catalog_votes", "matched_tconst"), limit
    )


def _unmatched_films(matches: DataFrame) -> DataFrame:
    return (
        matches.filter(~_is_matched())
        .groupBy("film_name", "film_year")
        .agg(F.count("*").alias("diary_rows"))
    )


def most_unmatched(matches: DataFrame, limit: int = 20) -> DataFrame:
    """Return the films with the most unmatched diary entries."""
    return rank_top_n(
        _unmatched_films(matches),
        sort_order("-diary_rows", "film_name", "film_year"),
        limit,
    )


def recent(
    matches: DataFrame, film_year: int | None = None, limit: int = 20
) -> DataFrame:
    """Return the latest entries with their match, if any."""
    entries = matches.filter(year_filter(F.col("film_year"), film_year)).select(
        "diary_id",
        "activity_date",
        "film_name",
        "film_year",
        "diary_rating",
        "matched_tconst",
        "matched_primary_title",
        "catalog_rating",
        "match_confidence",
    )
    return rank_top_n(entries, sort_order(*LATEST_FIRST), limit)


def film_year_entries(
    diary: DataFrame, matches: DataFrame, film_year: int
) -> DataFrame:
    """Return all entries for films released in ``film_year`` with their matches, latest first."""
    year_matches = matches.filter(
        F.col("film_year") == validate_year(film_year)
    ).select(
        "diary_id",
        "matched_tconst",
        "matched_primary_title",
        "matched_start_year",
        "catalog_rating",
        "catalog_votes",
        "match_confidence",
    )
    return (
        filter_entries(diary, film_year=film_year)
        .join(year_matches, "diary_id", "left")
        .orderBy(sort_order(*LATEST_FIRST))
    )


def suggest_matches(
    matches: DataFrame, titles: DataFrame, akas: DataFrame
) -> DataFrame:
    """Suggest a movie for each unmatched film by primary, original or alternate title, with a one-year tolerance.

    Candidates are ranked by closest year, then most votes, then lowest ID. Movies are deduplicated by title and
    year before the join, so each film joins to at most three rows however common its title is.
    """
    films = _unmatched_films(matches).dropna(subset=["film_name", "film_year"])
    film_keys = films.selectExpr(
        "*", "lower(film_name) AS title_key", "explode(array(-1L, 0L, 1L)) AS offset"
    )
    film_keys = film_keys.withColumn("year", F.col("film_year") + F.col("offset"))

    movies = titles.filter(is_movie() & F.col("start_year").isNotNull())
    main_titles = movies.selectExpr(
        "tconst", "explode(array(primary_title, original_title)) AS title"
    )
    title_variants = main_titles.unionByName(
        akas.selectExpr("title_id AS tconst", "title")
    )
    title_variants = title_variants.filter("title IS NOT NULL").selectExpr(
        "tconst", "lower(trim(title)) AS title_key"
    )
    movie_details = movies.selectExpr(
        "tconst", "bigint(start_year) AS year", "coalesce(-num_votes, 1) AS obscurity"
    )
    best_per_year = (
        lookup(title_variants.distinct(), movie_details, "tconst", "inner")
        .groupBy("title_key", "year")
        .agg(
            F.min(F.struct("obscurity", "tconst")).alias("best"),
            F.count("*").alias("movies"),
        )
    )
    year_gap = F.abs("offset").cast("int")
    return (
        lookup(film_keys, best_per_year, ["title_key", "year"], "inner")
        .groupBy(*films.columns)
        .agg(
            F.min_by("best.tconst", F.struct(year_gap, "best")).alias(
                "suggested_tconst"
            ),
            F.min(year_gap).alias("year_gap"),
            F.sum("movies").alias("candidate_count"),
        )
    )


def find_fuzzy_matches(
    matches: DataFrame, basics: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match each unmatched film to the same-year movie whose primary title has the smallest edit distance.

    The search is exact: no match within ``max_edits`` is missed.
    """
    films = _unmatched_films(matches).select(
        "film_name", "film_year", F.lower("film_name").alias("text")
    )
    movies = basics.filter(is_movie()).groupBy(
        F.col("start_year").alias("film_year"), F.lower("primary_title").alias("text")
    )
    movies = movies.agg(F.min(F.struct("tconst", "primary_title")).alias("movie"))
    films, movies = (
        materialize(df.dropna(subset=["film_year", "text"])) for df in (films, movies)
    )

    nearest = find_nearest_texts(films, movies, "film_year", max_edits)
    fuzzy_matches = lookup(
        nearest,
        movies.withColumnRenamed("text", "nearest"),
        ["film_year", "nearest"],
        "inner",
    )
    fuzzy_matches = lookup(films, fuzzy_matches, ["film_year", "text"], "inner")
    return fuzzy_matches.select("film_name", "film_year", "movie.*", "edits")
