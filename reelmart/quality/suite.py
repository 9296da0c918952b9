"""Data quality checks for manual review after a refresh."""

import logging
import warnings
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.errors import DataProblem, first_line
from reelmart.functions.labels import is_movie
from reelmart.operators.joins import union_by_name
from reelmart.operators.ranking import sort_order, rank_top_n
from reelmart.quality.volumes import freshness, freshness_by_metric
from reelmart.reports import diary, directors, movies, titles, tv_episodes, tv_people
from reelmart.session import run_concurrently, create_small_dataframe
from reelmart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Check:
    """A named query against one stored table, or against the whole warehouse if ``table`` is None."""

    name: str
    table: str | None
    question: Callable[..., DataFrame]

    def run(self, warehouse: Warehouse) -> DataFrame:
        return self.question(warehouse[self.table] if self.table else warehouse)


def _rating_coverage(enriched: DataFrame) -> DataFrame:
    overall = titles.rating_profile(enriched).filter("scope = 'all'")
    return overall.select("total_titles", "rated_titles", "pct_rated")


def _rating_by_type(enriched: DataFrame) -> DataFrame:
    by_type = titles.rating_profile(enriched).filter(
        "scope = 'type' AND rated_titles > 0"
    )
    return by_type.select("title_type", "avg_rating", "rated_titles").orderBy(
        sort_order("-avg_rating", "title_type")
    )


def _titles_per_bucket(enriched: DataFrame) -> DataFrame:
    return (
        enriched.groupBy("rating_bucket")
        .count()
        .orderBy(sort_order("-count", "rating_bucket"))
    )


def _titles_per_era(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("era").count().orderBy(sort_order("era"))


def _most_voted_titles(enriched: DataFrame) -> DataFrame:
    output_cols = [
        "tconst",
        "primary_title",
        "start_year",
        "average_rating",
        "num_votes",
    ]
    return rank_top_n(
        enriched.filter(is_movie()).select(output_cols),
        sort_order("-num_votes", "tconst"),
        10,
    )


def _top_years_by_movie_count(credits: DataFrame) -> DataFrame:
    counts_by_year = credits.groupBy("start_year").agg(
        F.count("*").alias("movie_count")
    )
    return rank_top_n(counts_by_year, sort_order("-movie_count", "-start_year"), 15)


def _credit_type_counts(credits: DataFrame) -> DataFrame:
    return tv_people.credit_type_mix(credits).orderBy(
        sort_order("-credit_rows", "credit_type")
    )


def _top_locales(locales: DataFrame) -> DataFrame:
    return rank_top_n(
        tv_episodes.locale_volumes(locales),
        sort_order("-aka_count", "region", "language"),
        15,
    )


def find_longest_series(warehouse: Warehouse) -> str:
    """Return the series title with the most episodes, or an empty string if there is none."""
    if "mart_episode_enriched" not in warehouse:
        return ""
    episode_counts = tv_episodes.episodes_per_series(warehouse["mart_episode_enriched"])
    longest = episode_counts.orderBy(sort_order("-episodes", "series_title")).first()
    return longest.series_title if longest else ""


def build_mart_checks(series_title: str) -> list[Check]:
    """Build the 27 mart checks. Three are spot checks on ``series_title``, which the reviewer should know well."""

    def get_series_contributors(rollup: DataFrame) -> DataFrame:
        return tv_people.longest_engagements(
            rollup.filter(tv_episodes.series_filter(series_title)), 20
        )

    def bind_series_title(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        return partial(query, series_title=series_title)

    return [
        Check("mart_sizes_and_freshness", None, freshness),
        Check("rated_share", "mart_titles_enriched", _rating_coverage),
        Check("titles_per_bucket", "mart_titles_enriched", _titles_per_bucket),
        Check("most_voted_movies", "mart_titles_enriched", _most_voted_titles),
        Check("titles_per_era", "mart_titles_enriched", _titles_per_era),
        Check("rating_by_title_type", "mart_titles_enriched", _rating_by_type),
        Check("movie_credit_coverage", "mart_movie_credits", movies.credit_coverage),
        Check("most_voted_movie_credits", "mart_movie_credits", movies.most_voted),
        Check("busiest_movie_years", "mart_movie_credits", _top_years_by_movie_count),
        Check("director_coverage", "mart_director_credits", directors.coverage),
        Check(
            "busiest_director_pairs", "mart_director_credits", directors.busiest_pairs
        ),
        Check("most_voted_directors", "mart_director_credits", directors.most_voted),
        Check("episode_credit_totals", "mart_episode_credits", tv_people.credit_totals),
        Check("credit_type_mix", "mart_episode_credits", _credit_type_counts),
        Check(
            "top_tv_contributors", "mart_episode_credits", tv_people.top_contributors
        ),
        Check(
            "series_rollup_totals", "mart_series_people_rollup", tv_people.rollup_totals
        ),
        Check(
            "longest_engagements",
            "mart_series_people_rollup",
            tv_people.longest_engagements,
        ),
        Check("episode_totals", "mart_episode_enriched", tv_episodes.episode_totals),
        Check("most_voted_episodes", "mart_episode_enriched", tv_episodes.most_voted),
        Check("locale_totals", "mart_series_akas", tv_episodes.locale_totals),
        Check("largest_locales", "mart_series_akas", _top_locales),
        Check(
            "spotlight_totals",
            "mart_episode_credits",
            bind_series_title(tv_people.series_totals),
        ),
        Check(
            "spotlight_contributors",
            "mart_series_people_rollup",
            get_series_contributors,
        ),
        Check(
            "spotlight_episodes",
            "mart_episode_enriched",
            bind_series_title(tv_episodes.spotlight),
        ),
        Check("diary_freshness", "mart_diary_rollup", freshness_by_metric),
        Check("most_logged_films", "diary", diary.most_logged),
        Check("top_film_entries", "diary", diary.top_film_entries),
    ]


def run_checks(warehouse: Warehouse, checks: list[Check]) -> DataFrame:
    """Run all checks concurrently, write each result to the extract ``check_<name>``, and return the full results.

    The output has one row per result row: ``result`` holds it as JSON and ``sort_key`` gives its order. A check
    with no rows gets a single row with a null ``result``. A check that raises gets the status 'error' and does
    not stop the others.
    """
    spark = warehouse.spark
    result_dfs = [
        create_small_dataframe(
            spark, [], "check_name STRING, sort_key BIGINT, result STRING"
        )
    ]

    def run_check(check: Check) -> tuple:
        try:
            extract = warehouse.extract(f"check_{check.name}")
            check_df = check.run(warehouse)
            row_count = extract.replace(
                check_df.withColumn("sort_key", F.monotonically_increasing_id())
            ).rows
        except Exception as error:
            log.error("check %s failed: %s", check.name, first_line(error))
            return "error", None, None, first_line(error)
        result_json = F.to_json(
            F.struct(*check_df.columns), {"ignoreNullFields": "false"}
        ).alias("result")
        result_dfs.append(
            extract.read().select(
                F.lit(check.name).alias("check_name"), "sort_key", result_json
            )
        )
        return "ok", row_count, extract.path, None

    outcomes = run_concurrently(spark, [partial(run_check, check) for check in checks])
    overall_status = (
        "ok" if all(status == "ok" for status, *_ in outcomes) else "failed"
    )
    log.info("%d checks run; overall status: %s", len(checks), overall_status)
    if overall_status != "ok":
        warnings.warn("some mart checks could not be run", DataProblem, stacklevel=2)
    summary_rows = [
        (check_no, check.name, check.table, *outcome, overall_status)
        for check_no, (check, outcome) in enumerate(
            zip(checks, outcomes, strict=True), start=1
        )
    ]
    summary_df = create_small_dataframe(
        spark,
        summary_rows,
        "check_no INT, check_name STRING, table_name STRING, status STRING, result_rows BIGINT, "
        "result_path STRING, error STRING, overall_status STRING",
    )
    details_df = union_by_name(
        [
            *result_dfs,
            summary_df.filter("coalesce(result_rows, 0) = 0").select("check_name"),
        ]
    )
    report_df = details_df.join(F.broadcast(summary_df), "check_name").select(
        *summary_df.columns, "sort_key", "result"
    )
    return report_df.orderBy("check_no", "sort_key")
