"""Table profiling: the metrics and sample rows logged after a table is written."""

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.labels import ROLES
from reelmart.marts.diary import find_tag_collisions
from reelmart.operators.ranking import sort_order, first_rows
from reelmart.session import run_concurrently
from reelmart.storage.warehouse import Tables, Warehouse

log = logging.getLogger(__name__)

COLLIDING_TAGS = "colliding_tags"

Sampler = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Profile:
    """The SQL aggregates and size-limited samples to report alongside a table's row count."""

    samples: Mapping[str, Sampler]
    figures: Mapping[str, str] = field(default_factory=dict)


def _limit_sampler(n: int) -> Sampler:
    return lambda rows: rows.limit(n)


def _top_n_sampler(n: int, *order_by: str, where: str = "true") -> Sampler:
    return lambda rows: first_rows(rows.filter(where), sort_order(*order_by), n)


def _sample_top_unmatched(matches: DataFrame) -> DataFrame:
    unmatched_counts = (
        matches.filter("matched_tconst IS NULL")
        .groupBy("film_name", "film_year")
        .count()
    )
    return first_rows(
        unmatched_counts, sort_order("-count", "film_name", "film_year"), 10
    )


_DEFAULT_PROFILE = Profile({"sample": _limit_sampler(5)})
_CINEMATOGRAPHER_FILTER = (
    "category = 'cinematographer' OR job ILIKE '%director of photography%'"
)

PROFILES = {
    "basics": _DEFAULT_PROFILE,
    "ratings": Profile({"most_voted": _top_n_sampler(5, "-num_votes", "tconst")}),
    "akas": _DEFAULT_PROFILE,
    "names": _DEFAULT_PROFILE,
    "crew": _DEFAULT_PROFILE,
    "episodes": _DEFAULT_PROFILE,
    "principals": Profile(
        {"sample": _limit_sampler(5)},
        {"cinematographer_credits": f"count_if({_CINEMATOGRAPHER_FILTER})"},
    ),
    "diary": Profile({"latest": _top_n_sampler(5, "-entry_date", "-diary_id")}),
    "mart_titles_enriched": Profile(
        {
            "per_era_and_bucket": lambda titles: titles.groupBy(
                "era", "rating_bucket"
            ).count(),
            "most_voted": _top_n_sampler(5, "-num_votes", "tconst"),
        },
        {"rated_rows": "count(average_rating)"},
    ),
    "mart_movie_credits": Profile(
        {"most_voted": _top_n_sampler(10, "-num_votes", "tconst")},
        {f"with_{role}": f"count_if({role}_nconsts <> '')" for role in ROLES},
    ),
    "mart_director_credits": Profile(
        {
            "largest": _top_n_sampler(
                10, "-movie_count", "-total_votes", "director_nconst", "dop_nconst"
            )
        },
        {"with_dop": "count(dop_nconst)"},
    ),
    "mart_episode_enriched": Profile(
        {"sample": _limit_sampler(10)}, {"rated_rows": "count(average_rating)"}
    ),
    "mart_episode_credits": Profile(
        {"sample": _limit_sampler(10)},
        {
            "series": "count(DISTINCT series_tconst)",
            "episodes": "count(DISTINCT episode_tconst)",
        },
    ),
    "mart_series_people_rollup": Profile(
        {
            "most_episodes": _top_n_sampler(
                10, "-episode_count", "series_tconst", "person_nconst", "credit_type"
            )
        },
        {"series": "count(DISTINCT series_tconst)"},
    ),
    "mart_series_akas": Profile(
        {
            "most_titles": _top_n_sampler(
                10, "-aka_count", "episode_tconst", "region", "language"
            )
        },
        {"regions": "count(DISTINCT region)"},
    ),
    "mart_diary_rollup": Profile(
        {
            "commonest_tags": _top_n_sampler(
                10, "-films_logged", "metric_key", where="metric_type = 'tag'"
            ),
            "latest_months": _top_n_sampler(
                6, "-metric_key", where="metric_type = 'watched_month'"
            ),
        }
    ),
    "mart_movie_matches": Profile(
        {"commonest_unmatched": _sample_top_unmatched},
        {"matched_rows": "count(matched_tconst)"},
    ),
}


def _collect_as_dicts(rows: DataFrame) -> list[dict]:
    return [row.asDict() for row in rows.collect()]


def _store_colliding_tags(diary: DataFrame, warehouse: Warehouse) -> int:
    """Write all tags that collide in the diary rollup to an extract and return their count."""
    extract = warehouse.extract(COLLIDING_TAGS)
    if count := extract.replace(find_tag_collisions(diary)).rows:
        log.warning(
            "%d different tags share rows of the diary rollup; all are listed in %s",
            count,
            extract.path,
        )
    return count


def report_profile(
    name: str, warehouse: Warehouse, sources: Tables | None = None
) -> dict:
    """Log and return a stored table's profile. Pass ``sources`` if its inputs are not in the warehouse."""
    table = warehouse.table(name)
    profile = PROFILES[name]
    df = table.read()
    queries = {label: sampler(df) for label, sampler in profile.samples.items()}
    if profile.figures:
        queries["figures"] = df.agg(
            *[F.expr(sql).alias(label) for label, sql in profile.figures.items()]
        )
    steps = {
        label: partial(_collect_as_dicts, query_df)
        for label, query_df in queries.items()
    }
    if name == "mart_diary_rollup":
        steps["tags_merged_by_the_cut"] = partial(
            _store_colliding_tags, (sources or warehouse)["diary"], warehouse
        )

    results = dict(
        zip(steps, run_concurrently(warehouse.spark, steps.values()), strict=True)
    )
    report = {
        "row_count": table.row_count(),
        **results.pop("figures", [{}])[0],
        **results,
    }
    log.info("%s: %s", name, json.dumps(report, default=str, ensure_ascii=False))
    return report
