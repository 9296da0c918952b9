"""Definitions of the nine marts, including their input tables and keys."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from reelmart.marts import diary, episodes, matches, movies, titles
from reelmart.staging.rules import STAGING
from reelmart.storage.warehouse import Tables

log = logging.getLogger(__name__)

REFRESHED_AT = "last_refreshed_at"


@dataclass(frozen=True)
class Mart:
    """A mart's definition.

    Attributes:
        transform: builds the mart; takes the required tables followed by the optional ones.
        document_id: SQL expressions whose values are joined with '::' to form a row's search document ID.
        guards: cleanup functions for stored inputs that may have been written to outside the load process.
        reads: the columns that ``transform`` reads from upstream marts.
        outline: a cheaper ``transform`` whose ID lists only indicate whether they are null, empty or non-empty.
    """

    name: str
    transform: Callable[..., DataFrame]
    required: tuple[str, ...]
    key: tuple[str, ...]
    document_id: tuple[str, ...]
    optional: tuple[str, ...] = ()
    guards: Mapping[str, Callable[[DataFrame], DataFrame]] = field(default_factory=dict)
    reads: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    outline: Callable[..., DataFrame] | None = None

    @property
    def inputs(self) -> tuple[str, ...]:
        return self.required + self.optional

    def read_input(self, tables: Tables, name: str) -> DataFrame:
        """Read one ``transform`` input. A missing optional table is read as empty, so Spark optimises its join away."""
        if name in self.required or name in tables:
            return tables[name]
        log.warning(
            "%s: there is no %s table; its columns will be null", self.name, name
        )
        return STAGING[name].empty(tables.spark)

    def read_inputs(self, tables: Tables) -> dict[str, DataFrame]:
        return {name: self.read_input(tables, name) for name in self.inputs}


# Listed in dependency order.
_MARTS = (
    Mart(
        "mart_titles_enriched",
        titles.titles_enriched,
        required=("basics", "ratings"),
        key=("tconst",),
        document_id=("tconst",),
        guards={
            "basics": titles.latest_per_title,
            "ratings": titles.most_voted_per_title,
        },
    ),
    Mart(
        "mart_movie_credits",
        movies.movie_credits,
        required=("basics", "crew", "principals", "names"),
        optional=("ratings",),
        key=("tconst",),
        document_id=("tconst",),
        outline=movies.movie_credits_outline,
    ),
    Mart(
        "mart_director_credits",
        movies.director_credits,
        required=("basics", "crew", "principals", "names"),
        optional=("ratings",),
        key=("director_nconst", "dop_nconst"),
        document_id=("director_nconst", "IF(dop_nconst <> '', dop_nconst, 'none')"),
    ),
    Mart(
        "mart_episode_enriched",
        episodes.episode_enriched,
        required=("basics", "episodes", "akas"),
        optional=("ratings",),
        key=("episode_tconst",),
        document_id=("episode_tconst",),
    ),
    Mart(
        "mart_episode_credits",
        episodes.episode_credits,
        required=("basics", "episodes", "principals", "crew", "names"),
        optional=("ratings",),
        key=("episode_tconst", "person_nconst", "credit_type", "job", "characters"),
        document_id=(
            "episode_tconst",
            "person_nconst",
            "coalesce(credit_type, '')",
            "coalesce(job, '')",
            "coalesce(characters, '')",
        ),
    ),
    Mart(
        "mart_series_people_rollup",
        episodes.series_people_rollup,
        required=("mart_episode_credits",),
        key=("series_tconst", "person_nconst", "credit_type"),
        document_id=("series_tconst", "person_nconst", "coalesce(credit_type, 'None')"),
        reads={"mart_episode_credits": episodes.ROLLUP_COLUMNS},
    ),
    Mart(
        "mart_series_akas",
        episodes.series_akas,
        required=("mart_episode_enriched", "akas"),
        key=("episode_tconst", "region", "language"),
        document_id=(
            "episode_tconst",
            "IF(region <> '', region, 'na')",
            "IF(language <> '', language, 'na')",
        ),
        reads={"mart_episode_enriched": episodes.LOCALISATION_COLUMNS},
    ),
    Mart(
        "mart_diary_rollup",
        diary.diary_rollup,
        required=("diary",),
        key=("metric_type", "metric_key"),
        document_id=("metric_type", "metric_key"),
    ),
    Mart(
        "mart_movie_matches",
        matches.movie_matches,
        required=("diary", "basics"),
        optional=("ratings",),
        key=("diary_id",),
        document_id=("diary_id",),
    ),
)

MARTS = {mart.name: mart for mart in _MARTS}
