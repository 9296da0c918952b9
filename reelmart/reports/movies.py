"""Reports on movies and their cast and crew, mostly over ``mart_movie_credits``."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.labels import ROLES, is_movie, rating_bucket
from reelmart.functions.measures import safe_ratio
from reelmart.functions.text import is_non_empty, list_contains, or_empty
from reelmart.marts.movies import role_credits, with_person_name
from reelmart.operators.joins import lookup, union_by_name
from reelmart.operators.ranking import sort_order, rank_top_n
from reelmart.reports.parameters import validate_choice, validate_text
from reelmart.storage.scratch import materialize
from reelmart.storage.warehouse import Tables

NAME_LIST_COLUMNS = tuple(f"{role}_names" for role in ROLES)

# Maps user-facing role names to the prefixes of the mart's list columns.
SEARCH_ROLES = dict(
    zip(
        ("director", "actor", "cinematographer", "editor", "composer"),
        ROLES,
        strict=True,
    )
)


def most_voted(credits: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most voted movies with their rating, cast and crew."""
    movies = credits.select(
        "tconst",
        "primary_title",
        "start_year",
        *NAME_LIST_COLUMNS,
        "average_rating",
        "num_votes",
    )
    ranked = rank_top_n(
        movies, sort_order("-num_votes", "-average_rating", "tconst"), limit
    )
    return ranked.withColumn("rating_bucket", rating_bucket())


def credit_coverage(credits: DataFrame) -> DataFrame:
    """Return one row counting the movies with a credit in each role and those with a rating."""
    has_role = {role: is_non_empty(f"{role}_nconsts") for role in ROLES}
    return credits.agg(
        F.count("*").alias("total_movies"),
        *[
            F.count_if(condition).alias(f"with_{role}")
            for role, condition in has_role.items()
        ],
        F.count_if(has_role["directors"] & has_role["dop"]).alias(
            "with_director_and_dop"
        ),
        F.count("average_rating").alias("with_rating"),
        safe_ratio(F.count_if(has_role["directors"]), F.count("*")).alias(
            "director_share"
        ),
        safe_ratio(F.count_if(has_role["dop"]), F.count("*")).alias("dop_share"),
    )


def credit_completeness(credits: DataFrame) -> DataFrame:
    """Count movies by whether a director and a cinematographer are credited, for a donut chart."""
    return credits.groupBy(
        F.col("directors_nconsts").isNotNull().alias("has_director"),
        F.col("dop_nconsts").isNotNull().alias("has_dop"),
    ).agg(F.count("*").alias("movies"))


def director_pairs(basics: DataFrame, crew: DataFrame, names: DataFrame) -> DataFrame:
    """Explode each movie's director list into one row per raw ID and look up the director's name."""
    movies = basics.filter(is_movie()).join(
        crew.filter(is_non_empty("directors")), "tconst"
    )
    pairs = movies.withColumn("director_nconst", F.explode(F.split("directors", ",")))
    enriched = with_person_name(
        pairs.withColumn("person", F.trim("director_nconst")),
        names,
        "person",
        "director_name",
    )
    return enriched.select(
        "tconst", "primary_title", "director_nconst", "director_name"
    )


def _resolve_role(role: str) -> str:
    return SEARCH_ROLES[validate_choice(role, SEARCH_ROLES, "the role")]


def has_person_credit(role: str, name: str) -> Column:
    """Check whether a movie credits the full name (case-insensitive) in ``role``, one of ``SEARCH_ROLES``."""
    return list_contains(
        f"{_resolve_role(role)}_names", validate_text(name, "the name")
    )


def _find_title_ids_by_person(
    read_table: Callable[[str], DataFrame], searches: Sequence[tuple[str, str]]
) -> DataFrame:
    """Find every candidate tconst for the (role, name) searches in the staging tables, filtering names first."""

    def role_if_name_matches(role: str, name: str) -> Column:
        return F.when(
            list_contains("primary_name", validate_text(name, "the name")),
            _resolve_role(role),
        )

    matched_role = F.explode(
        F.array_compact(
            F.array(*[role_if_name_matches(*search) for search in searches])
        )
    )
    matched_people = materialize(
        read_table("names").select("nconst", matched_role.alias("role")).distinct()
    )

    def find_titles_for_role(role: str) -> DataFrame:
        credits = role_credits(role, read_table("crew"), read_table("principals"))
        return lookup(
            credits, matched_people.filter(F.col("role") == role), "nconst", "left_semi"
        )

    return union_by_name(
        map(find_titles_for_role, {_resolve_role(role) for role, _ in searches})
    )


def get_credits_for_searches(
    tables: Tables, searches: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the ``mart_movie_credits`` rows the searches need, without building credit lists for other movies."""
    return tables.narrowed(
        lambda read_table: _find_title_ids_by_person(read_table, searches)
    )["mart_movie_credits"]


def find_movies_by_person(
    credits: DataFrame, searches: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the movies matching each (role, name) search, oldest first. All searches share one scan."""
    match_exprs = [
        F.when(
            has_person_credit(role, name),
            F.struct(F.lit(role).alias("role"), F.lit(name).alias("name")),
        )
        for role, name in searches
    ]
    matched_movies = credits.withColumn(
        "search", F.explode(F.array(*match_exprs))
    ).filter("search IS NOT NULL")
    return matched_movies.select(
        F.col("search.role").alias("search_role"),
        F.col("search.name").alias("search_name"),
        "tconst",
        or_empty("primary_title"),
        "start_year",
        *map(or_empty, NAME_LIST_COLUMNS),
    ).orderBy(
        sort_order(
            "search_role", "search_name", "start_year", "primary_title", "tconst"
        )
    )


def watched_by_person(
    credits: DataFrame, matches: DataFrame, role: str, name: str
) -> DataFrame:
    """Return a person's movies, each with its diary watch count and last watch date."""
    movies = credits.filter(has_person_credit(role, name))
    watch_stats = matches.groupBy(F.col("matched_tconst").alias("tconst")).agg(
        F.count("*").alias("watches"), F.max("activity_date").alias("last_watch_date")
    )
    return movies.join(watch_stats, "tconst", "left").select(
        "tconst",
        "primary_title",
        "start_year",
        F.col("watches").isNotNull().alias("watched"),
        F.coalesce("watches", F.lit(0)).alias("diary_watches"),
        "last_watch_date",
    )


def watched_per_person(
    roles: DataFrame, matches: DataFrame, names: DataFrame
) -> DataFrame:
    """Return watch counts and average ratings for each person and role with at least one watched movie.

    ``roles`` is the result of ``movie_roles``. Entries are pre-aggregated per movie to avoid join fan-out on
    frequently watched movies with large casts.
    """
    ratings = ("diary_rating", "catalog_rating")
    watch_stats = matches.groupBy(F.col("matched_tconst").alias("tconst")).agg(
        F.count("*").alias("watches"),
        F.max("activity_date").alias("last_watch_date"),
        *[
            F.struct(F.sum(rating).alias("sum"), F.count(rating).alias("count")).alias(
                rating
            )
            for rating in ratings
        ],
    )
    measures = {
        "catalog_movies": F.count("*"),
        "watched_movies": F.count("watches"),
        "diary_watches": F.sum("watches"),
        **{
            f"avg_{rating}": safe_ratio(
                F.sum(f"{rating}.sum"), F.sum(f"{rating}.count")
            )
            for rating in ratings
        },
        "last_watch_date": F.max("last_watch_date"),
    }
    grouped = lookup(roles, watch_stats, "tconst").groupBy("role", "nconst")
    person_stats = grouped.agg(
        *[column.alias(name) for name, column in measures.items()]
    ).filter("watched_movies > 0")
    role = F.coalesce(
        *[
            F.when(F.col("role") == mart_role, label)
            for label, mart_role in SEARCH_ROLES.items()
        ]
    )
    enriched = with_person_name(person_stats, names, "nconst", "person_name")
    return enriched.select(role.alias("role"), "nconst", "person_name", *measures)
