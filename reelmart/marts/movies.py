"""Marts for movie credits."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.labels import CREDITED_ROLES, ROLES, matches_role, is_movie
from reelmart.functions.measures import safe_ratio, concat_sorted_distinct, total
from reelmart.functions.text import explode_list, is_non_empty
from reelmart.operators.joins import lookup, union_by_name, pad_missing_keys
from reelmart.operators.sieve import prefilter_by_keys


def with_person_name(
    df: DataFrame, names: DataFrame, id_column: str, name_column: str
) -> DataFrame:
    """Add the name of the person in ``id_column``, or null if unknown. Handles skewed person ids."""
    people = names.select(
        F.col("nconst").alias(id_column), F.col("primary_name").alias(name_column)
    )
    return lookup(df, people, id_column)


def _director_credits(crew: DataFrame) -> DataFrame:
    return explode_list(crew, "directors", "nconst").selectExpr(
        "tconst", "nconst", "true AS directors"
    )


def _principal_credits(principals: DataFrame) -> DataFrame:
    """Return credits matching any of ``CREDITED_ROLES``, with a flag per role so that one scan covers all roles."""
    flagged = principals.select(
        "tconst", "nconst", *[matches_role(role).alias(role) for role in CREDITED_ROLES]
    )
    return flagged.filter(
        F.col("nconst").isNotNull() & reduce(or_, map(F.col, CREDITED_ROLES))
    )


def _prefilter_movies(df: DataFrame, basics: DataFrame) -> DataFrame:
    """Drop most non-movie rows early. The filter is approximate; a later join to movies drops the rest."""
    return prefilter_by_keys(df, ["tconst"], basics.filter(is_movie()).select("tconst"))


def _filter_movie_credits(credits: DataFrame, basics: DataFrame) -> DataFrame:
    return lookup(
        _prefilter_movies(credits, basics),
        basics.filter(is_movie()).select("tconst"),
        "tconst",
        "left_semi",
    )


def movie_people(
    basics: DataFrame, crew: DataFrame, principals: DataFrame
) -> DataFrame:
    """Return the movie and person ids of every credit in one of the five roles."""
    return _filter_movie_credits(
        union_by_name([_director_credits(crew), _principal_credits(principals)]), basics
    ).select("tconst", "nconst")


def movie_roles(basics: DataFrame, crew: DataFrame, principals: DataFrame) -> DataFrame:
    """Return distinct (movie, person, role) rows for ``ROLES``, excluding credits without a person id."""
    credits = _filter_movie_credits(
        union_by_name([_director_credits(crew), _principal_credits(principals)]).filter(
            is_non_empty("nconst")
        ),
        basics,
    )
    matched_roles = F.array_compact(
        F.array(*[F.when(F.col(role), role) for role in ROLES])
    )
    return credits.select(
        "tconst", "nconst", F.explode(matched_roles).alias("role")
    ).distinct()


def role_credits(role: str, crew: DataFrame, principals: DataFrame) -> DataFrame:
    """Return the title and person ids of every credit for ``role`` (one of ``ROLES``), across all title types."""
    return (
        _director_credits(crew)
        if role == "directors"
        else principals.filter(matches_role(role))
    ).select("tconst", "nconst")


def movie_credits(
    basics: DataFrame,
    crew: DataFrame,
    principals: DataFrame,
    names: DataFrame,
    ratings: DataFrame,
) -> DataFrame:
    """Return each movie with its rating and, per role, lists of person ids and names.

    The lists are deduplicated and sorted independently, so ids and names do not align by position. Directors
    are aggregated separately so that director-only queries do not scan ``principals``.
    """

    def aggregate_role_lists(credits: DataFrame, roles: Iterable[str]) -> DataFrame:
        people = with_person_name(
            _filter_movie_credits(credits, basics), names, "nconst", "name"
        )
        agg_exprs = [
            concat_sorted_distinct(
                F.expr(f"IF({role}, {column}, NULL)"), separator
            ).alias(f"{role}_{column}s")
            for role in roles
            for column, separator in (("nconst", ","), ("name", ", "))
        ]
        return people.groupBy("tconst").agg(*agg_exprs)

    return (
        basics.filter(is_movie())
        .select("tconst", "primary_title", "original_title", "start_year")
        .join(
            aggregate_role_lists(_director_credits(crew), ["directors"]),
            "tconst",
            "left",
        )
        .join(
            aggregate_role_lists(_principal_credits(principals), CREDITED_ROLES),
            "tconst",
            "left",
        )
        .join(ratings, "tconst", "left")
    )


def movie_credits_outline(
    basics: DataFrame,
    crew: DataFrame,
    principals: DataFrame,
    _names: DataFrame,
    ratings: DataFrame,
) -> DataFrame:
    """Return ``movie_credits`` without names and with only the maximum id per role, to avoid collecting lists."""

    def aggregate_max_ids(credits: DataFrame, roles: Iterable[str]) -> DataFrame:
        agg_exprs = [
            F.expr(f"max(IF({role}, nconst, NULL)) AS {role}_nconsts") for role in roles
        ]
        return credits.groupBy("tconst").agg(*agg_exprs)

    return (
        basics.filter(is_movie())
        .select("tconst", "primary_title", "original_title", "start_year")
        .join(
            aggregate_max_ids(_director_credits(crew), ["directors"]), "tconst", "left"
        )
        .join(
            aggregate_max_ids(_principal_credits(principals), CREDITED_ROLES),
            "tconst",
            "left",
        )
        .join(ratings, "tconst", "left")
    )


def director_credits(
    basics: DataFrame,
    crew: DataFrame,
    principals: DataFrame,
    names: DataFrame,
    ratings: DataFrame,
) -> DataFrame:
    """Aggregate movies by director and cinematographer. The cinematographer is null if none is credited.

    A movie counts once per pair, so summing a director's rows counts it once per cinematographer.
    If a director is listed twice on a movie, it has double weight in the average rating and vote total.
    """
    crew = _prefilter_movies(crew, basics)
    ratings = _prefilter_movies(ratings, basics)
    movies = (
        basics.filter(is_movie()).join(crew, "tconst").join(ratings, "tconst", "left")
    )
    movie_directors = (
        explode_list(movies, "directors", "director_nconst")
        .groupBy(
            "tconst", "director_nconst", "start_year", "average_rating", "num_votes"
        )
        .agg(F.count("*").alias("listings"))
    )
    dop_credits = principals.filter(matches_role("dop")).select(
        "tconst", F.col("nconst").alias("dop_nconst")
    )
    movie_dops = pad_missing_keys(
        _filter_movie_credits(dop_credits, basics).distinct(),
        basics.filter(is_movie()).select("tconst"),
    )

    listings = F.col("listings")
    rating = F.col("average_rating")
    measures = {
        "movie_count": F.count("*"),
        "avg_rating": safe_ratio(
            F.sum(rating * listings), F.sum(F.when(rating.isNotNull(), listings))
        ),
        "total_votes": total(F.col("num_votes") * listings),
        "first_movie_year": F.min("start_year"),
        "last_movie_year": F.max("start_year"),
    }
    pairs = (
        lookup(movie_dops, movie_directors, "tconst", "inner")
        .groupBy("director_nconst", "dop_nconst")
        .agg(*[column.alias(name) for name, column in measures.items()])
    )
    with_names = with_person_name(pairs, names, "director_nconst", "director_name")
    with_names = with_person_name(with_names, names, "dop_nconst", "dop_name")
    return with_names.select(
        "director_nconst", "director_name", "dop_nconst", "dop_name", *measures
    )
