"""Shared catalogue definitions: title types, rating buckets, eras and cast and crew roles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SERIES_TYPES = ("tvSeries", "tvMiniSeries")

# Maps each role to its credit categories and an optional keyword to match in the job description.
CREDITED_ROLES = {
    "actors": (("actor", "actress"), None),
    "dop": (
        ("cinematographer", "director of photography", "director_of_photography"),
        "director of photography",
    ),
    "editor": (("editor",), "editor"),
    "composer": (("composer",), "composer"),
}

# Directors come from the crew lists; all other roles come from the credits.
ROLES = ("directors", *CREDITED_ROLES)


def is_movie() -> Column:
    return F.col("title_type") == "movie"


def is_series() -> Column:
    return F.col("title_type").isin(*SERIES_TYPES)


def matches_role(role: str) -> Column:
    """Check whether a credit matches the given role in ``CREDITED_ROLES``. A credit can match several roles."""
    categories, job_keyword = CREDITED_ROLES[role]
    matches_category = F.col("category").isin(*categories)
    return (
        matches_category | F.lower("job").contains(job_keyword)
        if job_keyword
        else matches_category
    )


def rating_bucket() -> Column:
    return F.expr("""CASE
        WHEN average_rating IS NULL THEN 'unrated'
        WHEN average_rating < 4 THEN 'poor'
        WHEN average_rating < 6 THEN 'average'
        WHEN average_rating < 8 THEN 'good'
        ELSE 'excellent' END""")


def era() -> Column:
    """Bucket a title's start year into an era; null if the year is unknown."""
    return F.expr("""CASE
        WHEN start_year < 1950 THEN 'pre-1950'
        WHEN start_year < 1980 THEN '1950s-1970s'
        WHEN start_year < 2000 THEN '1980s-1990s'
        WHEN start_year < 2010 THEN '2000s'
        WHEN start_year < 2020 THEN '2010s'
        WHEN start_year >= 2020 THEN '2020s+' END""")


def activity_date() -> Column:
    """Return a diary entry's watched date, falling back to the date it was logged."""
    return F.coalesce("watched_date", "entry_date")
