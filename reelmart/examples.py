"""Example jobs with parameters preset for the sample catalogue. Use them to explore the library or as templates.

No other module depends on these values. The SQL definitions of these jobs use the same values.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmart.network import queries as network
from reelmart.plans.tables import open_tables
from reelmart.quality import queries as quality
from reelmart.reports import movies
from reelmart.reports import queries as reports

SERIES = "Harbour of Velmora"
FILM = "The Quillmere Lantern"
GENRE = "Sci-Fi"
VIEWING_YEAR = 2024
RELEASE_YEAR = 1999

DIRECTOR = "Ilvane Drossmarek"
DIRECTOR_ID = "nm90000004"
PEOPLE = (
    ("director", DIRECTOR),
    ("actor", "Orsolo Vantrebek"),
    ("cinematographer", "Tevrin Oskaldine"),
)

# No job builds mart_awards; it is included to show how a missing table is reported.
MIN_ROW_COUNTS = {"mart_titles_enriched": 1000, "ratings": 5000, "mart_awards": 1}


def movies_by_person(spark: SparkSession, location: str) -> DataFrame:
    """Run three person searches with a single scan of the credits."""
    return movies.find_movies_by_person(
        movies.get_credits_for_searches(open_tables(spark, location), PEOPLE), PEOPLE
    )


def person_movies_watched(spark: SparkSession, location: str) -> DataFrame:
    return reports.person_movies_watched(spark, location, DIRECTOR)


def recommendation_pool(spark: SparkSession, location: str) -> DataFrame:
    return reports.recommendation_pool(spark, location, genre=GENRE)


def series_spotlight_people(spark: SparkSession, location: str) -> DataFrame:
    return reports.series_spotlight_people(spark, location, SERIES)


def series_spotlight_episodes(spark: SparkSession, location: str) -> DataFrame:
    return reports.series_spotlight_episodes(spark, location, SERIES)


def diary_year_overview(spark: SparkSession, location: str) -> DataFrame:
    return reports.diary_year_overview(spark, location, VIEWING_YEAR)


def diary_monthly(spark: SparkSession, location: str) -> DataFrame:
    return reports.diary_monthly(spark, location, VIEWING_YEAR)


def diary_recent_entries(spark: SparkSession, location: str) -> DataFrame:
    return reports.diary_recent_entries(spark, location, VIEWING_YEAR, RELEASE_YEAR)


def diary_movie_entries(spark: SparkSession, location: str) -> DataFrame:
    return reports.diary_movie_entries(spark, location, FILM)


def film_year_entries(spark: SparkSession, location: str) -> DataFrame:
    return reports.film_year_entries(spark, location, RELEASE_YEAR)


def validate_row_thresholds(spark: SparkSession, location: str) -> DataFrame:
    return quality.validate_row_thresholds(spark, location, minimums=MIN_ROW_COUNTS)


def collaboration_distance(spark: SparkSession, location: str) -> DataFrame:
    return network.collaboration_distance(spark, location, DIRECTOR_ID)
