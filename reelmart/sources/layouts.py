"""File name patterns and column layouts for the eight inputs."""

from collections.abc import Iterable
from dataclasses import dataclass

from reelmart.errors import MissingColumnsError


@dataclass(frozen=True)
class Layout:
    """File layout of an input. ``header`` lists the source column names for ``cells``, in the same order."""

    table: str
    file_stem: str
    extension: str
    cells: tuple[str, ...]
    header: tuple[str, ...]
    arrival_columns: str

    @property
    def file_patterns(self) -> tuple[str, str]:
        return (
            f"{self.file_stem}.{self.extension}",
            f"{self.file_stem}.*.{self.extension}",
        )

    @property
    def raw_table(self) -> str:
        return f"raw_{self.table}"

    @property
    def raw_schema(self) -> str:
        """DDL schema of the raw table: the arrival columns, then every source column as a string."""
        return ", ".join(
            [self.arrival_columns, *(f"{column} STRING" for column in self.cells)]
        )


def _camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


def _build_dump_layout(table: str, file_stem: str, columns: str) -> Layout:
    column_names = tuple(columns.split())
    header = tuple(map(_camel_case, column_names))
    return Layout(
        table, file_stem, "tsv", column_names, header, "line_no BIGINT, dump_date DATE"
    )


DUMP_LAYOUTS = (
    _build_dump_layout(
        "basics",
        "title.basics",
        "tconst title_type primary_title original_title is_adult start_year end_year runtime_minutes genres",
    ),
    _build_dump_layout("ratings", "title.ratings", "tconst average_rating num_votes"),
    _build_dump_layout(
        "akas",
        "title.akas",
        "title_id ordering title region language types attributes is_original_title",
    ),
    _build_dump_layout(
        "names",
        "name.basics",
        "nconst primary_name birth_year death_year primary_profession known_for_titles",
    ),
    _build_dump_layout("crew", "title.crew", "tconst directors writers"),
    _build_dump_layout(
        "episodes", "title.episode", "tconst parent_tconst season_number episode_number"
    ),
    _build_dump_layout(
        "principals",
        "title.principals",
        "tconst ordering nconst category job characters",
    ),
)

DIARY_LAYOUT = Layout(
    table="diary",
    file_stem="diary",
    extension="csv",
    cells=(
        "entry_date",
        "film_name",
        "film_year",
        "entry_uri",
        "rating",
        "rewatch",
        "tags",
        "watched_date",
    ),
    header=("Date", "Name", "Year", "URI", "Rating", "Rewatch", "Tags", "Watched Date"),
    arrival_columns="line_no BIGINT",
)

LAYOUTS = {layout.table: layout for layout in (*DUMP_LAYOUTS, DIARY_LAYOUT)}


def require_columns(
    source: str, actual_columns: Iterable[str], required_columns: Iterable[str]
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns that are missing."""
    if missing := sorted(set(required_columns) - set(actual_columns)):
        raise MissingColumnsError(source, missing)
