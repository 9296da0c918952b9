"""Parsing, validation and keep-first deduplication rules for each staging table."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from reelmart.functions import cells
from reelmart.operators.dedupe import aggregate_first_per_key, top_n_per_key
from reelmart.operators.joins import union_by_name
from reelmart.operators.sieve import split_duplicate_candidates
from reelmart.session import create_small_dataframe
from reelmart.sources.layouts import LAYOUTS, Layout


@dataclass(frozen=True)
class StagingSpec:
    """Rules for transforming a raw input into a staging table.

    Attributes:
        key: the primary key columns; rows with a null in any of them are rejected. The diary has no key.
        types: the parse rule for each column that is not plain text.
        text: the default parse rule for all other columns.
        must_parse: columns where a present but unparseable value rejects the row instead of becoming null.
        expects_keyless_rows: whether null keys are routine in this dump, so even a strict load tolerates them.
        is_lookup: whether this is a narrow lookup table, mostly joined for one or two columns.
    """

    table: str
    key: tuple[str, ...] = ()
    types: Mapping[str, cells.ParseRule] = field(default_factory=dict)
    text: cells.ParseRule = cells.text
    must_parse: tuple[str, ...] = ()
    expects_keyless_rows: bool = False
    is_lookup: bool = False

    @property
    def layout(self) -> Layout:
        return LAYOUTS[self.table]

    def value(self, column: str) -> str:
        """Return the SQL expression that parses a raw column into its typed value."""
        return self.types.get(column, self.text)(column)

    def accepted(self, raw_df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Return the typed valid rows, including duplicates, with their arrival order and any extra SQL expressions."""
        exprs = [
            *extra_exprs,
            *(f"{self.value(column)} AS {column}" for column in self.layout.cells),
        ]
        return raw_df.filter(
            f"NOT ({' OR '.join(self._faults().values())})"
        ).selectExpr(*_arrival_order_columns(raw_df), *exprs)

    def rejected(self, raw_df: DataFrame) -> DataFrame:
        """Return the raw rows that fail validation, each with its first matching rejection reason."""
        when_clauses = " ".join(
            f"WHEN {condition} THEN '{reason}'"
            for reason, condition in self._faults().items()
        )
        file_name = (
            "file_name"
            if "file_name" in raw_df.columns
            else "string(NULL) AS file_name"
        )
        flagged_df = raw_df.selectExpr(
            file_name,
            "line_no",
            f"CASE {when_clauses} END AS reason",
            *self.layout.cells,
        )
        return flagged_df.filter("reason IS NOT NULL")

    def first_rows(self, valid_df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the earliest row. The diary keeps every entry, with line_no as its ID."""
        order_columns = _arrival_order_columns(valid_df)
        if not self.key:
            return valid_df.withColumnRenamed("line_no", "diary_id")
        if self.is_lookup:
            return aggregate_first_per_key(valid_df, self.key, order_columns)
        return top_n_per_key(valid_df, self.key, order_columns).drop(*order_columns)

    def first_rows_in_place(self, valid_df: DataFrame) -> DataFrame:
        """Like ``first_rows``, for dumps that are cheap to rescan. Most keys are unique, and their rows skip the shuffle."""
        unique_df, candidates_df = split_duplicate_candidates(valid_df, self.key)
        deduplicated_df = self.first_rows(candidates_df)
        return union_by_name(
            [unique_df.select(*deduplicated_df.columns), deduplicated_df]
        )

    def stage(self, raw_df: DataFrame) -> DataFrame:
        """Return the staging table that loading the raw rows into an empty warehouse would produce."""
        return self.first_rows(self.accepted(raw_df))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the staging table's schema."""
        return self.stage(create_small_dataframe(spark, [], self.layout.raw_schema))

    def _faults(self) -> dict[str, str]:
        conditions = {
            f"missing_{column}": f"({self.value(column)} IS NULL)"
            for column in self.key
        }
        for column in self.must_parse:
            conditions[f"unreadable_{column}"] = (
                f"({self.value(column)} IS NULL AND {self.text(column)} IS NOT NULL)"
            )
        return conditions


def _arrival_order_columns(df: DataFrame) -> list[str]:
    """Return the sort columns: file_name and line_no for source files, or the global line_no for archives."""
    return [name for name in ("file_name", "line_no") if name in df.columns]


BASICS = StagingSpec(
    "basics",
    key=("tconst",),
    types={
        "is_adult": cells.integer_flag,
        "start_year": cells.positive_number,
        "end_year": cells.positive_number,
        "runtime_minutes": cells.positive_number,
    },
    must_parse=("is_adult",),
)
RATINGS = StagingSpec(
    "ratings",
    key=("tconst",),
    types={"average_rating": cells.score_out_of_ten, "num_votes": cells.whole_number},
    is_lookup=True,
)
AKAS = StagingSpec(
    "akas",
    key=("title_id", "ordering"),
    types={"ordering": cells.whole_number, "is_original_title": cells.bit_flag},
    expects_keyless_rows=True,
)
NAMES = StagingSpec(
    "names",
    key=("nconst",),
    types={"birth_year": cells.whole_number, "death_year": cells.whole_number},
    is_lookup=True,
)
CREW = StagingSpec("crew", key=("tconst",), is_lookup=True)
EPISODES = StagingSpec(
    "episodes",
    key=("tconst",),
    types={"season_number": cells.whole_number, "episode_number": cells.whole_number},
    expects_keyless_rows=True,
)
PRINCIPALS = StagingSpec(
    "principals",
    key=("tconst", "ordering"),
    types={"ordering": cells.whole_number},
    expects_keyless_rows=True,
)
DIARY = StagingSpec(
    "diary",
    types={
        "entry_date": cells.calendar_date,
        "film_year": cells.whole_number,
        "rating": cells.finite_number,
        "rewatch": cells.yes_flag,
        "watched_date": cells.calendar_date,
    },
    text=cells.filled_text,
    must_parse=("entry_date", "watched_date"),
)

DUMPS = (BASICS, RATINGS, AKAS, NAMES, CREW, EPISODES, PRINCIPALS)
STAGING = {spec.table: spec for spec in (*DUMPS, DIARY)}
