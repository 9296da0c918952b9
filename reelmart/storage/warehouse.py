"""Warehouse directory layout."""

import re
from collections.abc import Callable, Iterable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from reelmart.storage.files import Folder
from reelmart.storage.scratch import scratch_path
from reelmart.storage.table import Table

_TABLE_AREAS = ("tables", "quarantine", "indexes", "extracts", "logs")

# Takes a function that reads staging tables by name (possibly not yet deduplicated) and returns tconst values.
TitleFinder = Callable[[Callable[[str], DataFrame]], DataFrame]


class Tables(Protocol):
    """Access to staging tables and marts by name, whether persisted or computed on demand."""

    spark: SparkSession

    def __getitem__(self, name: str) -> DataFrame: ...

    def __contains__(self, name: str) -> bool: ...

    def has_rows(self, name: str) -> bool: ...

    def for_titles(self, name: str, titles_df: DataFrame) -> DataFrame:
        """Return a ``tconst``-keyed mart for a small set of titles, which is much cheaper than the full mart."""

    def narrowed(self, find_titles: TitleFinder) -> "Tables":
        """Return tables that are correct for the titles selected by ``find_titles`` but may omit all others."""

    def outline(self, name: str) -> DataFrame:
        """Return a mart for callers that only check whether its ID arrays are null, empty or non-empty."""

    def keep(self, name: str, columns: Sequence[str] = ("*",)) -> None:
        """Hint that a table will be read several times and that only ``columns`` are needed."""


class Warehouse:
    """A directory on shared storage that holds all job output."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Return the warehouse at ``root``, defaulting to a new one in the shared scratch directory."""
        return cls(spark, root or scratch_path(spark, "warehouse"))

    def exists(self) -> bool:
        return Folder(self.spark, self.root).has("tables")

    def path(self, area: str, name: str) -> str:
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
            raise ValueError(f"malformed table name: {name!r}")
        return f"{self.root}/{area}/{name}"

    def table(self, name: str) -> Table:
        """Return a staging table or mart."""
        return Table(self.spark, self.path("tables", name))

    def quarantine(self, name: str) -> Table:
        """Return the table of raw rows rejected while loading a staging table, with their rejection reasons."""
        return Table(self.spark, self.path("quarantine", name))

    def index(self, name: str) -> Table:
        """Return a table of keyed JSON documents ready for search indexing."""
        return Table(self.spark, self.path("indexes", name))

    def extract(self, name: str) -> Table:
        """Return the result table of a saved search or a check."""
        return Table(self.spark, self.path("extracts", name))

    def log(self, name: str) -> Table:
        """Return a log table stored as JSON Lines."""
        return Table(self.spark, self.path("logs", name), "json")

    def unused_parts(self) -> list[str]:
        """Return the paths of unreferenced parts. They are safe to delete only while no job is running."""
        area_dirs = (Folder(self.spark, f"{self.root}/{area}") for area in _TABLE_AREAS)
        tables = (
            Table(self.spark, f"{area_dir.path}/{name}")
            for area_dir in area_dirs
            for name in area_dir.names("*")
        )
        return [path for table in tables for path in table.unused_parts()]

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()

    def __contains__(self, name: str) -> bool:
        return self.table(name).exists()

    def has_rows(self, name: str) -> bool:
        return self.table(name).has_rows()

    def for_titles(self, name: str, titles_df: DataFrame) -> DataFrame:
        return self[name].join(titles_df, "tconst", "left_semi")

    def narrowed(self, find_titles: TitleFinder) -> "Warehouse":
        """Return ``self``, since filtering a persisted mart is cheaper than finding the titles first."""
        return self

    def outline(self, name: str) -> DataFrame:
        return self[name]

    def keep(self, name: str, columns: Sequence[str] = ("*",)) -> None:
        """Do nothing, since persisted tables are already cheap to re-read."""

    def state_of(self, table_names: Iterable[str]) -> str:
        """Return a version fingerprint that changes with every write to any of the given tables."""
        return ", ".join(
            f"{name} v{self.table(name).version().number}" for name in table_names
        )
