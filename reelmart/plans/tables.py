"""A common interface to staging tables and marts, whether or not a warehouse has been built."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmart.errors import MissingInputError
from reelmart.marts.build import require_non_empty_tables
from reelmart.marts.catalog import MARTS
from reelmart.operators.joins import lookup
from reelmart.sources.inputs import Inputs
from reelmart.staging.rules import STAGING
from reelmart.storage.scratch import materialize
from reelmart.storage.warehouse import Tables, TitleFinder, Warehouse


class DerivedTables:
    """Staging tables and marts as lazy query plans over raw inputs, for ad hoc queries.

    Spark prunes any mart columns and joins that a query does not use.
    """

    def __init__(
        self,
        inputs: Inputs,
        without: Collection[str] = (),
        titles: DataFrame | None = None,
    ):
        self.spark = inputs.spark
        self._inputs = inputs
        self._without = without
        self._titles = titles
        self._accepted: dict[str, DataFrame] = {}
        self._plans: dict[str, DataFrame] = {}

    def __contains__(self, name: str) -> bool:
        if name in MARTS:
            return all(table in self for table in MARTS[name].required)
        return name in STAGING and name not in self._without and name in self._inputs

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._plans:
            if name in MARTS:
                self._plans[name] = MARTS[name].transform(
                    *MARTS[name].read_inputs(self).values()
                )
            else:
                self._plans[name] = self._staged(name)
        return self._plans[name]

    def has_rows(self, name: str) -> bool:
        if name not in self:
            return False
        if name in STAGING:
            return not self._accepted_rows(name).isEmpty()
        require_non_empty_tables(self, MARTS[name].required, name)
        return not self[name].isEmpty()

    def for_titles(self, name: str, titles: DataFrame) -> DataFrame:
        return self._only(titles)[name]

    def narrowed(self, find_titles: TitleFinder) -> "DerivedTables":
        return self._only(
            materialize(find_titles(self._accepted_rows).select("tconst").distinct())
        )

    def outline(self, name: str) -> DataFrame:
        mart = MARTS[name]
        return (
            mart.outline(*mart.read_inputs(self).values())
            if mart.outline
            else self[name]
        )

    def keep(self, name: str, columns: Sequence[str] = ("*",)) -> None:
        self._plans[name] = materialize(self[name].select(*columns), compression="zstd")

    def _only(self, titles: DataFrame) -> "DerivedTables":
        """Return the tables restricted to ``titles``. Raw rows are filtered on read, before any shuffle."""
        tables = DerivedTables(self._inputs, self._without, titles)
        tables._accepted = self._accepted
        return tables

    def _staged(self, name: str) -> DataFrame:
        """Deduplicate valid rows. Downstream joins can reuse a shuffle on a single-column key, but not a composite one."""
        spec = STAGING[name]
        valid_df = self._accepted_rows(name)
        if len(spec.key) > 1 and self._titles is None:
            return spec.first_rows_in_place(valid_df)
        return spec.first_rows(valid_df)

    def _accepted_rows(self, name: str) -> DataFrame:
        if name in self._without:
            raise MissingInputError(f"there is no {name} table")
        if name not in self._accepted:
            self._accepted[name] = STAGING[name].accepted(self._inputs.raw(name))
        df = self._accepted[name]
        if self._titles is not None and "tconst" in df.columns:
            return lookup(df, self._titles, "tconst", "left_semi")
        return df


def open_tables(spark: SparkSession, location: str) -> Tables:
    """Return the stored tables if ``location`` is a warehouse, otherwise derive them from its raw inputs."""
    warehouse = Warehouse(spark, location)
    return warehouse if warehouse.exists() else DerivedTables(Inputs(spark, location))


def output_warehouse(tables: Tables, root: str | None) -> Warehouse:
    """Return the warehouse to write to: ``root`` if given, else ``tables`` if it is a warehouse, else a scratch one."""
    return (
        tables
        if root is None and isinstance(tables, Warehouse)
        else Warehouse.at(tables.spark, root)
    )
