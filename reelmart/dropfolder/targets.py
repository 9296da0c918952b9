"""Storage for the document targets that drop folders are loaded into."""

from pyspark.sql import DataFrame

from reelmart.operators.joins import lookup, union_by_name
from reelmart.session import create_small_dataframe
from reelmart.storage.warehouse import Warehouse

# Name of both the warehouse index holding all targets' documents and the error log of the latest load.
STORE_NAME = "drop_folder"

GENERATION_KEY = ["target", "generation"]
DOCUMENT_KEY = [*GENERATION_KEY, "stored_id"]


class TargetStore:
    """Stores all targets' documents in one table and tracks each target's current generation in another.

    Recreating a target starts a new generation, which avoids rewriting the documents of other targets.
    """

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._documents = warehouse.index(STORE_NAME)
        self._list = warehouse.index(f"{STORE_NAME}_targets")

    def next_load_no(self) -> int:
        """Return the next load number. Only completed loads count, so a retried load reuses its number."""
        return self._list.version().number + 1

    def current(self) -> DataFrame:
        if self._list.exists():
            return self._list.read()
        return create_small_dataframe(
            self._spark, [], "target STRING, generation STRING"
        )

    def stored_keys(self) -> DataFrame | None:
        """Return the document keys written by completed loads, or None if no load has completed."""
        if not self._list.exists():
            return None
        return (
            self._documents.read()
            .filter(f"load_no < {self.next_load_no()}")
            .select(*DOCUMENT_KEY)
        )

    def documents(self) -> DataFrame:
        return lookup(
            self._documents.read(), self.current(), GENERATION_KEY, "left_semi"
        )

    def store(self, docs_df: DataFrame, generations_df: DataFrame) -> None:
        """Upsert the documents by key, then mark the given generations as current."""
        self._documents.upsert(docs_df, DOCUMENT_KEY)
        self._list.replace(
            union_by_name(
                [
                    generations_df,
                    self.current().join(generations_df, "target", "left_anti"),
                ]
            )
        )

    def drop_old_generations(self) -> None:
        """Compact the table by removing old generations once they make up more than half of its rows."""
        current_df = self.documents()
        if 2 * current_df.count() < sum(
            part.rows for part in self._documents.version().parts
        ):
            self._documents.replace(current_df)
