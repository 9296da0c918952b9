"""A versioned table with atomic writes.

Spark writes each batch to a new subdirectory, called a *part*. The write is then committed by a numbered JSON
manifest listing the table's current parts. A job that stops before committing leaves the table unchanged, readers
never see partial writes, and no files are overwritten or deleted. A table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.errors import MissingInputError
from reelmart.operators.dedupe import top_n_per_key
from reelmart.operators.joins import lookup, union_by_name
from reelmart.storage.files import Folder
from reelmart.storage.scratch import write_with_count

# An upserted table is compacted once reads have to merge this many parts.
MAX_UPSERTED_PARTS = 32

# IDs and JSON documents compress much better with Zstandard than with Spark's default, Snappy.
_WRITE_OPTIONS = {"parquet": {"compression": "zstd"}}


@dataclass(frozen=True)
class Part:
    """The output of a single write. ``label`` identifies its source so that replays can be detected."""

    folder: str
    rows: int
    label: str | None = None
    notes: Mapping = field(default_factory=dict)


@dataclass(frozen=True)
class Version:
    """A table snapshot. If ``key`` is set, rows in later parts override earlier rows with the same key."""

    number: int = 0
    schema: dict | None = None
    parts: Sequence[Part] = ()
    key: Sequence[str] = ()


class Table:
    """A versioned table at a given path. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self._versions = Folder(spark, f"{path}/_versions")

    def version(self) -> Version:
        """Return the current version, or version 0 if the table does not exist."""
        manifest_name = self._versions.last_name("[0-9]*.json")
        if manifest_name is None:
            return Version()
        manifest = json.loads(self._versions.read_text(manifest_name))
        return Version(
            **{**manifest, "parts": [Part(**part) for part in manifest["parts"]]}
        )

    def exists(self) -> bool:
        return self.version().number > 0

    def has_rows(self) -> bool:
        return any(part.rows for part in self.version().parts)

    def row_count(self) -> int:
        version = self.version()
        return (
            self.read().count()
            if version.key
            else sum(part.rows for part in version.parts)
        )

    def last_part(self) -> Part | None:
        parts = self.version().parts
        return parts[-1] if parts else None

    def part_labelled(self, label: str | None) -> Part | None:
        return next(
            (part for part in self.version().parts if label and part.label == label),
            None,
        )

    def read(self) -> DataFrame:
        version = self.version()
        if not version.parts:
            raise MissingInputError(f"there is no table at {self.path}")
        if not version.key:
            return self._scan(version, version.parts)
        base_df = self._scan(version, version.parts[:1])
        changes_df = self._scan(version, version.parts[1:])
        unchanged_df = lookup(
            base_df, changes_df.select(*version.key), version.key, "left_anti"
        )
        return self._latest_changes(version).unionByName(unchanged_df)

    def read_part(self, part: Part) -> DataFrame:
        return self._scan(self.version(), [part])

    def replace(self, df: DataFrame, label: str | None = None) -> Part:
        """Replace the table's entire contents with ``df``."""
        return self.publish(self.write_part(df, label), df.schema)

    def append(self, df: DataFrame, label: str | None = None) -> Part:
        """Append rows, skipping the write if a part with this label already exists."""
        version = self.version()
        return self.part_labelled(label) or self.publish(
            self.write_part(df, label), df.schema, version
        )

    def upsert(
        self, df: DataFrame, key: Sequence[str], label: str | None = None
    ) -> Part:
        """Upsert rows by ``key``, which must be unique and non-null in ``df``.

        Only the incoming rows are written (merge-on-read). The write is skipped if its label already exists.
        """
        if existing_part := self.part_labelled(label):
            return existing_part
        if len(self.version().parts) >= MAX_UPSERTED_PARTS:
            self._compact()
        version = self.version()
        part = self.write_part(df, label)
        self._commit(
            version, df.schema, [*version.parts, part], key if version.parts else ()
        )
        return part

    def add_columns(self, schema: StructType) -> None:
        """Add any missing columns from ``schema`` to an existing table. They read as null for existing rows."""
        version = self.version()
        current_schema = (
            StructType.fromJson(version.schema) if version.schema else schema
        )
        new_columns = [
            column for column in schema if column.name not in current_schema.names
        ]
        if new_columns:
            self._commit(
                version,
                StructType([*current_schema, *new_columns]),
                version.parts,
                version.key,
            )

    def write_part(self, df: DataFrame, label: str | None = None) -> Part:
        """Write an uncommitted part, which is invisible to readers until it is published."""
        part_dir = f"part-{uuid.uuid4().hex}"
        options = _WRITE_OPTIONS.get(self.file_format, {})
        return Part(
            part_dir,
            write_with_count(
                df, f"{self.path}/{part_dir}", self.file_format, **options
            ),
            label,
        )

    def publish(
        self, part: Part, schema: StructType, on_top_of: Version | None = None
    ) -> Part:
        """Commit a written part, replacing the table's contents or appending to version ``on_top_of`` if given.

        Appending fails if another job has committed since that version, so two loads cannot insert the same key.
        """
        if on_top_of is None:
            self._commit(self.version(), schema, [part], ())
        else:
            self._commit(on_top_of, schema, [*on_top_of.parts, part], on_top_of.key)
        return part

    def merge(
        self, parts: Sequence[Part], version: Version, order: Sequence[str] = ()
    ) -> None:
        """Compact ``parts`` of an append-only table into one part, which inherits the last one's position and label."""
        df = self._scan(version, parts)
        *earlier_parts, last_part = (part for part in version.parts if part in parts)
        merged_part = self.write_part(
            df.orderBy(*order) if order else df, last_part.label
        )
        updated_parts = [
            merged_part if part == last_part else part
            for part in version.parts
            if part not in earlier_parts
        ]
        self._commit(version, df.schema, updated_parts, ())

    def unused_parts(self) -> list[str]:
        """Return the paths of parts not in the current version: superseded, orphaned or still being written."""
        active_dirs = {part.folder for part in self.version().parts}
        return [
            f"{self.path}/{name}"
            for name in Folder(self.spark, self.path).names("part-*")
            if name not in active_dirs
        ]

    def _latest_changes(self, version: Version) -> DataFrame:
        dfs_newest_first = (
            self._scan(version, [part]) for part in reversed(version.parts[1:])
        )
        changes_df = union_by_name(
            df.withColumn("_age", F.lit(age)) for age, df in enumerate(dfs_newest_first)
        )
        return top_n_per_key(changes_df, version.key, ["_age"]).drop("_age")

    def _compact(self) -> None:
        """Compact the delta parts into one, rewriting the base part only once they reach its row count."""
        version = self.version()
        base_part, *delta_parts = version.parts
        if version.key and sum(part.rows for part in delta_parts) < base_part.rows:
            merged_df = self._latest_changes(version)
            self._commit(
                version,
                merged_df.schema,
                [base_part, self.write_part(merged_df, delta_parts[-1].label)],
                version.key,
            )
        else:
            self.replace(self.read(), version.parts[-1].label)

    def _commit(
        self,
        after: Version,
        schema: StructType,
        parts: Sequence[Part],
        key: Sequence[str],
    ) -> None:
        version = Version(after.number + 1, schema.jsonValue(), parts, key)
        self._versions.create_text(
            f"{version.number:010d}.json", json.dumps(asdict(version))
        )

    def _scan(self, version: Version, parts: Sequence[Part]) -> DataFrame:
        paths = [f"{self.path}/{part.folder}" for part in parts]
        return self.spark.read.load(
            paths, self.file_format, StructType.fromJson(version.schema)
        )
