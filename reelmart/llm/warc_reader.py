"""Read ZIP-packaged web archives (WACZ) by byte range, without extracting them.

Packages are passed as a DataFrame with a ``path`` column, as returned by ``write_packages`` or
``shared_files.list_files``. Null paths are ignored and duplicate paths are read once. A corrupt package fails the
job with an error that includes its path.
"""

import gzip
import io
import json
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.llm.frames import adaptive_join, repartition_evenly
from reelmart.llm.shared_files import ByteRangeReader, open_file
from reelmart.llm.warc_records import parse_records
from reelmart.llm.zip_directory import DEFLATED, STORED, Member, list_members
from reelmart.operators.joins import lookup
from reelmart.storage.scratch import materialize

_RANGE_SCHEMA = "path STRING, start BIGINT, length BIGINT"
_RECORD_SCHEMA = """
    record_id STRING, record_type STRING, url STRING, date STRING, page_id BIGINT, refers_to BIGINT,
    payload_bytes BIGINT, payload_digest STRING, payload BINARY
"""
_GZIP_MAGIC = b"\x1f\x8b"
_READ_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20

# Field names for CDX legend letters, and the default column order for an index without a legend.
_CDX_FIELDS = {"a": "url", "k": "digest", "S": "length", "V": "offset", "g": "filename"}
_DEFAULT_CDX_LEGEND = "N b a m s k r M S V g".split()


class _DeflateReader(io.RawIOBase):
    """Streaming decompressor for a deflated ZIP member."""

    def __init__(self, source: ByteRangeReader):
        self._packed = source
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._packed.read(
                _READ_BYTES
            )
            data = self._inflater.decompress(compressed, len(buffer))
            if not (data or compressed or self._inflater.eof):
                raise EOFError("a deflated member is cut off")
        buffer[: len(data)] = data
        return len(data)


@contextmanager
def _open_package(path: str) -> Iterator[pa.NativeFile]:
    try:
        with open_file(path) as file:
            yield file
    except (OSError, EOFError, KeyError, ValueError, zlib.error) as error:
        raise ValueError(f"cannot read the package {path}: {error}") from error


def _decompress_if_gzip(raw: io.RawIOBase) -> io.BufferedIOBase:
    stream = io.BufferedReader(raw, _READ_BYTES)
    return (
        io.BufferedReader(gzip.GzipFile(fileobj=stream))
        if stream.peek(2).startswith(_GZIP_MAGIC)
        else stream
    )


def _warc_members_by_name(members: list[Member]) -> dict[str, Member]:
    """Return the WARC members keyed by file name, which is how indexes refer to them."""
    archives = [
        member for member in members if member.name.endswith((".warc", ".warc.gz"))
    ]
    by_name = {member.name.rpartition("/")[2]: member for member in archives}
    if len(by_name) < len(archives) or any(
        member.method != STORED for member in archives
    ):
        raise ValueError(
            "its WARC files must have different names and be stored without ZIP compression"
        )
    return by_name


def _parse_index_lines(index: io.BufferedIOBase) -> Iterator[dict]:
    """Parse each index line into a dict, from either JSON (CDXJ) or columns in legend order (CDX)."""
    legend = _DEFAULT_CDX_LEGEND
    for line in (raw.decode(errors="replace") for raw in index):
        columns = line.split()
        if not columns or line.startswith("!"):
            continue
        if columns[0] == "CDX":
            legend = columns[1:]
        elif " {" in line:
            yield json.loads(line[line.index(" {") :])
        else:
            yield {
                _CDX_FIELDS.get(letter, letter): value
                for letter, value in zip(legend, columns, strict=True)
            }


def _iter_index_entries(
    file: pa.NativeFile, members: list[Member]
) -> Iterator[tuple[Member, int, dict]]:
    """Yield (archive, offset within the archive, fields) for each entry in a package's indexes."""
    archives = _warc_members_by_name(members)
    for index in (
        member
        for member in members
        if member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    ):
        raw = ByteRangeReader(file, index.start, index.length)
        for entry in _parse_index_lines(
            _decompress_if_gzip(
                _DeflateReader(raw) if index.method == DEFLATED else raw
            )
        ):
            yield archives[entry["filename"].rpartition("/")[2]], int(
                entry["offset"]
            ), entry


def _flat_map(
    df: DataFrame, func: Callable[..., Iterator[tuple]], schema_ddl: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, emitting size-bounded batches to limit memory use."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = pa.struct(to_arrow_schema(schema))

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for result in (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(**row)
        ):
            buffer.append(result)
            buffer_size += sum(
                len(value) if isinstance(value, str | bytes) else 8 for value in result
            )
            if buffer_size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, arrow_type))
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, arrow_type))

    return df.mapInArrow(flat_map_batches, schema)


def _distribute_paths(packages: DataFrame) -> DataFrame:
    return repartition_evenly(
        packages.select("path").dropna().distinct(), rows_per_task=4
    )


def read_index(packages: DataFrame) -> DataFrame:
    """Return one row per index entry: ``url``, ``digest`` and the record's ``path``, ``start`` and ``length``."""

    def read_entries(path: str) -> Iterator[tuple]:
        with _open_package(path) as file:
            for archive, offset, entry in _iter_index_entries(file, list_members(file)):
                yield path, archive.start + offset, int(entry["length"]), entry.get(
                    "url"
                ), entry.get("digest")

    return _flat_map(
        _distribute_paths(packages),
        read_entries,
        f"{_RANGE_SCHEMA}, url STRING, digest STRING",
    )


def fetch_records(ranges: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the records in the given byte ranges, such as rows selected from ``read_index``. No other bytes are read."""

    def read_range(path: str, start: int, length: int) -> Iterator[tuple]:
        with _open_package(path) as file:
            for record in parse_records(
                _decompress_if_gzip(ByteRangeReader(file, start, length))
            ):
                yield record if payloads else record._replace(payload=None)

    records = _flat_map(
        ranges.select("path", "start", "length").dropna(), read_range, _RECORD_SCHEMA
    )
    return records if payloads else records.drop("payload")


def read_records(
    packages: DataFrame, payloads: bool = True, range_bytes: int = 64 << 20
) -> DataFrame:
    """Read every record in the packages, indexed or not, with the schema of ``warc_records.Record``.

    Index offsets are used to split each archive into ranges of about ``range_bytes``, one per task, so a large
    package is read in parallel. An archive without an index is streamed by a single task.
    """

    def plan_splits(path: str) -> Iterator[tuple]:
        with _open_package(path) as file:
            members = list_members(file)
            bounds = {
                archive: {0: 0} for archive in _warc_members_by_name(members).values()
            }
            for archive, offset, _ in _iter_index_entries(file, members):
                bounds[archive][offset // range_bytes] = min(
                    offset, bounds[archive].get(offset // range_bytes, offset)
                )
        for archive, starts in bounds.items():
            for start, stop in pairwise([*sorted(starts.values()), archive.length]):
                yield path, archive.start + start, stop - start

    splits = _flat_map(_distribute_paths(packages), plan_splits, _RANGE_SCHEMA).where(
        F.col("length") > 0
    )
    return fetch_records(repartition_evenly(splits, rows_per_task=1), payloads)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's ``payload`` from a record with the same digest, or null if there is no match.

    Only the revisits and the payloads they reference are joined. The input is scanned three times, so persist
    it first if the packages are on slow storage.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = materialize(records.where(is_revisit).drop("payload"))
    non_revisits = records.where(~is_revisit)
    digests = revisits.select("payload_digest").distinct()
    originals = adaptive_join(
        non_revisits.select("payload_digest", "payload"),
        digests,
        "payload_digest",
        "left_semi",
    )
    return non_revisits.unionByName(
        lookup(revisits, originals.dropDuplicates(["payload_digest"]), "payload_digest")
    )
