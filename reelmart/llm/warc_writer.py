"""Write pages as ZIP-packaged web archives with a WACZ-style layout: a ZIP-stored WARC file and its CDXJ index."""

import gzip
import hashlib
import json
import re
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.frames import adaptive_join
from reelmart.llm.shared_files import create_file, qualify_path, write_manifest
from reelmart.llm.warc_records import format_record, payload_digest, target_uri

_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"


def _surt_key(uri: str) -> str:
    """Convert a URI to the SURT form used as the index sort key, e.g. ``com,example)/page``."""
    host, _, path = uri.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"


def _write_package(
    pages: Iterator[tuple], output_dir: str, date: str, package_bytes: int
) -> dict:
    """Write pages to one package until it is full. Each record is gzipped separately to allow random access."""
    path, file = create_file(output_dir, ".wacz")
    lines, offset, checksum, timestamp = (
        [],
        0,
        hashlib.sha256(),
        re.sub(r"\D", "", date),
    )
    with file, zipfile.ZipFile(file, "w") as package:
        with package.open(_ARCHIVE, "w", force_zip64=True) as archive:
            for page_id, url, payload, refers_to in pages:
                uri, digest = target_uri(url), payload_digest(payload)
                record = gzip.compress(
                    format_record(page_id, uri, date, payload, digest, refers_to),
                    3,
                    mtime=0,
                )
                archive.write(record)
                checksum.update(record)
                location = {
                    "filename": _ARCHIVE.rpartition("/")[2],
                    "offset": offset,
                    "length": len(record),
                }
                lines.append(
                    f"{_surt_key(uri)} {timestamp} {json.dumps({'url': uri, 'digest': digest, **location})}\n"
                )
                offset += len(record)
                if offset >= package_bytes:
                    break
        index = "".join(sorted(lines)).encode()
        package.writestr(_INDEX, index, zipfile.ZIP_DEFLATED)
        resources = [
            {
                "name": name.rpartition("/")[2],
                "path": name,
                "hash": f"sha256:{hasher.hexdigest()}",
                "bytes": size,
            }
            for name, hasher, size in (
                (_ARCHIVE, checksum, offset),
                (_INDEX, hashlib.sha256(index), len(index)),
            )
        ]
        package.writestr(
            "datapackage.json",
            json.dumps({"profile": "data-package", "resources": resources}),
        )
    return {"path": path, "n_records": len(lines)}


def write_packages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    package_bytes: int = 128 << 20,
) -> DataFrame:
    """Write a record per row (page_id, url, html) to a new shared directory; return each package's path and n_records.

    The payload is the full html in UTF-8, with null treated as empty. Identical payloads are deduplicated: the
    smallest page_id is written as a response and the rest as revisits of it. Duplicates of that ID and rows with a
    null ID are also written as responses. A null or empty URL is written as ``about:blank``. Other columns are
    ignored, and empty input produces no packages. A page is never split, even if its package exceeds
    ``package_bytes`` as a result.
    """
    output_dir = qualify_path(pages.sparkSession, output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    id_ranges = df.groupBy("content").agg(
        F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")
    )
    joined_df = adaptive_join(
        df, id_ranges.filter("first_id < last_id").drop("last_id"), "content"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = (
            page
            for batch in batches
            for page in zip(*batch.to_pydict().values(), strict=True)
        )
        for first_page in page_iter:
            package = _write_package(
                chain([first_page], page_iter),
                f"{output_dir}/packages",
                date,
                package_bytes,
            )
            yield pa.RecordBatch.from_pylist([package])

    records = joined_df.selectExpr(
        "page_id",
        "url",
        "payload",
        "if(first_id < page_id, first_id, NULL) AS refers_to",
    )
    return write_manifest(
        records.mapInArrow(write_partition, "path STRING, n_records BIGINT"), output_dir
    )
