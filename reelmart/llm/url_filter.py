"""URL filtering with host and path allow/block rules, looked up in memory-mapped digest arrays.

Spark sorts the rules and writes the arrays; each executor then keeps one copy on local disk. Pages are not
shuffled, so host skew is not a problem. An index too large to copy stays in shared storage, and the lookup keys
are shuffled to its shards instead.
"""

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.batches import map_texts
from reelmart.llm.digest_array import DigestArray, hash_keys, write_digest_array
from reelmart.llm.frames import with_struct_fields
from reelmart.llm.shared_files import (
    as_uri,
    create_file,
    open_file,
    qualify_path,
    read_manifest,
    write_manifest,
)
from reelmart.operators.joins import lookup
from reelmart.storage.scratch import materialize

VERDICTS = ("allow", "block")

_SHARD_SCHEMA = "path STRING, bytes BIGINT, lowest BIGINT, highest BIGINT, max_labels INT, path_lengths ARRAY<INT>"
_VERDICT_SCHEMA = "rule STRING, verdict STRING"


def _lower_ascii(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def write_rule_index(
    rules: DataFrame, index_dir: str, rules_per_shard: int = 1_000_000
) -> None:
    """Write rules (``verdict``, ``host``, ``path``) as a sharded index to a new directory in shared storage.

    A null or empty path matches every path; other paths get a leading slash if it is missing. Rules without a host
    or a valid verdict (allow or block) are ignored. If duplicate rules conflict, block takes precedence.
    """
    index_dir = qualify_path(rules.sparkSession, index_dir)
    path = F.regexp_replace(F.coalesce("path", F.lit("")), "^(?=[^/])", "/")
    entries = (
        rules.filter(F.col("verdict").isin(*VERDICTS) & F.col("host").rlike("^[^/]+$"))
        .groupBy(_lower_ascii("host").alias("host"), path.alias("path"))
        .agg(F.max(F.col("verdict") == "block").cast("int").alias("value"))
        .selectExpr(
            "xxhash64(host || path) AS digest",
            "host || path AS key",
            "value",
            "size(split(host, '[.]')) AS labels",
            "length(path) AS path_length",
        )
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        shard = pa.Table.from_batches(batches)
        file_path, file = create_file(f"{index_dir}/shards", ".digests")
        with file:
            write_digest_array(file, shard)
            size = file.tell()
        digests, labels, lengths = (
            shard[name].to_numpy() for name in ("digest", "labels", "path_length")
        )
        stats = [
            file_path,
            size,
            digests[0],
            digests[-1],
            labels.max(),
            np.unique(lengths),
        ]
        yield pa.record_batch(
            [[stat] for stat in stats],
            [column.split()[0] for column in _SHARD_SCHEMA.split(",")],
        )

    shards = entries.repartitionByRange(
        max(math.ceil(rules.count() / rules_per_shard), 1), "digest"
    )
    write_manifest(
        shards.sortWithinPartitions("digest").mapInArrow(write_shard, _SHARD_SCHEMA),
        index_dir,
    )


def _open_local_shard(path: str) -> DigestArray:
    return DigestArray(SparkFiles.get(path.rpartition("/")[2]))


def _fetch_shard(path: str) -> DigestArray:
    with open_file(path) as file:
        return DigestArray(file.read_buffer())


@dataclass(frozen=True)
class RuleIndex:
    """Index metadata: shard files and digest ranges, max host depth, path lengths and whether executors have a copy."""

    shards: tuple[tuple[int, int, str], ...]
    max_labels: int
    path_lengths: tuple[int, ...]
    copied: bool

    @staticmethod
    def load(
        spark: SparkSession, index_dir: str, max_bytes: int = 16 << 30
    ) -> "RuleIndex":
        """Load the index, copying it to every executor if it fits in ``max_bytes`` (about 300M rules by default)."""
        shards = read_manifest(spark, index_dir).collect()
        if copied := sum(shard.bytes for shard in shards) <= max_bytes:
            for shard in shards:
                spark.sparkContext.addFile(as_uri(shard.path))
        return RuleIndex(
            tuple(
                sorted((shard.lowest, shard.highest, shard.path) for shard in shards)
            ),
            max((shard.max_labels for shard in shards), default=0),
            tuple(
                sorted({length for shard in shards for length in shard.path_lengths})
            ),
            copied,
        )

    def possible_rules(self, address: str) -> list[bytes]:
        """Return the candidate rule keys for a host and path, highest precedence first."""
        host, slash, rest = address.partition("/")
        labels = host.rsplit(".", self.max_labels)
        path = slash + rest
        host_suffixes = [
            ".".join(labels[-count:])
            for count in range(min(len(labels), self.max_labels), 0, -1)
        ]
        rules = [
            suffix + path[:n]
            for suffix in host_suffixes
            for n in self.path_lengths
            if n <= len(path)
        ]
        return [rule.encode() for rule in sorted(rules, key=len, reverse=True)]

    def find(
        self,
        digests: np.ndarray,
        keys: pa.Array,
        open_shard: Callable[[str], DigestArray],
    ) -> np.ndarray:
        """Return each key's index in ``VERDICTS``, or -1. Only shards that could contain a key are opened, in order."""
        verdicts = np.full(len(digests), -1)
        for min_digest, max_digest, path in self.shards:
            if len(
                in_range := np.flatnonzero(
                    (min_digest <= digests) & (digests <= max_digest)
                )
            ):
                verdicts[in_range] = open_shard(path).find(
                    digests[in_range], keys.take(in_range)
                )
        return verdicts

    def best_rules(self, addresses: pa.Array) -> pa.Array:
        """Return the best matching ``rule`` and its ``verdict`` for each host and path, or nulls if none matches."""
        candidates = [self.possible_rules(address) for address in addresses.to_pylist()]
        flat_rules = [rule for rules in candidates for rule in rules]
        keys = pa.array(flat_rules, pa.large_binary())
        verdicts = self.find(hash_keys(flat_rules), keys, _open_local_shard)

        hits = np.flatnonzero(verdicts >= 0)
        first_hit = np.full(len(candidates), len(flat_rules))
        np.minimum.at(
            first_hit,
            np.repeat(np.arange(len(candidates)), list(map(len, candidates)))[hits],
            hits,
        )
        best_idx = pa.array(first_hit, mask=first_hit == len(flat_rules))
        columns = [
            keys.take(best_idx).cast(pa.string()),
            pa.array(VERDICTS).take(pa.array(verdicts).take(best_idx)),
        ]
        return pa.StructArray.from_arrays(columns, ["rule", "verdict"])


def _best_rules_by_shuffle(addresses: DataFrame, index: RuleIndex) -> DataFrame:
    """Return the ``best`` rule and its verdict for each matched ``address``, reading shards from shared storage.

    Candidate rules are deduplicated across addresses, so each is looked up once. Lookup keys are sorted by digest,
    so a task reads only a few shards and keeps one in memory at a time.
    """

    def get_candidate_rules(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(index.possible_rules, batch.to_pylist()), pa.list_(pa.string())
        )

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fetch_cached = lru_cache(maxsize=1)(_fetch_shard)
        for batch in batches:
            verdicts = index.find(
                batch["digest"].to_numpy(),
                batch["rule"].cast(pa.large_binary()),
                fetch_cached,
            )
            hits = np.flatnonzero(verdicts >= 0)
            columns = [
                batch["rule"].take(hits),
                pa.array(VERDICTS).take(verdicts[hits]),
            ]
            yield pa.record_batch(columns, ["rule", "verdict"])

    ranked_rules = F.posexplode(
        map_texts("address", get_candidate_rules, "ARRAY<STRING>")
    ).alias("rank", "rule")
    candidates = materialize(addresses.distinct().select("address", ranked_rules))
    keys = candidates.select("rule").distinct().withColumn("digest", F.xxhash64("rule"))
    matched_rules = (
        keys.repartitionByRange("digest")
        .sortWithinPartitions("digest")
        .mapInArrow(probe, _VERDICT_SCHEMA)
    )
    matches = lookup(candidates, matched_rules, "rule", "inner")
    return matches.groupBy("address").agg(
        F.min_by(F.struct("rule", "verdict"), "rank").alias("best")
    )


def _with_best_rule(pages: DataFrame, index: RuleIndex) -> DataFrame:
    address = F.concat("host", "path")
    if index.copied:
        return with_struct_fields(
            pages, map_texts(address, index.best_rules, _VERDICT_SCHEMA)
        )
    keyed_df = pages.select(address.alias("address"), F.struct("*").alias("row"))
    joined_df = lookup(
        keyed_df, _best_rules_by_shuffle(keyed_df.select("address"), index), "address"
    )
    row = (
        F.col("row")
        .withField("rule", F.col("best.rule"))
        .withField("verdict", F.col("best.verdict"))
    )
    return joined_df.select(row.alias("row")).select("row.*")


def apply_url_rules(
    pages: DataFrame, index: RuleIndex, url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict`` (``default`` if no rule matches).

    The host runs from the first ``://`` to a slash, ``?`` or ``#`` and is ASCII-lowercased; the path runs from there
    to ``?`` or ``#``. A rule matches its host and all subdomains, by path prefix. The longest rule takes precedence,
    with ties broken by the longer host. A null URL, or one without ``://``, gets an empty host and path and no
    rule. There is no limit on URL length.
    Duplicate rows are preserved, empty input gives empty output, and existing columns with these names are replaced.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url_col, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    annotated_df = _with_best_rule(
        pages.withColumns({"host": _lower_ascii(host), "path": path}), index
    )
    return annotated_df.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
