"""Near-duplicate detection with one-permutation MinHash and locality-sensitive hashing (LSH).

1. Sketch the texts in one pass, and map documents with identical shingle sets to their lowest id.
2. Turn each LSH bucket into a star graph with its lowest id as the hub, giving one candidate edge per leaf.
3. Verify the candidate edges with exact Jaccard similarity on the full shingle sets.
4. A leaf that does not match its hub may still match another leaf. If a star's leaves span several components,
   compare those outside its largest component exactly against the other leaves, in tiles of bounded size.

Bucket sizes are not capped, and no step emits more than a fixed number of edges per input row.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.batches import map_texts, counts_to_offsets
from reelmart.llm.components import components_of, local_connected_components
from reelmart.llm.frames import adaptive_join
from reelmart.llm.minhash import band_keys, shingle_sets
from reelmart.operators.joins import lookup
from reelmart.storage.scratch import materialize


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for near-duplicate detection.

    Documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``min_percent``. With the default bands, a pair at exactly 80% shares no bucket about once in 100,000 times, and
    a pair at 85% practically never. Each side of a tile holds about ``tile_docs`` documents, fewer if they are long.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_rows: int = 6
    tile_docs: int = 250

    def links(self, intersection_size, left_size, right_size):
        """Return whether the exact Jaccard similarity meets the threshold. Accepts scalars, arrays or columns."""
        return 100 * intersection_size >= self.min_percent * (
            left_size + right_size - intersection_size
        )


# When sizing tiles, a long document counts as one document per this many shingles.
_SHINGLES_PER_TILE_DOC = 1000


def _compute_sketches(texts: DataFrame, minhash: MinHashConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, minhash.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(sets.of(row)) if size else None
            for row, size in enumerate(sets.lengths)
        ]
        keys = band_keys(sets, minhash.bands, minhash.band_rows)
        buckets = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * minhash.bands, keys.ravel()
        )
        columns = [sets.lengths, pa.array(digests, pa.binary()), buckets]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "buckets"])

    sketch_col = map_texts(
        "text", sketch_batch, "n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>"
    )
    return materialize(
        texts.select("node", sketch_col.alias("sketch")).select("node", "sketch.*")
    )


def _with_canonical_id(sketches: DataFrame) -> DataFrame:
    """Add ``first_copy``, the lowest id with the same non-empty shingle set, used as the canonical id downstream."""
    by_digest = sketches.filter("digest IS NOT NULL").groupBy("digest")
    duplicates = by_digest.agg(
        F.min("node").alias("lowest"), F.count("*").alias("copies")
    ).filter("copies > 1")
    canonical_id = F.when(F.col("node").isNotNull(), F.coalesce("lowest", "node"))
    return adaptive_join(sketches, duplicates.drop("copies"), "digest").withColumn(
        "first_copy", canonical_id
    )


def _star_edges(sketches: DataFrame) -> DataFrame:
    """Return candidate edges from each ``node`` to the ``hub`` of each of its buckets, at most one per band."""
    distinct_sets = sketches.filter("node = first_copy AND n_shingles > 0")
    members = distinct_sets.select("node", F.explode("buckets").alias("bucket"))
    hubs = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("hub"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    edges = adaptive_join(members, hubs.drop("size"), "bucket", "inner").filter(
        "node <> hub"
    )
    return materialize(edges.select("hub", "node").distinct())


def _candidate_shingle_sets(
    texts: DataFrame, edges: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return the full ``shingles`` of candidate documents only, to avoid storing or shuffling the rest."""

    def shingle_batch(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, minhash.shingle_words)
        return pa.ListArray.from_arrays(sets.offsets, sets.hashes.view(np.int64))

    endpoints = edges.select(F.explode(F.array("hub", "node")).alias("node")).distinct()
    candidates = adaptive_join(texts, endpoints, "node", "left_semi").distinct()
    return materialize(
        candidates.select(
            "node", map_texts("text", shingle_batch, "ARRAY<BIGINT>").alias("shingles")
        )
    )


def _verify_edges(
    edges: DataFrame, sets: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    pairs = lookup(lookup(edges, sets, "node"), sets.toDF("hub", "hub_shingles"), "hub")
    intersection = F.array_intersect("shingles", "hub_shingles")
    sizes = (
        F.size(shingles).cast("long")
        for shingles in (intersection, "shingles", "hub_shingles")
    )
    checked_edges = materialize(
        pairs.select("hub", "node", minhash.links(*sizes).alias("linked"))
    )
    return checked_edges.filter("linked").selectExpr("hub AS a", "node AS b")


def _unresolved_leaves(
    edges: DataFrame, components: DataFrame, sets: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return the leaves of stars that span several components, with their ``component`` and tile ``weight``.

    A leaf with too many shingles that no other such leaf has cannot meet the threshold and is pruned. This removes,
    in linear time, large buckets of documents that only share a passage.
    """
    leaves = lookup(edges, components, "node").withColumn(
        "component", F.coalesce("component", "node")
    )
    stars = leaves.groupBy("hub").agg(
        (F.min("component") != F.max("component")).alias("divided")
    )
    leaves = materialize(
        adaptive_join(leaves, stars.filter("divided").select("hub"), "hub", "left_semi")
    )

    leaf_sets = adaptive_join(
        sets, leaves.select("node").distinct(), "node", "left_semi"
    )
    by_shingle = leaf_sets.select(
        "node", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    ).filter("holders = 1")
    counts = leaf_sets.selectExpr("node", "size(shingles) AS size", "0 AS private")
    counts = counts.union(
        unique_shingles.selectExpr("node", "0 AS size", "1 AS private")
    )
    totals = counts.groupBy("node").agg(
        F.sum("size").alias("size"), F.sum("private").alias("private")
    )
    candidates = totals.filter(
        100 * (F.col("size") - F.col("private")) >= minhash.min_percent * F.col("size")
    )
    weight = F.greatest(F.col("size") / _SHINGLES_PER_TILE_DOC, F.lit(1.0))
    return adaptive_join(
        leaves, candidates.select("node", weight.alias("weight")), "node", "inner"
    )


def _tiles(leaves: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Partition each star into a grid, so each probe is compared with every other leaf in exactly one tile.

    Probes are the leaves outside the star's largest component by weight. Each is flagged with ``probes`` in one row
    of the grid, and every leaf is a ``target`` in one column.
    """
    component_weights = leaves.groupBy("hub", "component").agg(
        F.sum("weight").alias("weight")
    )
    grids = component_weights.groupBy("hub").agg(
        F.max(F.struct("weight", "component"))["component"].alias("heaviest"),
        F.ceil((F.sum("weight") - F.max("weight")) / minhash.tile_docs).alias("height"),
        F.ceil(F.sum("weight") / minhash.tile_docs).alias("width"),
    )
    positions = adaptive_join(
        leaves, grids.filter("height > 0"), "hub", "inner"
    ).selectExpr(
        "*",
        "if(component <> heaviest, pmod(xxhash64(node), height), -1) AS own_row",
        "pmod(xxhash64(node), width) AS own_column",
    )
    row_tiles = (
        "if(own_row < 0, array(), sequence(own_row * width, (own_row + 1) * width - 1))"
    )
    column_tiles = "sequence(own_column, height * width - 1, width)"
    return positions.selectExpr(
        "*", f"explode(array_union({row_tiles}, {column_tiles})) AS tile"
    ).selectExpr(
        "hub",
        "tile",
        "node",
        "component",
        "tile DIV width = own_row AS probes",
        "tile % width = own_column AS target",
    )


def _find_edges_in_tiles(
    tiles: DataFrame, sets: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Find edges between components by comparing probes with targets. Each tile emits only a spanning forest."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        shingles = tile["shingles"].combine_chunks()
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        offsets = counts_to_offsets(sizes)
        codes = shingles.flatten().dictionary_encode().indices.to_numpy()
        component = tile["component"].to_numpy()
        is_target = tile["target"].to_numpy()
        edges = [np.empty((2, 0), np.int64)]
        for probe in np.flatnonzero(tile["probes"].to_numpy()):
            in_probe = np.zeros(len(codes), bool)
            in_probe[codes[offsets[probe] : offsets[probe + 1]]] = True
            intersection_sizes = np.add.reduceat(
                in_probe[codes], offsets[:-1], dtype=np.int64
            )
            matches = np.unique(
                component[
                    is_target & minhash.links(intersection_sizes, sizes[probe], sizes)
                ]
            )
            edges.append(np.stack([matches, np.full_like(matches, component[probe])]))
        nodes, roots = local_connected_components(np.hstack(edges))
        return pa.table({"a": roots[nodes != roots], "b": nodes[nodes != roots]})

    # Tile sizes are skewed. Range partitioning balances rows across tasks, which hash partitioning would not.
    tile_shingles = lookup(tiles, sets, "node").repartitionByRange("hub", "tile")
    return tile_shingles.groupBy("hub", "tile").applyInArrow(
        compare_tile, "a BIGINT, b BIGINT"
    )


def _node_id(doc_id: str) -> Column:
    return F.col(doc_id).cast("long").alias("node")


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each input row's integer id, ``n_shingles``, ``component_id`` and ``kept``; other columns are ignored.

    ``component_id`` is the lowest id in the connected component, and only that id is kept. Words are split on ASCII
    whitespace, with A-Z lowercased, and texts are never truncated. A text with too few words forms a single shingle.
    Null or wordless texts are never linked. Neither are rows with a null id, which are kept and have no component.
    Rows that share an id count as one document and get the same result. A pair exactly at the threshold is linked.
    Empty input produces empty output.
    """
    texts = docs.select(_node_id(doc_id), F.col(text).alias("text"))
    sketches = _with_canonical_id(_compute_sketches(texts, minhash))
    edges = _star_edges(sketches)
    sets = _candidate_shingle_sets(texts, edges, minhash)
    groups = components_of(_verify_edges(edges, sets, minhash))
    leaf_edges = _find_edges_in_tiles(
        _tiles(_unresolved_leaves(edges, groups, sets, minhash), minhash), sets, minhash
    )
    groups = components_of(groups.toDF("a", "b").union(leaf_edges))

    component = F.coalesce("component", "first_copy")
    return lookup(
        sketches, groups.toDF("first_copy", "component"), "first_copy"
    ).select(
        F.col("node").alias(doc_id),
        "n_shingles",
        component.alias("component_id"),
        F.col("node").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, with all their columns.

    Rows that share a kept id are deduplicated to the one whose text sorts first in code point order. Ties are broken
    by the row's JSON representation, so the result is deterministic.
    """
    decisions = (
        near_duplicate_groups(docs, minhash, doc_id, text)
        .groupBy(_node_id(doc_id), "kept")
        .count()
    )
    decisions = materialize(
        decisions.filter("node IS NOT NULL AND (NOT kept OR count > 1)")
    )
    rows = docs.select(_node_id(doc_id), F.struct("*").alias("row"))
    deduplicated = adaptive_join(
        rows, decisions.select("node"), "node", "left_anti"
    ).select("row")
    if not (duplicate_ids := decisions.filter("kept").select("node")).isEmpty():
        duplicates_by_id = adaptive_join(
            rows, duplicate_ids, "node", "left_semi"
        ).groupBy("node")
        first_row = F.min_by("row", F.struct(F.col("row")[text], F.to_json("row")))
        deduplicated = deduplicated.union(duplicates_by_id.agg(first_row).drop("node"))
    return deduplicated.select("row.*")
