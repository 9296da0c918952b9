"""Exact nearest-neighbour search by edit distance, using blocking to avoid a cross join.

A string split into k + 1 segments keeps at least one segment intact, near its original position, after k edits
(Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012), so only strings that share a segment are compared.
When too many targets share a segment, such as a common prefix, it is removed on both sides and the
remaining text is segmented again until no block is oversized.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.joins import lookup, union_by_name
from reelmart.storage.scratch import materialize, materialize_with_count

MAX_EDITS = range(4)


def find_nearest_texts(
    probes: DataFrame,
    targets: DataFrame,
    scope_col: str,
    max_edits: int,
    block_size: int = 64,
) -> DataFrame:
    """Return the ``nearest`` target in the same scope and its distance, ``edits``, for each distinct probe ``text``.

    Probes with no target within ``max_edits`` are omitted. Targets must be distinct within a scope.
    ``block_size`` only affects performance: oversized blocks are split, never truncated.
    """
    if max_edits not in MAX_EDITS:
        raise ValueError(
            f"max_edits must lie between {MAX_EDITS[0]} and {MAX_EDITS[-1]}"
        )
    block_key = [scope_col, "block"]
    probes = probes.selectExpr(
        scope_col, "text", "0L AS block", "text AS rest"
    ).distinct()
    targets = targets.selectExpr(
        scope_col, "text AS nearest", "0L AS block", "text AS rest"
    )

    candidates = []
    while True:
        probe_blocks = _probe_blocks(probes, scope_col, max_edits)
        target_blocks = _segment_blocks(
            targets, [scope_col, "nearest"], _target_placements(max_edits), max_edits
        )
        block_sizes = target_blocks.groupBy(*block_key).count()
        oversized, oversized_count = materialize_with_count(
            block_sizes.filter(F.col("count") > block_size).select(*block_key)
        )
        candidate_targets = union_by_name(
            [
                lookup(target_blocks, oversized, block_key, "left_anti").drop("rest"),
                _deduplicate_targets_by_mask(targets, scope_col, max_edits),
            ]
        )
        candidates.append(
            lookup(probe_blocks.drop("rest"), candidate_targets, block_key, "inner")
        )
        if oversized_count == 0:
            break
        probes = materialize(
            lookup(probe_blocks, oversized, block_key, "left_semi").distinct()
        )
        targets = materialize(lookup(target_blocks, oversized, block_key, "left_semi"))

    matches = (
        union_by_name(candidates)
        .withColumn("edits", F.levenshtein("text", "nearest", max_edits))
        .filter("edits >= 0")
    )
    best_matches = matches.groupBy(scope_col, "text").agg(
        F.min(F.struct("edits", "nearest")).alias("best")
    )
    return best_matches.select(scope_col, "text", "best.nearest", "best.edits")


def _target_placements(max_edits: int) -> list[tuple[int, int, int]]:
    return [(segment, 0, 0) for segment in range(max_edits + 1)]


def _probe_placements(max_edits: int) -> list[tuple[int, int, int]]:
    """List where a target segment can occur in a probe, as (segment, length change before, length change after)."""
    return [
        (segment, delta_before, delta_after)
        for segment in range(max_edits + 1)
        for delta_before in range(-segment, segment + 1)
        for delta_after in range(segment - max_edits, max_edits - segment + 1)
    ]


def _segment_blocks(
    df: DataFrame,
    passthrough_cols: list[str],
    placements: list[tuple[int, int, int]],
    max_edits: int,
) -> DataFrame:
    """Return one row per placement, with the segment's blocking key and the text left after removing it."""
    num_segments = max_edits + 1
    placements_sql = ", ".join(f"struct{placement}" for placement in placements)
    return (
        df.selectExpr(
            "*",
            f"inline(array({placements_sql})) AS (segment, grown_before, grown_after)",
        )
        .selectExpr("*", "length(rest) - grown_before - grown_after AS target_length")
        .filter(f"target_length >= {num_segments}")
        .selectExpr(
            "*",
            f"int(segment * target_length DIV {num_segments}) + grown_before AS start",
            f"int((segment + 1) * target_length DIV {num_segments}) + grown_before AS stop",
        )
        .selectExpr(
            *passthrough_cols,
            "xxhash64(block, target_length, segment, substr(rest, start + 1, stop - start)) AS block",
            "left(rest, start) || substr(rest, stop + 1) AS rest",
        )
    )


def _masks(max_edits: int) -> list[tuple[int, tuple[int, ...]]]:
    """List every (length, unedited positions) mask for remaining text that is too short to segment."""
    return [
        (length, intact_positions)
        for length in range(max_edits + 1)
        for count in range(length + 1)
        for intact_positions in combinations(range(1, length + 1), count)
    ]


def _mask_block(mask_index: int, positions: tuple[int, ...]) -> str:
    char_exprs = [f"substr(rest, {position}, 1)" for position in positions]
    return f"xxhash64({', '.join(['block', '-1', str(mask_index), *char_exprs])})"


def _deduplicate_targets_by_mask(
    targets: DataFrame, scope_col: str, max_edits: int
) -> DataFrame:
    """Keep one target per mask and unedited characters; the others differ only at positions already counted as edits."""
    blocks_sql = ", ".join(
        f"IF(length(rest) = {length}, {_mask_block(mask_index, intact_positions)}, NULL)"
        for mask_index, (length, intact_positions) in enumerate(_masks(max_edits))
    )
    short_targets = targets.filter(F.length("rest") <= max_edits)
    mask_blocks = short_targets.selectExpr(
        scope_col, "nearest", f"explode(array({blocks_sql})) AS block"
    ).filter("block IS NOT NULL")
    return mask_blocks.groupBy(scope_col, "block").agg(
        F.min("nearest").alias("nearest")
    )


def _probe_blocks(probes: DataFrame, scope_col: str, max_edits: int) -> DataFrame:
    """Return every segment or mask block that could contain a target within ``max_edits`` of each probe."""
    max_length = 2 * max_edits
    blocks_sql = ", ".join(
        _mask_block(mask_index, positions)
        for mask_index, (_, intact_positions) in enumerate(_masks(max_edits))
        for positions in combinations(range(1, max_length + 1), len(intact_positions))
    )
    mask_blocks = probes.filter(F.length("rest") <= max_length).selectExpr(
        scope_col, "text", f"explode(array({blocks_sql})) AS block"
    )
    return union_by_name(
        [
            _segment_blocks(
                probes, [scope_col, "text"], _probe_placements(max_edits), max_edits
            ),
            mask_blocks,
        ]
    )
