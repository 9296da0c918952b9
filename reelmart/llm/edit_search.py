"""Approximate substring search by word-level edit distance, run on a batch of texts within a task.

Uses the random walk (CGK) embedding of Chakraborty, Goldenberg and Koucky (STOC 2016) over words: each step emits
the current word, and a hash of the step and word decides whether to advance. Two walks misaligned by an edit soon
realign, so a small edit distance maps to a small Hamming distance. Each LSH table samples a few steps of its own
walk.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from reelmart.llm.batches import HashSequences, mix64

# Window widths, each about 25% larger than the previous one. Longer items are split into equal segments.
_WINDOW_WIDTHS = np.array([1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 19, 24, 30, 38, 48, 60])
_MAX_SEGMENT_WORDS = 75

_SAMPLED_STEPS = 3
_TABLES_PER_TRIAL = 8
_MAX_TABLES = 1024
_NUM_TRIAL_WINDOWS = 400
_WALK_BATCH_SIZE = 1 << 15
_NGRAM_SIZES = (2, 3)


def substring_distance(pattern: list[int], text: list[int]) -> int:
    """Return the minimum edit distance from the pattern to any span of the text (Myers' bit-vector algorithm)."""
    position_masks: dict[int, int] = defaultdict(int)
    for position, word in enumerate(pattern):
        position_masks[word] |= 1 << position
    mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos, vert_neg = mask, 0
    min_distance = distance = len(pattern)
    for word in text:
        match_mask = position_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | horiz_pos << 1)) & mask
        vert_neg = (horiz_pos << 1) & diag_zero & mask
    return min_distance


@dataclass(frozen=True)
class Walks:
    """Walk parameters per step and table: the hash multiplier that decides a move, and whether the step is sampled."""

    width: int
    coins: np.ndarray
    sampled: np.ndarray

    @staticmethod
    def draw(width: int, table_ids: range) -> "Walks":
        num_steps = 2 * width
        rngs = [np.random.default_rng([width, table_id]) for table_id in table_ids]
        multipliers = [
            rng.integers(0, 2**64, num_steps, np.uint64) | np.uint64(1) for rng in rngs
        ]
        sampled = [rng.permutation(num_steps) < _SAMPLED_STEPS for rng in rngs]
        return Walks(width, np.stack(multipliers, axis=1), np.stack(sampled, axis=1))

    def keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the bucket key of the window at each start, one row per table. Walks are clamped to their window."""
        positions = np.tile(starts, (self.coins.shape[1], 1))
        last_positions = starts + self.width - 1
        keys = np.repeat(self.coins[0][:, None], len(starts), axis=1)
        for multipliers, sampled in zip(self.coins, self.sampled, strict=True):
            word = words[positions]
            keys[sampled] = mix64(keys[sampled]) + word[sampled]
            word *= multipliers[:, None]
            positions += word.view(np.int64) < 0
            np.minimum(positions, last_positions, out=positions)
        return keys


def _num_tables_for_recall(width: int, max_edits: int, target_recall: float) -> int:
    """Estimate how many LSH tables reach the target recall, using random windows with ``max_edits`` edits."""
    if not max_edits:
        return 1
    rng = np.random.default_rng([width, max_edits])

    def generate_words(count: int) -> list[int]:
        return rng.integers(0, 2**64, count, np.uint64).tolist()

    originals = [generate_words(width) for _ in range(_NUM_TRIAL_WINDOWS)]
    edited = []
    for original in originals:
        words = list(original)
        for position in sorted(
            rng.choice(width, max_edits, replace=False), reverse=True
        ):
            num_deleted, num_inserted = ((1, 1), (1, 0), (0, 1))[rng.integers(3)]
            words[position : position + num_deleted] = generate_words(num_inserted)
        edited.append(
            generate_words(max_edits)
            + words
            + generate_words(width + max_edits - len(words))
        )
    originals = np.array(originals, np.uint64)
    edited = np.array(edited, np.uint64)

    missed = np.arange(_NUM_TRIAL_WINDOWS)
    shifts = np.arange(2 * max_edits + 1)
    for num_tables in range(_TABLES_PER_TRIAL, _MAX_TABLES + 1, _TABLES_PER_TRIAL):
        walks = Walks.draw(width, range(num_tables - _TABLES_PER_TRIAL, num_tables))
        original_keys = walks.keys(originals.ravel(), missed * width)
        edited_keys = walks.keys(
            edited.ravel(), (missed[:, None] * edited.shape[1] + shifts).ravel()
        )
        missed = missed[
            ~(
                edited_keys.reshape(*original_keys.shape, -1)
                == original_keys[:, :, None]
            ).any(axis=(0, 2))
        ]
        if len(missed) <= (1 - target_recall) * _NUM_TRIAL_WINDOWS:
            return num_tables
    raise ValueError(
        f"{_MAX_TABLES} tables do not reach a recall of {target_recall}; allow fewer edits"
    )


def _hash_ngrams(words: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram size, yield the hashes of the n-grams starting at each word."""
    ngram_hashes = words
    for size in _NGRAM_SIZES:
        ngram_hashes = mix64(ngram_hashes) + np.roll(words, 1 - size)
        yield ngram_hashes


@dataclass(frozen=True)
class _LshTables:
    """The LSH tables for item windows of one width, merged into a single sorted array."""

    walks: Walks
    edits: int
    keys: np.ndarray
    items: np.ndarray
    offsets: np.ndarray

    def possible_starts(
        self, cumulative_hits: list[np.ndarray], padding: int, num_words: int
    ) -> np.ndarray:
        """Return starts with enough indexed q-grams nearby. An edit changes at most q q-grams, so no match is lost."""
        width = self.walks.width
        is_candidate = np.ones(num_words, bool)
        for size, totals in zip(_NGRAM_SIZES, cumulative_hits, strict=True):
            num_hits = (
                totals[padding + width + 2 * self.edits :][:num_words]
                - totals[padding - self.edits :][:num_words]
            )
            is_candidate &= num_hits >= width - size + 1 - size * self.edits
        return np.flatnonzero(is_candidate)

    def collisions(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of window starts and the index entries that share a bucket with them."""
        batch_size = max(_WALK_BATCH_SIZE // self.walks.coins.shape[1], 1)
        for offset in range(0, len(starts), batch_size):
            batch_starts = starts[offset : offset + batch_size]
            keys = self.walks.keys(words, batch_starts).ravel()
            probe = np.arange(len(keys))
            entry = np.searchsorted(self.keys, keys)
            while (
                is_hit := (entry < len(self.keys))
                & (self.keys.take(entry, mode="clip") == keys[probe])
            ).any():
                probe, entry = probe[is_hit], entry[is_hit] + 1
                yield batch_starts[probe % len(batch_starts)], entry - 1


class EditIndex:
    """An LSH index that finds items in texts, allowing edits to at most ``max_edit_share`` of an item's words.

    Exact matches are always found. Recall is about ``target_recall`` at the maximum number of edits, and higher
    with fewer. Every match is verified, so there are no false positives.
    """

    def __init__(
        self, items: HashSequences, max_edit_share: float, target_recall: float
    ):
        self._items, self._lengths = items, items.lengths
        self._allowed = (self._lengths * max_edit_share + 1e-9).astype(np.int64)
        self._gram_shift = np.uint64(
            64 - math.ceil(math.log2(16 * len(items.hashes) + (1 << 20)))
        )
        self._known = np.zeros(1 << 64 - int(self._gram_shift), bool)
        for ngram_hashes in _hash_ngrams(items.hashes):
            self._known[ngram_hashes >> self._gram_shift] = True

        windows = defaultdict(list)
        for item_idx in np.flatnonzero(self._lengths):
            num_segments = math.ceil(self._lengths[item_idx] / _MAX_SEGMENT_WORDS)
            segment_len = self._lengths[item_idx] // num_segments
            width = int(_WINDOW_WIDTHS[_WINDOW_WIDTHS <= segment_len][-1])
            windows[width] += [
                (item_idx, i * segment_len, self._allowed[item_idx] // num_segments)
                for i in range(num_segments)
            ]
        self._tables = [
            self._index(width, *np.array(entries).T, target_recall)
            for width, entries in windows.items()
        ]

    def _index(
        self,
        width: int,
        items: np.ndarray,
        offsets: np.ndarray,
        edits: np.ndarray,
        recall: float,
    ) -> _LshTables:
        max_edits = int(edits.max())
        walks = Walks.draw(
            width, range(_num_tables_for_recall(width, max_edits, recall))
        )
        keys = walks.keys(
            self._items.hashes, self._items.offsets[items] + offsets
        ).ravel()
        order = np.argsort(keys)
        window = order % len(items)
        return _LshTables(
            walks,
            max_edits,
            keys[order],
            items[window].astype(np.int32),
            offsets[window].astype(np.int32),
        )

    def _candidates(self, texts: HashSequences) -> set[tuple[int, int, int]]:
        """Return (text, item, chunk) indices, where chunk is the item-length span in which a match may start."""
        num_words = len(texts.hashes)
        padding = 3 * _MAX_SEGMENT_WORDS
        ngram_hits = (
            self._known[ngram_hashes >> self._gram_shift]
            for ngram_hashes in _hash_ngrams(texts.hashes)
        )
        cumulative_hits = [
            np.cumsum(np.pad(hits, (padding + 1, padding)), dtype=np.int32)
            for hits in ngram_hits
        ]
        words = np.pad(texts.hashes, (0, padding))
        candidates = set()
        for tables in self._tables:
            for starts, entries in tables.collisions(
                words, tables.possible_starts(cumulative_hits, padding, num_words)
            ):
                item_idx = tables.items[entries]
                # A window can span the boundary between two texts.
                for endpoint in (
                    starts,
                    np.minimum(starts + tables.walks.width, num_words) - 1,
                ):
                    text_idx = (
                        np.searchsorted(texts.offsets, endpoint, side="right") - 1
                    )
                    chunk_idx = (
                        starts - tables.offsets[entries] - texts.offsets[text_idx]
                    ) // self._lengths[item_idx]
                    candidates.update(
                        zip(
                            text_idx.tolist(),
                            item_idx.tolist(),
                            chunk_idx.tolist(),
                            strict=True,
                        )
                    )
        return candidates

    def search(self, texts: HashSequences) -> list[tuple[int, int, int]]:
        """Return sorted (text index, item index, exact edit distance) tuples for each item's best match in a text."""
        min_distances: dict[tuple[int, int], int] = {}
        for text_idx, item_idx, chunk_idx in self._candidates(texts):
            if min_distances.get((text_idx, item_idx)) == 0:
                continue
            pattern = self._items.of(item_idx).tolist()
            max_edits = self._allowed[item_idx]
            span = texts.of(text_idx)[
                max(chunk_idx - 1, 0)
                * len(pattern) : max(chunk_idx + 3, 2)
                * len(pattern)
            ].tolist()
            if len(set(pattern).difference(span)) <= max_edits:
                distance = substring_distance(pattern, span)
                if distance <= min_distances.get((text_idx, item_idx), max_edits):
                    min_distances[text_idx, item_idx] = distance
        return sorted(
            (text_idx, item_idx, distance)
            for (text_idx, item_idx), distance in min_distances.items()
        )
