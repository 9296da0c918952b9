"""Shingle sets and one-permutation MinHash signatures, computed per batch of texts within a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmart.llm.batches import HashSequences, hash_words, mix64, counts_to_offsets

_EMPTY_BIN = np.uint64(2**64 - 1)


def shingle_sets(texts: pa.Array, shingle_size: int) -> HashSequences:
    """Return each text's distinct shingles of ``shingle_size`` words, as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer words produces a single
    shingle of all its words; a null text or one without words produces none.
    """
    words = hash_words(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    ngram_hashes = [words.hashes]
    for shift in range(1, shingle_size):
        ngram_hashes.append(mix64(ngram_hashes[-1][:-1]) + words.hashes[shift:])
    sets = [words.hashes[:0]]
    for start, word_count in zip(
        words.offsets.tolist(), words.lengths.tolist(), strict=False
    ):
        ngram_size = min(max(word_count, 1), shingle_size)
        shingles = np.sort(
            ngram_hashes[ngram_size - 1][start : start + word_count - ngram_size + 1]
        )
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return HashSequences(
        np.concatenate(sets),
        counts_to_offsets([len(shingles) for shingles in sets[1:]]),
    )


def _densification_orders(num_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each bin's probe order for densification, and the inverse mapping.

    ``probe_order[b]`` lists the bins that bin b probes, itself first; ``probe_rank[a, b]`` is the index of a in it.
    """
    sort_keys = mix64(np.arange(num_bins * num_bins, dtype=np.uint64)).reshape(
        num_bins, num_bins
    )
    np.fill_diagonal(sort_keys, 0)
    probe_order = sort_keys.argsort(axis=1)
    return probe_order, np.ascontiguousarray(
        probe_order.argsort(axis=1).T, np.min_scalar_type(num_bins)
    )


def compute_signatures(sets: HashSequences, num_bins: int) -> np.ndarray:
    """Return a signature of ``num_bins`` values per set; the per-bin collision probability is the Jaccard similarity.

    A single hash assigns shingles to bins, and each bin keeps its minimum. An empty bin copies the first non-empty
    bin in its own random probe order, which is the same for all sets (optimal densification, Shrivastava, ICML
    2017). That bin is found by lookup rather than iterative probing, so sparse signatures are the cheapest to fill.
    """
    permuted = mix64(sets.hashes)
    min_hashes = np.full(len(sets.lengths) * num_bins, _EMPTY_BIN)
    np.minimum.at(
        min_hashes,
        sets.owners() * num_bins + (permuted % np.uint64(num_bins)).astype(np.int64),
        permuted >> 1,
    )

    signatures = min_hashes.reshape(-1, num_bins)
    bin_indices = np.arange(num_bins)
    is_filled = signatures != _EMPTY_BIN
    probe_order, probe_rank = _densification_orders(num_bins)
    for row in np.flatnonzero(is_filled.any(axis=1) & ~is_filled.all(axis=1)):
        signatures[row] = signatures[row][
            probe_order[bin_indices, probe_rank[is_filled[row]].min(axis=0)]
        ]
    return signatures


def band_keys(sets: HashSequences, num_bands: int, rows_per_band: int) -> np.ndarray:
    """Return the LSH bucket key for each set and band: a hash of the band number and its ``rows_per_band`` values."""
    banded = compute_signatures(sets, num_bands * rows_per_band).reshape(
        -1, num_bands, rows_per_band
    )
    keys = np.arange(1, num_bands + 1, dtype=np.uint64)
    for row in range(rows_per_band):
        keys = mix64(keys) + banded[:, :, row]
    return keys.view(np.int64)
