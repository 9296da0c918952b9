"""Helpers for running NumPy and Arrow code over a text column in batches of bounded byte size."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20


def slice_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive (start, stop) slices that exceed ``limit`` by at most their last item."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(sizes)], strict=False)


def byte_sizes(texts: pa.Array) -> np.ndarray:
    """Return the byte size of each string or list of four-byte token ids. Nulls have size 0."""
    is_tokenized = pa.types.is_list(texts.type)
    lengths = texts.value_lengths() if is_tokenized else pc.binary_length(texts)
    return lengths.fill_null(0).to_numpy().astype(np.int64) * (4 if is_tokenized else 1)


def map_slices(
    column: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of a text or token list column. Values are never split."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, stop in slice_bounds(byte_sizes(batch), slice_bytes):
                yield func(batch[start:stop])

    return F.arrow_udf(apply_to_slices, return_type)(column)


def map_texts(
    column: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``map_slices`` to strings, first replacing invalid UTF-8, which Spark allows, with U+FFFD."""
    return map_slices(F.make_valid_utf8(column), func, return_type, slice_bytes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets in a flat array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


class HashSequences(NamedTuple):
    """A ragged array of 64-bit hashes; sequence i is ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of(self, index: int) -> np.ndarray:
        return self.hashes[self.offsets[index] : self.offsets[index + 1]]

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each hash belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)


def hash_words(
    words: pa.ListArray, normalize: Callable[[pa.Array], pa.Array] | None = None
) -> HashSequences:
    """Hash lists of words, dropping empty words. Each distinct word is normalized and hashed once."""
    encoded = words.flatten().dictionary_encode()
    vocab = (normalize(encoded.dictionary) if normalize else encoded.dictionary).cast(
        pa.large_binary()
    )
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab.to_numpy(False)), np.uint64, len(vocab)
    )
    word_ids = encoded.indices.to_numpy()
    is_non_empty = (byte_sizes(vocab) > 0)[word_ids]
    offsets = counts_to_offsets(words.value_lengths().fill_null(0).to_numpy())
    return HashSequences(
        digests[word_ids[is_non_empty]], counts_to_offsets(is_non_empty)[offsets]
    )
