"""A read-only map from strings to small integers, stored in a file as a sorted array of 64-bit digests.

The file layout is: entry count, sorted digests, values, key offsets, keys. The file is memory-mapped, so
tasks on the same machine share one copy and load only the pages that they probe.
"""

from collections.abc import Sequence
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelmart.llm.batches import byte_sizes, counts_to_offsets

# This seed makes XXH64 match Spark's xxhash64 of a string, which is the sort key of the entries.
_SPARK_SEED = 42


def hash_keys(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(
        (xxhash.xxh64_intdigest(key, _SPARK_SEED) for key in keys), np.uint64, len(keys)
    ).view(np.int64)


def write_digest_array(file: BinaryIO, entries: pa.Table) -> None:
    """Write a table of ``digest``, ``key`` and ``value``. The entries must already be sorted by digest."""
    keys = entries["key"].cast(pa.large_binary()).combine_chunks()
    for section in (
        [len(keys)],
        entries["digest"],
        entries["value"],
        counts_to_offsets(byte_sizes(keys)),
    ):
        file.write(np.asarray(section, "<i8").tobytes())
    file.write(b"".join(keys.to_pylist()))


class DigestArray:
    """Reader for a digest array, given a local file path or a buffer with the contents of a fetched file."""

    def __init__(self, source: str | pa.Buffer):
        data = (
            np.memmap(source, mode="r").view(np.ndarray)
            if isinstance(source, str)
            else np.frombuffer(source, np.uint8)
        )
        count = int(data[:8].view("<i8")[0])
        keys_start = 8 * (3 * count + 2)
        self._digests, self._values, offsets = np.split(
            data[8:keys_start].view("<i8"), [count, 2 * count]
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[keys_start:])]
        self._keys = pa.Array.from_buffers(pa.large_binary(), count, buffers)

    def find(self, digests: np.ndarray, keys: pa.Array) -> np.ndarray:
        """Return each key's value, or -1 if it is missing. Hash collisions are resolved by comparing full keys."""
        values = np.full(len(digests), -1)
        probe = np.arange(len(digests))
        entry = np.searchsorted(self._digests, digests)
        while (
            is_hit := (entry < len(self._digests))
            & (self._digests.take(entry, mode="clip") == digests[probe])
        ).any():
            probe, entry = probe[is_hit], entry[is_hit]
            key_matches = pc.equal(self._keys.take(entry), keys.take(probe)).to_numpy(
                False
            )
            values[probe[key_matches]] = self._values[entry[key_matches]]
            probe = probe[~key_matches]
            entry = entry[~key_matches] + 1
        return values
