"""Word-shingle sets of texts, as 64-bit hashes, computed batch by batch in NumPy."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from reelhouse.llm.worker_memory import release

PROFILE = 64


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the whole result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct hashes of the runs of `width` words, A-Z taken as a-z.

    Words are parted by the six ASCII white-space characters. A text of fewer words has its
    whole sequence as its one shingle; without words it has none.
    """
    words = (text or "").encode().lower().split()  # on bytes, both treat ASCII characters only
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    span = min(width, len(words))
    runs = np.full(len(words) - span + 1, span, np.uint64)
    for i in range(span):
        runs = _mixed(runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(words) - span + 1 + i])
    runs.sort()
    return runs[np.concatenate([[True], runs[1:] != runs[:-1]])]


def shingle_set(text: Column, width: int, one_in: int = 1) -> Column:
    """struct<n_shingles int, key binary, profile array<int>, hashes array<long>> of the text's shingle set.

    `key` is a 128-bit digest of the whole set. `profile` counts the shingles by the remainder
    of their hash, so that two sets differ by at least what their profiles do. `hashes` holds the hashes that `one_in`
    divides, all of them by default; null counts as a text without words.
    """

    @F.arrow_udf("n_shingles int, key binary, profile array<int>, hashes array<long>")
    def sets(texts: pa.Array) -> pa.Array:
        release()
        found = [shingle_hashes(t.as_py(), width) for t in texts]
        kept = found if one_in == 1 else [s[s % np.uint64(one_in) == 0] for s in found]
        offsets = pa.array(np.cumsum([0, *map(len, kept)], dtype=np.int32))
        hashes = pa.array(np.concatenate([np.empty(0, np.uint64), *kept]).view(np.int64))
        return pa.StructArray.from_arrays(
            [
                pa.array([len(s) for s in found], pa.int32()),
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in found], pa.binary()),
                pa.array([np.bincount((s % PROFILE).view(np.int64), minlength=PROFILE) for s in found], pa.list_(pa.int32())),
                pa.ListArray.from_arrays(offsets, hashes),
            ],
            ["n_shingles", "key", "profile", "hashes"],
        )

    return sets(text)
