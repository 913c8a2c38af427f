"""Encode texts to the token ids of a byte-level BPE vocabulary, and decode them again.

Forced-boundary splitting: a text is cut wherever a byte pair occurs that no vocabulary
string holds (see `vocabulary`), every fragment is encoded on its own, and the ids are put
together. Fragments repeat a lot, so each task remembers a bounded number of them.

A null text counts as empty and gives an empty list of ids. Strings of added tokens inside
a text become those tokens. Nothing is truncated or padded.
"""

from __future__ import annotations

from array import array
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.llm.vocabulary import BoundedMemo, Merger, fragmenter, read_spec, token_bytes
from reelhouse.llm.worker_memory import held


class _Encoder:
    def __init__(self, spec: str):
        merge = Merger(spec)
        self._fragments = fragmenter(spec)
        self._ids = BoundedMemo(lambda fragment: array("i", merge(fragment.decode())).tobytes())

    def __call__(self, text: str) -> bytes:
        """The ids as 32-bit integers."""
        return b"".join(map(self._ids.__getitem__, self._fragments(text.encode())))


@lru_cache(maxsize=2)
def _decoder(spec: str) -> pa.Array:
    """Every token's bytes at the place of its id."""
    table = token_bytes(spec)
    return pa.array([table.get(i) for i in range(max(table) + 1)], pa.binary())


@lru_cache(maxsize=2)
def _token_list(spec: str) -> list[bytes]:
    return _decoder(spec).to_pylist()


def _encoded(texts: pa.Array, spec: str) -> pa.ListArray:
    encoder = held(_Encoder, spec)
    ids = [encoder(t.as_py() or "") for t in texts]
    offsets = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def _decoded(lists: pa.ListArray, spec: str) -> pa.Array:
    tokens = _decoder(spec).take(lists.values)
    if tokens.null_count:
        raise ValueError("the vocabulary lacks some of the ids")
    # The tokens' bytes lie side by side; a text runs from its first token to the next text's.
    starts = np.cumsum([0, *pc.binary_length(tokens).to_numpy()], dtype=np.int32)[lists.offsets.to_numpy()]
    data = tokens.buffers()[2] or pa.py_buffer(b"")
    rows = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(starts), data])
    rows = pc.if_else(lists.is_valid(), rows, pa.scalar(None, pa.binary()))
    try:
        return rows.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([None if r is None else r.decode("utf-8", "replace") for r in rows.to_pylist()], pa.string())


def encode(text: Column, vocabulary_file: str) -> Column:
    """The text's token ids, array<int>."""
    spec = read_spec(vocabulary_file)

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        return _encoded(texts, spec)

    # Spark computes a deterministic function again for every function that takes its result.
    return token_ids.asNondeterministic()(text)


def decode(ids: Column, vocabulary_file: str) -> Column:
    """The text that a list of token ids stands for.

    Added tokens give their own strings. Null gives null. Bytes that are not valid UTF-8,
    as ids cut off inside a character leave them, become U+FFFD; an unknown id is an error.
    """
    spec = read_spec(vocabulary_file)

    @F.arrow_udf("string")
    def texts_of(lists: pa.Array) -> pa.Array:
        return _decoded(lists, spec)

    return texts_of(ids)


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the ids as little-endian unsigned 32-bit integers, in lower-case hex."""

    @F.arrow_udf("string")
    def digest(lists: pa.Array) -> pa.Array:
        return pa.array([sha256(np.asarray(row.values, "<u4").tobytes()).hexdigest() for row in lists], pa.string())

    return digest(ids)


def round_trip(text: Column, vocabulary_file: str) -> Column:
    """struct<n_tokens long, ids_sha256 string, decoded_sha256 string>: encode the text and decode it again.

    Both directions run in one function and text by text, so a task needs one Python worker
    with little memory, and the ids never leave it. The digests are those of the ids and of
    the decoded text.
    """
    spec = read_spec(vocabulary_file)

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def both_ways(texts: pa.Array) -> pa.Array:
        encoder, token = held(_Encoder, spec), _token_list(spec).__getitem__
        counts, ids_digests, text_digests = [], [], []
        for text in texts:
            ids = encoder(text.as_py() or "")
            decoded = b"".join(map(token, array("i", ids))).decode("utf-8", "replace")
            counts.append(len(ids) // 4)
            ids_digests.append(sha256(ids).hexdigest())
            text_digests.append(sha256(decoded.encode()).hexdigest())
        columns = [pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256", "decoded_sha256"])

    return both_ways.asNondeterministic()(text)
