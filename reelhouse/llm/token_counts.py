"""Count the tokens of texts without merging every word.

Whole-token shortcut: before the job starts, every vocabulary string is encoded alone, and
those that come back as one token are listed. A piece of text (a word with its leading
space, a run of digits or signs) that is on the list counts as one token by a look-up;
only the other pieces are merged.

A null text has no tokens. Strings of added tokens inside a text count as those tokens.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.llm.vocabulary import SPLIT, BoundedMemo, Merger, fragmenter, read_spec, token_bytes
from reelhouse.llm.worker_memory import held


def whole_tokens(spec: str) -> frozenset[str]:
    """The vocabulary's strings that encode alone as one token. Parts of characters are left out."""
    merge, found = Merger(spec), set()
    for token in token_bytes(spec).values():
        text = token.decode("utf-8", "ignore")
        if text.encode() == token and len(merge(text)) == 1:
            found.add(text)
    return frozenset(found)


class _Counter:
    def __init__(self, spec: str, whole: frozenset[str]):
        merge, pieces = Merger(spec), regex.compile(SPLIT).findall

        def count(fragment: bytes) -> int:
            text = fragment.decode()
            if text in whole:
                return 1
            if not text.isascii() or "<" in text:  # other splits and added tokens are left to the merger
                return len(merge(text))
            return sum(1 if piece in whole else len(merge(piece)) for piece in pieces(text))

        self._fragments = fragmenter(spec)
        self._counts = BoundedMemo(count)

    def __call__(self, text: str) -> int:
        return sum(map(self._counts.__getitem__, self._fragments(text.encode())))


def count_tokens(text: Column, vocabulary_file: str) -> Column:
    """How many tokens the text has under a byte-level BPE vocabulary, as a long."""
    spec = read_spec(vocabulary_file)
    whole = whole_tokens(spec)

    @F.arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        counter = held(_Counter, spec, whole)
        return pa.array([counter(t.as_py() or "") for t in texts], pa.int64())

    return token_count(text)
