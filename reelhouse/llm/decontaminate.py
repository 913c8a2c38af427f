"""Find test items that leaked into documents, small edits included.

Pigeonhole edit matching: an item with a budget of k edits is cut into k + 1 pieces. A copy
with at most k edits leaves at least one piece untouched, so exact hits of pieces, found in
one pass over the text for all items together, lead to every copy. Each hit is verified
with Myers' bit-parallel edit distance around the place where the item should be.

Case, punctuation, symbols and white space don't count: both sides are compared as
lower-case letters and digits with single spaces. Items are read in blocks of bounded size,
so their number may grow; each block is one pass over the documents. Null and empty texts
match nothing. An item too short for a single edit must match whole words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.worker_memory import held

BLOCK_CHARACTERS = 4_000_000
MATCHES = "array<struct<item_id long, first_word int, n_words int, edits int>>"


def plain(text: Column) -> Column:
    """Lower-case letters, marks and digits, single spaces between words."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))


def closest_end(pattern: str, text: str) -> tuple[int, int]:
    """(edits, end) of the stretch of `text` closest to `pattern`, the first of equals (Myers 1999)."""
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, edits = full, 0, len(pattern)
    best = (edits, 0)
    for end, c in enumerate(text, 1):
        match = masks.get(c, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right_up, right_down = down | ~(diagonal | up) & full, up & diagonal
        edits += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | ~((diagonal | down) | right_up) & full, right_up & (diagonal | down)
        if edits < best[0]:
            best = (edits, end)
    return best


class _Matcher:
    def __init__(self, items: tuple[tuple[int, str], ...], error_rate: float):
        import ahocorasick

        self._items, self._budgets = items, [int(len(text) * error_rate) for _, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text) in enumerate(items):
            cuts = [len(text) * i // (self._budgets[n] + 1) for i in range(self._budgets[n] + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((n, start))
        self._pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self._pieces.add_word(piece, (len(piece), places))
        self._pieces.make_automaton()

    def __call__(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item id, first word, number of words, edits) of every copy, in the order of the text."""
        found, seen = [], {}
        for last, (length, places) in self._pieces.iter(text):
            for n, offset in places:
                start, (item_id, item), budget = last - length + 1 - offset, self._items[n], self._budgets[n]
                if n in seen and start <= seen[n]:
                    continue  # another piece of a copy that is already verified
                if not budget and (text[max(start - 1, 0) : start].strip() or text[last + 1 : last + 2].strip()):
                    continue  # a part of longer words
                if text.startswith(item, max(start, 0)) and start >= 0:
                    edits, begin, end = 0, start, start + len(item)
                else:
                    window = max(0, start - budget)
                    edits, reach = closest_end(item, text[window : max(0, start + len(item) + budget)])
                    if edits > budget:
                        continue
                    end = window + reach
                    # The same search backwards from the end gives the start.
                    begin = end - closest_end(item[::-1], text[max(0, end - len(item) - budget) : end][::-1])[1]
                seen[n] = end - len(item) + budget
                found.append((item_id, text.count(" ", 0, begin), text[begin:end].strip().count(" ") + 1, edits))
        return found


def _blocks(items: DataFrame) -> Iterator[tuple[tuple[int, str], ...]]:
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK_CHARACTERS:
            yield tuple(block)
            block, size = [], 0
    yield tuple(block)


def leaked_items(text: Column, items: tuple[tuple[int, str], ...], error_rate: float) -> Column:
    """array<struct<item_id, first_word, n_words, edits>> for one block of plain items."""

    @F.arrow_udf(MATCHES)
    def matches(texts: pa.Array) -> pa.Array:
        fields = ("item_id", "first_word", "n_words", "edits")
        kind = pa.list_(pa.struct([("item_id", pa.int64()), *((f, pa.int32()) for f in fields[1:])]))
        if not items:
            return pa.array([[]] * len(texts), kind)
        matcher = held(_Matcher, items, error_rate)
        return pa.array([[dict(zip(fields, m)) for m in matcher(t.as_py() or "")] for t in texts], kind)

    return matches(plain(text))


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, id_column: str, text_column: str, error_rate: float = 0.05
) -> DataFrame:
    """(id, item_id, first_word, n_words, edits): one row per copy of a benchmark item in a document.

    `benchmark` has item_id and text. `error_rate` is the share of an item's characters that
    may differ. Word positions count from 0 in the document's words.
    """
    items = benchmark.select(F.col("item_id").cast("long"), plain(F.col("text")).alias("text"))
    items = items.where("item_id is not null and text <> ''").distinct()
    found = (
        documents.select(F.col(id_column), F.inline(leaked_items(F.col(text_column), block, error_rate)))
        for block in _blocks(items)
    )
    return reduce(DataFrame.unionByName, found)
