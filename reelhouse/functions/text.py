"""Text expressions: Unicode-aware terms and word shingles, as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of characters that is not a Unicode letter, mark or digit separates two terms.
NON_WORD_RUN = r"[^\p{L}\p{M}\p{N}]+"


def terms(text: Column) -> Column:
    """The text in Unicode lower case, split at non-word characters, empty pieces dropped.

    Runs of CJK characters without spaces stay one term.
    """
    pieces = F.split(F.lower(text), NON_WORD_RUN)
    return F.filter(pieces, lambda p: p != "")


def shingles(words: Column, width: int = 3) -> Column:
    """The distinct runs of `width` consecutive words, each joined by one space.

    Arrays shorter than `width` give an empty array.
    """
    n = F.size(words)
    starts = F.when(n >= width, F.sequence(F.lit(1), n - width + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(words, i, width), " ")))


def jaccard(a: Column, b: Column) -> Column:
    """Jaccard similarity of two arrays taken as sets."""
    union = F.size(F.array_union(a, b))
    return F.when(union > 0, F.size(F.array_intersect(a, b)) / union)
