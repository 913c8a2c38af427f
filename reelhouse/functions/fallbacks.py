"""Column expressions for the feeds' fallback rules.

The feeds treat `0` and `""` as "missing" in some fields but not in others, so a plain
`coalesce` is not enough. Each rule here is a native Column expression: it runs inside
whole-stage code generation, with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix that turns a movie's poster path into a full image address.
POSTER_URL_PREFIX = "https://image.tmdb.org/t/p/original"


def text_fallback(a: Column, b: Column) -> Column:
    """`a` unless it is null or empty; otherwise `b`, unchanged (even when `b` is '')."""
    return F.coalesce(F.nullif(a, F.lit("")), b)


def nonzero_double(x: Column) -> Column:
    """The value as a double; zero (either sign) and null give null."""
    return F.when(x != 0, x.cast("double"))


def nonzero_long(x: Column) -> Column:
    """The value truncated to a bigint; zero and null give null.

    The zero test comes before the truncation, so 0.5 gives 0.
    """
    return F.when(x != 0, x.cast("long"))


def popularity_fallback(rating: Column, weight: Column) -> Column:
    """The first non-zero of rating and weight, as a double; null when both are missing."""
    return F.coalesce(nonzero_double(rating), nonzero_double(weight))


def poster_url(path: Column) -> Column:
    """Full poster address for a non-empty path, else null. No separator is added."""
    return F.concat(F.lit(POSTER_URL_PREFIX), F.nullif(path, F.lit("")))


def image_fallback(image: Column) -> Column:
    """`image.original` unless empty, else `image.medium`; a null image gives null."""
    return F.when(image.isNotNull(), text_fallback(image["original"], image["medium"]))


def typed_null(ddl_type: str) -> Column:
    """A null of the given type, for fields a feed does not have."""
    return F.lit(None).cast(ddl_type)
