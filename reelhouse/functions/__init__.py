"""Column-level functions: fallback rules, dates, strict JSON checks and text."""

from reelhouse.functions.dates import (
    day_from_key,
    day_from_path,
    snapshot_key,
    strict_iso_date,
)
from reelhouse.functions.fallbacks import (
    POSTER_URL_PREFIX,
    image_fallback,
    nonzero_double,
    nonzero_long,
    popularity_fallback,
    poster_url,
    text_fallback,
    typed_null,
)

__all__ = [
    "POSTER_URL_PREFIX",
    "day_from_key",
    "day_from_path",
    "image_fallback",
    "nonzero_double",
    "nonzero_long",
    "popularity_fallback",
    "poster_url",
    "snapshot_key",
    "strict_iso_date",
    "text_fallback",
    "typed_null",
]
