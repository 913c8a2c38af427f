"""Date expressions: snapshot keys, strict calendar dates and UTC day arithmetic.

All of them are independent of the session time zone: timestamps are compared as
instants (epoch seconds) and dates as epoch days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# A date written exactly as four, two and two digits.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# A bare day folder name such as 20240611 inside a path.
DAY_FOLDER_PATTERN = r"/([0-9]{8})(/|$)"


def snapshot_key(day: Column) -> Column:
    """The `yyyyMMdd` key that older runs used to name their day folders."""
    return F.date_format(day, "yyyyMMdd")


def day_from_key(key: Column) -> Column:
    """Parse a `yyyyMMdd` key back into a date; malformed keys give null."""
    return F.to_date(F.when(key.rlike("^[0-9]{8}$"), key), "yyyyMMdd")


def day_from_path(path: Column) -> Column:
    """Recover the snapshot day from a path holding a bare `yyyyMMdd` folder."""
    return day_from_key(F.regexp_extract(path, DAY_FOLDER_PATTERN, 1))


def strict_iso_date(text: Column) -> Column:
    """The date named by text written exactly as `yyyy-MM-dd`, or null.

    Text that is not exactly four, two and two digits, or that names no real calendar day
    (such as 2026-02-30), gives null. The parsed date must print back to the same text.
    """
    shaped = F.when(text.rlike(ISO_DATE_PATTERN), text)
    parsed = F.try_to_date(shaped, "yyyy-MM-dd")
    return F.when(F.date_format(parsed, "yyyy-MM-dd") == shaped, parsed)


def utc_day_start_seconds(ts: Column) -> Column:
    """Epoch seconds of the UTC midnight that starts the day of a timestamp."""
    return F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY) * SECONDS_PER_DAY


def day_start_seconds(day: Column) -> Column:
    """Epoch seconds of the UTC midnight that starts a date."""
    return F.unix_date(day).cast("long") * SECONDS_PER_DAY
