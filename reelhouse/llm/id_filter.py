"""A filter of fixed size that spares most rows a shuffle before they are joined by id.

The wanted ids set bits in a map of a given size, which is broadcast: 8 MB by default. Rows
whose bit isn't set are surely not wanted. The others are wanted or, rarely, share a bit; an
exact join decides. With very many ids the map fills up; the result is then the same, only
more rows are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_ids(rows: DataFrame, id_column: str, ids: DataFrame, n_bits: int = 1 << 26) -> tuple[DataFrame, DataFrame]:
    """(rows that may have one of the ids, rows that have none). `ids` has the column `id_column`; nulls match nothing."""

    def bit(df: DataFrame) -> DataFrame:
        place = F.pmod(F.xxhash64(id_column), F.lit(n_bits)) + 1
        return df.withColumns({"_bucket": F.bitmap_bucket_number(place), "_bit": F.bitmap_bit_position(place)})

    # At most n_bits / 32,768 rows of 4 KB.
    bitmaps = bit(ids.where(F.col(id_column).isNotNull())).groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bitmap"))
    octet = F.conv(F.hex(F.expr("substring(_bitmap, cast(_bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    marked = bit(rows).join(F.broadcast(bitmaps), "_bucket", "left")
    is_set = F.coalesce(F.col(id_column).isNotNull() & (octet.bitwiseAND(F.expr("shiftleft(1, cast(_bit % 8 as int))")) != 0), F.lit(False))
    return marked.where(is_set).select(rows.columns), marked.where(~is_set).select(rows.columns)
