"""Sparing texts a shuffle to rows that few of them belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 27
"""Bits of the map of wanted ids. Ids beyond that many make it let more rows pass, never fewer."""


def with_ids(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most rows whose doc_id is not ``wanted``, by a bitmap of hashed ids."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    page, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bits = wanted.groupBy(page.alias("page")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring(F.col("bits"), (F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    # The rows travel as one column, so that theirs may have any name. The map has at most FILTER_BITS / 8 bytes.
    return (docs.select(F.struct("*").alias("row"), page.alias("page"), bit.alias("bit")).join(F.broadcast(bits), "page")
            .where(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1).select("row.*"))
