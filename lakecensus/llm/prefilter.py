"""A filter of fixed size that leaves out most rows a join would drop, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 25


def maybe_in(df: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` may be one of the numbers in ``wanted``, without a shuffle: all of those, and few others.

    Each number is a bit in a bitmap of ``FILTER_BITS``, so what is broadcast has a fixed size. A full bitmap only costs work.
    """
    bit_of = lambda number: F.pmod(number, F.lit(FILTER_BITS)) + 1
    bit = bit_of(F.col(wanted.columns[0]))
    maps = wanted.groupBy(F.bitmap_bucket_number(bit).alias("_map")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits"))
    place = F.bitmap_bit_position(bit_of(key))
    byte = F.conv(F.hex(F.substring("_bits", (F.col("_place") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    dealt = df.withColumn("_map", F.bitmap_bucket_number(bit_of(key))).withColumn("_place", place)
    return dealt.join(F.broadcast(maps), "_map").where(F.getbit(byte, (F.col("_place") % 8).cast("int")) == 1).select(df.columns)
