"""A small filter that tells, where the rows lie, which keys may be in a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_filter(keys: DataFrame, key: str) -> Callable[[Column], Column]:
    """A test that all values of the bigint column ``key`` of ``keys`` pass, and few others.

    It looks up one bit in a filter of at most 8 MB. With hundreds of millions of keys most bits are set and more values pass. The values
    must be spread evenly, as hashes are. ``keys`` is read twice.
    """
    bits = min(1 << 26, max(1 << 10, 1 << (16 * keys.count()).bit_length()))
    place = lambda value: F.pmod(value, F.lit(bits))
    mask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("place") % 64).cast("int")))
    found = bytearray(bits // 8)
    for slot in keys.select(place(F.col(key)).alias("place")).groupBy(F.floor(F.col("place") / 64).alias("at")).agg(mask.alias("mask")).toLocalIterator():
        found[8 * slot["at"] : 8 * slot["at"] + 8] = slot["mask"].to_bytes(8, "little", signed=True)

    def test(value: Column) -> Column:
        byte = F.substr(F.lit(bytes(found)), (F.floor(place(value) / 8) + 1).cast("int"), F.lit(1))
        return F.getbit(F.conv(F.hex(byte), 16, 10).cast("bigint"), (place(value) % 8).cast("int")) == 1

    return test
