"""Keep rows that cannot find a partner out of the shuffle of a join.

A filter has one bit for each combination of the first bits of a hash. Its size
is fixed, so it can go to every executor however large the corpus is: it drops
most rows without a partner while the partners are few, and merely fewer of them
as they grow in number. The join that follows decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: The filter has two to this power slots of 64 bits each: 8 MB at most.
SLOT_BITS = 20


def _place(hashed: str | Column) -> tuple[Column, Column]:
    bit = F.shiftrightunsigned(hashed, 58 - SLOT_BITS).bitwiseAND(F.lit(63)).cast("int")
    return F.shiftrightunsigned(hashed, 64 - SLOT_BITS).cast("int"), bit


def _slots(hashes: DataFrame, hashed: str) -> DataFrame:
    slot, bit = _place(hashed)
    powers = F.array(*(F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)))
    return hashes.where(F.col(hashed).isNotNull()).groupBy(slot.alias("_slot")).agg(F.bit_or(F.get(powers, bit)).alias("_bits"))


def parted_by_partner(rows: DataFrame, partners: DataFrame, hashed: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose 64-bit hash in the column ``hashed``
    may occur in that column of ``partners``, and those for which it does not.
    Null finds no partner. The rows are read once for each part that is used."""
    slot, bit = _place(hashed)
    slots = _slots(partners, hashed)
    placed = rows.withColumn("_slot", slot)
    likely = placed.join(F.broadcast(slots), "_slot").where(F.getbit("_bits", bit) == 1)
    rest = placed.join(F.broadcast(slots), "_slot", "left").where(F.coalesce(F.getbit("_bits", bit), F.lit(0)) == 0)
    return likely.drop("_slot", "_bits"), rest.drop("_slot", "_bits")


def with_likely_partner(rows: DataFrame, partners: DataFrame, hashed: str) -> DataFrame:
    """``rows`` without most of those whose 64-bit hash in the column ``hashed``
    does not occur in that column of ``partners``. Null finds no partner."""
    return parted_by_partner(rows, partners, hashed)[0]


def _both(hashed: Column) -> list[Column]:
    """A hash, and the same one with the bits first that its place does not use."""
    return [hashed, F.shiftleft(hashed, SLOT_BITS + 6)]


def packed(partners: DataFrame, hashed: str) -> DataFrame:
    """The filter of the 64-bit hashes in a column as one array, for ``may_hold``.
    Each hash sets two bits, so that few others pass."""
    slots = _slots(partners.select(F.explode(F.array(*_both(F.col(hashed)))).alias("_hash")), "_hash")
    every = partners.sparkSession.range(0, 1 << SLOT_BITS, 1, 1).select(F.col("id").cast("int").alias("_slot"))
    filled = every.join(F.broadcast(slots), "_slot", "left").select("_slot", F.coalesce("_bits", F.lit(0)).alias("_bits"))
    return filled.agg(F.sort_array(F.collect_list(F.struct("_slot", "_bits")))["_bits"].alias("bits"))


def may_hold(bits: Column, hashed: Column) -> Column:
    """Whether a hash may be one of those in a ``packed`` filter: always true for them."""
    first, second = (F.getbit(F.get(bits, slot), bit) == 1 for slot, bit in map(_place, _both(hashed)))
    return first & second
