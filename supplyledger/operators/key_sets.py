"""Rows of a large table that belong to a smaller set of keys, found without moving the whole table.

A plain semi or anti join sends every row of the large table over the network
once the keys are too many to be sent to all tasks. Here the keys' hashes go to
all tasks as bitmaps of 4 MB at most, whatever the number of keys. Rows that
can't match are told apart where they are read, and only the others are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hashes of ten million keys fill a quarter of the bits, so that a quarter of the other rows is joined in vain.
BITS, BITS_A_MAP = 1 << 25, 1 << 15


def _marked(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` with ``_likely``: true for each row whose values are among ``keys``, and for few others."""
    names = keys.columns
    slot = F.pmod(F.xxhash64(*names), F.lit(BITS))
    maps = keys.select(slot.alias("_slot")).groupBy(F.expr(f"_slot div {BITS_A_MAP}").alias("_map")).agg(
        F.bitmap_construct_agg(F.col("_slot") % BITS_A_MAP).alias("_bits"))
    placed = rows.withColumn("_slot", slot)
    found = placed.join(F.broadcast(maps), F.expr(f"_slot div {BITS_A_MAP}") == F.col("_map"), "left")
    byte = F.expr(f"cast(conv(hex(substring(_bits, cast(_slot % {BITS_A_MAP} div 8 as int) + 1, 1)), 16, 10) as int)")
    bit = F.bit_get(byte, (F.col("_slot") % 8).cast("int"))
    return found.withColumn("_likely", F.coalesce(bit == 1, F.lit(False))).drop("_slot", "_map", "_bits")


def likely_among(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """All ``rows`` whose values in the columns of ``keys`` are among them, and few others."""
    return _marked(rows, keys).where("_likely").drop("_likely")


def among(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose values in the columns of ``keys`` are among them."""
    return likely_among(rows, keys).join(keys, keys.columns, "left_semi").select(*rows.columns)


def not_among(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose values in the columns of ``keys`` are not among them; NULL is never among them."""
    marked = _marked(rows, keys)
    doubtful = marked.where("_likely").join(keys, keys.columns, "left_anti").select(*rows.columns)
    return marked.where("NOT _likely").select(*rows.columns).unionByName(doubtful)
