"""Shards cut from a Hilbert curve over several columns, so that files can be pruned on any of them.

Each column is quantised into equally filled levels, the levels give a cell on
the curve, and the rows, sorted by cell, are cut into runs of equal length.
Cells that are near on the curve are near in every column, so each run spans a
narrow range of all of them and the minima and maxima that Parquet keeps let a
reader skip most files whichever column it filters on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyledger.llm.batches import stored


def curve_steps(dims: int) -> list[tuple[int, int]]:
    """For each state and corner of a cube: the corner's place on the curve and the state inside it.

    A state is the corner at which the curve enters and the axis along which it
    leaves; state ``entry * dims + axis``, corner number as bits, one per axis.
    """
    corners = 1 << dims

    def turn(x: int, by: int) -> int:
        by %= dims
        return (x << by | x >> (dims - by)) & (corners - 1)

    def gray(x: int) -> int:
        return x ^ x >> 1

    place = {gray(i): i for i in range(corners)}
    steps = []
    for entry in range(corners):
        for axis in range(dims):
            for corner in range(corners):
                at = place[turn(corner ^ entry, dims - (axis + 1) % dims)]
                enters = gray((at - 1) // 2 * 2) if at else 0
                odd = at if at % 2 else max(at - 1, 0)
                ones = (~odd & odd + 1).bit_length() - 1 if at else 0
                inner = entry ^ turn(enters, axis + 1)
                steps.append((at, inner * dims + (axis + ones + 1) % dims))
    return steps


def curve_index(levels: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of the cell given by one level (0 to 2^bits - 1) per dimension."""
    dims = len(levels)
    steps = curve_steps(dims)
    places = F.array(*(F.lit(at) for at, _ in steps))
    states = F.array(*(F.lit(state) for _, state in steps))

    def descend(acc: Column, level: Column) -> Column:
        step = acc["state"] * F.lit(1 << dims) + level
        return F.struct(
            (acc["place"] * F.lit(1 << dims) + F.get(places, step)).cast("long").alias("place"),
            F.get(states, step).cast("int").alias("state"),
        )

    def corner(bit: int) -> Column:
        parts = [F.shiftleft(F.shiftright(x, bit).bitwiseAND(F.lit(1)), i) for i, x in enumerate(levels)]
        out = parts[0]
        for part in parts[1:]:
            out = out.bitwiseOR(part)
        return out.cast("int")

    start = F.struct(F.lit(0).cast("long").alias("place"), F.lit(0).alias("state"))
    return F.aggregate(F.array(*(corner(b) for b in reversed(range(bits)))), start, descend)["place"]


def text_bounds(rows: DataFrame, column: str, levels: int) -> list[str]:
    """The values that cut the column's rows, in order of the whole value, into equally filled levels.

    Rows are counted by value first; each task then adds up one range of values.
    """
    values = rows.groupBy(F.col(f"`{column}`").alias("value")).agg(F.count("*").alias("n")).filter("value is not null")
    ranges = stored(values.repartitionByRange("value").withColumn("run", F.spark_partition_id()), "hilbert-values")
    up_to = F.sum("n").over(Window.partitionBy("run").orderBy("value")) + F.col("before")
    placed = ranges.join(_runs(ranges.groupBy("run").agg(F.sum("n").alias("n"))), "run").withColumn("up_to", up_to)
    ends_level = F.expr(f"up_to * {levels} div total > (up_to - n) * {levels} div total and up_to < total")
    return [r["value"] for r in placed.filter(ends_level).select("value").collect()]  # fewer than levels


def _runs(runs: DataFrame) -> DataFrame:
    """Rows before each run and in all, from ``n`` per ``run``; there are as many as tasks sorted them."""
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    return runs.select(
        "run",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy()).alias("total"),
    )


def hilbert_shards(rows: DataFrame, dimensions: list[str], shards: int, bits: int = 4) -> DataFrame:
    """Append ``shard`` (0 to shards - 1) and ``slot`` (from 0 without gaps in each shard).

    Shard sizes differ by one row at most. The levels' bounds are quantiles over
    all rows, those of text by its whole values. Nulls take the lowest level; equal cells, repeated rows too, are
    cut wherever a run ends; an empty table gives an empty one. Columns named
    ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    texts = [d for d in dimensions if isinstance(rows.schema[d].dataType, T.StringType)]
    bounds = {d: text_bounds(rows, d, 2**bits) for d in texts}
    numbers = {d: F.col(f"`{d}`").cast("double") for d in dimensions if d not in texts}
    if numbers:
        cuts = F.array(*(F.lit(i / 2**bits) for i in range(1, 2**bits)))
        found = rows.agg(*(F.percentile_approx(x, cuts, 1000) for x in numbers.values())).first()
        bounds |= dict(zip(numbers, found, strict=True))
    levels = []
    for name in dimensions:
        value, level = numbers.get(name, F.col(f"`{name}`")), F.lit(0)
        for bound in set(bounds[name] or []):
            level = level + F.coalesce(value > F.lit(bound), F.lit(False)).cast("int")
        levels.append(level)

    # Written in sorted order, so that each row's place in its run is fixed once.
    row = F.struct(*(F.col(f"`{c}`") for c in rows.columns))
    ordered = (
        rows.select(row.alias("row"), curve_index(levels, bits).alias("cell"), F.monotonically_increasing_id().alias("tie"))
        .repartitionByRange("cell", "tie")
        .sortWithinPartitions("cell", "tie")
        .select("row", F.spark_partition_id().alias("run"), F.monotonically_increasing_id().alias("place"))
        .withColumn("place", F.col("place").bitwiseAND(F.lit((1 << 33) - 1)))
    )
    ordered = stored(ordered, "hilbert-order")

    runs = _runs(ordered.groupBy("run").agg(F.count("*").alias("n")))
    rank, total = F.col("before") + F.col("place"), F.col("total")
    shard = F.expr(f"cast((before + place) * {shards} div total as int)")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return (
        ordered.join(runs, "run")
        .select("row", rank.alias("rank"), total, shard.alias("shard"))
        .select("row.*", "shard", (F.col("rank") - first).cast("long").alias("slot"))
    )
