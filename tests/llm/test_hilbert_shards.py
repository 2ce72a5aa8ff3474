"""The curve visits neighbouring cells; shards are equal runs without gaps."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from supplyledger.llm.hilbert_shards import curve_index, hilbert_shards, text_bounds


@pytest.mark.parametrize(("dims", "bits"), [(2, 3), (3, 2)])
def test_curve_steps_to_neighbours(spark, dims, bits):
    size = 1 << bits
    cells = spark.range(size**dims).select(
        *((F.floor(F.col("id") / size**i) % size).cast("int").alias(f"x{i}") for i in range(dims))
    )
    rows = cells.withColumn("at", curve_index([F.col(f"x{i}") for i in range(dims)], bits)).orderBy("at").collect()
    assert [r["at"] for r in rows] == list(range(size**dims))
    for a, b in zip(rows, rows[1:]):
        assert sum(abs(a[i] - b[i]) for i in range(dims)) == 1


def test_shards_are_equal_runs(spark):
    rows = [(i % 40, None if i % 7 == 0 else "hot" if i % 3 else f"s{i}", float(i % 11), "old") for i in range(101)]
    df = spark.createDataFrame(rows, "id long, source string, size double, slot string")
    slots = defaultdict(list)
    for r in hilbert_shards(df, ["source", "size"], 8).collect():
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(8))
    assert {len(x) for x in slots.values()} == {12, 13}
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_fewer_rows_than_shards_and_none(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id long, size double")
    assert [r["slot"] for r in hilbert_shards(df, ["size"], 5).collect()] == [0, 0]
    assert hilbert_shards(df.limit(0), ["size"], 5).count() == 0


def test_text_is_ordered_by_whole_values(spark):
    names = [f"https://example.org/a/long/folder/{i:03}" for i in range(64)]
    df = spark.createDataFrame([(n,) for n in names * 3] + [(None,)], "name string")
    assert sorted(text_bounds(df, "name", 4)) == [names[15], names[31], names[47]]
    hot = spark.createDataFrame([("b",)] * 90 + [("a",)] * 5 + [("c",)] * 5, "name string")
    assert text_bounds(hot, "name", 4) == ["b"]


def test_shards_follow_the_curve(spark):
    rows = [(f"https://example.org/{x:02}", y) for x in range(16) for y in range(16)]
    df = spark.createDataFrame(rows, "source string, size int").repartition(5)
    sharded = hilbert_shards(df, ["source", "size"], 16).withColumn("x", F.substring("source", -2, 2).cast("int"))
    # 16 cells in a row on the curve are a square of 4 by 4 here.
    spans = sharded.groupBy("shard").agg((F.max("x") - F.min("x")).alias("x"), (F.max("size") - F.min("size")).alias("y"))
    assert {(r["x"], r["y"]) for r in spans.collect()} == {(3, 3)}
    place = curve_index([F.col("x"), F.col("size")], 4)
    assert all(r["place"] == r["shard"] * 16 + r["slot"] for r in sharded.withColumn("place", place).collect())
