"""Rows found by large sets of keys against plain joins. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from supplyledger.operators.key_sets import among, likely_among, not_among


@pytest.fixture()
def rows(spark):
    """Numbered rows, some twice, some without a key."""
    numbered = spark.range(20_000).select(
        F.when(F.col("id") % 100 != 7, F.concat(F.lit("k"), F.col("id") % 15_000)).alias("key"), "id")
    return numbered.unionByName(numbered.where("id < 50"))


def keys_of(spark, start: int, end: int):
    """Keys of which some repeat, one is NULL and some match no row."""
    keys = spark.range(start, end).select(F.concat(F.lit("k"), "id").alias("key"))
    return keys.unionByName(keys.limit(20)).unionByName(spark.createDataFrame([(None,)], "key string"))


@pytest.mark.parametrize("start, end", [(0, 0), (10, 400), (14_000, 40_000)])
def test_rows_among_keys_equal_plain_joins(spark, rows, start, end):
    keys = keys_of(spark, start, end)
    for found, how in ((among(rows, keys), "left_semi"), (not_among(rows, keys), "left_anti")):
        plain = rows.join(keys, "key", how).select("key", "id")
        assert found.columns == rows.columns
        assert found.exceptAll(plain).isEmpty() and plain.exceptAll(found).isEmpty()


def test_few_other_rows_are_likely(spark, rows):
    keys = keys_of(spark, 10, 400)
    right, likely = rows.join(keys, "key", "left_semi").count(), likely_among(rows, keys.where("key is not null")).count()
    assert right <= likely < right + 20


def test_keys_of_two_columns(spark, rows):
    keys = rows.where("id % 3 = 0").select("id", "key")
    assert among(rows, keys).exceptAll(rows.where("id % 3 = 0 and key is not null")).isEmpty()
    assert not_among(rows, keys).where("id % 3 = 0 and key is not null").isEmpty()
