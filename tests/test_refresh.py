"""The scheduled refresh, publication and landing, read back from what they wrote."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from supplyledger import jobs
from supplyledger.plans.context import MART_NAMES, ReportingContext, shared_context
from supplyledger.plans.maintenance import refresh_reporting
from supplyledger.session import DEFAULT_AS_OF
from supplyledger.sources.publish import publish_table, read_published
from tests.conftest import data_dir


@pytest.fixture()
def split_tables(spark, scratch_dir):
    """The small tables with the change log as a folder that holds the first years only."""
    source, folder = data_dir("sf0.001"), os.path.join(scratch_dir, "tables")
    log = spark.read.parquet(os.path.join(source, "change_log.parquet"))
    late = F.col("_ingested_at") >= "2026-02-01"
    log.where(~late).write.parquet(os.path.join(folder, "change_log.parquet"))
    spark.read.parquet(os.path.join(source, "tracer_products.parquet")).write.parquet(
        os.path.join(folder, "tracer_products.parquet"))
    return folder, log.where(late)


def test_refresh_and_reports_follow_the_log(spark, split_tables):
    folder, late = split_tables
    first = {r["mart"]: r["rows"] for r in jobs.refresh_reporting(spark, folder).collect()}
    stale = shared_context(spark, folder)
    late.write.mode("append").parquet(os.path.join(folder, "change_log.parquet"))
    second = {r["mart"]: r["rows"] for r in jobs.refresh_reporting(spark, folder).collect()}
    assert set(first) == set(second) == set(MART_NAMES)
    assert second["mart_stock_status"] > first["mart_stock_status"]
    fresh = shared_context(spark, folder)
    assert fresh is not stale
    assert fresh.mart("mart_stock_status").count() == second["mart_stock_status"]


def test_every_mart_is_published_and_served(spark, scratch_dir):
    log = spark.read.parquet(os.path.join(data_dir("sf0.01"), "change_log.parquet"))
    lookup = spark.read.parquet(os.path.join(data_dir("sf0.01"), "tracer_products.parquet"))
    summary = refresh_reporting(spark, log, lookup, scratch_dir, DEFAULT_AS_OF).collect()
    assert {r["mart"]: r["published"] for r in summary} == dict.fromkeys(MART_NAMES, True)
    served = ReportingContext(spark, "", published=scratch_dir)
    assert {r["mart"]: r["rows"] for r in summary} == {n: served.mart(n).count() for n in MART_NAMES}


def test_a_failed_check_keeps_the_served_version(spark, scratch_dir):
    good, bad = (spark.createDataFrame([(v,)], "v int") for v in (1, 2))
    check = [lambda df: df.where("v > 1")]
    assert publish_table(good, scratch_dir, "t", checks=check, version="1")[0]
    assert not publish_table(bad, scratch_dir, "t", checks=check, version="2")[0]
    assert [r["v"] for r in read_published(spark, scratch_dir, "t").collect()] == [1]


def test_stream_lands_one_file_and_a_folder_alike(spark, scratch_dir):
    messages = spark.read.parquet(os.path.join(data_dir("sf0.001"), "change_messages.parquet"))
    messages.repartition(3).write.parquet(os.path.join(scratch_dir, "change_messages.parquet"))
    landed = jobs.land_change_messages(spark, data_dir("sf0.001"))
    for folder in (data_dir("sf0.001"), scratch_dir):
        streamed = jobs.land_change_stream(spark, folder)
        assert streamed.count() == landed.count() > 0
        assert streamed.exceptAll(landed).isEmpty()
