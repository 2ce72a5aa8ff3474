"""Marts refreshed step by step against marts built in full from the same log. All rows are made up or shipped."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from supplyledger.plans import incremental as I
from supplyledger.plans.context import MART_NAMES, ReportingContext
from tests.conftest import data_dir
from tests.events import LOG_SCHEMA, REASONS, event, log_frame, uid

AS_OF = datetime(2026, 7, 1, tzinfo=timezone.utc)


def differences(store, log, lookup) -> list[str]:
    full = ReportingContext(store.spark, "", AS_OF, change_log=log, tracer_products=lookup)
    found = []
    for name in MART_NAMES:
        kept, built = store.mart(name), full.mart(name)
        if not (kept.exceptAll(built).isEmpty() and built.exceptAll(kept).isEmpty()):
            found.append(name)
    full.release()
    return found


def edited(log, topic: str, ts_ms: int, ingested: datetime, limit: int, **fields):
    """New updates of some rows of a table, with other values in their images."""
    first = log.where((F.col("_topic") == topic) & (F.col("op") != "d")).orderBy("ts_ms", "after").limit(limit).collect()
    rows = [(topic, ingested, "u", ts_ms, None, json.dumps(json.loads(r["after"]) | fields), json.dumps({"lsn": 1}), None)
            for r in first]
    return log.sparkSession.createDataFrame(rows, LOG_SCHEMA)


def test_changes_anywhere_reach_every_mart(spark, scratch_dir):
    log = spark.read.parquet(data_dir("odd") + "/change_log.parquet")
    lookup = spark.read.parquet(data_dir("odd") + "/tracer_products.parquet")
    store = I.ReportingStore(spark, scratch_dir, lookup)
    assert set(store.refresh(log.where("_ingested_at < '2026-05-01'"), AS_OF)) == set(MART_NAMES)
    store.refresh(log, AS_OF)
    assert differences(store, log, lookup) == []

    # Renamed dimensions, a reason of the other sign, and requisitions moved out of the window, landing years late.
    ts, old = 1_790_000_000_000, datetime(2024, 2, 3, tzinfo=timezone.utc)
    more = log
    for topic, fields in (
        ("referencedata.geographic_zones", {"name": "Elsewhere"}),
        ("referencedata.orderables", {"code": "NEW", "versionnumber": 99}),
        ("requisition.stock_adjustment_reasons", {"reasontype": "DEBIT"}),
        ("requisition.requisitions", {"createddate": "2020-01-01T00:00:00Z"}),
    ):
        more = more.unionByName(edited(log, f"lmis.{topic}", ts, old, 3, **fields))
    again = I.ReportingStore(spark, scratch_dir, lookup)
    assert again.refresh(more, AS_OF)
    assert differences(again, more, lookup) == []
    assert again.refresh(more, AS_OF) == []


def test_a_replay_changes_no_mart_row(spark, scratch_dir):
    log = spark.read.parquet(data_dir("sf0.001") + "/change_log.parquet")
    store = I.ReportingStore(spark, scratch_dir, marts=["mart_stock_status"])
    store.refresh(log, AS_OF)
    replayed = log.where("_topic = 'lmis.requisition.requisition_line_items'").limit(50)
    assert store.refresh(log.unionByName(replayed.withColumn("_ingested_at", F.lit(AS_OF - timedelta(hours=1)))), AS_OF) == []


def test_another_copy_of_a_reason_changes_no_adjustment(spark, scratch_dir):
    def copy(n: int, name: str) -> tuple:
        image = {"id": uid(n), "reasonid": uid(1), "name": name, "reasontype": "DEBIT", "requisitionid": uid(100 + n)}
        return event(REASONS, "c", n, after=image)

    store = I.ReportingStore(spark, scratch_dir, marts=["mart_adjustments"])
    assert store.refresh(log_frame(spark, [copy(1, "Lost")]), AS_OF) == ["mart_adjustments"]
    assert store.refresh(log_frame(spark, [copy(1, "Lost"), copy(2, "Lost")]), AS_OF) == []
    assert store.refresh(log_frame(spark, [copy(1, "Lost"), copy(2, "Lost"), copy(3, "Damaged")]), AS_OF) == ["mart_adjustments"]


def test_failed_checks_keep_the_served_mart(spark, scratch_dir, monkeypatch):
    log = spark.read.parquet(data_dir("sf0.001") + "/change_log.parquet")
    store = I.ReportingStore(spark, scratch_dir, marts=["mart_facility_directory"])
    store.refresh(log.where("_topic <> 'lmis.referencedata.facilities' or _ingested_at < '2025-01-01'"), AS_OF)
    served = store.mart("mart_facility_directory", served=True).count()
    monkeypatch.setattr(I, "table_checks", lambda name: [lambda df: df])
    store.refresh(log.unionByName(edited(log, "lmis.referencedata.facilities", 1_790_000_000_000, AS_OF, 1, name="x")), AS_OF)
    assert store.mart("mart_facility_directory").where("facility_name = 'x'").count() == 1
    assert store.mart("mart_facility_directory", served=True).where("facility_name = 'x'").count() == 0
    assert store.mart("mart_facility_directory", served=True).count() == served


def test_a_refresh_that_fails_is_repeated_whole(spark, scratch_dir, monkeypatch):
    log = spark.read.parquet(data_dir("sf0.001") + "/change_log.parquet")
    store = I.ReportingStore(spark, scratch_dir, marts=["mart_facility_directory"])
    with monkeypatch.context() as patch:
        patch.setattr(I.M, "mart_facility_directory", lambda stg: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.refresh(log, AS_OF)
    assert store.record["run"] == 0
    assert store.refresh(log, AS_OF) == ["mart_facility_directory"]
    assert store.mart("mart_facility_directory", served=True).count() > 0
