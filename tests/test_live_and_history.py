"""Live state, initial load, history and paging. All events, messages and names here are made up."""

from __future__ import annotations

import json
import os
import random
from datetime import timedelta

from pyspark.sql import functions as F

from supplyledger.operators.reporting import row_page
from supplyledger.plans.history import row_versions
from supplyledger.plans.incremental import ReportingStore
from supplyledger.plans.staging import STAGING_SPECS
from tests.events import FACILITIES, REQUISITIONS, T0, event, log_frame, uid

SPEC = STAGING_SPECS["stg_requisitions"]


def message(offset: int, key: int, op: str, ts_ms: int, status: str = "") -> tuple:
    image = {"id": uid(key), "status": status}
    value = {"op": op, "ts_ms": ts_ms, "source": {"lsn": ts_ms}, "before": image if op == "d" else None,
             "after": None if op == "d" else image}
    return REQUISITIONS, 0, offset, T0 + timedelta(seconds=offset), None, json.dumps(value)


def test_history_merges_equal_neighbours_and_ends_at_deletes(spark):
    def named(name: str) -> dict:
        return {"id": uid(1), "name": name}

    events = [event(FACILITIES, "c", 10, named("A")), event(FACILITIES, "u", 20, named("A")),
              event(FACILITIES, "u", 30, named("B")), event(FACILITIES, "d", 40, None, {"id": uid(1)}),
              event(FACILITIES, "d", 45, None, {"id": uid(1)}), event(FACILITIES, "c", 50, named("B")),
              event(FACILITIES, "u", 25, named("late"), ingested=T0 + timedelta(days=9)),
              event(FACILITIES, "u", 30, named("lost"), ingested=T0)]
    log = log_frame(spark, events + events[:3])
    rows = row_versions(log, STAGING_SPECS["stg_facilities"], ["name"]).orderBy("valid_from").select(
        F.unix_millis("valid_from"), F.unix_millis("valid_to"), "name").collect()
    assert [tuple(r) for r in rows] == [(10, 25, "A"), (25, 30, "late"), (30, 40, "B"), (50, None, "B")]


def test_pages_together_give_every_row_once(spark):
    rows = [(i, None if i % 7 == 0 else i % 5) for i in range(103)]
    df = spark.createDataFrame(rows, "id int, grade int").repartition(6)
    order = [F.col("grade").desc_nulls_last(), F.col("id").asc()]
    pages = [row_page(df, order, page, 20).collect() for page in range(1, 8)]
    listed = [r for page in pages for r in page]
    assert [len(p) for p in pages] == [20, 20, 20, 20, 20, 3, 0]
    assert [r["position"] for r in listed] == list(range(1, 104)) and {r["matches"] for r in listed} == {103}
    assert [r["id"] for r in listed] == [i for i, g in sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))]
    assert row_page(df.limit(0), order).count() == 0
