"""Landing, streaming, snapshots, retention, incremental runs, backfills and checks."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from supplyledger.operators.checks import reconcile
from supplyledger.plans import maintenance as MT
from supplyledger.plans import monitoring as MON
from supplyledger.plans.incremental import ReportingStore
from supplyledger.plans.staging import (
    STAGING_SPECS,
    apply_staging_delta,
    build_staging,
    captured_topics,
    stage_all,
    watermark_delta,
)
from supplyledger.sources import snapshots as SN
from supplyledger.sources.retention import expire_change_log
from supplyledger.streaming.landing import MESSAGE_SCHEMA

from .conftest import data_dir
from .events import FACILITIES, LINE_ITEMS, T0, event, log_frame, uid

AS_OF = datetime(2026, 7, 1, tzinfo=timezone.utc)


def messages(spark):
    # Made-up broker messages: one valid, one broken, one tombstone, one without op,
    # one on a topic outside the allow-list, and a replay of the valid one.
    valid = json.dumps({"before": None, "after": {"id": uid(1), "code": "F1"}, "source": {"lsn": 5},
                        "op": "c", "ts_ms": 10, "transaction": None})
    rows = [
        (FACILITIES, 0, 1, T0, None, valid),
        (FACILITIES, 0, 2, T0, None, '{"op":"c","after":{"id"'),
        (FACILITIES, 0, 3, T0, None, None),
        (FACILITIES, 0, 4, T0, None, '{"after":{"id":"x"}}'),
        ("lmis.public.signal", 0, 5, T0, None, valid),
        (FACILITIES, 0, 6, T0 + timedelta(seconds=1), None, valid),
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_export_then_import_rebuilds_the_same_state(spark, scratch_dir):
    source = spark.read.parquet(os.path.join(data_dir("sf0.01"), "source_rows.parquet"))
    facilities = source.where(F.col("source_table") == "referencedata.facilities")
    manifest = SN.export_snapshot(facilities, scratch_dir, 1782864000000, "0/10")
    assert manifest.collect()[0]["rows"] == facilities.count()
    lines, exported = SN.read_export(spark, scratch_dir)
    blank = lines.limit(1).withColumn("line", F.lit("  \r"))
    events = SN.import_snapshot(lines.unionByName(blank), exported)
    state = build_staging(events, STAGING_SPECS["stg_facilities"])
    assert sorted(r["id"] for r in state.collect()) == sorted(r["pk"] for r in facilities.collect())
    twice = build_staging(events.unionByName(events), STAGING_SPECS["stg_facilities"])
    assert twice.exceptAll(state).isEmpty() and state.exceptAll(twice).isEmpty()


def test_import_refuses_an_export_whose_counts_differ(spark):
    lines = spark.createDataFrame([("e1", "referencedata.programs", 1, '{"id":"x"}')],
                                  "export_id string, table_name string, line_no long, line string")
    manifest = spark.createDataFrame([("e1", "referencedata.programs", 2, 5, 7)],
                                     "export_id string, table_name string, rows long, ts_ms long, lsn_numeric long")
    try:
        SN.import_snapshot(lines, manifest)
    except ValueError:
        return
    raise AssertionError("a short export was imported")


def test_retention_by_ingest_time_with_and_without_keep_latest(spark):
    old = AS_OF - timedelta(days=91)
    rows = [event(FACILITIES, "c", 1, {"id": uid(1)}, ingested=old),
            event(FACILITIES, "c", 1, {"id": uid(2)}, ingested=AS_OF - timedelta(days=1))]
    log = log_frame(spark, rows)
    assert expire_change_log(log, AS_OF, 90).count() == 1
    assert expire_change_log(log, AS_OF, 0).count() == 2
    assert expire_change_log(log, AS_OF, 90, keep_latest=True).count() == 2


def test_retention_keeping_winners_leaves_every_staging_table_unchanged(spark):
    log = spark.read.parquet(os.path.join(data_dir("odd"), "change_log.parquet"))
    kept = expire_change_log(log, AS_OF, 30, keep_latest=True)
    recent = log.where(F.col("_ingested_at") >= F.lit(AS_OF - timedelta(days=30)))
    assert recent.exceptAll(kept).isEmpty()
    assert kept.exceptAll(log).isEmpty()
    assert kept.count() < log.count()
    full, expired = stage_all(log), stage_all(kept)
    for name in full:
        assert full[name].exceptAll(expired[name]).isEmpty(), name
        assert expired[name].exceptAll(full[name]).isEmpty(), name


def test_exact_incremental_equals_full_rebuild_and_rerun_changes_nothing(spark, scratch_dir):
    log = spark.read.parquet(os.path.join(data_dir("odd"), "change_log.parquet"))
    spec = STAGING_SPECS["stg_requisition_line_items"]
    store = ReportingStore(spark, os.path.join(scratch_dir, "li"), marts=())
    store.refresh(log.where(F.col("_ingested_at") < F.lit(datetime(2026, 6, 1, tzinfo=timezone.utc))), AS_OF)
    store.refresh(log, AS_OF)
    after = store.staging(spec.name)
    full = build_staging(log, spec)
    assert after.exceptAll(full).isEmpty() and full.exceptAll(after).isEmpty()
    runs = store.record["run"]
    store.refresh(log, AS_OF)
    assert store.record["run"] == runs == 2


def test_a_message_that_lands_late_is_picked_up(spark, scratch_dir):
    at = [datetime(2026, 6, 1, h, tzinfo=timezone.utc) for h in (1, 2, 3)]
    first = [event(FACILITIES, "c", 1, {"id": uid(1), "code": "A"}, ingested=at[0]),
             event(FACILITIES, "c", 1, {"id": uid(2)}, ingested=at[1])]
    later = [event(FACILITIES, "u", 5, {"id": uid(1), "code": "B"}, ingested=at[0]),
             event(FACILITIES, "c", 1, {"id": uid(3)}, ingested=at[2])]
    store = ReportingStore(spark, os.path.join(scratch_dir, "f"), marts=())
    store.refresh(log_frame(spark, first), AS_OF)
    store.refresh(log_frame(spark, first + later), AS_OF)
    state = store.staging("stg_facilities")
    assert {r["id"]: r["code"] for r in state.collect()}[uid(1)] == "B"
    assert state.count() == 3


def test_commit_time_watermark_names_the_changed_rows(spark):
    spec = STAGING_SPECS["stg_requisition_line_items"]
    old = log_frame(spark, [event(LINE_ITEMS, "c", 1, {"id": uid(1)}), event(LINE_ITEMS, "c", 2, {"id": uid(2)})])
    log = old.unionByName(log_frame(spark, [event(LINE_ITEMS, "d", 3, None, {"id": uid(1)})]))
    target = build_staging(old, spec)
    delta = watermark_delta(log, target, spec)
    assert delta.count() == 1
    assert [r["id"] for r in apply_staging_delta(target, log, delta, spec).collect()] == [uid(2)]


def test_incremental_stock_status_matches_full_build_on_facts(spark, scratch_dir):
    from supplyledger.plans.context import ReportingContext

    log = spark.read.parquet(os.path.join(data_dir("sf0.01"), "change_log.parquet"))
    store = ReportingStore(spark, scratch_dir, marts=["mart_stock_status"])
    store.refresh(log.where(F.col("_ingested_at") < F.lit(datetime(2026, 6, 1, tzinfo=timezone.utc))), AS_OF)
    store.refresh(log, AS_OF)
    cols = ["line_item_id", "requisition_id", "stock_on_hand", "months_of_stock", "combined_stockout",
            "stock_status", "_cdc_ts"]
    inc = store.mart("mart_stock_status").select(*cols)
    full = ReportingContext(spark, data_dir("sf0.01"), AS_OF, persist=False).mart("mart_stock_status").select(*cols)
    assert inc.exceptAll(full).isEmpty() and full.exceptAll(inc).isEmpty()


def test_resnapshot_emits_deletes_for_keys_lost_in_a_gap(spark):
    log = log_frame(spark, [event(FACILITIES, "c", 1, {"id": uid(1)}), event(FACILITIES, "c", 1, {"id": uid(2)})])
    source = spark.createDataFrame([("referencedata.facilities", uid(1), json.dumps({"id": uid(1), "code": "F1"}))],
                                   "source_table string, pk string, row_json string")
    spec = STAGING_SPECS["stg_facilities"]
    kept = MT.resnapshot(log, source, ["referencedata.facilities"], 100, emit_deletes=False)
    assert sorted(r["id"] for r in build_staging(kept, spec).collect()) == [uid(1), uid(2)]
    fixed = MT.resnapshot(log, source, ["referencedata.facilities"], 100, emit_deletes=True)
    assert [r["id"] for r in build_staging(fixed, spec).collect()] == [uid(1)]


def test_backfill_keeps_newer_changes(spark):
    log = log_frame(spark, [event(FACILITIES, "u", 500, {"id": uid(1), "code": "newer"}),
                            event(FACILITIES, "u", 50, {"id": uid(2), "code": "older"})])
    source = spark.createDataFrame(
        [("referencedata.facilities", uid(1), json.dumps({"id": uid(1), "code": "snap"})),
         ("referencedata.facilities", uid(2), json.dumps({"id": uid(2), "code": "snap"}))],
        "source_table string, pk string, row_json string")
    state = build_staging(MT.backfill(log, source, ["referencedata.facilities"], 100), STAGING_SPECS["stg_facilities"])
    assert {r["id"]: r["code"] for r in state.collect()} == {uid(1): "newer", uid(2): "snap"}


def test_reconcile_reports_a_swapped_key_and_respects_tolerance(spark):
    src = spark.createDataFrame([("a",), ("b",)], "k string")
    tgt = spark.createDataFrame([("a",), ("c",)], "k string")
    found = {r["metric"]: r for r in reconcile(src, tgt, F.col("k"), F.col("k")).collect()}
    assert set(found) == {"pk_hash"} and found["pk_hash"]["delta"] == 0
    short = spark.createDataFrame([("a",)], "k string")
    assert reconcile(src, short, F.col("k"), F.col("k"), tolerance_rows=1).isEmpty()
    assert reconcile(src, short, F.col("k"), F.col("k"), tolerance_rows=0).where("metric = 'row_count'").first()["delta"] == -1


def test_freshness_threshold_and_empty_topics(spark):
    log = log_frame(spark, [event(FACILITIES, "c", 1, {"id": uid(1)}, ingested=AS_OF - timedelta(minutes=60))])
    status = {r["topic"]: r["status"] for r in MON.freshness(log, captured_topics(), AS_OF).collect()}
    assert status[FACILITIES] == "FRESH"
    assert status["lmis.requisition.requisitions"] == "STALE"
    audit = {r["topic"]: r["status"] for r in MON.ingestion_audit(log, captured_topics()).collect()}
    assert audit["ALL"] == "PASS" and audit["lmis.requisition.requisitions"] == "WARN"


def test_heartbeats(spark):
    beats = spark.createDataFrame([
        ("moving", AS_OF - timedelta(seconds=60), 1, False), ("moving", AS_OF - timedelta(seconds=30), 2, False),
        ("stuck", AS_OF - timedelta(seconds=60), 7, False), ("stuck", AS_OF - timedelta(seconds=30), 7, False),
        ("snapshot", AS_OF - timedelta(seconds=30), None, True),
        ("gone", AS_OF - timedelta(seconds=900), 3, False),
    ], "connector string, emitted_at timestamp, source_lsn long, snapshot_running boolean")
    status = {r["connector"]: r["status"] for r in MON.heartbeat_status(beats, AS_OF, 300).collect()}
    assert status == {"moving": "ADVANCING", "stuck": "STUCK", "snapshot": "NOT_STARTED", "gone": "STUCK"}


def test_ingest_lag_counts_late_events_and_keeps_empty_topics(spark):
    commit = T0
    commit_ms = int(commit.timestamp() * 1000)
    day = timedelta(days=1)
    rows = [
        event(FACILITIES, "c", commit_ms, {"id": uid(1)}, ingested=commit + timedelta(minutes=5)),
        event(FACILITIES, "u", commit_ms, {"id": uid(1)}, ingested=commit + day),
        event(FACILITIES, "u", commit_ms, {"id": uid(1)}, ingested=commit + day + timedelta(milliseconds=1)),
        event(FACILITIES, "u", commit_ms, {"id": uid(1)}, ingested=commit + 120 * day),
        event(FACILITIES, "u", commit_ms, {"id": uid(1)}, ingested=commit + day),
    ]
    log = log_frame(spark, rows).union(log_frame(spark, [(FACILITIES, commit, "u", None, None, "{}", None, None)]))
    out = {r["topic"]: r for r in MON.ingest_lag(log, [FACILITIES, LINE_ITEMS], late_after_hours=24).collect()}
    facilities = out[FACILITIES]
    assert facilities["events"] == 6
    assert facilities["late_events"] == 2
    assert facilities["max_lag_ms"] == 120 * 86_400_000
    assert facilities["late_share"] == 2 / 5
    empty = out[LINE_ITEMS]
    assert (empty["events"], empty["late_events"], empty["max_lag_ms"], empty["late_share"]) == (0, 0, None, None)
