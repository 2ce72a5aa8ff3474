"""Mart rules on small hand-built staging tables (all values made up for the tests)."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from supplyledger.plans import marts as M
from supplyledger.plans import metrics as MET
from supplyledger.operators.reporting import apply_filters, metric_query, window_bounds

from .events import uid

AS_OF = datetime(2026, 7, 1, tzinfo=timezone.utc)

STG_SCHEMAS = {
    "stg_facilities": "id string, code string, name string, active boolean, enabled boolean, lmis_accessible boolean, geographic_zone_id string, type_id string, operated_by_id string",
    "stg_facility_types": "id string, code string, name string, active boolean, display_order bigint",
    "stg_geographic_zones": "id string, code string, name string, level_id string, parent_id string, catchment_population bigint, latitude double, longitude double",
    "stg_orderables": "id string, code string, full_product_name string, description string, net_content bigint, pack_rounding_threshold bigint, round_to_zero boolean, version_number bigint",
    "stg_processing_periods": "id string, name string, start_date date, end_date date, processing_schedule_id string, description string",
    "stg_processing_schedules": "id string, code string, name string, description string",
    "stg_programs": "id string, code string, name string, active boolean, periods_skippable boolean, show_non_full_supply_tab boolean",
    "stg_requisition_group_members": "requisition_group_id string, facility_id string",
    "stg_requisition_group_program_schedules": "id string, requisition_group_id string, program_id string, processing_schedule_id string, direct_delivery boolean",
    "stg_supported_programs": "facility_id string, program_id string, active boolean, locally_fulfilled boolean",
    "stg_requisitions": "id string, status string, emergency boolean, facility_id string, program_id string, processing_period_id string, supervisory_node_id string, number_of_months_in_period bigint, created_date timestamp, modified_date timestamp, _cdc_ts_ms bigint, _cdc_ts timestamp, _cdc_op string",
    "stg_requisition_line_items": "id string, requisition_id string, orderable_id string, orderable_version_number bigint, beginning_balance bigint, total_received_quantity bigint, total_consumed_quantity bigint, total_losses_and_adjustments bigint, stock_on_hand bigint, total_stockout_days bigint, average_consumption bigint, adjusted_consumption bigint, max_periods_of_stock double, calculated_order_quantity bigint, requested_quantity bigint, approved_quantity bigint, packs_to_ship bigint, price_per_pack double, total_cost double, skipped boolean, non_full_supply boolean, _cdc_ts_ms bigint, _cdc_ts timestamp, _cdc_op string",
    "stg_status_changes": "id string, requisition_id string, status string, author_id string, created_date timestamp, supervisory_node_id string, _cdc_ts_ms bigint, _cdc_ts timestamp, _cdc_op string",
    "stg_stock_adjustments": "id string, requisition_line_item_id string, reason_id string, quantity bigint, _cdc_ts_ms bigint, _cdc_ts timestamp, _cdc_op string",
    "stg_stock_adjustment_reasons": "reason_id string, name string, reason_type string, reason_category string, _cdc_ts_ms bigint, _cdc_ts timestamp, _cdc_op string",
}


def ts(*args):
    return datetime(*args)


@pytest.fixture()
def stg(spark):
    region, district, root = uid(100), uid(101), uid(102)
    sched, prog = uid(200), uid(300)
    data = {
        "stg_geographic_zones": [(region, "R", "Region", None, None, 0, 0.0, 0.0),
                                 (district, "D", "District", None, region, 0, 0.0, 0.0),
                                 (root, "Z", "Root zone", None, None, 0, 0.0, 0.0)],
        "stg_facility_types": [(uid(400), "HC", "Health Centre", True, 1)],
        "stg_facilities": [(uid(1), "F1", "One", True, True, True, district, uid(400), None),
                           (uid(2), "F2", "Two", True, True, True, root, uid(400), None),
                           (uid(3), "F3", "Inactive", False, True, True, district, uid(400), None)],
        "stg_programs": [(prog, "EM", "Essential", True, False, False)],
        "stg_processing_schedules": [(sched, "M", "Monthly", "")],
        "stg_processing_periods": [(uid(500), "Jun 2026", date(2026, 6, 1), date(2026, 6, 30), sched, ""),
                                   (uid(501), "Jun 2023", date(2023, 6, 1), date(2023, 6, 30), sched, ""),
                                   (uid(502), "Jul 2023", date(2023, 7, 1), date(2023, 7, 31), sched, "")],
        "stg_orderables": [(uid(600), "P1", "Product", "", 1, 0, False, 1)],
        "stg_requisition_group_members": [(uid(700), uid(1)), (uid(701), uid(1)), (uid(700), uid(3))],
        "stg_requisition_group_program_schedules": [(uid(800), uid(700), prog, sched, False),
                                                    (uid(801), uid(701), prog, sched, False)],
        "stg_supported_programs": [(uid(1), prog, True, False), (uid(3), prog, True, False)],
        "stg_requisitions": [
            (uid(10), "APPROVED", False, uid(1), prog, uid(500), None, 1, ts(2026, 6, 7), ts(2026, 6, 11), 1, ts(2026, 6, 7), "c"),
            (uid(11), "APPROVED", False, uid(1), prog, uid(502), None, 1, ts(2023, 7, 1), ts(2023, 7, 21), 1, ts(2023, 7, 1), "c"),
            (uid(12), "APPROVED", False, uid(1), prog, uid(502), None, 1, ts(2023, 6, 30, 23, 59, 59), None, 1, ts(2023, 6, 30), "c"),
            (uid(13), "SUBMITTED", True, uid(1), prog, uid(500), None, 1, ts(2026, 6, 2), None, 1, ts(2026, 6, 2), "c"),
        ],
        "stg_status_changes": [
            (uid(20), uid(10), "SUBMITTED", None, ts(2026, 6, 16), None, 1, ts(2026, 6, 16), "c"),
            (uid(21), uid(10), "SUBMITTED", None, ts(2026, 6, 8), None, 1, ts(2026, 6, 8), "c"),
            (uid(22), uid(10), "APPROVED", None, ts(2026, 6, 20), None, 1, ts(2026, 6, 20), "c"),
            (uid(23), uid(10), "REJECTED", None, ts(2026, 6, 20), None, 1, ts(2026, 6, 20), "c"),
            (uid(24), uid(13), "SUBMITTED", None, ts(2026, 6, 3), None, 1, ts(2026, 6, 3), "c"),
        ],
        "stg_stock_adjustment_reasons": [(uid(900), "Damaged", "DEBIT", "ADJ", 1, ts(2026, 1, 1), "c"),
                                         (uid(901), "Found", "CREDIT", "ADJ", 1, ts(2026, 1, 1), "c")],
        "stg_stock_adjustments": [(uid(30), uid(40), uid(900), 5, 1, ts(2026, 6, 1), "c"),
                                  (uid(31), uid(40), uid(901), 5, 1, ts(2026, 6, 1), "c"),
                                  (uid(32), uid(40), uid(999), 5, 1, ts(2026, 6, 1), "c")],
    }

    def line(n, req, soh, bb, mps, days, avg):
        return (uid(n), req, uid(600), 1, bb, 0, 0, 0, soh, days, avg, 0, mps, 0, 0, 0, 0, 0.0, 0.0, False, False,
                1, ts(2026, 6, 1), "c")

    data["stg_requisition_line_items"] = [
        line(40, uid(10), 1, 5, 4.0, 0, 4),    # on hand 1, average 4 -> 0.2 months
        line(41, uid(10), 0, 0, 0.0, 0, 0),    # all zero -> stocked out
        line(42, uid(10), 5, 5, 2.9, 0, 1),    # understocked
        line(43, uid(10), 5, 5, 3.0, 0, 1),    # adequate
        line(44, uid(10), 5, 5, 6.0, 0, 1),    # adequate
        line(45, uid(10), 5, 5, 6.1, 0, 1),    # overstocked
        line(46, uid(10), 0, 5, 4.0, 0, 1),    # zero stock with 4 periods -> adequate
        line(47, uid(11), 5, 5, 4.0, 0, 1),    # requisition created exactly at the window start
        line(48, uid(12), 5, 5, 4.0, 0, 1),    # one second before the window
        line(49, uid(99), 5, 5, 4.0, 0, 1),    # no requisition
    ]
    return {name: spark.createDataFrame(rows, STG_SCHEMAS[name]) for name, rows in data.items()}


def by_id(df, key):
    return {r[key]: r for r in df.collect()}


def test_stock_status_rules_and_window(stg):
    rows = by_id(M.mart_stock_status(stg, AS_OF), "line_item_id")
    assert set(rows) == {uid(n) for n in range(40, 48)}
    assert rows[uid(40)]["months_of_stock"] == 0.2
    assert rows[uid(41)]["stock_status"] == "Stocked Out" and rows[uid(41)]["combined_stockout"] == 1
    assert rows[uid(41)]["months_of_stock"] == 0.0
    assert rows[uid(42)]["stock_status"] == "Understocked"
    assert rows[uid(43)]["stock_status"] == "Adequately stocked"
    assert rows[uid(44)]["stock_status"] == "Adequately stocked"
    assert rows[uid(45)]["stock_status"] == "Overstocked"
    assert rows[uid(46)]["stock_status"] == "Adequately stocked" and rows[uid(46)]["combined_stockout"] == 1
    assert rows[uid(40)]["order_timeliness"] == "Between 10th - 20th"
    assert rows[uid(47)]["order_timeliness"] == "After 20th"
    assert rows[uid(40)]["zone_name"] == "District" and rows[uid(40)]["parent_zone_name"] == "Region"
    assert rows[uid(40)]["schedule_name"] == "Monthly"


@pytest.mark.parametrize("day, timeliness", [(10, "Before 10th"), (11, "Between 10th - 20th"),
                                             (20, "Between 10th - 20th"), (21, "After 20th")])
def test_order_timeliness_bounds_are_inclusive(spark, day, timeliness):
    df = spark.createDataFrame([(ts(2026, 5, day),)], "d timestamp")
    assert df.select(M.order_timeliness(F.col("d"))).first()[0] == timeliness


@pytest.mark.parametrize("day, week, timeliness", [(7, 1, "Before 15th"), (8, 2, "Before 15th"),
                                                   (15, 3, "Before 15th"), (16, 3, "Between 16th - 20th"),
                                                   (20, 3, "Between 16th - 20th"), (21, 3, "After 20th"),
                                                   (28, 4, "After 20th"), (29, 5, "After 20th")])
def test_submission_week_and_timeliness(spark, day, week, timeliness):
    df = spark.createDataFrame([(ts(2026, 5, day),)], "d timestamp")
    row = df.select(M.week_of_month(F.col("d")), M.report_timeliness(F.col("d"))).first()
    assert tuple(row) == (week, timeliness)


def test_adjustments_sign_by_reason_type(stg):
    rows = by_id(M.mart_adjustments(stg, AS_OF), "adjustment_id")
    assert rows[uid(30)]["signed_quantity"] == -5
    assert rows[uid(31)]["signed_quantity"] == 5
    assert rows[uid(32)]["signed_quantity"] == 5 and rows[uid(32)]["reason_id"] is None
    # REJECTED and APPROVED tie on date: the greater status text wins.
    assert rows[uid(30)]["status_change_status"] == "REJECTED"


def test_reporting_obligations_and_first_submission(stg):
    obligations = M.reporting_obligations(stg, AS_OF)
    # Two groups with the same schedule give one obligation per period in the window.
    mine = obligations.where(F.col("facility_id") == uid(1)).select("processing_period_id").collect()
    assert sorted(r[0] for r in mine) == sorted([uid(500), uid(502)])
    rows = M.mart_reporting_status(stg, AS_OF).collect()
    # The inactive facility has no rows.
    assert {r["facility_name"] for r in rows} == {"One"}
    status = {r["period_name"]: (r["reporting_status"], r["submitted_date"]) for r in rows}
    # Two submissions: the earlier one counts; the emergency-only submission does not count.
    assert status["Jun 2026"] == ("Reported", ts(2026, 6, 8))
    assert status["Jul 2023"] == ("Did not report", None)
    non = M.mart_non_reporting_facilities(M.mart_reporting_status(stg, AS_OF))
    assert [r["period_name"] for r in non.collect()] == ["Jul 2023"]


def test_region_falls_back_to_the_zone_for_root_facilities(spark, stg):
    stg = dict(stg)
    extra = spark.createDataFrame(
        [(uid(14), "APPROVED", True, uid(2), uid(300), uid(500), None, 1, ts(2026, 6, 7), None, 1, ts(2026, 6, 7), "c")],
        STG_SCHEMAS["stg_requisitions"],
    )
    stg["stg_requisitions"] = stg["stg_requisitions"].unionByName(extra)
    summary, directory = M.mart_requisition_summary(stg), M.mart_facility_directory(stg)
    regions = {(r["region"], r["status"]): (r["requisition_count"], r["emergency_count"])
               for r in M.mart_requisition_by_region(summary, directory).collect()}
    assert regions[("Root zone", "APPROVED")] == (1, 1)
    assert regions[("Region", "APPROVED")] == (3, 0)


def test_logistics_summary_keeps_every_period_of_the_top_products(spark, stg):
    stock = M.mart_stock_status(stg, AS_OF)
    assert M.mart_logistics_summary(stock).count() == stock.where(F.col("product_name").isNotNull()).count()


def test_window_bounds_rolling_and_calendar():
    as_of = datetime(2024, 5, 15, tzinfo=timezone.utc)
    start, end = window_bounds(as_of, 1)
    assert (start.date(), end.date()) == (date(2024, 4, 15), date(2024, 5, 15))
    start, end = window_bounds(as_of, 1, calendar=True)
    assert (start.date(), end.date()) == (date(2024, 4, 1), date(2024, 5, 1))


def test_facility_shares_may_add_to_more_than_one(spark):
    df = spark.createDataFrame([("f1", "Understocked"), ("f1", "Overstocked")], "facility_id string, stock_status string")
    row = df.agg(*[MET.facility_share(s).alias(n) for n, s in MET.FACILITY_SHARE_STATUSES.items()]).first()
    assert row["pct_facilities_understocked"] == 1.0 and row["pct_facilities_overstocked"] == 1.0
    assert row["pct_facilities_adequately_stocked"] == 0.0


def test_filters_or_within_and_across_ignore_missing_columns(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "y"), ("c", "x"), (None, "x")], "p string, t string")
    out = apply_filters(df, {"p": ["a", "c"], "t": ["x"], "missing": ["z"], "empty": []})
    assert sorted(r["p"] for r in out.collect()) == ["a", "c"]


def test_metric_query_groups_null_as_a_value(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "g string, v bigint")
    out = {r["g"]: r["s"] for r in metric_query(df, ["g"], {"s": F.sum("v")}).collect()}
    assert out == {None: 3, "a": 3}


def test_concurrent_build_gives_the_same_marts_as_one_at_a_time(spark):
    from supplyledger.plans.context import MART_NAMES, ReportingContext

    from .conftest import data_dir

    folder = data_dir("odd")
    together = ReportingContext(spark, folder)
    together.build_all(threads=4)
    alone = ReportingContext(spark, folder)
    try:
        for name in MART_NAMES:
            a, b = together.mart(name), alone.mart(name)
            assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name
    finally:
        together.release()
        alone.release()


def test_stockout_streaks_match_a_direct_count(spark):
    from itertools import groupby

    from supplyledger.plans.reports import stockout_streaks

    # Made up for the test: stock lines of two facility-product pairs, with two
    # lines in one period, a reporting gap and lines without keys.
    flags = {
        ("f1", "p1"): [(1, 1), (2, 1), (3, 0), (4, 1), (5, 1), (5, 0), (6, 1), (9, 0), (10, 1)],
        ("f1", "p2"): [(1, 0), (2, 0)],
        ("f2", "p1"): [(3, 1), (7, 1), (8, 1)],
    }
    rows = [(f, p, date(2025, m, 1), out) for (f, p), lines in flags.items() for m, out in lines]
    rows += [(None, "p1", date(2025, 1, 1), 1), ("f1", None, date(2025, 1, 1), 1), ("f1", "p1", None, 1)]
    stock = spark.createDataFrame(rows, "facility_id string, orderable_id string, period_start_date date, "
                                        "combined_stockout int")
    got = {(r["facility_id"], r["orderable_id"]): (r["periods_reported"], r["periods_stocked_out"],
                                                   r["longest_streak"])
           for r in stockout_streaks(stock, datetime(2026, 7, 1, tzinfo=timezone.utc)).collect()}
    expected = {}
    for pair, lines in flags.items():
        per_period = {}
        for m, out in lines:
            per_period[m] = max(per_period.get(m, 0), out)
        seq = [per_period[m] for m in sorted(per_period)]
        longest = max((len(list(g)) for k, g in groupby(seq) if k == 1), default=0)
        expected[pair] = (len(seq), sum(seq), longest)
    assert got == expected
    assert expected[("f1", "p1")] == (8, 6, 3)


def test_stock_balance_check_matches_a_direct_count(spark):
    from supplyledger.plans.reports import stock_balance_check

    # Made up for the test: (program, period end, beginning, received, consumed, adjustments, on hand).
    lines = [
        ("EM", date(2026, 5, 31), 10, 5, 3, 0, 12),
        ("EM", date(2026, 5, 15), 10, 5, 3, -2, 12),
        ("EM", date(2026, 5, 1), None, 4, None, None, 4),
        ("FP", date(2026, 5, 31), 0, 0, 0, 0, 7),
        (None, date(2026, 4, 30), 1, 1, 1, 1, 0),
    ]
    stock = spark.createDataFrame(lines, "program_name string, period_end_date date, beginning_balance bigint, "
                                         "total_received_quantity bigint, total_consumed_quantity bigint, "
                                         "total_losses_and_adjustments bigint, stock_on_hand bigint")
    got = {(r["program_name"], r["month"]): (r["lines"], r["lines_off_balance"], r["total_abs_difference"])
           for r in stock_balance_check(stock, datetime(2026, 7, 1, tzinfo=timezone.utc)).collect()}
    expected = {}
    for program, end, *measures in lines:
        b, rcv, used, adj, on_hand = (m or 0 for m in measures)
        diff = abs(on_hand - (b + rcv - used + adj))
        key = (program, end.replace(day=1))
        n, off, total = expected.get(key, (0, 0, 0))
        expected[key] = (n + 1, off + (diff != 0), total + diff)
    assert got == expected
    assert got[("EM", date(2026, 5, 1))] == (3, 1, 2)


def test_missed_report_streaks_match_a_direct_count(spark):
    from itertools import groupby

    from supplyledger.plans.reports import missed_report_streaks

    # Made up for the test: reporting obligations of three facility-program pairs,
    # with a repeated obligation, a gap in periods, unknown statuses and rows without keys.
    statuses = {
        ("f1", "EM"): [(1, "Did not report"), (2, "Did not report"), (3, "Reported on time"),
                       (4, "Did not report"), (4, "Did not report"), (6, "Did not report"),
                       (7, "Did not report"), (8, "Reported late")],
        ("f1", "FP"): [(1, "Reported on time"), (2, None)],
        ("f2", "EM"): [(5, "Did not report")],
    }
    rows = [(f, p, date(2025, m, 1), s) for (f, p), obligations in statuses.items() for m, s in obligations]
    rows += [(None, "EM", date(2025, 1, 1), "Did not report"), ("f1", None, date(2025, 1, 1), "Did not report"),
             ("f1", "EM", None, "Did not report")]
    reporting = spark.createDataFrame(rows, "facility_id string, program_code string, period_start_date date, "
                                            "reporting_status string")
    reporting = reporting.withColumn("period_end_date", F.last_day("period_start_date"))
    got = {(r["facility_id"], r["program_code"]): (r["periods_obligated"], r["periods_missed"],
                                                   r["longest_missed_streak"])
           for r in missed_report_streaks(reporting, datetime(2026, 7, 1, tzinfo=timezone.utc)).collect()}
    expected = {}
    for pair, obligations in statuses.items():
        per_period = {}
        for m, s in obligations:
            per_period[m] = max(per_period.get(m, 0), int(s == "Did not report"))
        seq = [per_period[m] for m in sorted(per_period)]
        longest = max((len(list(g)) for k, g in groupby(seq) if k == 1), default=0)
        expected[pair] = (len(seq), sum(seq), longest)
    assert got == expected
    assert expected[("f1", "EM")] == (7, 5, 3)


def test_adjustment_total_check_matches_a_direct_count(spark):
    from supplyledger.plans.reports import adjustment_total_check

    # Made up for the test: stock lines (line, program, period end, total losses and
    # adjustments) and their signed adjustments, with a line lacking any, a missing
    # total, a null quantity and an adjustment of a line not in the stock mart.
    lines = [("l1", "EM", date(2026, 5, 31), -3), ("l2", "EM", date(2026, 5, 15), 4),
             ("l3", "EM", date(2026, 5, 1), None), ("l4", "FP", date(2026, 5, 31), 0),
             ("l5", None, date(2026, 4, 30), 2)]
    adjustments = [("a1", "l1", -5), ("a2", "l1", 2), ("a3", "l2", 1), ("a4", "l3", 6),
                   ("a5", "l3", None), ("a6", "l9", 7), ("a7", None, 1)]
    stock = spark.createDataFrame(lines, "line_item_id string, program_name string, period_end_date date, "
                                         "total_losses_and_adjustments bigint")
    adj = spark.createDataFrame(adjustments, "adjustment_id string, line_item_id string, signed_quantity bigint")
    got = {(r["program_name"], r["month"]): (r["lines"], r["lines_with_adjustments"], r["lines_off_total"],
                                             r["total_abs_difference"])
           for r in adjustment_total_check(stock, adj, datetime(2026, 7, 1, tzinfo=timezone.utc)).collect()}
    expected = {}
    for line, program, end, total in lines:
        mine = [q for _, li, q in adjustments if li == line]
        diff = abs((total or 0) - sum(q or 0 for q in mine))
        key = (program, end.replace(day=1))
        n, with_adj, off, s = expected.get(key, (0, 0, 0, 0))
        expected[key] = (n + 1, with_adj + bool(mine), off + (diff != 0), s + diff)
    assert got == expected
    assert got[("EM", date(2026, 5, 1))] == (3, 3, 2, 9)
