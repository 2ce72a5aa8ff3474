"""Report building blocks on rows worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timezone

from supplyledger.operators.reporting import contribution, first_rows, ranked
from supplyledger.plans.reports import missed_report_streaks, reporting_rate_by_district_period


def test_ranked_and_first_rows(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), (None, 2), ("c", 5), ("d", None)], "name string, n int")
    assert [r["name"] for r in ranked(df, "n", ["name"], 3).collect()] == ["c", None, "a"]
    assert [r["name"] for r in ranked(df, "n", ["name"], None).collect()] == ["c", None, "a", "b", "d"]
    assert [r["name"] for r in first_rows(df, ["name"], 2).collect()] == [None, "a"]
    assert first_rows(df, ["name"], None).count() == 5


def test_contribution_within_groups(spark):
    df = spark.createDataFrame([("x", "a", 1), ("x", "b", 3), ("y", "a", 5)], "g string, k string, n long")
    total = contribution(df, "n").collect()
    share = next(c for c in total[0].asDict() if c not in df.columns)
    assert {(r["g"], r["k"]): round(r[share], 4) for r in total} == {("x", "a"): 0.1111, ("x", "b"): 0.3333, ("y", "a"): 0.5556}
    within = contribution(df, "n", within=["g"]).collect()
    assert {(r["g"], r["k"]): r[share] for r in within} == {("x", "a"): 0.25, ("x", "b"): 0.75, ("y", "a"): 1.0}


def obligations(spark):
    rows = [("f", "p", m, status) for m, status in
            [(1, "Did not report"), (2, "Reported"), (3, "Did not report"), (4, "Did not report"), (7, "Did not report")]]
    return spark.createDataFrame(
        [(f, p, "North", f"2026-{m:02}", date(2026, m, 1), date(2026, m, 28), s) for f, p, m, s in rows],
        "facility_id string, program_code string, zone_name string, period_name string, period_start_date date, "
        "period_end_date date, reporting_status string",
    )


def test_periods_that_have_not_ended_are_not_missed(spark):
    as_of = datetime(2026, 7, 1, tzinfo=timezone.utc)
    assert [tuple(r) for r in missed_report_streaks(obligations(spark), as_of).collect()] == [("f", "p", 4, 3, 2)]


def test_rate_by_district_and_period(spark):
    as_of = datetime(2026, 7, 1, tzinfo=timezone.utc)
    rows = {r["period_name"]: (r["obligations"], r["reported"]) for r in
            reporting_rate_by_district_period(obligations(spark), as_of).collect()}
    assert rows["2026-02"] == (1, 1) and rows["2026-03"] == (1, 0)
