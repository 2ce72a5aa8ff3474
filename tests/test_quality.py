"""Table profiles and checks against counts taken directly from the rows."""

from __future__ import annotations

from collections import Counter

from supplyledger.operators.checks import check_accepted_values, check_relationships, check_unique
from supplyledger.plans.quality import table_profile

# Made up for the test: repeated keys, NULLs, values outside the accepted
# list, a value with a quote and a case-only difference.
ROWS = [
    ("a", "APPROVED", 1),
    ("a", "APPROVED", 1),
    ("b", None, 0),
    ("c", "approved", 2),
    (None, "REJECTED", None),
    (None, "it's", 1),
    ("d", "it's", 1),
    ("d", "SKIPPED", 0),
    ("e", "SKIPPED", 1),
]
SCHEMA = "id string, status string, flag int"
STATUSES = ("APPROVED", "REJECTED", "SKIPPED")


def _expected():
    nulls = {c: sum(1 for r in ROWS if r[i] is None) for i, c in enumerate(("id", "status", "flag"))}
    ids = Counter(r[0] for r in ROWS if r[0] is not None)
    bad_status = sum(1 for r in ROWS if r[1] is not None and r[1] not in STATUSES)
    bad_flag = sum(1 for r in ROWS if r[2] is not None and r[2] not in (0, 1))
    return {
        ("id", "not_null"): nulls["id"],
        ("status", "not_null"): nulls["status"],
        ("flag", "not_null"): nulls["flag"],
        ("status", "accepted_values"): bad_status,
        ("flag", "accepted_values"): bad_flag,
        ("id", "unique"): sum(1 for n in ids.values() if n > 1),
    }


def test_profile_with_unique_column_matches_direct_counts(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = table_profile("t", df, ("id", "status", "flag"), "id",
                        (("status", STATUSES), ("flag", (0, 1))))
    assert out.columns == ["table_name", "column_name", "check", "failures", "status"]
    got = {(r["column_name"], r["check"]): (r["failures"], r["status"]) for r in out.collect()}
    expected = _expected()
    assert {k: v[0] for k, v in got.items()} == expected
    assert all(status == ("pass" if expected[k] == 0 else "fail") for k, (_, status) in got.items())


def test_profile_without_unique_column(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = table_profile("t", df, ("id", "flag"), None, (("status", STATUSES),))
    got = {(r["column_name"], r["check"]): r["failures"] for r in out.collect()}
    expected = _expected()
    assert got == {k: expected[k] for k in [("id", "not_null"), ("flag", "not_null"), ("status", "accepted_values")]}


def test_profile_of_empty_table_passes(spark):
    df = spark.createDataFrame([], SCHEMA)
    out = table_profile("t", df, ("id",), "id", (("status", STATUSES),))
    assert {(r["check"], r["failures"], r["status"]) for r in out.collect()} == {
        ("not_null", 0, "pass"), ("accepted_values", 0, "pass"), ("unique", 0, "pass")}


def test_row_level_checks(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    dup = {r["id"]: r["n_records"] for r in check_unique(df, "id").collect()}
    assert dup == {"a": 2, "d": 2}
    bad = {r["value"]: r["n_records"] for r in check_accepted_values(df, "status", STATUSES).collect()}
    assert bad == {"approved": 1, "it's": 2}
    parents = spark.createDataFrame([("a",), ("b",), (None,)], "id string")
    orphans = sorted(r["id"] for r in check_relationships(df, "id", parents, "id").collect())
    assert orphans == ["c", "d", "d", "e"]
