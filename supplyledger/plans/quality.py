"""The declared data checks of the staging tables and marts.

Each declared check is evaluated to one row with its failure count and a
status. Not-null checks of one table are evaluated together in a single
``count_if`` pass over the table; uniqueness, accepted values and
relationships are one aggregate or anti join each.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyledger.operators.checks import check_accepted_values, check_relationships
from supplyledger.plans.staging import STAGING_SPECS

# The nine requisition statuses.
REQUISITION_STATUSES = (
    "INITIATED", "SUBMITTED", "AUTHORIZED", "IN_APPROVAL", "APPROVED", "RELEASED",
    "RELEASED_WITHOUT_ORDER", "SKIPPED", "REJECTED",
)
# Stock-status classes of the stock-status mart.
STOCK_STATUSES = ("Stocked Out", "Understocked", "Adequately stocked", "Overstocked", "Unknown")
REPORTING_STATUSES = ("Reported", "Did not report")

# What a row of each mart without a single key column is about.
MART_SUBJECTS = {
    "mart_reporting_status": ("facility_id", "reporting_status"),
    "mart_non_reporting_facilities": ("reporting_status",),
    "mart_requisition_by_region": ("requisition_count",),
}

# Declared unique columns, per table.
UNIQUE = {
    "stg_facilities": "id", "stg_programs": "id", "stg_geographic_zones": "id", "stg_requisitions": "id",
    "stg_requisition_line_items": "id", "stg_orderables": "id", "stg_processing_periods": "id",
    "stg_processing_schedules": "id", "stg_facility_types": "id", "stg_requisition_group_program_schedules": "id",
    "stg_status_changes": "id", "stg_stock_adjustments": "id", "stg_stock_adjustment_reasons": "reason_id",
    "mart_facility_directory": "facility_id", "mart_requisition_summary": "requisition_id",
    "mart_stock_status": "line_item_id", "mart_adjustments": "adjustment_id",
    "mart_logistics_summary": "line_item_id", "mart_tracer_stock_status": "line_item_id",
}

# Declared accepted values: (table, column, values).
ACCEPTED_VALUES = (
    ("stg_requisitions", "status", REQUISITION_STATUSES),
    ("mart_requisition_summary", "status", REQUISITION_STATUSES),
    ("mart_stock_status", "stock_status", STOCK_STATUSES),
    ("mart_stock_status", "combined_stockout", (0, 1)),
    ("mart_reporting_status", "reporting_status", REPORTING_STATUSES),
    ("mart_reporting_status", "submitted_week_of_month", (1, 2, 3, 4, 5)),
    ("mart_non_reporting_facilities", "reporting_status", ("Did not report",)),
    ("mart_requisition_by_region", "status", REQUISITION_STATUSES),
)

# Declared relationships: (child, column, parent, field, severity).
RELATIONSHIPS = (
    ("stg_requisitions", "facility_id", "stg_facilities", "id", "warn"),
    ("stg_requisitions", "program_id", "stg_programs", "id", "warn"),
    ("stg_requisition_line_items", "requisition_id", "stg_requisitions", "id", "error"),
    ("stg_requisition_line_items", "orderable_id", "stg_orderables", "id", "warn"),
    ("stg_processing_periods", "processing_schedule_id", "stg_processing_schedules", "id", "error"),
)

def required_columns(name: str) -> tuple[str, ...]:
    """Columns that identify a row of the table, so that a NULL there is an error."""
    if name in STAGING_SPECS:
        return tuple(STAGING_SPECS[name].keys)
    return MART_SUBJECTS.get(name) or ((UNIQUE[name],) if name in UNIQUE else ())


def expected_columns(name: str, df: DataFrame) -> tuple[str, ...]:
    """Names that a mart takes from joined dimensions.

    A row whose dimension never arrived keeps a NULL there and stays in the
    mart, so these are worth a warning and no more.
    """
    if name in STAGING_SPECS:
        return ()
    return tuple(c for c in df.columns if c.endswith("_name") and c not in required_columns(name))


RESULT_SCHEMA = "table_name string, column_name string, check string, failures bigint, status string"


def _status(failures: Column, severity: str = "error") -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail" if severity == "error" else "warn"))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(value: object) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def table_profile(
    name: str,
    df: DataFrame,
    not_null: tuple[str, ...] = (),
    unique: str | None = None,
    accepted: tuple[tuple[str, tuple], ...] = (),
    expected: tuple[str, ...] = (),
) -> DataFrame:
    """Not-null, uniqueness and accepted-value failures of one table from a single pass.

    With a unique column the table is grouped by it once (partial aggregation
    before the shuffle); null and out-of-list counts are summed from the
    groups and duplicates are the groups with more than one row. One row per
    check: ``(table_name, column_name, check, failures, status)``. NULLs in
    ``expected`` columns warn instead of failing.

    The counts are written as SQL expressions, so building the profile of a
    wide table costs a handful of calls into the JVM rather than several per
    column.
    """
    labels: list[tuple[str, str, str]] = []
    partial: list[str] = []
    for check, columns in (("not_null", not_null), ("expected", expected)):
        for c in columns:
            m = f"_m{len(labels)}"
            partial.append(f"count_if({_quoted(c)} IS NULL) AS {m}")
            labels.append((c, check, m))
    for c, values in accepted:
        m = f"_m{len(labels)}"
        listed = ", ".join(_literal(v) for v in values)
        partial.append(f"count_if({_quoted(c)} IS NOT NULL AND NOT {_quoted(c)} IN ({listed})) AS {m}")
        labels.append((c, "accepted_values", m))
    if unique is not None:
        groups = df.groupBy(unique).agg(F.expr("count(1) AS _n"), *[F.expr(e) for e in partial])
        final = [f"CAST(coalesce(sum({m}), 0) AS bigint) AS {m}" for _, _, m in labels]
        final.append(f"CAST(count_if({_quoted(unique)} IS NOT NULL AND _n > 1) AS bigint) AS _dup")
        totals = groups.selectExpr(*final)
        labels.append((unique, "unique", "_dup"))
    else:
        totals = df.selectExpr(*partial)
    rows = ", ".join(f"{_literal(c)}, {_literal(check)}, CAST({m} AS bigint)" for c, check, m in labels)
    return totals.selectExpr(
        f"{_literal(name)} AS table_name",
        f"stack({len(labels)}, {rows}) AS (column_name, `check`, failures)",
    ).selectExpr(
        "table_name", "column_name", "`check`", "failures",
        "CASE WHEN failures = 0 THEN 'pass' WHEN `check` = 'expected' THEN 'warn' ELSE 'fail' END AS status",
    )


def staging_key_checks(stg: Mapping[str, DataFrame]) -> DataFrame:
    """Not-null and uniqueness failures of every staging table's key (rows also when passing)."""
    parts = []
    for name, spec in STAGING_SPECS.items():
        unique = spec.keys[0] if len(spec.keys) == 1 else None
        parts.append(table_profile(name, stg[name], tuple(spec.keys), unique))
    return _union(parts)


def relationship_checks(stg: Mapping[str, DataFrame]) -> DataFrame:
    """Foreign keys of staging tables that point to no parent row, one row per relationship."""
    parts = []
    for child, column, parent, field, severity in RELATIONSHIPS:
        orphans = check_relationships(stg[child], column, stg[parent], field).agg(
            F.count(F.lit(1)).alias("failures")
        )
        parts.append(orphans.select(
            F.lit(f"{child}.{column}").alias("child"),
            F.lit(f"{parent}.{field}").alias("parent"),
            F.col("failures").cast("bigint").alias("failures"),
            _status(F.col("failures"), severity).alias("status"),
        ))
    return _union(parts)


def accepted_value_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Values outside the accepted lists, one row per (table, column, offending value)."""
    parts = []
    for name, column, values in ACCEPTED_VALUES:
        bad = check_accepted_values(tables[name], column, values)
        parts.append(bad.select(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
            F.col("value").cast("string").alias("value"), F.col("n_records").cast("bigint").alias("failures"),
        ))
    return _union(parts)


def quality_suite(tables: Mapping[str, DataFrame], names: tuple[str, ...] | None = None) -> DataFrame:
    """Every declared check of the given tables, one row each with failures and status.

    Each table is profiled in one pass (:func:`table_profile`); each declared
    relationship is one anti join. Relationship checks whose severity is
    ``warn`` report ``warn`` instead of ``fail``. Reconciliation against the
    source is not part of routine runs.
    """
    names = names or tuple(tables)
    parts: list[DataFrame] = []
    for name in names:
        parts.append(declared_profile(name, tables[name]))
    for child, column, parent, field, severity in RELATIONSHIPS:
        if child in names and parent in tables:
            orphans = check_relationships(tables[child], column, tables[parent], field).agg(
                F.count(F.lit(1)).cast("bigint").alias("failures")
            )
            parts.append(orphans.select(
                F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
                F.lit(f"relationships:{parent}.{field}").alias("check"), "failures",
                _status(F.col("failures"), severity).alias("status"),
            ))
    return _union(parts)


def declared_profile(name: str, df: DataFrame) -> DataFrame:
    """All declared checks of one table but its relationships, from one pass over it."""
    accepted = tuple((c, v) for t, c, v in ACCEPTED_VALUES if t == name)
    return table_profile(name, df, required_columns(name), UNIQUE.get(name), accepted, expected_columns(name, df))


def table_checks(name: str) -> list[Callable[[DataFrame], DataFrame]]:
    """The checks that a table must pass before it is served: one function, one pass, a row per failed check."""
    return [lambda df: declared_profile(name, df).where(F.col("status") == "fail")]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
