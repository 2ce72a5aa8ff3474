"""Named metrics and calculated columns of the reporting datasets.

Each dataset (a mart) has a set of named aggregate expressions that reports
pick from. They are plain ``Column`` builders so they can be combined with
:func:`supplyledger.operators.reporting.metric_query`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORTED = "Reported"

# Stock levels counted as facility shares in tracer summaries.
FACILITY_SHARE_STATUSES = {
    "pct_facilities_understocked": "Understocked",
    "pct_facilities_adequately_stocked": "Adequately stocked",
    "pct_facilities_overstocked": "Overstocked",
}


def row_count() -> Column:
    return F.count(F.lit(1))


def stock_metrics() -> dict[str, Column]:
    """Metrics of the stock-status dataset."""
    return {
        "count": row_count(),
        "stockout_count": F.sum("combined_stockout").cast("bigint"),
        "stockout_rate": F.avg("combined_stockout").cast("double"),
        "avg_stockout_days": F.avg("total_stockout_days").cast("double"),
        "consumption": F.sum("total_consumed_quantity").cast("bigint"),
        "adjusted_consumption_total": F.sum("adjusted_consumption").cast("bigint"),
    }


def is_reported() -> Column:
    return F.col("reporting_status").eqNullSafe(REPORTED)


def reporting_rate() -> Column:
    """Share of rows whose reporting status is exactly 'Reported'."""
    return F.avg(F.when(is_reported(), F.lit(1.0)).otherwise(F.lit(0.0)))


def reporting_metrics() -> dict[str, Column]:
    """Metrics of the reporting-status dataset."""
    return {
        "count": row_count(),
        "reported_count": F.count_if(is_reported()),
        "missed_count": F.count_if(~is_reported()),
        "reporting_rate": reporting_rate(),
    }


def period_year() -> Column:
    """Calculated column: the year of ``period_end_date`` as text."""
    return F.year("period_end_date").cast("string")


def adjustment_metrics() -> dict[str, Column]:
    """Metrics of the adjustments dataset: unsigned and signed totals."""
    return {
        "count": row_count(),
        "total_quantity": F.sum("adjustment_quantity").cast("bigint"),
        "net_quantity": F.sum("signed_quantity").cast("bigint"),
    }


def facility_share(status: str) -> Column:
    """Distinct facilities with a line of ``status`` over all distinct facilities; NULL if none."""
    with_status = F.count_distinct(F.when(F.col("stock_status") == status, F.col("facility_id")))
    return F.try_divide(with_status.cast("double"), F.count_distinct("facility_id").cast("double"))


def tracer_metrics() -> dict[str, Column]:
    """Metrics of the tracer stock-status dataset, including facility shares."""
    metrics = {
        "count": row_count(),
        "stockout_count": F.sum("combined_stockout").cast("bigint"),
        "stockout_rate": F.avg("combined_stockout").cast("double"),
        "stockout_line_count": F.count_if(F.col("stock_on_hand") == 0),
        "facilities": F.count_distinct("facility_id"),
    }
    for name, status in FACILITY_SHARE_STATUSES.items():
        metrics[name] = facility_share(status)
    return metrics


def exact_sum_as_double(column: str) -> Column:
    """Sum of a floating column computed exactly as decimals, then cast to double.

    Floating-point sums depend on the order rows arrive in; a decimal sum
    does not, so the result is the same however the data is partitioned.
    """
    return F.sum(F.col(column).cast("decimal(38,10)")).cast("double")
