"""Dashboard reports: the tables behind each chart.

Every report takes its mart, the reporting instant ``as_of`` and optional
dashboard ``filters`` (see :func:`apply_filters`), and returns a small
DataFrame. Time ranges are half-open and relative to ``as_of`` on the mart's
default time column: ``status_change_date`` for adjustments,
``created_date`` for requisitions, ``period_end_date`` otherwise. Ranked
reports sort by their first metric descending with the grouping columns as
ascending tie-breaks before the limit, so a limit never picks arbitrary rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyledger.functions.dates import add_months, as_date, lit_date, month_start
from supplyledger.operators.reporting import (
    apply_filters,
    containing,
    contribution,
    filter_options,
    first_rows,
    flag_runs,
    metric_query,
    pivot_metric,
    ranked,
    row_page,
    time_window,
)
from supplyledger.plans.metrics import (
    adjustment_metrics,
    exact_sum_as_double,
    facility_share,
    period_year,
    reporting_metrics,
    reporting_rate,
    row_count,
    stock_metrics,
    tracer_metrics,
)
from supplyledger.session import as_utc

Filters = Mapping[str, Sequence[object]] | None

ADJUSTMENT_TIME = "status_change_date"
PERIOD_TIME = "period_end_date"

# Filter columns of the stockouts dashboard.
STOCKOUT_DASHBOARD_FILTERS = (
    "program_name",
    "parent_zone_name",
    "zone_name",
    "period_name",
    "facility_name",
    "product_name",
    "stock_status",
)


def _scope(df: DataFrame, filters: Filters, column: str | None = None, as_of: datetime | None = None,
           months: int | None = None, offset: int = 0, calendar: bool = False) -> DataFrame:
    df = apply_filters(df, filters)
    if column is not None and months is not None:
        df = time_window(df, column, as_of, months, offset, calendar)
    return df


# ---------------------------------------------------------------- adjustments


def adjustment_summary(adjustments: DataFrame, as_of: datetime, filters: Filters = None,
                       limit: int | None = 10_000) -> DataFrame:
    """Adjustment count and quantity by facility, period and reason, last month."""
    dims = ["facility_name", "period_name", "reason_name"]
    rows = _scope(adjustments, filters, ADJUSTMENT_TIME, as_of, 1)
    agg = metric_query(rows, dims, {"adjustment_count": row_count(),
                                    "total_quantity": F.sum("adjustment_quantity").cast("bigint")})
    return ranked(agg, "adjustment_count", dims + ["total_quantity"], limit)


def adjustments_by_reason(adjustments: DataFrame, as_of: datetime, filters: Filters = None,
                          limit: int | None = 1_000) -> DataFrame:
    """Share of last month's adjustments by reason."""
    rows = _scope(adjustments, filters, ADJUSTMENT_TIME, as_of, 1)
    agg = contribution(metric_query(rows, ["reason_name"], {"adjustment_count": row_count()}), "adjustment_count")
    return ranked(agg, "adjustment_count", ["reason_name"], limit)


def mathematical_error_trends(adjustments: DataFrame, as_of: datetime, filters: Filters = None,
                              limit: int | None = 10_000) -> DataFrame:
    """Monthly quantity of mathematical-error adjustments over the last eleven months."""
    rows = _scope(adjustments, filters, ADJUSTMENT_TIME, as_of, 11).where(
        F.lower(F.col("reason_name")).isin("positive mathematical error", "negative mathematical error")
    )
    agg = metric_query(rows, ["reason_name"], {"total_quantity": F.sum("adjustment_quantity").cast("bigint")},
                       month_of_column=ADJUSTMENT_TIME)
    return first_rows(agg, ["month", "reason_name"], limit)


def most_adjusted_reason(adjustments: DataFrame, as_of: datetime, filters: Filters = None,
                         limit: int | None = 10_000) -> DataFrame:
    """Adjusted quantity by reason and program, last month."""
    dims = ["reason_name", "program_name"]
    rows = _scope(adjustments, filters, ADJUSTMENT_TIME, as_of, 1)
    agg = metric_query(rows, dims, {"total_quantity": F.sum("adjustment_quantity").cast("bigint")})
    return ranked(agg, "total_quantity", dims, limit)


def top_adjustment_reasons(adjustments: DataFrame, as_of: datetime, filters: Filters = None,
                           limit: int | None = 10_000) -> DataFrame:
    """Adjustment count and quantity by reason and type, last month."""
    dims = ["reason_name", "reason_type"]
    rows = _scope(adjustments, filters, ADJUSTMENT_TIME, as_of, 1)
    agg = metric_query(rows, dims, {"adjustment_count": row_count(),
                                    "total_quantity": F.sum("adjustment_quantity").cast("bigint")})
    return ranked(agg, "adjustment_count", dims + ["total_quantity"], limit)


def top_districts_with_adjustments(adjustments: DataFrame, as_of: datetime, filters: Filters = None,
                                   limit: int | None = 10_000) -> DataFrame:
    """Adjustment count and quantity by district and region, last month."""
    dims = ["zone_name", "parent_zone_name"]
    rows = _scope(adjustments, filters, ADJUSTMENT_TIME, as_of, 1)
    agg = metric_query(rows, dims, {"adjustment_count": row_count(),
                                    "total_quantity": F.sum("adjustment_quantity").cast("bigint")})
    return ranked(agg, "adjustment_count", dims + ["total_quantity"], limit)


def adjustment_metrics_by_type_month(adjustments: DataFrame, as_of: datetime, filters: Filters = None) -> DataFrame:
    """The named adjustment metrics per reason type and month of the status change."""
    rows = _scope(adjustments, filters)
    agg = metric_query(rows, ["reason_type"], adjustment_metrics(), month_of_column=ADJUSTMENT_TIME)
    return agg.select("reason_type", "month", "count", "total_quantity", "net_quantity")


# ---------------------------------------------------------------- stock status


def consumption_current_year(stock: DataFrame, as_of: datetime, filters: Filters = None,
                             limit: int | None = 50_000) -> DataFrame:
    """Monthly consumption by district over the twelve whole months before the current one."""
    rows = _scope(stock, filters, PERIOD_TIME, as_of, 12, offset=1, calendar=True)
    agg = metric_query(rows, ["zone_name"], {"consumption": F.sum("total_consumed_quantity").cast("bigint")},
                       month_of_column=PERIOD_TIME)
    return first_rows(agg, ["month", "zone_name"], limit)


def consumption_last_year(stock: DataFrame, as_of: datetime, filters: Filters = None,
                          limit: int | None = 50_000) -> DataFrame:
    """Monthly consumption by district in whole months 13 to 24 before the current one."""
    rows = _scope(stock, filters, PERIOD_TIME, as_of, 12, offset=13, calendar=True)
    agg = metric_query(rows, ["zone_name"], {"consumption": F.sum("total_consumed_quantity").cast("bigint")},
                       month_of_column=PERIOD_TIME)
    return first_rows(agg, ["month", "zone_name"], limit)


def consumption_per_district(stock: DataFrame, as_of: datetime, filters: Filters = None,
                             limit: int | None = 10_000) -> DataFrame:
    """Consumed over adjusted consumption by month and district, last twelve months (0 if no divisor)."""
    rows = _scope(stock, filters, PERIOD_TIME, as_of, 12)
    consumed = F.sum("total_consumed_quantity").cast("double")
    adjusted = F.sum("adjusted_consumption").cast("double")
    ratio = F.when(adjusted == 0, F.lit(0.0)).otherwise(consumed / adjusted)
    agg = metric_query(rows, ["zone_name"], {"consumption_ratio": ratio}, month_of_column=PERIOD_TIME)
    return first_rows(agg, ["month", "zone_name"], limit)


def consumption_trend(stock: DataFrame, as_of: datetime, filters: Filters = None,
                      limit: int | None = 50_000) -> DataFrame:
    """Monthly adjusted consumption over the last six months."""
    rows = _scope(stock, filters, PERIOD_TIME, as_of, 6)
    agg = metric_query(rows, [], {"adjusted_consumption_total": F.sum("adjusted_consumption").cast("bigint")},
                       month_of_column=PERIOD_TIME)
    return first_rows(agg, ["month"], limit)


def emergency_vs_regular_orders(stock: DataFrame, as_of: datetime, filters: Filters = None,
                                limit: int | None = 10_000) -> DataFrame:
    """Distinct requisitions with receipts, emergency versus regular, over ten years."""
    rows = _scope(stock, filters, PERIOD_TIME, as_of, 120).where(F.col("total_received_quantity") > 0)
    agg = contribution(
        metric_query(rows, ["emergency"], {"requisition_count": F.count_distinct("requisition_id")}),
        "requisition_count",
    )
    return ranked(agg, "requisition_count", ["emergency"], limit)


def estimated_order_value(stock: DataFrame, as_of: datetime, filters: Filters = None,
                          limit: int | None = 10_000) -> DataFrame:
    """Total cost of orders with receipts by district in the last quarter."""
    rows = _scope(stock, filters, PERIOD_TIME, as_of, 3).where(F.col("total_received_quantity") > 0)
    agg = metric_query(rows, ["zone_name"], {"total_cost": exact_sum_as_double("total_cost")})
    return ranked(agg, "total_cost", ["zone_name"], limit)


def months_of_stock_over_time(stock: DataFrame, as_of: datetime, filters: Filters = None,
                              limit: int | None = 10_000) -> DataFrame:
    """Average months of stock by month and district."""
    rows = _scope(stock, filters)
    total = F.sum(F.col("months_of_stock").cast("decimal(38,10)")).cast("double")
    mean = F.try_divide(total, F.count("months_of_stock").cast("double"))
    agg = metric_query(rows, ["zone_name"], {"avg_months_of_stock": mean}, month_of_column=PERIOD_TIME)
    return first_rows(agg, ["month", "zone_name"], limit)


def most_consumed_products(stock: DataFrame, as_of: datetime, filters: Filters = None,
                           limit: int | None = 10_000) -> DataFrame:
    """Adjusted consumption by product, last month."""
    dims = ["product_name", "product_code"]
    rows = _scope(stock, filters, PERIOD_TIME, as_of, 1)
    agg = metric_query(rows, dims, {"adjusted_consumption_total": F.sum("adjusted_consumption").cast("bigint")})
    return ranked(agg, "adjusted_consumption_total", dims, limit)


def _stockout_lines(stock: DataFrame, dims: list[str], filters: Filters, limit: int | None) -> DataFrame:
    agg = metric_query(_scope(stock, filters), dims, {"stockout_count": F.sum("combined_stockout").cast("bigint")})
    return ranked(agg, "stockout_count", dims, limit)


def most_stocked_out_districts(stock: DataFrame, as_of: datetime, filters: Filters = None,
                               limit: int | None = 10_000) -> DataFrame:
    """Stockout lines by district and region."""
    return _stockout_lines(stock, ["zone_name", "parent_zone_name"], filters, limit)


def most_stocked_out_facilities(stock: DataFrame, as_of: datetime, filters: Filters = None,
                                limit: int | None = 10_000) -> DataFrame:
    """Stockout lines by facility."""
    return _stockout_lines(stock, ["facility_name", "zone_name"], filters, limit)


def most_stocked_out_products(stock: DataFrame, as_of: datetime, filters: Filters = None,
                              limit: int | None = 10_000) -> DataFrame:
    """Stockout lines by product."""
    return _stockout_lines(stock, ["product_name", "product_code"], filters, limit)


def order_timeliness(stock: DataFrame, as_of: datetime, filters: Filters = None,
                     limit: int | None = 25) -> DataFrame:
    """Line items (not requisitions) by order timeliness, last month."""
    rows = _scope(stock, filters, PERIOD_TIME, as_of, 1)
    agg = contribution(metric_query(rows, ["order_timeliness"], {"line_count": F.count("requisition_id")}),
                       "line_count")
    return ranked(agg, "line_count", ["order_timeliness"], limit)


def stock_status_distribution(stock: DataFrame, as_of: datetime, filters: Filters = None,
                              limit: int | None = 10_000) -> DataFrame:
    """Distinct facilities per month and stock status."""
    rows = _scope(stock, filters).where(F.col("stock_status").isNotNull())
    agg = metric_query(rows, ["stock_status"], {"facility_count": F.count_distinct("facility_id")},
                       month_of_column=PERIOD_TIME)
    return first_rows(agg, ["month", "stock_status"], limit)


def stock_status_overview(stock: DataFrame, as_of: datetime, filters: Filters = None,
                          limit: int | None = 100) -> DataFrame:
    """Line items per stock status with shares."""
    agg = contribution(metric_query(_scope(stock, filters), ["stock_status"],
                                    {"line_count": F.count("line_item_id")}), "line_count")
    return ranked(agg, "line_count", ["stock_status"], limit)


def stockout_rate_over_time(stock: DataFrame, as_of: datetime, filters: Filters = None,
                            limit: int | None = 10_000) -> DataFrame:
    """Monthly stockout rate: the mean of the stockout flag."""
    agg = metric_query(_scope(stock, filters), [], {"stockout_rate": F.avg("combined_stockout").cast("double")},
                       month_of_column=PERIOD_TIME)
    return first_rows(agg, ["month"], limit)


def total_cost_of_orders(stock: DataFrame, as_of: datetime, filters: Filters = None,
                         limit: int | None = 10_000) -> DataFrame:
    """Costliest order lines over the last ten years."""
    cols = ["line_item_id", "facility_name", "facility_type_name", "zone_name", "product_name", "period_name",
            "total_cost"]
    rows = _scope(stock, filters, PERIOD_TIME, as_of, 120).select(*cols)
    return rows.orderBy(F.col("total_cost").desc_nulls_last(), F.col("line_item_id").asc_nulls_first()).transform(lambda rows: rows if limit is None else rows.limit(limit))


def logistics_summary(logistics: DataFrame, as_of: datetime, filters: Filters = None,
                      limit: int | None = 10_000) -> DataFrame:
    """Rows of the top-five-product logistics mart, newest periods first."""
    cols = ["line_item_id", "facility_name", "product_code", "product_name", "period_name", "stock_on_hand",
            "total_consumed_quantity", "average_consumption"]
    rows = _scope(logistics, filters)
    return (
        rows.orderBy(F.col("period_end_date").desc_nulls_last(), F.col("line_item_id").asc_nulls_first())
        .transform(lambda rows: rows if limit is None else rows.limit(limit))
        .select(*cols)
    )


def stock_balance_check(stock: DataFrame, as_of: datetime, filters: Filters = None) -> DataFrame:
    """Lines whose stock on hand disagrees with their own balance, per program and month.

    The balance of a line is beginning balance + received - consumed + losses
    and adjustments (signed); a line is off balance when its stock on hand
    differs from it. Per program and month of the period end: ``lines``,
    ``lines_off_balance`` and ``total_abs_difference``. This flags the
    arithmetic errors that the mathematical-error adjustment reasons only
    partly capture. Missing measures count as 0, as in the stock-status mart.
    """
    def measure(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint")

    balance = (measure("beginning_balance") + measure("total_received_quantity")
               - measure("total_consumed_quantity") + measure("total_losses_and_adjustments"))
    difference = F.abs(measure("stock_on_hand") - balance)
    agg = metric_query(_scope(stock, filters), ["program_name"], {
        "lines": row_count(),
        "lines_off_balance": F.count_if(difference != 0).cast("bigint"),
        "total_abs_difference": F.coalesce(F.sum(difference), F.lit(0)).cast("bigint"),
    }, month_of_column=PERIOD_TIME)
    return agg.select("program_name", "month", "lines", "lines_off_balance", "total_abs_difference")


def adjustment_total_check(stock: DataFrame, adjustments: DataFrame, as_of: datetime,
                            filters: Filters = None) -> DataFrame:
    """Lines whose total losses and adjustments disagree with their itemised adjustments.

    Each stock-status line is compared with the signed sum of its rows in the
    adjustments mart (0 without any); missing totals count as 0. Per program
    and month of the period end: ``lines``, ``lines_with_adjustments``,
    ``lines_off_total`` and ``total_abs_difference``. This ties the two marts
    together: a line whose reasons do not add up to its reported total was
    edited in one place and not the other.

    The adjustments are summed per line with a map-side partial aggregate
    before they are shuffled, so the join meets at most one row per line.
    """
    per_line = (
        adjustments.where(F.col("line_item_id").isNotNull())
        .groupBy(F.col("line_item_id").alias("_adj_line"))
        .agg(F.count(F.lit(1)).alias("_adjustments"),
             F.coalesce(F.sum("signed_quantity"), F.lit(0)).cast("bigint").alias("_adjusted"))
    )
    lines = _scope(stock, filters).join(per_line, F.col("line_item_id") == F.col("_adj_line"), "left")
    difference = F.abs(F.coalesce(F.col("total_losses_and_adjustments"), F.lit(0)).cast("bigint")
                       - F.coalesce(F.col("_adjusted"), F.lit(0)))
    agg = metric_query(lines, ["program_name"], {
        "lines": row_count(),
        "lines_with_adjustments": F.count_if(F.col("_adjustments").isNotNull()).cast("bigint"),
        "lines_off_total": F.count_if(difference != 0).cast("bigint"),
        "total_abs_difference": F.coalesce(F.sum(difference), F.lit(0)).cast("bigint"),
    }, month_of_column=PERIOD_TIME)
    return agg.select("program_name", "month", "lines", "lines_with_adjustments", "lines_off_total",
                      "total_abs_difference")


def stockout_streaks(stock: DataFrame, as_of: datetime, filters: Filters = None) -> DataFrame:
    """Per facility and product: reported periods, stocked-out periods and the longest stockout run.

    A period is a period start date with at least one line of the pair; it is
    stocked out when any of its lines is. A run is a sequence of stocked-out
    periods with no reported period that was not stocked out in between, so
    a gap in reporting does not end a run. Lines without a facility, product
    or period start are left out. See :func:`flag_runs`.
    """
    keys = ["facility_id", "orderable_id"]
    rows = _scope(stock, filters).where(
        F.col("facility_id").isNotNull() & F.col("orderable_id").isNotNull() & F.col("period_start_date").isNotNull()
    )
    runs = flag_runs(rows, keys, "period_start_date", F.col("combined_stockout"))
    return runs.select(*keys, F.col("positions").alias("periods_reported"),
                       F.col("flagged").alias("periods_stocked_out"), F.col("longest_run").alias("longest_streak"))


def missed_report_streaks(reporting: DataFrame, as_of: datetime, filters: Filters = None) -> DataFrame:
    """Per facility and program: obligated periods, missed ones and the longest run of missed periods.

    Each period start date with an obligation counts once, if the period ended
    before ``as_of``; it is missed when its obligation is 'Did not report'. A run of missed periods ends at a
    period that was reported. Obligations without a facility, program code
    or period start are left out. See :func:`flag_runs`.
    """
    keys = ["facility_id", "program_code"]
    rows = _scope(reporting, filters).where(
        F.col("facility_id").isNotNull() & F.col("program_code").isNotNull() & F.col("period_start_date").isNotNull()
    )
    rows = rows.where(F.col("period_end_date") < lit_date(as_date(as_of)))
    missed = F.when(F.col("reporting_status") == "Did not report", F.lit(1)).otherwise(F.lit(0))
    runs = flag_runs(rows, keys, "period_start_date", missed)
    return runs.select(*keys, F.col("positions").alias("periods_obligated"),
                       F.col("flagged").alias("periods_missed"), F.col("longest_run").alias("longest_missed_streak"))


def stock_metrics_by_program_month(stock: DataFrame, as_of: datetime, filters: Filters = None) -> DataFrame:
    """The named stock metrics per program and month over all stock-status rows."""
    agg = metric_query(_scope(stock, filters), ["program_name"], stock_metrics(), month_of_column=PERIOD_TIME)
    return agg.select("program_name", "month", *stock_metrics().keys())


def filtered_stockout_by_zone(stock: DataFrame, as_of: datetime, filters: Filters = None) -> DataFrame:
    """Stockout count and rate per zone, last twelve months, under dashboard selections."""
    rows = _scope(stock, filters, PERIOD_TIME, as_of, 12)
    agg = metric_query(rows, ["zone_name"], {"count": row_count(),
                                             "stockout_count": F.sum("combined_stockout").cast("bigint")})
    return agg.withColumn("stockout_rate", F.col("stockout_count").cast("double") / F.col("count").cast("double"))


def dashboard_filter_options(stock: DataFrame, as_of: datetime, filters: Filters = None) -> DataFrame:
    """Distinct values offered by the stockouts dashboard's filters."""
    return filter_options(_scope(stock, filters), STOCKOUT_DASHBOARD_FILTERS)


# ---------------------------------------------------------------- reporting status


def annual_reporting_rate_by_program(reporting: DataFrame, as_of: datetime, filters: Filters = None,
                                     limit: int | None = 50_000) -> DataFrame:
    """Reporting rate per program and year over the last five years."""
    rows = _scope(reporting, filters, PERIOD_TIME, as_of, 60).withColumn("period_year", period_year())
    agg = metric_query(rows, ["program_name", "period_year"], {"reporting_rate": reporting_rate()})
    return first_rows(agg, ["program_name", "period_year"], limit)


def expected_facilities(reporting: DataFrame, as_of: datetime, filters: Filters = None,
                        limit: int | None = 100_000) -> DataFrame:
    """Distinct facilities expected to report per district, period and program."""
    dims = ["zone_name", "period_name", "program_name"]
    agg = metric_query(_scope(reporting, filters), dims, {"facility_count": F.count_distinct("facility_id")})
    return ranked(agg, "facility_count", dims, limit)


def indicator_summary_table(reporting: DataFrame, as_of: datetime, filters: Filters = None,
                            limit: int | None = 10_000) -> DataFrame:
    """Reporting rate by period and program, last twelve months, in long form (one row per cell)."""
    rows = _scope(reporting, filters, PERIOD_TIME, as_of, 12)
    agg = metric_query(rows, ["period_name", "program_name"], {"reporting_rate": reporting_rate()})
    return first_rows(agg, ["period_name", "program_name"], limit)


def national_reporting_rate_trend(reporting: DataFrame, as_of: datetime, filters: Filters = None,
                                  limit: int | None = 10_000) -> DataFrame:
    """Monthly national reporting rate over the last twelve months."""
    rows = _scope(reporting, filters, PERIOD_TIME, as_of, 12)
    agg = metric_query(rows, [], {"reporting_rate": reporting_rate()}, month_of_column=PERIOD_TIME)
    return first_rows(agg, ["month"], limit)


def reporting_rate_by_program(reporting: DataFrame, as_of: datetime, filters: Filters = None,
                              limit: int | None = 10_000) -> DataFrame:
    """Reported versus missed obligations per program, last twelve months, with shares per program."""
    dims = ["program_name", "reporting_status"]
    rows = _scope(reporting, filters, PERIOD_TIME, as_of, 12)
    agg = contribution(metric_query(rows, dims, {"obligation_count": row_count()}), "obligation_count",
                       within=["program_name"])
    return first_rows(agg, dims, limit)


def reporting_rate_pie(reporting: DataFrame, as_of: datetime, filters: Filters = None,
                       limit: int | None = 1_000) -> DataFrame:
    """Obligations by reporting status with shares."""
    agg = contribution(metric_query(_scope(reporting, filters), ["reporting_status"],
                                    {"facility_count": F.count("facility_id")}), "facility_count")
    return ranked(agg, "facility_count", ["reporting_status"], limit)


def reporting_rate_by_district_period(reporting: DataFrame, as_of: datetime, filters: Filters = None) -> DataFrame:
    """Obligations, reported obligations and reporting rate per district and period, last twelve months.

    The table behind a district drill-down of the reporting dashboards; NULL
    districts and periods are groups of their own.
    """
    dims = ["zone_name", "period_name"]
    rows = _scope(reporting, filters, PERIOD_TIME, as_of, 12)
    agg = metric_query(rows, dims, {
        "obligations": row_count(),
        "reported": F.count_if(F.col("reporting_status") == "Reported").cast("bigint"),
        "reporting_rate": reporting_rate(),
    })
    return first_rows(agg, dims, None)


def reporting_rate_trend(reporting: DataFrame, as_of: datetime, filters: Filters = None,
                         limit: int | None = 10_000) -> DataFrame:
    """Monthly reporting rate by program."""
    agg = metric_query(_scope(reporting, filters), ["program_name"], {"reporting_rate": reporting_rate()},
                       month_of_column=PERIOD_TIME)
    return first_rows(agg, ["month", "program_name"], limit)


def reporting_timeliness_by_week(reporting: DataFrame, as_of: datetime, filters: Filters = None,
                                 limit: int | None = 10_000) -> DataFrame:
    """Reported obligations by month and week of submission."""
    rows = _scope(reporting, filters).where(F.col("reporting_status") == "Reported")
    agg = metric_query(rows, ["submitted_week_of_month"], {"facility_count": F.count("facility_id")},
                       month_of_column=PERIOD_TIME)
    return first_rows(agg, ["month", "submitted_week_of_month"], limit)


def timeliness_of_reports(reporting: DataFrame, as_of: datetime, filters: Filters = None,
                          limit: int | None = 10_000) -> DataFrame:
    """Reported obligations by timeliness over the last twelve months, with shares."""
    rows = _scope(reporting, filters, PERIOD_TIME, as_of, 12).where(F.col("reporting_status") == "Reported")
    agg = contribution(metric_query(rows, ["report_timeliness"], {"facility_count": F.count("facility_id")}),
                       "facility_count")
    return ranked(agg, "facility_count", ["report_timeliness"], limit)


def reporting_metrics_by_year_region(reporting: DataFrame, as_of: datetime, filters: Filters = None) -> DataFrame:
    """The named reporting metrics per period year (4-digit text) and region."""
    rows = _scope(reporting, filters).withColumn(
        "period_year", F.date_format(F.col("period_end_date"), "yyyy")
    )
    agg = metric_query(rows, ["period_year", "parent_zone_name"], reporting_metrics())
    return agg.withColumn(
        "reporting_rate", F.col("reported_count").cast("double") / F.col("count").cast("double")
    ).select("period_year", "parent_zone_name", "count", "reported_count", "missed_count", "reporting_rate")


def non_reporting_facilities(non_reporting: DataFrame, as_of: datetime, filters: Filters = None,
                             limit: int | None = 50_000) -> DataFrame:
    """Missed reports by facility, program, period and district."""
    dims = ["facility_name", "program_name", "period_name", "zone_name"]
    agg = metric_query(_scope(non_reporting, filters), dims, {"missed_count": F.count("reporting_status")})
    return ranked(agg, "missed_count", dims, limit)


# ---------------------------------------------------------------- requisitions and facilities


def requisition_status_durations(summary: DataFrame, status_changes: DataFrame, latest: DataFrame) -> DataFrame:
    """Days from each requisition's first submission to its decisive status change, per program and month.

    ``status_changes`` is the status history, ``latest`` the newest decisive
    change per requisition and ``summary`` the requisition summary mart (for
    program names). Requisitions without a dated submission or decision are
    left out, and so are decisions dated before the submission. Per program
    and month of the first submission: ``requisitions``, ``avg_days`` and
    ``max_days``, computed on whole seconds so that sums are exact.
    """
    submitted = (
        status_changes.where((F.col("status") == "SUBMITTED") & F.col("requisition_id").isNotNull()
                             & F.col("created_date").isNotNull())
        .groupBy("requisition_id").agg(F.min("created_date").alias("submitted_at"))
    )
    decided = latest.where(F.col("status_change_date").isNotNull()).select("requisition_id", "status_change_date")
    seconds = F.unix_seconds(F.col("status_change_date")) - F.unix_seconds(F.col("submitted_at"))
    pairs = (
        submitted.join(decided, "requisition_id")
        .join(summary.select("requisition_id", "program_name"), "requisition_id", "left")
        .withColumn("_seconds", seconds)
        .where(F.col("_seconds") >= 0)
    )
    agg = metric_query(pairs, ["program_name"], {
        "requisitions": row_count(),
        "avg_days": F.avg("_seconds") / F.lit(86_400.0),
        "max_days": F.max("_seconds") / F.lit(86_400.0),
    }, month_of_column="submitted_at")
    return agg.select("program_name", "month", "requisitions", "avg_days", "max_days")


def facility_list(directory: DataFrame, as_of: datetime, filters: Filters = None,
                  limit: int | None = 10_000) -> DataFrame:
    """Facility listing sorted by name; one row per facility."""
    cols = ["facility_code", "facility_name", "facility_type_name", "geographic_zone_name", "parent_zone_name"]
    rows = _scope(directory, filters).select(*cols)
    order = ["facility_name", "facility_code", "facility_type_name", "geographic_zone_name", "parent_zone_name"]
    return first_rows(rows, order, limit)


def requisitions_by_facility(summary: DataFrame, as_of: datetime, filters: Filters = None,
                             limit: int | None = 100) -> DataFrame:
    """Requisitions by facility, program and status."""
    dims = ["facility_name", "program_name", "status"]
    agg = metric_query(_scope(summary, filters), dims, {"requisition_count": F.count("requisition_id")})
    return ranked(agg, "requisition_count", dims, limit)


def requisitions_by_status(summary: DataFrame, as_of: datetime, filters: Filters = None,
                           limit: int | None = 100) -> DataFrame:
    """Requisitions by status with shares."""
    agg = contribution(metric_query(_scope(summary, filters), ["status"],
                                    {"requisition_count": F.count("requisition_id")}), "requisition_count")
    return ranked(agg, "requisition_count", ["status"], limit)


def requisitions_by_region(by_region: DataFrame, as_of: datetime, filters: Filters = None,
                           limit: int | None = 100) -> DataFrame:
    """Requisitions by region and status."""
    dims = ["region", "status"]
    agg = metric_query(_scope(by_region, filters), dims,
                       {"total_requisitions": F.sum("requisition_count").cast("bigint")})
    return ranked(agg, "total_requisitions", dims, limit)


# ---------------------------------------------------------------- tracer products


def tracer_district_stockout_treemap(tracer: DataFrame, as_of: datetime, filters: Filters = None,
                                     limit: int | None = 1_000) -> DataFrame:
    """Tracer-product stockout rate by district, last month."""
    rows = _scope(tracer, filters, PERIOD_TIME, as_of, 1)
    agg = metric_query(rows, ["zone_name"], {"stockout_rate": F.avg("combined_stockout").cast("double")})
    return first_rows(agg, ["zone_name"], limit)


def tracer_product_stockout_12mo(tracer: DataFrame, as_of: datetime, filters: Filters = None,
                                 limit: int | None = 10_000) -> DataFrame:
    """Tracer lines with zero stock on hand by product over twelve months."""
    rows = _scope(tracer, filters, PERIOD_TIME, as_of, 12)
    agg = metric_query(rows, ["product_name"], {"stockout_line_count": F.count_if(F.col("stock_on_hand") == 0)})
    return ranked(agg, "stockout_line_count", ["product_name"], limit)


def tracer_program_inventory_snapshot(tracer: DataFrame, as_of: datetime, filters: Filters = None,
                                      limit: int | None = 10_000) -> DataFrame:
    """Share of facilities with understocked, adequate and overstocked tracer lines per program, last month."""
    rows = _scope(tracer, filters, PERIOD_TIME, as_of, 1)
    agg = metric_query(rows, ["program_name"], {
        "pct_facilities_understocked": facility_share("Understocked"),
        "pct_facilities_adequately_stocked": facility_share("Adequately stocked"),
        "pct_facilities_overstocked": facility_share("Overstocked"),
    })
    return first_rows(agg, ["program_name"], limit)


def tracer_program_stockout_trend(tracer: DataFrame, as_of: datetime, filters: Filters = None,
                                  limit: int | None = 10_000) -> DataFrame:
    """Monthly tracer stockout rate per program over thirteen months."""
    rows = _scope(tracer, filters, PERIOD_TIME, as_of, 13)
    agg = metric_query(rows, ["program_name"], {"stockout_rate": F.avg("combined_stockout").cast("double")},
                       month_of_column=PERIOD_TIME)
    return first_rows(agg, ["month", "program_name"], limit)


def tracer_programmatic_stockout_pivot(tracer: DataFrame, as_of: datetime, filters: Filters = None,
                                       limit: int | None = 10_000) -> DataFrame:
    """Tracer stockout rate by period and program, lines with average consumption only (long form)."""
    rows = _scope(tracer, filters, PERIOD_TIME, as_of, 12).where(
        F.col("average_consumption").isNotNull() & (F.col("average_consumption") != 0)
    )
    agg = metric_query(rows, ["period_name", "program_name"],
                       {"stockout_rate": F.avg("combined_stockout").cast("double")})
    return first_rows(agg, ["period_name", "program_name"], limit)


def tracer_stock_levels_by_program(tracer: DataFrame, as_of: datetime, filters: Filters = None,
                                   limit: int | None = 10_000) -> DataFrame:
    """Distinct facilities per month and stock status for tracer products."""
    rows = _scope(tracer, filters).where(F.col("stock_status").isNotNull())
    agg = metric_query(rows, ["stock_status"], {"facility_count": F.count_distinct("facility_id")},
                       month_of_column=PERIOD_TIME)
    return first_rows(agg, ["month", "stock_status"], limit)


def _tracer_monthly_rate(tracer: DataFrame, dim: str, filters: Filters, limit: int | None) -> DataFrame:
    agg = metric_query(_scope(tracer, filters), [dim], {"stockout_rate": F.avg("combined_stockout").cast("double")},
                       month_of_column=PERIOD_TIME)
    return ranked(agg, "stockout_rate", ["month", dim], limit)


def tracer_stockout_by_district(tracer: DataFrame, as_of: datetime, filters: Filters = None,
                                limit: int | None = 1_000) -> DataFrame:
    """Monthly tracer stockout rate by district."""
    return _tracer_monthly_rate(tracer, "zone_name", filters, limit)


def tracer_stockout_by_product(tracer: DataFrame, as_of: datetime, filters: Filters = None,
                               limit: int | None = 1_000) -> DataFrame:
    """Monthly tracer stockout rate by product."""
    return _tracer_monthly_rate(tracer, "product_name", filters, limit)


def tracer_stockout_by_program(tracer: DataFrame, as_of: datetime, filters: Filters = None,
                               limit: int | None = 1_000) -> DataFrame:
    """Monthly tracer stockout rate by health programme."""
    return _tracer_monthly_rate(tracer, "health_program", filters, limit)


def tracer_metrics_by_health_program(tracer: DataFrame, as_of: datetime, filters: Filters = None) -> DataFrame:
    """The named tracer stock metrics per health programme."""
    return metric_query(_scope(tracer, filters), ["health_program"], tracer_metrics())


# ---------------------------------------------------------------- listings and sheets


def stockout_detail_page(stock_status: DataFrame, search: str, page: int = 1, size: int = 25) -> DataFrame:
    """One page of the lines with a stockout at facilities whose name contains ``search``, newest period first."""
    lines = stock_status.where((F.col("combined_stockout") == 1) & containing(["facility_name"], search)).select(
        "line_item_id", "facility_name", "zone_name", "product_name", "period_name", "period_end_date", "stock_on_hand",
        "total_stockout_days")
    return row_page(lines, [F.col("period_end_date").desc_nulls_last(), F.col("line_item_id").asc()], page, size)


def product_consumption_matrix(df: DataFrame, as_of: datetime, filters: Filters = None, months: int = 12) -> DataFrame:
    """Adjusted consumption of every product in each of the last whole months, one column a month.

    A quarterly period counts in the month in which it ends. A month without a line is NULL, and its column is there all the same.
    """
    end = month_start(as_utc(as_of))
    starts = [add_months(end, -n) for n in range(months, 0, -1)]
    ended = F.col("period_end_date")
    lines = apply_filters(df, filters).where((ended >= lit_date(as_date(starts[0]))) & (ended < lit_date(as_date(end))))
    lines = lines.withColumn("_month", F.date_format(ended, "'m'yyyy_MM"))
    return pivot_metric(lines, ["product_code", "product_name"], "_month", F.sum("adjusted_consumption").cast("bigint"),
                        [f"m{m:%Y_%m}" for m in starts])
