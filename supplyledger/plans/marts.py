"""Marts: denormalised reporting tables built from the staging tables.

Every function takes ``stg``, a mapping from staging table name to DataFrame,
and returns a DataFrame with the mart's public column names, in order.

Join strategy. Facts (requisitions, line items, status changes, adjustments)
are joined to each other on their keys with shuffled joins. Dimensions are
first joined to each other (the facility chain: facility, type, zone, parent
zone; the period with its schedule) so each fact meets every dimension group
once. Dimension sizes grow with the source system, so no broadcast is forced
on them: the planner broadcasts a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks with
runtime sizes) and falls back to a sort-merge join otherwise. Explicit
broadcast hints are used only on inputs with a fixed bound: the static tracer
lookup and the five-product list.

Unmatched left joins give NULL, never an empty string or zero.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyledger.functions.dates import add_months, as_date, lit_date, lit_timestamp, month_of
from supplyledger.session import as_utc

Stg = Mapping[str, DataFrame]

# Requisition statuses that do not decide a requisition's fate.
UNDECIDED_STATUSES = ("SKIPPED", "INITIATED", "SUBMITTED")

REPORTING_WINDOW_YEARS = 3

STOCK_MEASURE_COLUMNS = (
    "beginning_balance",
    "total_received_quantity",
    "total_consumed_quantity",
    "total_losses_and_adjustments",
    "stock_on_hand",
    "total_stockout_days",
    "average_consumption",
    "adjusted_consumption",
    "max_periods_of_stock",
    "calculated_order_quantity",
    "requested_quantity",
    "approved_quantity",
    "packs_to_ship",
    "price_per_pack",
    "total_cost",
)


def window_cutoff(as_of: datetime) -> datetime:
    """Start of the reporting window: ``as_of`` minus three years."""
    return add_months(as_utc(as_of), -12 * REPORTING_WINDOW_YEARS)


# ---------------------------------------------------------------- dimensions


def shared_dimension(stg: Stg, name: str, build) -> DataFrame:
    """A dimension group from ``stg`` when the caller provides it built, else built here.

    A :class:`ReportingContext` provides the facility chain and the period
    dimension built once, so every mart joins the same persisted rows.
    """
    if name in stg.keys():
        return stg[name]
    return build(stg)


def facility_chain(stg: Stg) -> DataFrame:
    """Facility with its type, zone and the zone's parent, keyed by ``_facility_key``."""
    return shared_dimension(stg, "facility_chain", build_facility_chain)


def period_dimension(stg: Stg) -> DataFrame:
    """Period with its schedule name, keyed by ``_period_key``."""
    return shared_dimension(stg, "period_dimension", build_period_dimension)


def build_facility_chain(stg: Stg) -> DataFrame:
    """Facility with its type, zone and the zone's parent, keyed by ``_facility_key``."""
    f = stg["stg_facilities"].alias("f")
    t = stg["stg_facility_types"].select(F.col("id").alias("_type_key"), F.col("name").alias("facility_type_name"))
    z = stg["stg_geographic_zones"].select(
        F.col("id").alias("geographic_zone_id"),
        F.col("code").alias("geographic_zone_code"),
        F.col("name").alias("geographic_zone_name"),
        F.col("latitude").alias("geographic_zone_latitude"),
        F.col("longitude").alias("geographic_zone_longitude"),
        F.col("parent_id").alias("_parent_key"),
    )
    p = stg["stg_geographic_zones"].select(
        F.col("id").alias("parent_zone_id"), F.col("name").alias("parent_zone_name")
    )
    return (
        f.select(
            F.col("id").alias("_facility_key"),
            F.col("id").alias("facility_id"),
            F.col("code").alias("facility_code"),
            F.col("name").alias("facility_name"),
            F.col("active").alias("facility_active"),
            F.col("enabled").alias("facility_enabled"),
            F.col("type_id").alias("_type_key"),
            F.col("geographic_zone_id").alias("_zone_key"),
        )
        .join(t, "_type_key", "left")
        .join(z, F.col("_zone_key") == z["geographic_zone_id"], "left")
        .join(p, F.col("_parent_key") == p["parent_zone_id"], "left")
        .withColumn("zone_name", F.col("geographic_zone_name"))
        .drop("_type_key", "_zone_key", "_parent_key")
    )


def build_period_dimension(stg: Stg) -> DataFrame:
    """Period with its schedule name, keyed by ``_period_key``."""
    s = stg["stg_processing_schedules"].select(
        F.col("id").alias("_schedule_key"), F.col("name").alias("schedule_name")
    )
    return stg["stg_processing_periods"].select(
        F.col("id").alias("_period_key"),
        F.col("name").alias("period_name"),
        F.col("start_date").alias("period_start_date"),
        F.col("end_date").alias("period_end_date"),
        F.col("processing_schedule_id").alias("_schedule_key"),
    ).join(s, "_schedule_key", "left").drop("_schedule_key")


def program_dimension(stg: Stg) -> DataFrame:
    return stg["stg_programs"].select(
        F.col("id").alias("_program_key"),
        F.col("name").alias("program_name"),
        F.col("code").alias("program_code"),
    )


def product_dimension(stg: Stg) -> DataFrame:
    return stg["stg_orderables"].select(
        F.col("id").alias("_product_key"),
        F.col("id").alias("orderable_id"),
        F.col("code").alias("product_code"),
        F.col("full_product_name").alias("product_name"),
    )


def windowed_requisitions(stg: Stg, as_of: datetime) -> DataFrame:
    """Requisitions created on or after the start of the three-year window."""
    return stg["stg_requisitions"].where(F.col("created_date") >= lit_timestamp(window_cutoff(as_of)))


# ---------------------------------------------------------------- derived columns


def months_of_stock(stock_on_hand: Column, average_consumption: Column) -> Column:
    """On-hand stock over average consumption, half-even to one decimal; 0 without consumption."""
    ratio = stock_on_hand.cast("double") / average_consumption.cast("double")
    return F.when(average_consumption > 0, F.bround(ratio, 1)).otherwise(F.lit(0.0))


def combined_stockout(stock_on_hand: Column, beginning_balance: Column, max_periods: Column, stockout_days: Column) -> Column:
    signal = (stock_on_hand == 0) | (beginning_balance == 0) | (max_periods == 0) | (stockout_days > 0)
    return F.when(signal, F.lit(1)).otherwise(F.lit(0)).cast("int")


def stock_status(max_periods: Column, stockout: Column) -> Column:
    """Classification by max periods of stock ``m``; the first matching case wins."""
    return (
        F.when(max_periods > 6, F.lit("Overstocked"))
        .when((max_periods < 3) & (stockout == 1), F.lit("Stocked Out"))
        .when((max_periods > 0) & (max_periods < 3), F.lit("Understocked"))
        .otherwise(F.lit("Adequately stocked"))
    )


def order_timeliness(modified: Column) -> Column:
    day = F.dayofmonth(modified)
    return (
        F.when(day.isNull(), F.lit(None).cast("string"))
        .when(day <= 10, F.lit("Before 10th"))
        .when(day <= 20, F.lit("Between 10th - 20th"))
        .otherwise(F.lit("After 20th"))
    )


def report_timeliness(submitted: Column) -> Column:
    day = F.dayofmonth(submitted)
    return (
        F.when(day.isNull(), F.lit(None).cast("string"))
        .when(day <= 15, F.lit("Before 15th"))
        .when(day <= 20, F.lit("Between 16th - 20th"))
        .otherwise(F.lit("After 20th"))
    )


def week_of_month(submitted: Column) -> Column:
    return (F.floor((F.dayofmonth(submitted) - 1) / 7) + 1).cast("int")


def signed_quantity(quantity: Column, reason_type: Column) -> Column:
    """Negated for DEBIT reasons; unchanged otherwise, also without a reason."""
    return F.when(reason_type.eqNullSafe("DEBIT"), -quantity).otherwise(quantity)


# ---------------------------------------------------------------- marts

STOCK_STATUS_COLUMNS = (
    "line_item_id", "requisition_id", "facility_id", "facility_code", "facility_name", "facility_active",
    "facility_enabled", "facility_type_name", "zone_name", "parent_zone_name", "program_name", "program_code",
    "period_name", "period_start_date", "period_end_date", "schedule_name", "orderable_id", "product_code",
    "product_name", *STOCK_MEASURE_COLUMNS, "months_of_stock", "combined_stockout", "stock_status",
    "emergency", "requisition_modified_date", "order_timeliness", "_cdc_ts",
)


def mart_facility_directory(stg: Stg) -> DataFrame:
    """One row per facility, active or not, with its type, zone and parent zone."""
    return facility_chain(stg).select(
        "facility_id", "facility_code", "facility_name", "facility_active", "facility_enabled",
        "facility_type_name", "geographic_zone_id", "geographic_zone_code", "geographic_zone_name",
        "geographic_zone_latitude", "geographic_zone_longitude", "parent_zone_id", "parent_zone_name",
    )


def mart_requisition_summary(stg: Stg) -> DataFrame:
    """One row per requisition with facility, zone and program names; no time window."""
    chain = facility_chain(stg).select("_facility_key", "facility_code", "facility_name", "geographic_zone_name")
    return (
        stg["stg_requisitions"]
        .join(chain, F.col("facility_id") == chain["_facility_key"], "left")
        .join(program_dimension(stg), F.col("program_id") == F.col("_program_key"), "left")
        .select(
            F.col("id").alias("requisition_id"), "status", "emergency", "created_date", "modified_date",
            "facility_code", "facility_name", "geographic_zone_name", "program_code", "program_name",
        )
    )


def stock_status_rows(line_items: DataFrame, requisitions: DataFrame, stg: Stg) -> DataFrame:
    """Stock-status rows for the given line items and (already windowed) requisitions."""
    req = requisitions.select(
        F.col("id").alias("_req_key"),
        F.col("facility_id").alias("_req_facility"),
        F.col("program_id").alias("_req_program"),
        F.col("processing_period_id").alias("_req_period"),
        "emergency",
        F.col("modified_date").alias("requisition_modified_date"),
    )
    chain = facility_chain(stg).select(
        "_facility_key", "facility_id", "facility_code", "facility_name", "facility_active", "facility_enabled",
        "facility_type_name", "zone_name", "parent_zone_name",
    )
    li = line_items.select(
        F.col("id").alias("line_item_id"), "requisition_id", F.col("orderable_id").alias("_li_product"),
        *STOCK_MEASURE_COLUMNS, "_cdc_ts",
    )
    joined = (
        li.join(req, li["requisition_id"] == req["_req_key"], "inner")
        .join(chain, F.col("_req_facility") == chain["_facility_key"], "left")
        .join(program_dimension(stg), F.col("_req_program") == F.col("_program_key"), "left")
        .join(period_dimension(stg), F.col("_req_period") == F.col("_period_key"), "left")
        .join(product_dimension(stg), F.col("_li_product") == F.col("_product_key"), "left")
    )
    stockout = combined_stockout(
        F.col("stock_on_hand"), F.col("beginning_balance"), F.col("max_periods_of_stock"), F.col("total_stockout_days")
    )
    return (
        joined.withColumn("months_of_stock", months_of_stock(F.col("stock_on_hand"), F.col("average_consumption")))
        .withColumn("combined_stockout", stockout)
        .withColumn("stock_status", stock_status(F.col("max_periods_of_stock"), F.col("combined_stockout")))
        .withColumn("order_timeliness", order_timeliness(F.col("requisition_modified_date")))
        .select(*STOCK_STATUS_COLUMNS)
    )


def mart_stock_status(stg: Stg, as_of: datetime) -> DataFrame:
    """One row per line item whose requisition exists and was created in the window."""
    return stock_status_rows(stg["stg_requisition_line_items"], windowed_requisitions(stg, as_of), stg)


def latest_status_change(stg: Stg) -> DataFrame:
    """Per requisition, the newest decisive status change (REJECTED counts).

    The newest ``created_date`` wins, ties by the greatest status text; NULL
    dates rank lowest. One partial aggregate per map task keeps a requisition
    with a long history from concentrating before the shuffle.
    """
    decisive = stg["stg_status_changes"].where(
        ~F.col("status").isin(*UNDECIDED_STATUSES) & F.col("requisition_id").isNotNull()
    )
    best = F.max(F.struct(F.col("created_date"), F.col("status"))).alias("_best")
    return decisive.groupBy("requisition_id").agg(best).select(
        "requisition_id",
        F.col("_best.status").alias("status_change_status"),
        F.col("_best.created_date").alias("status_change_date"),
    )


ADJUSTMENT_COLUMNS = (
    "adjustment_id", "adjustment_quantity", "line_item_id", "requisition_id", "requisition_created_date",
    "facility_id", "facility_code", "facility_name", "facility_active", "facility_type_name", "zone_name",
    "parent_zone_name", "program_name", "program_code", "period_name", "period_start_date", "period_end_date",
    "orderable_id", "product_code", "product_name", "status_change_status", "status_change_date", "reason_id",
    "reason_name", "reason_type", "reason_category", "signed_quantity", "_cdc_ts",
)


def mart_adjustments(stg: Stg, as_of: datetime) -> DataFrame:
    """One row per adjustment of a line item whose requisition is in the window."""
    adj = stg["stg_stock_adjustments"].select(
        F.col("id").alias("adjustment_id"),
        F.col("quantity").alias("adjustment_quantity"),
        F.col("requisition_line_item_id").alias("_adj_line"),
        F.col("reason_id").alias("_adj_reason"),
        "_cdc_ts",
    )
    li = stg["stg_requisition_line_items"].select(
        F.col("id").alias("line_item_id"), F.col("requisition_id").alias("_li_req"),
        F.col("orderable_id").alias("_li_product"),
    )
    req = windowed_requisitions(stg, as_of).select(
        F.col("id").alias("requisition_id"),
        F.col("created_date").alias("requisition_created_date"),
        F.col("facility_id").alias("_req_facility"),
        F.col("program_id").alias("_req_program"),
        F.col("processing_period_id").alias("_req_period"),
    )
    chain = facility_chain(stg).select(
        "_facility_key", "facility_id", "facility_code", "facility_name", "facility_active",
        "facility_type_name", "zone_name", "parent_zone_name",
    )
    status = latest_status_change(stg).withColumnRenamed("requisition_id", "_status_req")
    reasons = stg["stg_stock_adjustment_reasons"].select(
        F.col("reason_id"),
        F.col("reason_id").alias("_reason_key"),
        F.col("name").alias("reason_name"),
        "reason_type",
        "reason_category",
    )
    joined = (
        adj.join(li, F.col("_adj_line") == F.col("line_item_id"), "inner")
        .join(req, F.col("_li_req") == F.col("requisition_id"), "inner")
        .join(chain, F.col("_req_facility") == chain["_facility_key"], "left")
        .join(program_dimension(stg), F.col("_req_program") == F.col("_program_key"), "left")
        .join(period_dimension(stg).drop("schedule_name"), F.col("_req_period") == F.col("_period_key"), "left")
        .join(product_dimension(stg), F.col("_li_product") == F.col("_product_key"), "left")
        .join(status, F.col("requisition_id") == F.col("_status_req"), "left")
        .join(reasons, F.col("_adj_reason") == F.col("_reason_key"), "left")
    )
    return joined.withColumn(
        "signed_quantity", signed_quantity(F.col("adjustment_quantity"), F.col("reason_type"))
    ).select(*ADJUSTMENT_COLUMNS)


def reporting_obligations(stg: Stg, as_of: datetime) -> DataFrame:
    """Which facility must report for which program and period.

    Active supported programs, joined to the facility's group memberships and
    to each group's schedule for that program, shrunk to distinct
    (facility, program, schedule) before the fan-out to periods whose end
    date is in the window (future periods included).
    """
    supported = stg["stg_supported_programs"].where(F.col("active")).select("facility_id", "program_id")
    members = stg["stg_requisition_group_members"].select("requisition_group_id", "facility_id")
    schedules = stg["stg_requisition_group_program_schedules"].select(
        "requisition_group_id", "program_id", "processing_schedule_id"
    )
    assigned = (
        supported.join(members, "facility_id", "inner")
        .join(schedules, ["requisition_group_id", "program_id"], "inner")
        .select("facility_id", "program_id", "processing_schedule_id")
        .distinct()
    )
    periods = stg["stg_processing_periods"].where(
        F.col("end_date") >= lit_date(as_date(window_cutoff(as_of)))
    ).select(F.col("id").alias("processing_period_id"), "processing_schedule_id")
    return assigned.join(periods, "processing_schedule_id", "inner").select(
        "facility_id", "program_id", "processing_schedule_id", "processing_period_id"
    )


def first_submission(stg: Stg, as_of: datetime) -> DataFrame:
    """Earliest SUBMITTED change per (facility, program, period) of regular windowed requisitions."""
    submitted = stg["stg_status_changes"].where(F.col("status") == "SUBMITTED").select(
        F.col("requisition_id").alias("_sc_req"), F.col("created_date").alias("_sc_date")
    )
    req = windowed_requisitions(stg, as_of).where(~F.col("emergency")).select(
        F.col("id").alias("_req_key"), "facility_id", "program_id", "processing_period_id"
    )
    return (
        submitted.join(req, F.col("_sc_req") == F.col("_req_key"), "inner")
        .groupBy("facility_id", "program_id", "processing_period_id")
        .agg(F.min("_sc_date").alias("submitted_date"))
    )


REPORTING_COLUMNS = (
    "facility_id", "facility_code", "facility_name", "facility_active", "facility_type_name", "zone_name",
    "parent_zone_name", "program_name", "program_code", "period_name", "period_start_date", "period_end_date",
    "reporting_status", "submitted_date", "submitted_week_of_month", "report_timeliness",
)


def mart_reporting_status(stg: Stg, as_of: datetime) -> DataFrame:
    """Every obligation of an active, enabled facility and a known program, with its first submission."""
    obligations = reporting_obligations(stg, as_of)
    facilities = facility_chain(stg).where(F.col("facility_active") & F.col("facility_enabled")).select(
        "_facility_key", "facility_id", "facility_code", "facility_name", "facility_active",
        "facility_type_name", "zone_name", "parent_zone_name",
    )
    submissions = first_submission(stg, as_of).select(
        F.col("facility_id").alias("_s_facility"),
        F.col("program_id").alias("_s_program"),
        F.col("processing_period_id").alias("_s_period"),
        "submitted_date",
        F.lit(True).alias("_submitted"),
    )
    joined = (
        obligations.withColumnRenamed("facility_id", "_o_facility")
        .join(facilities, F.col("_o_facility") == F.col("_facility_key"), "inner")
        .join(program_dimension(stg), F.col("program_id") == F.col("_program_key"), "inner")
        .join(period_dimension(stg).drop("schedule_name"), F.col("processing_period_id") == F.col("_period_key"), "left")
        .join(
            submissions,
            (F.col("_o_facility") == F.col("_s_facility"))
            & (F.col("program_id") == F.col("_s_program"))
            & (F.col("processing_period_id") == F.col("_s_period")),
            "left",
        )
    )
    return (
        joined.withColumn(
            "reporting_status",
            F.when(F.col("_submitted"), F.lit("Reported")).otherwise(F.lit("Did not report")),
        )
        .withColumn("submitted_week_of_month", week_of_month(F.col("submitted_date")))
        .withColumn("report_timeliness", report_timeliness(F.col("submitted_date")))
        .select(*REPORTING_COLUMNS)
    )


def mart_non_reporting_facilities(reporting_status: DataFrame) -> DataFrame:
    """Obligations with no submission: the reporting rows marked 'Did not report'."""
    cols = REPORTING_COLUMNS[: REPORTING_COLUMNS.index("reporting_status") + 1]
    return reporting_status.where(F.col("reporting_status") == "Did not report").select(*cols)


def mart_logistics_summary(stock_status: DataFrame, top: int = 5) -> DataFrame:
    """All stock-status rows of the products most consumed in the latest period-end month.

    The month is the calendar month of the greatest ``period_end_date``; the
    products are ranked by summed ``total_consumed_quantity`` in that month,
    ties by name. The ranking is a small aggregate; its ``top`` names are
    broadcast into a semi join, so the mart itself is never sorted.
    """
    latest_month = month_of(stock_status.agg(F.max("period_end_date")).scalar())
    ranked = (
        stock_status.where(month_of(F.col("period_end_date")) == latest_month)
        .where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.sum("total_consumed_quantity").alias("_consumed"))
        .orderBy(F.col("_consumed").desc_nulls_last(), F.col("product_name").asc())
        .limit(top)
        .select("product_name")
    )
    return stock_status.join(F.broadcast(ranked), "product_name", "left_semi").select(*STOCK_STATUS_COLUMNS)


def mart_requisition_by_region(summary: DataFrame, directory: DataFrame) -> DataFrame:
    """Requisition counts, all and emergency, per region, program and status.

    The directory is joined on ``facility_code``; a repeated code multiplies
    rows. The region is the zone's parent, else the zone itself.
    """
    region = F.coalesce(F.col("parent_zone_name"), F.col("geographic_zone_name"))
    regions = directory.groupBy(F.col("facility_code").alias("_dir_code"), region.alias("region")).agg(
        F.count(F.lit(1)).alias("_facilities")
    )
    counts = summary.groupBy("facility_code", "program_name", "status").agg(
        F.count(F.lit(1)).alias("_all"), F.count_if(F.col("emergency")).alias("_emergency")
    )
    # A requisition counts once for each facility that has its code; no match counts once.
    times = F.coalesce(F.col("_facilities"), F.lit(1))
    return (
        counts.join(regions, F.col("facility_code") == F.col("_dir_code"), "left")
        .groupBy("region", "program_name", "status")
        .agg(
            F.sum(F.col("_all") * times).alias("requisition_count"),
            F.sum(F.col("_emergency") * times).alias("emergency_count"),
        )
    )


def mart_tracer_stock_status(stock_status: DataFrame, tracer_products: DataFrame) -> DataFrame:
    """Stock-status rows of tracer products, tagged with their health programme."""
    cols = STOCK_STATUS_COLUMNS[: STOCK_STATUS_COLUMNS.index("stock_status") + 1]
    lookup = tracer_products.select("product_code", "health_program")
    return stock_status.join(lookup, "product_code", "inner").select(*cols, "health_program")
