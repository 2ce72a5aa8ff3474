"""Staging tables: the typed current state of each captured source table.

Each table is declared once as a :class:`StagingSpec`: its topic, key fields,
output columns and their kinds. A payload field is the output column name
without underscores. :func:`build_staging` turns a spec into a DataFrame:

1. keep the table's topic (a pushed-down filter on the log scan);
2. read the key from ``after`` else ``before`` and rank events per key
   (:mod:`supplyledger.operators.current_state`);
3. parse the winners' ``after`` image once with an all-string schema and
   type each column (:mod:`supplyledger.functions.payload`).

Parsing only the winners keeps the JSON work proportional to the number of
live keys rather than to the number of events.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyledger.functions.payload import (
    blank_to_null,
    bool_or_false,
    double_or_zero,
    epoch_day_or_iso_date,
    iso_timestamp_seconds,
    UUID_PATTERN,
    long_or_zero,
    string_schema,
    text_or_empty,
    uuid_text,
)
from supplyledger.operators.current_state import (
    changed_state,
    current_state,
    is_delete,
    log_position,
    touched_keys,
    upsert_by_key,
)

# Topic prefix of the capture connector: topics are <prefix>.<schema>.<table>.
TOPIC_PREFIX = "lmis"

# The fifteen captured source tables, by source schema.
CAPTURED_TABLES = {
    "referencedata": (
        "facilities",
        "facility_types",
        "geographic_zones",
        "orderables",
        "processing_periods",
        "processing_schedules",
        "programs",
        "requisition_group_members",
        "requisition_group_program_schedules",
        "supported_programs",
    ),
    "requisition": (
        "requisitions",
        "requisition_line_items",
        "status_changes",
        "stock_adjustments",
        "stock_adjustment_reasons",
    ),
}


def topic_of(schema: str, table: str, prefix: str = TOPIC_PREFIX) -> str:
    return f"{prefix}.{schema}.{table}"


def captured_topics(prefix: str = TOPIC_PREFIX) -> list[str]:
    return [topic_of(s, t, prefix) for s, tables in CAPTURED_TABLES.items() for t in tables]


KIND_RULES = {
    "text": text_or_empty,
    "bool": bool_or_false,
    "long": long_or_zero,
    "double": double_or_zero,
    "uuid": uuid_text,
    "date": epoch_day_or_iso_date,
    "timestamp": iso_timestamp_seconds,
}

KIND_TYPES = {
    "text": "string",
    "bool": "boolean",
    "long": "bigint",
    "double": "double",
    "uuid": "string",
    "date": "date",
    "timestamp": "timestamp",
    "key": "string",
}


@dataclass(frozen=True)
class StagingSpec:
    """Declaration of one staging table.

    ``columns`` lists every output column in order with its kind; key columns
    have kind ``key``. ``version_field`` makes the highest version win before
    time is considered. ``change_metadata`` adds ``_cdc_ts_ms``, ``_cdc_ts``
    and ``_cdc_op`` from the winning event.
    """

    name: str
    schema: str
    table: str
    columns: tuple[tuple[str, str], ...]
    version_field: str | None = None
    change_metadata: bool = False

    @property
    def topic(self) -> str:
        return topic_of(self.schema, self.table)

    @property
    def keys(self) -> list[str]:
        return [c for c, kind in self.columns if kind == "key"]

    @property
    def key_fields(self) -> dict[str, str]:
        return {c: payload_field(c) for c in self.keys}

    @property
    def output_columns(self) -> list[str]:
        cols = [c for c, _ in self.columns]
        if self.change_metadata:
            cols += ["_cdc_ts_ms", "_cdc_ts", "_cdc_op"]
        return cols


def payload_field(column: str) -> str:
    """The payload field of an output column: its name without underscores."""
    return column.replace("_", "")


STOCK_MEASURES = (
    ("beginning_balance", "long"),
    ("total_received_quantity", "long"),
    ("total_consumed_quantity", "long"),
    ("total_losses_and_adjustments", "long"),
    ("stock_on_hand", "long"),
    ("total_stockout_days", "long"),
    ("average_consumption", "long"),
    ("adjusted_consumption", "long"),
    ("max_periods_of_stock", "double"),
    ("calculated_order_quantity", "long"),
    ("requested_quantity", "long"),
    ("approved_quantity", "long"),
    ("packs_to_ship", "long"),
    ("price_per_pack", "double"),
    ("total_cost", "double"),
)

STAGING_SPECS: dict[str, StagingSpec] = {
    s.name: s
    for s in (
        StagingSpec(
            "stg_facilities", "referencedata", "facilities",
            (("id", "key"), ("code", "text"), ("name", "text"), ("active", "bool"), ("enabled", "bool"),
             ("lmis_accessible", "bool"), ("geographic_zone_id", "uuid"), ("type_id", "uuid"),
             ("operated_by_id", "uuid")),
        ),
        StagingSpec(
            "stg_facility_types", "referencedata", "facility_types",
            (("id", "key"), ("code", "text"), ("name", "text"), ("active", "bool"), ("display_order", "long")),
        ),
        StagingSpec(
            "stg_geographic_zones", "referencedata", "geographic_zones",
            (("id", "key"), ("code", "text"), ("name", "text"), ("level_id", "uuid"), ("parent_id", "uuid"),
             ("catchment_population", "long"), ("latitude", "double"), ("longitude", "double")),
        ),
        StagingSpec(
            "stg_orderables", "referencedata", "orderables",
            (("id", "key"), ("code", "text"), ("full_product_name", "text"), ("description", "text"),
             ("net_content", "long"), ("pack_rounding_threshold", "long"), ("round_to_zero", "bool"),
             ("version_number", "long")),
            version_field="versionnumber",
        ),
        StagingSpec(
            "stg_processing_periods", "referencedata", "processing_periods",
            (("id", "key"), ("name", "text"), ("start_date", "date"), ("end_date", "date"),
             ("processing_schedule_id", "uuid"), ("description", "text")),
        ),
        StagingSpec(
            "stg_processing_schedules", "referencedata", "processing_schedules",
            (("id", "key"), ("code", "text"), ("name", "text"), ("description", "text")),
        ),
        StagingSpec(
            "stg_programs", "referencedata", "programs",
            (("id", "key"), ("code", "text"), ("name", "text"), ("active", "bool"),
             ("periods_skippable", "bool"), ("show_non_full_supply_tab", "bool")),
        ),
        StagingSpec(
            "stg_requisition_group_members", "referencedata", "requisition_group_members",
            (("requisition_group_id", "key"), ("facility_id", "key")),
        ),
        StagingSpec(
            "stg_requisition_group_program_schedules", "referencedata", "requisition_group_program_schedules",
            (("id", "key"), ("requisition_group_id", "uuid"), ("program_id", "uuid"),
             ("processing_schedule_id", "uuid"), ("direct_delivery", "bool")),
        ),
        StagingSpec(
            "stg_supported_programs", "referencedata", "supported_programs",
            (("facility_id", "key"), ("program_id", "key"), ("active", "bool"), ("locally_fulfilled", "bool")),
        ),
        StagingSpec(
            "stg_requisitions", "requisition", "requisitions",
            (("id", "key"), ("status", "text"), ("emergency", "bool"), ("facility_id", "uuid"),
             ("program_id", "uuid"), ("processing_period_id", "uuid"), ("supervisory_node_id", "uuid"),
             ("number_of_months_in_period", "long"), ("created_date", "timestamp"),
             ("modified_date", "timestamp")),
            change_metadata=True,
        ),
        StagingSpec(
            "stg_requisition_line_items", "requisition", "requisition_line_items",
            (("id", "key"), ("requisition_id", "uuid"), ("orderable_id", "uuid"),
             ("orderable_version_number", "long"), *STOCK_MEASURES, ("skipped", "bool"),
             ("non_full_supply", "bool")),
            change_metadata=True,
        ),
        StagingSpec(
            "stg_status_changes", "requisition", "status_changes",
            (("id", "key"), ("requisition_id", "uuid"), ("status", "text"), ("author_id", "uuid"),
             ("created_date", "timestamp"), ("supervisory_node_id", "uuid")),
            change_metadata=True,
        ),
        StagingSpec(
            "stg_stock_adjustments", "requisition", "stock_adjustments",
            (("id", "key"), ("requisition_line_item_id", "uuid"), ("reason_id", "uuid"), ("quantity", "long")),
            change_metadata=True,
        ),
        # Reasons are reported by reasonid, which many source rows share: the
        # business key collapses them to the newest event.
        StagingSpec(
            "stg_stock_adjustment_reasons", "requisition", "stock_adjustment_reasons",
            (("reason_id", "key"), ("name", "text"), ("reason_type", "text"), ("reason_category", "text")),
            change_metadata=True,
        ),
    )
}


def topic_events(change_log: DataFrame, spec: StagingSpec) -> DataFrame:
    """Rows of one topic, with only the columns ranking and typing need."""
    return change_log.where(F.col("_topic") == spec.topic).select(
        "op", "ts_ms", "_ingested_at", "before", "after", "source"
    )


def typed_rows(winners: DataFrame, spec: StagingSpec) -> DataFrame:
    """Type the winners' ``after`` images into the spec's output columns."""
    value_columns = [(c, kind) for c, kind in spec.columns if kind != "key"]
    fields = [payload_field(c) for c, _ in value_columns]
    parsed = winners.withColumn("_p", F.from_json(F.col("after"), string_schema(fields)))
    select: list[Column] = []
    for c, kind in spec.columns:
        if kind == "key":
            select.append(F.col(c))
        else:
            rule = KIND_RULES[kind]
            select.append(rule(F.col(f"_p.{payload_field(c)}")).cast(KIND_TYPES[kind]).alias(c))
    if spec.change_metadata:
        select += [
            F.col("ts_ms").cast("bigint").alias("_cdc_ts_ms"),
            F.timestamp_millis(F.col("ts_ms")).alias("_cdc_ts"),
            F.col("op").alias("_cdc_op"),
        ]
    return parsed.select(*select)


def build_staging(change_log: DataFrame, spec: StagingSpec) -> DataFrame:
    """Full rebuild of one staging table from the whole change log."""
    winners = current_state(topic_events(change_log, spec), spec.key_fields, spec.version_field)
    return typed_rows(winners, spec)


def staging_delta(
    history: DataFrame,
    delta: DataFrame,
    spec: StagingSpec,
) -> tuple[DataFrame, DataFrame]:
    """Re-rank keys touched by ``delta`` over their whole history.

    Returns ``(touched, live)``: every touched key, and the typed new rows of
    the touched keys whose winner is not a delete.
    """
    touched = touched_keys(topic_events(delta, spec), spec.key_fields)
    winners = changed_state(topic_events(history, spec), touched, spec.key_fields, spec.version_field)
    live = typed_rows(winners.where(~is_delete()), spec)
    return touched, live


def apply_staging_delta(target: DataFrame, history: DataFrame, delta: DataFrame, spec: StagingSpec) -> DataFrame:
    """Exact incremental maintenance: upsert touched keys, removing deleted ones.

    ``history`` is the whole log including ``delta``. The result equals a full
    rebuild over ``history``.
    """
    touched, live = staging_delta(history, delta, spec)
    return upsert_by_key(target, live, touched, spec.keys)


def watermark_delta(history: DataFrame, target: DataFrame, spec: StagingSpec) -> DataFrame:
    """Log rows of the spec's topic committed after the target's newest ``_cdc_ts_ms``.

    This is the commit-time watermark rule: events at or before the watermark
    are missed unless a later event touches the same key, and because deleted
    keys leave no row the watermark cannot see them. Prefer passing the rows
    ingested since the last run to :func:`apply_staging_delta`.
    """
    mark = target.agg(F.coalesce(F.max("_cdc_ts_ms"), F.lit(0).cast("bigint"))).scalar()
    return topic_events(history, spec).where(F.col("ts_ms") > mark)


def _pick(specs: Mapping[str, StagingSpec], part: int, side: str) -> Column:
    """The raw text of key part ``part`` from one image, chosen by the event's topic."""
    expr = None
    for spec in specs.values():
        fields = list(spec.key_fields.values())
        if part >= len(fields):
            continue
        value = F.col(f"_{side}_{fields[part]}")
        on_topic = F.col("_topic") == spec.topic
        expr = F.when(on_topic, value) if expr is None else expr.when(on_topic, value)
    return expr


def keyed_events(change_log: DataFrame, specs: Mapping[str, StagingSpec] | None = None) -> DataFrame:
    """Events of all captured tables with the key of their row, and what ranks them within it.

    The key fields of all tables are read with a single ``json_tuple`` per
    image. The key is picked per topic with plain column choices and validated
    with a single pattern match, so the per-event cost stays a few string
    operations after the two JSON parses. Events without a usable key are dropped.
    """
    specs = specs or STAGING_SPECS
    fields = sorted({f for spec in specs.values() for f in spec.key_fields.values()})
    versions = sorted({spec.version_field for spec in specs.values() if spec.version_field})
    after_fields = fields + [v for v in versions if v not in fields]
    topics = [spec.topic for spec in specs.values()]
    events = change_log.where(F.col("_topic").isin(topics)).select(
        "_topic", "op", "ts_ms", "_ingested_at", "before", "after", "source"
    )
    events = events.select("*", F.json_tuple(F.col("after"), *after_fields).alias(*[f"_a_{f}" for f in after_fields]))
    events = events.select("*", F.json_tuple(F.col("before"), *fields).alias(*[f"_b_{f}" for f in fields]))
    parts = max(len(spec.keys) for spec in specs.values())
    normalised = []
    for i in range(parts):
        a, b = _pick(specs, i, "a"), _pick(specs, i, "b")
        normalised.append(F.lower(F.coalesce(blank_to_null(a), blank_to_null(b))))
    single = F.concat_ws(":", normalised[0])
    composite = F.concat_ws(":", *normalised)
    composite_topics = [spec.topic for spec in specs.values() if len(spec.keys) > 1]
    uuid = UUID_PATTERN.strip("^$")
    composite_pattern = "^" + ":".join([uuid] * parts) + "$"
    key_text = F.when(F.col("_topic").isin(composite_topics), composite).otherwise(single)
    key_ok = F.when(F.col("_topic").isin(composite_topics), key_text.rlike(composite_pattern)).otherwise(
        key_text.rlike(UUID_PATTERN))
    version = F.lit(0).cast("bigint")
    for spec in specs.values():
        if spec.version_field:
            v = F.when(is_delete(), F.lit(0).cast("bigint")).otherwise(long_or_zero(F.col(f"_a_{spec.version_field}")))
            version = F.when(F.col("_topic") == spec.topic, v).otherwise(version)
    return events.select(
        "_topic", F.when(key_ok, key_text).alias("_key"), version.alias("_version"), "op", "ts_ms", "_ingested_at",
        log_position().alias("_lsn"), "after",
    ).where(F.col("_key").isNotNull())


# Best event of a key first; see :func:`keyed_events`.
NEWEST_FIRST = ("_version", "ts_ms", "_ingested_at", "_lsn", "op", "after")


def newest_events(keyed: DataFrame) -> DataFrame:
    """The winning event of every key of every table, deletes included."""
    w = Window.partitionBy("_topic", "_key").orderBy(*[F.col(c).desc_nulls_last() for c in NEWEST_FIRST])
    return keyed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def all_winners(change_log: DataFrame, specs: Mapping[str, StagingSpec] | None = None) -> DataFrame:
    """The winning non-delete event of every key of every captured table, in one pass.

    Compared with one ranking per table this reads the log and shuffles it
    once instead of once per table. Each staging table is then typed from its topic's rows.
    """
    return newest_events(keyed_events(change_log, specs)).where(~is_delete()).select(
        "_topic", "_key", "op", "ts_ms", "after")


def staging_from_winners(winners: DataFrame, spec: StagingSpec) -> DataFrame:
    """One staging table typed from the all-table winners of :func:`all_winners`."""
    rows = winners.where(F.col("_topic") == spec.topic)
    keys = spec.keys
    if len(keys) == 1:
        rows = rows.withColumn(keys[0], F.col("_key"))
    else:
        parts = F.split(F.col("_key"), ":")
        for i, k in enumerate(keys):
            rows = rows.withColumn(k, parts.getItem(i))
    return typed_rows(rows, spec)


def stage_all(change_log: DataFrame, specs: Mapping[str, StagingSpec] | None = None) -> dict[str, DataFrame]:
    """Every staging table from one ranking pass over the log."""
    specs = specs or STAGING_SPECS
    winners = all_winners(change_log, specs)
    return {name: staging_from_winners(winners, spec) for name, spec in specs.items()}
