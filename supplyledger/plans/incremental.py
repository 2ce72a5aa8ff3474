"""Marts kept current from what has landed since the last refresh.

A :class:`ReportingStore` holds the newest event of every row of every
captured table, and the marts built from them. A refresh

1. finds the days of the log that changed, by the number of rows that each day held
   last time, so that rows count as new however old their own times are;
2. ranks only those rows against the stored events;
3. follows the changes along the tables' references to the mart rows that
   they reach, such as all lines of a requisition whose facility was renamed;
4. rebuilds those rows, and writes again only the months that lose rows;
5. runs the declared checks on what it wrote, and serves each mart that passes.

Every mart equals one built in full from the same log. One record, written
last, says what a refresh took in, stored and serves; a refresh that fails leaves none and
is repeated whole. Folders of earlier refreshes stay, as readers may still use them.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from supplyledger.functions.payload import string_schema
from supplyledger.operators.current_state import is_delete
from supplyledger.operators.key_sets import among, likely_among, not_among
from supplyledger.plans import marts as M
from supplyledger.plans.context import MART_NAMES
from supplyledger.plans.monitoring import freshness
from supplyledger.plans.quality import table_checks
from supplyledger.plans.staging import (
    NEWEST_FIRST,
    STAGING_SPECS,
    captured_topics,
    keyed_events,
    newest_events,
    payload_field,
    staging_from_winners,
)
from supplyledger.session import as_utc, use_utc

log = logging.getLogger(__name__)

# Payload fields that refer to rows of other tables; each is stored beside the events.
REFERENCE_FIELDS = (
    "typeid", "geographiczoneid", "parentid", "processingscheduleid", "facilityid", "programid",
    "processingperiodid", "requisitionid", "orderableid", "requisitionlineitemid", "reasonid",
)
# Stored changes are merged into the base once they hold this share of its rows, or after so many refreshes.
MERGE_SHARE, MERGE_RUNS = 0.25, 24

FACILITY_TABLES = {"stg_facilities", "stg_facility_types", "stg_geographic_zones"}
# Tables that marts join for names, with the staging tables that each is made of; stored until one of these changes.
DIMENSIONS = {
    "facility_chain": FACILITY_TABLES,
    "period_dimension": {"stg_processing_periods", "stg_processing_schedules"},
    "stg_programs": {"stg_programs"},
    "stg_orderables": {"stg_orderables"},
    "stg_stock_adjustment_reasons": {"stg_stock_adjustment_reasons"},
}
OBLIGATION_TABLES = {"stg_supported_programs", "stg_requisition_group_members", "stg_programs", "stg_processing_periods",
                     "stg_requisition_group_program_schedules", "stg_requisitions", "stg_status_changes"}

Keys = DataFrame | None


class _Tables(Mapping[str, DataFrame]):
    """Tables by name, each planned when it is first read."""

    def __init__(self, build: Mapping[str, Callable[[], DataFrame]]) -> None:
        self._build, self._built = build, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._build[name]()
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._build)

    def __len__(self) -> int:
        return len(self._build)


class ReportingStore:
    """Newest events and marts in the folder ``root``, brought up to date by :meth:`refresh`."""

    def __init__(self, spark: SparkSession, root: str, tracer_products: DataFrame | None = None,
                 marts: Iterable[str] = MART_NAMES) -> None:
        use_utc(spark)
        self.spark, self.root = spark, root.rstrip("/")
        self.tracer_products = tracer_products
        self.marts = tuple(marts)
        self.record = self._last_record()

    # ------------------------------------------------------------ what is stored

    def _last_record(self) -> dict:
        try:
            last = self.spark.read.parquet(f"{self.root}/_runs").orderBy(F.col("run").desc()).first()
        except AnalysisException:
            last = None
        return json.loads(last["record"]) if last else {"run": 0, "base": None, "layers": [], "days": [], "marts": {}, "dimensions": {}}

    def events(self, name: str | None = None, record: dict | None = None, likely: Keys = None) -> DataFrame:
        """The newest event of every key (of one staging table), deletes included.

        With ``likely`` all events whose field of that name is among these keys, and few others.
        """
        record = record or self.record

        def read(path: str) -> DataFrame:
            rows = self.spark.read.schema(self._event_schema).parquet(path)
            return rows if name is None else rows.where(F.col("_topic") == STAGING_SPECS[name].topic)

        def narrowed(rows: DataFrame) -> DataFrame:
            return rows if likely is None else likely_among(rows, likely)

        base, layers = narrowed(read(record["base"]["path"])), record["layers"]
        if not layers:
            return base
        newer = reduce(DataFrame.unionByName, (read(x["path"]).withColumn("_layer", F.lit(i)) for i, x in enumerate(layers)))
        if len(layers) > 1:
            last = Window.partitionBy("_topic", "_key").orderBy(F.col("_layer").desc())
            newer = newer.withColumn("_rank", F.row_number().over(last)).where("_rank = 1").drop("_rank")
        newer = newer.drop("_layer")
        return base.join(newer.select("_topic", "_key"), ["_topic", "_key"], "left_anti").unionByName(narrowed(newer))

    @property
    def _event_schema(self) -> str:
        fields = ", ".join(f"{f} string" for f in REFERENCE_FIELDS)
        return ("_key string, _version bigint, op string, ts_ms bigint, _ingested_at timestamp, _lsn bigint, "
                f"after string, {fields}, _topic string")

    def staging(self, name: str, keys: Keys = None, by: str = "_key") -> DataFrame:
        """A staging table as of the last refresh; with ``keys`` only rows whose field ``by`` is among them."""
        return staging_from_winners(self._live(name, keys, by), STAGING_SPECS[name])

    def _live(self, name: str, keys: Keys = None, by: str = "_key") -> DataFrame:
        if keys is None:
            return self.events(name).where(~is_delete())
        keys = keys.toDF(by)
        return self.events(name, likely=keys).where(~is_delete()).join(keys, by, "left_semi")

    def mart(self, name: str, served: bool = False) -> DataFrame:
        """A mart as last built, or with ``served`` as last passed by its checks."""
        entry = self.record["marts"].get(name, {}).get("served" if served else "built")
        if not entry:
            raise FileNotFoundError(f"{name} has not been {'published' if served else 'built'} under {self.root}")
        return self._read_parts(entry)

    def _read_parts(self, entry: dict) -> DataFrame:
        paths = [f["path"] for files in entry["parts"].values() for f in files]
        if not paths:
            return self.spark.createDataFrame([], entry["schema"])
        return self.spark.read.schema(entry["schema"]).parquet(*paths)

    def counts(self) -> dict[str, int]:
        """Rows of every mart as last built."""
        return {
            name: sum(f["rows"] for files in m["built"]["parts"].values() for f in files)
            for name, m in self.record["marts"].items()
        }

    # ------------------------------------------------------------ taking in

    def refresh(self, change_log: DataFrame, as_of: datetime) -> list[str]:
        """Take in what is new in ``change_log``, bring the marts up to date, and serve those that pass.

        Returns the names of the marts that were written; none if the log is as it was.
        """
        as_of = as_utc(as_of)
        days = self._days(change_log)
        new = self._changed_days(days)
        moved = self.record.get("as_of") not in (None, as_of.isoformat())
        if not new and not moved:
            return []
        stale = freshness(change_log, captured_topics(), as_of).where(F.col("status") == "STALE").select("topic").collect()
        if stale:
            log.warning("stale change log topics: %s", ", ".join(sorted(r["topic"] for r in stale)))
        def work(before: dict) -> list[str]:
            changed = self._take_in(change_log.where(_on_days(new)), before) if new else {}
            return self._bring_up_to_date(changed, before, as_of)

        return self._recorded(work, as_of=as_of.isoformat(), days=days)

    def absorb(self, rows: DataFrame) -> None:
        """Take in log rows as they come, for a store without marts; rows may repeat and come in any order."""
        if self.marts:
            raise ValueError("marts follow the whole log: use refresh")
        self._recorded(lambda before: self._take_in(rows, before))

    def _recorded(self, work: Callable[[dict], object], **news) -> object:
        """Do ``work`` and note what it stored; if it fails, everything stays as it was."""
        before = self.record
        self.record = {**before, **news, "run": before["run"] + 1, "marts": dict(before["marts"])}
        self._attempt = uuid.uuid4().hex[:8]
        try:
            result = work(before)
            self._merge_layers()
            row = [(self.record["run"], json.dumps(self.record))]
            self.spark.createDataFrame(row, "run int, record string").coalesce(1).write.mode("append").parquet(
                f"{self.root}/_runs")
        except BaseException:
            self.record = before
            raise
        return result

    def _days(self, change_log: DataFrame) -> list:
        """Rows and a checksum for every table and ingest day of the log."""
        seen = change_log.where(F.col("_topic").isin(captured_topics())).groupBy(
            "_topic", F.to_date("_ingested_at").cast("string").alias("day")
        ).agg(F.count("*").alias("rows"), F.sum(F.unix_micros("_ingested_at") % 1_000_003).alias("times"))
        return sorted(([*r] for r in seen.collect()), key=str)

    def _changed_days(self, days: list) -> set[str | None]:
        known = {(topic, day): tuple(state) for topic, day, *state in self.record["days"]}
        return {day for topic, day, *state in days if known.get((topic, day)) != tuple(state)}

    def _folder(self, name: str) -> str:
        return f"{self.root}/run={self.record['run']}-{self._attempt}/{name}"

    def _take_in(self, rows: DataFrame, before: dict) -> dict[str, DataFrame]:
        """Store the newest events among ``rows``; returns the keys of the rows that changed by staging table."""
        fresh = newest_events(keyed_events(rows))
        if before["base"] is None:
            base = self._folder("events")
            self._write_events(fresh, base)
            self.record["base"] = {"path": base, "rows": self.spark.read.parquet(base).count()}
            return {}
        names, landed = fresh.columns, self._folder("landed")
        fresh.write.option("compression", "zstd").parquet(landed)
        fresh = self.spark.read.schema(fresh.schema).parquet(landed)
        known = self.events(record=before, likely=fresh.select("_key")).select(*names, F.lit(True).alias("_known"))
        # At most two events a key: the stored one and the newest that landed. Stored ones alone are no news.
        both = known.unionByName(fresh.withColumn("_known", F.lit(False)))
        key = Window.partitionBy("_topic", "_key")
        same = _content_of(F.col("_topic"))
        both = both.withColumn("_before", F.max(F.when(F.col("_known"), same)).over(key))
        order = [F.col(c).desc_nulls_last() for c in NEWEST_FIRST]
        both = both.withColumn("_rank", F.row_number().over(key.orderBy(*order, F.col("_known").desc())))
        news = both.where((F.col("_rank") == 1) & ~F.col("_known"))
        news = news.withColumn("_changed", ~same.eqNullSafe(F.col("_before")))
        path = self._folder("events")
        self._write_events(news.drop("_rank", "_known", "_before"), path)
        layer = self.spark.read.schema(f"{self._event_schema}, _changed boolean").parquet(path)
        sizes = {r["_topic"]: r for r in layer.groupBy("_topic").agg(
            F.count("*").alias("rows"), F.count_if("_changed").alias("changed")).collect()}
        if sizes:
            self.record["layers"] = [*before["layers"], {"path": path, "rows": sum(r["rows"] for r in sizes.values())}]
        changed = layer.where("_changed")
        return {
            name: changed.where(F.col("_topic") == spec.topic).select("_key")
            for name, spec in STAGING_SPECS.items()
            if spec.topic in sizes and sizes[spec.topic]["changed"]
        }

    def _write_events(self, events: DataFrame, path: str) -> None:
        """Store events by topic, with the rows that they refer to."""
        fields = events.select("*", F.json_tuple("after", *REFERENCE_FIELDS).alias(*REFERENCE_FIELDS))
        fields = fields.withColumns({f: F.lower(F.trim(f)) for f in REFERENCE_FIELDS})
        fields.write.partitionBy("_topic").option("compression", "zstd").parquet(path)

    def _merge_layers(self) -> None:
        """Write events and their changes as one table once reading them apart gets dear."""
        layers, base = self.record["layers"], self.record["base"]
        rows = sum(x["rows"] for x in layers)
        if layers and (len(layers) >= MERGE_RUNS or rows > MERGE_SHARE * base["rows"]):
            path = self._folder("merged")
            self.events().write.partitionBy("_topic").option("compression", "zstd").parquet(path)
            self.record |= {"base": {"path": path, "rows": self.spark.read.parquet(path).count()}, "layers": []}

    # ------------------------------------------------------------ following changes

    def _reached(self, changed: Mapping[str, DataFrame], before: dict, as_of: datetime) -> dict[str, Keys]:
        """Keys of requisitions, line items and adjustments whose mart rows the changes can alter."""

        def referring(name: str, field: str, keys: Keys) -> Keys:
            if keys is None:
                return None
            return self._live(name, keys, field).select("_key")

        kept, get = self._kept_keys, changed.get
        zones = kept("zones", get("stg_geographic_zones"),
                     referring("stg_geographic_zones", "parentid", get("stg_geographic_zones")))
        facilities = kept("facilities", get("stg_facilities"),
                          referring("stg_facilities", "typeid", get("stg_facility_types")),
                          referring("stg_facilities", "geographiczoneid", zones))
        periods = kept("periods", get("stg_processing_periods"),
                       referring("stg_processing_periods", "processingscheduleid", get("stg_processing_schedules")))
        requisitions = kept(
            "requisitions",
            get("stg_requisitions"),
            self._aged(before, as_of),
            referring("stg_requisitions", "facilityid", facilities),
            referring("stg_requisitions", "programid", get("stg_programs")),
            referring("stg_requisitions", "processingperiodid", periods),
        )
        lines = kept(
            "lines",
            get("stg_requisition_line_items"),
            referring("stg_requisition_line_items", "requisitionid", requisitions),
            referring("stg_requisition_line_items", "orderableid", get("stg_orderables")),
        )
        reached = {"mart_requisition_summary": requisitions, "mart_stock_status": lines}
        if "mart_adjustments" not in self.marts:
            return reached
        decided = kept("decided", self._requisitions_of_statuses(get("stg_status_changes"), before))
        decided_lines = kept("decided_lines", referring("stg_requisition_line_items", "requisitionid", decided))
        reached["mart_adjustments"] = kept(
            "adjustments",
            get("stg_stock_adjustments"),
            referring("stg_stock_adjustments", "requisitionlineitemid", lines),
            referring("stg_stock_adjustments", "requisitionlineitemid", decided_lines),
            referring("stg_stock_adjustments", "reasonid", get("stg_stock_adjustment_reasons")),
        )
        return reached

    def _kept_keys(self, name: str, *parts: Keys) -> Keys:
        """The keys in any of ``parts``, stored, as several joins read them."""
        found = [p for p in parts if p is not None]
        if not found:
            return None
        path = self._folder(f"reached/{name}")
        reduce(DataFrame.union, found).toDF("_key").distinct().write.parquet(path)
        return self.spark.read.schema("_key string").parquet(path)

    def _requisitions_of_statuses(self, keys: Keys, before: dict) -> Keys:
        """Requisitions to which changed status entries belong or belonged; a deleted entry names its own only as it was."""
        if keys is None:
            return None
        both = self.events("stg_status_changes", before, keys).unionByName(self.events("stg_status_changes", likely=keys))
        return both.join(keys, "_key", "left_semi").where(~is_delete()).select("requisitionid")

    def _aged(self, before: dict, as_of: datetime) -> Keys:
        """Requisitions that the reporting window left or took in because its start moved."""
        earlier = before.get("as_of")
        if earlier in (None, as_of.isoformat()):
            return None
        cuts = sorted([M.window_cutoff(datetime.fromisoformat(earlier)), M.window_cutoff(as_of)])
        created = F.col("created_date")
        return self.staging("stg_requisitions").where((created >= F.lit(cuts[0])) & (created < F.lit(cuts[1]))).select("id")

    # ------------------------------------------------------------ marts

    def _bring_up_to_date(self, changed: Mapping[str, DataFrame], before: dict, as_of: datetime) -> list[str]:
        if not self.marts:
            return []
        reached = self._reached(changed, before, as_of) if before["base"] else {}
        first = [n for n in self.marts if n not in before["marts"]]
        moved = before.get("as_of") != as_of.isoformat()
        shared = self._with_dimensions(changed)

        def touched(tables: set[str]) -> bool:
            return bool(tables & changed.keys())

        def upserted(name: str, key: str, month: str, build: Callable[[Keys], DataFrame]):
            keys = reached.get(name)
            if name in first:
                return lambda: self._write(name, build(None), month)
            return keys is not None and (lambda: self._replace(name, build(keys), keys, key, month))

        def whole(name: str, needed: bool, build: Callable[[], DataFrame]):
            return (needed or name in first) and (lambda: self._write(name, build()))

        facts = {
            "mart_requisition_summary": upserted(
                "mart_requisition_summary", "requisition_id", "created_date",
                lambda keys: M.mart_requisition_summary(self._stg(shared, stg_requisitions=(keys, "_key")))),
            "mart_stock_status": upserted(
                "mart_stock_status", "line_item_id", "period_end_date",
                lambda keys: M.mart_stock_status(self._lines_and_above("stock_status", shared, keys), as_of)),
            "mart_adjustments": upserted(
                "mart_adjustments", "adjustment_id", "period_end_date",
                lambda keys: M.mart_adjustments(self._adjustments_and_above(shared, keys), as_of)),
            "mart_facility_directory": whole(
                "mart_facility_directory", touched(FACILITY_TABLES), lambda: M.mart_facility_directory(self._stg(shared))),
            "mart_reporting_status": whole(
                "mart_reporting_status", moved or touched(FACILITY_TABLES | OBLIGATION_TABLES),
                lambda: M.mart_reporting_status(self._stg(shared), as_of)),
        }
        written = self._run(facts)

        def derived(name: str, sources: set[str], build: Callable[[], DataFrame]):
            return whole(name, bool(sources & set(written)), build)

        return written + self._run({
            "mart_non_reporting_facilities": derived(
                "mart_non_reporting_facilities", {"mart_reporting_status"},
                lambda: M.mart_non_reporting_facilities(self.mart("mart_reporting_status"))),
            "mart_logistics_summary": derived(
                "mart_logistics_summary", {"mart_stock_status"},
                lambda: M.mart_logistics_summary(self.mart("mart_stock_status"))),
            "mart_requisition_by_region": derived(
                "mart_requisition_by_region", {"mart_requisition_summary", "mart_facility_directory"},
                lambda: M.mart_requisition_by_region(self.mart("mart_requisition_summary"), self.mart("mart_facility_directory"))),
            # The lookup is small and can change without the log.
            "mart_tracer_stock_status": whole(
                "mart_tracer_stock_status", True,
                lambda: M.mart_tracer_stock_status(self.mart("mart_stock_status"), self.tracer_products)),
        })

    def _run(self, steps: Mapping[str, object]) -> list[str]:
        """Write the given marts, a few at a time; returns those that had anything to write."""
        due = [name for name, step in steps.items() if step and name in self.marts]
        with ThreadPoolExecutor(max_workers=4) as pool:
            list(pool.map(lambda name: steps[name](), due))
        return due

    def _with_dimensions(self, changed: Mapping[str, DataFrame]) -> _Tables:
        """All staging tables and dimensions; dimensions whose sources changed are written anew."""
        plain = _Tables({name: partial(self.staging, name) for name in STAGING_SPECS})
        build = {"facility_chain": M.build_facility_chain, "period_dimension": M.build_period_dimension}
        stored = dict(self.record["dimensions"])

        def write(name: str) -> None:
            rows, path = build[name](plain) if name in build else plain[name], self._folder(f"dimensions/{name}")
            rows.write.parquet(path)
            stored[name] = {"path": path, "schema": _ddl(rows)}

        with ThreadPoolExecutor(max_workers=4) as pool:
            list(pool.map(write, [n for n, made_of in DIMENSIONS.items() if n not in stored or made_of & changed.keys()]))
        self.record["dimensions"] = stored
        read = {n: partial(lambda x: self.spark.read.schema(x["schema"]).parquet(x["path"]), x) for n, x in stored.items()}
        return _Tables({name: partial(plain.__getitem__, name) for name in STAGING_SPECS} | read)

    def _stg(self, shared: Mapping[str, DataFrame], **restricted: tuple[Keys, str]) -> Mapping[str, DataFrame]:
        """All staging tables; of those named only the rows whose field is among the keys."""
        tables = {name: partial(shared.__getitem__, name) for name in shared}
        return _Tables(tables | {name: partial(self.staging, name, *only) for name, only in restricted.items()})

    def _lines_and_above(self, use: str, shared: Mapping[str, DataFrame], lines: Keys, **others: tuple[Keys, str]) -> Mapping:
        """Tables restricted to the given line items and their requisitions, so that only those are parsed."""
        if lines is None:
            return self._stg(shared)
        parents = self._kept_keys(f"{use}_requisitions", self._live("stg_requisition_line_items", lines).select("requisitionid"))
        return self._stg(shared, stg_requisition_line_items=(lines, "_key"), stg_requisitions=(parents, "_key"),
                         stg_status_changes=(parents, "requisitionid"), **others)

    def _adjustments_and_above(self, shared: Mapping[str, DataFrame], adjustments: Keys) -> Mapping:
        if adjustments is None:
            return self._stg(shared)
        lines = self._live("stg_stock_adjustments", adjustments).select("requisitionlineitemid")
        return self._lines_and_above("adjustments", shared, self._kept_keys("adjustments_lines", lines),
                                     stg_stock_adjustments=(adjustments, "_key"))

    # ------------------------------------------------------------ writing in parts

    def _replace(self, name: str, rows: DataFrame, keys: DataFrame, key: str, month: str) -> None:
        """Put ``rows`` in the place of those with ``keys``; only months that lose rows are written again."""
        entry = self.record["marts"][name]["built"]
        keys = keys.toDF(key)
        part = _month(month)
        old = self._read_parts(entry)
        losing = [r[0] for r in among(old, keys).select(part).distinct().collect()]
        stay = not_among(old.where(part.isin(losing)), keys)
        self._write(name, stay.unionByName(rows), month, {p: f for p, f in entry["parts"].items() if p not in losing})

    def _write(self, name: str, rows: DataFrame, month: str | None = None, others: Mapping[str, list] | None = None) -> None:
        """Write a mart's rows by month, check them, and note them beside the parts that stay."""
        path, part = self._folder(name), _month(month) if month else F.lit("all")
        schema = _ddl(rows)
        by_part = rows.withColumn("_part", part)
        (by_part.hint("rebalance", "_part") if month else by_part).write.partitionBy("_part").parquet(path)
        written = self.spark.read.schema(f"{schema}, _part string").parquet(path)
        sizes = written.groupBy("_part").count().collect()
        passed = all(check(written.drop("_part")).isEmpty() for check in table_checks(name))
        parts = {p: list(files) for p, files in (others or {}).items()}
        for p, n in sizes:
            parts.setdefault(p, []).append({"path": f"{path}/_part={p}", "rows": n, "passed": passed})
        built = {"schema": schema, "parts": parts}
        entry = {**self.record["marts"].get(name, {}), "built": built}
        if all(f["passed"] for files in parts.values() for f in files):
            entry["served"] = built
        else:
            log.warning("checks failed, the previous version of %s stays served", name)
        self.record["marts"][name] = entry


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)


def _month(column: str) -> Column:
    return F.coalesce(F.date_format(column, "yyyy-MM"), F.lit("none"))


def _content_of(topic: Column) -> Column:
    """What marts can show of an event: the image, and for some tables its time and operation too.

    Every requisition copies the reasons of adjustments, so of these only the fields that the copies share count.
    """
    reasons = STAGING_SPECS["stg_stock_adjustment_reasons"]
    with_times = [s.topic for s in STAGING_SPECS.values() if s.change_metadata and s is not reasons]
    times = F.when(topic.isin(with_times), F.concat_ws(":", F.col("ts_ms").cast("string"), "op"))
    shared = F.to_json(F.from_json("after", string_schema([payload_field(c) for c, _ in reasons.columns])))
    image = F.when(topic == reasons.topic, shared).otherwise(F.col("after"))
    return F.when(~is_delete(), F.concat_ws("\n", F.coalesce(times, F.lit("")), F.coalesce(image, F.lit(""))))


def _on_days(days: Iterable[str | None]) -> Column:
    """Rows ingested on the given days, as ranges of time that reach the scan."""
    known = sorted(date.fromisoformat(d) for d in days if d is not None)
    ranges: list[list[date]] = []
    for day in known:
        if ranges and ranges[-1][1] == day:
            ranges[-1][1] = day + timedelta(days=1)
        else:
            ranges.append([day, day + timedelta(days=1)])
    at = F.col("_ingested_at")
    parts = [(at >= F.lit(a).cast("timestamp")) & (at < F.lit(b).cast("timestamp")) for a, b in ranges]
    if None in days:
        parts.append(at.isNull())
    return reduce(Column.__or__, parts)
