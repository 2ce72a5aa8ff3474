"""Bulk snapshots: export source tables as NDJSON and import them as events.

An export writes every row of the chosen source tables as one JSON line,
nulls kept, and a manifest with the export time, the log position and the
row count of each table. An import wraps every non-blank line as a snapshot
read (``op = 'r'``) stamped with the manifest's time and position, so current
state can be rebuilt from a bulk export exactly as from captured changes.
Importing the same export twice only adds duplicate events, which current
state ignores.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyledger.session import as_utc

# Leading and trailing white space, carriage returns included.
EDGE_SPACE = r"^\s+|\s+$"

SNAPSHOT_SOURCE_NAME = "lmis"


def snapshot_source(schema: Column, table: Column, ts_ms: Column, lsn: Column, db: str = SNAPSHOT_SOURCE_NAME,
                    snapshot: str = "bootstrap") -> Column:
    """The ``source`` JSON of a snapshot event."""
    return F.to_json(
        F.struct(
            F.lit("snapshot").alias("connector"),
            F.lit(db).alias("name"),
            ts_ms.alias("ts_ms"),
            F.lit(snapshot).alias("snapshot"),
            F.lit(db).alias("db"),
            schema.alias("schema"),
            table.alias("table"),
            lsn.alias("lsn"),
        )
    )


def non_blank_lines(lines: DataFrame) -> DataFrame:
    """Lines with edge white space removed, blank ones dropped."""
    trimmed = lines.withColumn("line", F.regexp_replace(F.col("line"), EDGE_SPACE, ""))
    return trimmed.where(F.col("line") != "")


MANIFEST_SCHEMA = (
    "table_name string, rows bigint, ts_ms bigint, export_id string, lsn string, lsn_numeric bigint, ndjson string"
)


def line_count_mismatches(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Exported tables whose non-blank line count differs from the manifest."""
    counted = non_blank_lines(lines).groupBy("export_id", "table_name").agg(F.count(F.lit(1)).alias("lines"))
    declared = manifest.select("export_id", "table_name", "rows").dropDuplicates(["export_id", "table_name"])
    joined = declared.join(counted, ["export_id", "table_name"], "full")
    return joined.where(~F.coalesce(F.col("lines"), F.lit(0)).eqNullSafe(F.coalesce(F.col("rows"), F.lit(0))))


def snapshot_events(
    lines: DataFrame,
    manifest: DataFrame,
    ingested_at: datetime | None = None,
    topic_prefix: str = "lmis",
) -> DataFrame:
    """Change-log rows (``op = 'r'``) for every non-blank exported line.

    The manifest has one row per exported table, so it is small next to the
    lines and is joined by export and table name.
    """
    m = manifest.select("export_id", "table_name", "ts_ms", "lsn_numeric").dropDuplicates(["export_id", "table_name"])
    schema = F.substring_index(F.col("table_name"), ".", 1)
    table = F.expr("substr(table_name, instr(table_name, '.') + 1)")
    stamp = F.lit(as_utc(ingested_at)) if ingested_at is not None else F.current_timestamp()
    return non_blank_lines(lines).join(m, ["export_id", "table_name"], "inner").select(
        F.concat(F.lit(topic_prefix + "."), F.col("table_name")).alias("_topic"),
        stamp.alias("_ingested_at"),
        F.lit("r").alias("op"),
        F.col("ts_ms").cast("bigint").alias("ts_ms"),
        F.lit("").alias("before"),
        F.col("line").alias("after"),
        snapshot_source(schema, table, F.col("ts_ms"), F.col("lsn_numeric")).alias("source"),
        F.lit("").alias("transaction"),
    )


def import_snapshot(lines: DataFrame, manifest: DataFrame, ingested_at: datetime | None = None,
                    verify: bool = True) -> DataFrame:
    """Snapshot events of an export, after checking its line counts against the manifest.

    Raises ``ValueError`` when a table's non-blank line count differs from
    the manifest, so a truncated export never lands.
    """
    if verify:
        bad = line_count_mismatches(lines, manifest).limit(5).collect()
        if bad:
            raise ValueError(f"snapshot line counts differ from the manifest: {[r.asDict() for r in bad]}")
    return snapshot_events(lines, manifest, ingested_at)


def log_position(lsn: str) -> int:
    """A log position written as two hexadecimal halves (``X/Y``) as one number."""
    high, low = lsn.split("/")
    return int(high, 16) << 32 | int(low, 16)


def read_export(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Lines and manifest of a folder that :func:`export_snapshot` wrote, as :func:`import_snapshot` takes them."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).json(f"{path}/manifest")
    lines = spark.read.schema("value string, table_name string").text(f"{path}/ndjson")
    exports = manifest.select("export_id", "table_name")
    return lines.withColumnRenamed("value", "line").join(exports, "table_name"), manifest


def export_snapshot(
    source_rows: DataFrame,
    path: str,
    ts_ms: int,
    lsn: str,
    tables: Sequence[str] | None = None,
) -> DataFrame:
    """Write source rows as NDJSON, one folder per table, and return the manifest.

    ``source_rows`` has ``source_table`` and ``row_json`` (the row as JSON,
    nulls kept). Line breaks between a row's members turn into spaces, so that each row stays one
    line; within texts JSON writes them as escapes. Each table's folder holds part files written in parallel,
    so no single task writes a whole large table. The manifest (one row per
    table with its row count, export time and log position) is written next
    to the data as JSON and returned.
    """
    rows = source_rows if tables is None else source_rows.where(F.col("source_table").isin(list(tables)))
    line = F.regexp_replace("row_json", r"[\r\n]+", " ")
    rows = rows.select(F.col("source_table").alias("table_name"), line.alias("line"))
    rows.write.mode("errorifexists").partitionBy("table_name").text(f"{path}/ndjson")
    manifest = rows.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows")).select(
        "table_name",
        "rows",
        F.lit(ts_ms).cast("bigint").alias("ts_ms"),
        F.lit(f"{ts_ms}").alias("export_id"),
        F.lit(lsn).alias("lsn"),
        F.lit(log_position(lsn)).cast("bigint").alias("lsn_numeric"),
        F.concat(F.lit(f"{path}/ndjson/table_name="), F.col("table_name")).alias("ndjson"),
    )
    manifest.coalesce(1).write.mode("errorifexists").json(f"{path}/manifest")
    return manifest.select("table_name", "rows", "ts_ms")
