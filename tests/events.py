"""Builders of small change-log rows for tests.

All ids, names and values here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

LOG_SCHEMA = (
    "_topic string, _ingested_at timestamp, op string, ts_ms bigint, before string, after string, "
    "source string, transaction string"
)

T0 = datetime(2026, 6, 1, tzinfo=timezone.utc)


def uid(n: int) -> str:
    """A made-up UUID numbered ``n``."""
    return f"00000000-0000-4000-8000-{n:012d}"


def event(topic: str, op: str, ts_ms: int, after: dict | None = None, before: dict | None = None,
          ingested: datetime | None = None, lsn: int | None = None) -> tuple:
    source = json.dumps({"ts_ms": ts_ms, "lsn": lsn if lsn is not None else ts_ms, "snapshot": "false"})
    return (
        topic,
        ingested or (T0 + timedelta(milliseconds=ts_ms)),
        op,
        ts_ms,
        json.dumps(before) if before is not None else ("" if op == "r" else None),
        json.dumps(after) if after is not None else None,
        source,
        "" if op == "r" else None,
    )


def log_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, LOG_SCHEMA)


FACILITIES = "lmis.referencedata.facilities"
ORDERABLES = "lmis.referencedata.orderables"
REASONS = "lmis.requisition.stock_adjustment_reasons"
MEMBERS = "lmis.referencedata.requisition_group_members"
PERIODS = "lmis.referencedata.processing_periods"
REQUISITIONS = "lmis.requisition.requisitions"
LINE_ITEMS = "lmis.requisition.requisition_line_items"
