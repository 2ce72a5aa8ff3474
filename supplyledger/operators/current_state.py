"""Current state of keyed rows rebuilt from an append-only change log.

A change log row carries ``op`` (``r`` snapshot read, ``c`` insert, ``u``
update, ``d`` delete), ``ts_ms`` (source commit time), ``_ingested_at``
(landing time), ``source`` (JSON with the log position ``lsn``) and the row
images ``before`` and ``after`` as JSON text.

Rules, all expressed as one window per key:

* The key is read from ``after``, else ``before`` (deletes carry only the
  key in ``before``); empty text counts as missing, and rows whose key is not
  UUID-shaped are dropped.
* Per key the event with the greatest ``ts_ms`` wins, then the latest
  ``_ingested_at``, then the greatest ``lsn``; op and image break any
  remaining tie so the result never depends on row order. Exact duplicates
  and replays therefore do not matter.
* Deletes take part in the ranking and are dropped afterwards, so a key whose
  newest event is a delete is absent.

``row_number() == 1`` plans as a partial ``WindowGroupLimit`` before the
shuffle and a final one after it, so a hot key (one business key shared by a
large share of all rows) is cut to one row per map task before it is
shuffled, and no task ever holds a whole hot group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyledger.functions.payload import blank_to_null, long_or_zero, uuid_text

LOG_COLUMNS = ("_topic", "_ingested_at", "op", "ts_ms", "before", "after", "source", "transaction")


def is_delete(op: Column | None = None) -> Column:
    return (op if op is not None else F.col("op")).eqNullSafe("d")


def with_event_keys(raw: DataFrame, key_fields: Mapping[str, str]) -> DataFrame:
    """Add one key column per entry of ``key_fields`` (output name -> payload field).

    Each part is taken from ``after``, else from ``before``, separately; it is
    trimmed and lower-cased. Rows with any part missing or not UUID-shaped are
    dropped.
    """
    names = list(key_fields)
    fields = list(key_fields.values())
    after_cols = [f"_after_{i}" for i in range(len(fields))]
    before_cols = [f"_before_{i}" for i in range(len(fields))]
    # json_tuple reads all key fields of an image in one parse, and as a
    # generator it keeps the optimizer from re-parsing the image once per use.
    out = raw.select("*", F.json_tuple(F.col("after"), *fields).alias(*after_cols))
    out = out.select("*", F.json_tuple(F.col("before"), *fields).alias(*before_cols))
    for name, a, b in zip(names, after_cols, before_cols):
        out = out.withColumn(name, uuid_text(F.coalesce(blank_to_null(F.col(a)), blank_to_null(F.col(b)))))
    condition = F.col(names[0]).isNotNull()
    for name in names[1:]:
        condition = condition & F.col(name).isNotNull()
    return out.where(condition).drop(*after_cols, *before_cols)


def log_position() -> Column:
    """The ``lsn`` member of the ``source`` JSON as a long (NULL if absent)."""
    return F.get_json_object(F.col("source"), "$.lsn").try_cast("bigint")


def winner_order(version_field: str | None = None) -> list[Column]:
    """Ordering of a key's events, best first."""
    order: list[Column] = []
    if version_field is not None:
        # A delete has no after image, so its version reads as 0.
        version = F.when(is_delete(), F.lit(0).cast("bigint")).otherwise(
            long_or_zero(F.get_json_object(F.col("after"), f"$.{version_field}"))
        )
        order.append(version.desc())
    order += [
        F.col("ts_ms").desc_nulls_last(),
        F.col("_ingested_at").desc_nulls_last(),
        log_position().desc_nulls_last(),
        F.col("op").desc_nulls_last(),
        F.col("after").desc_nulls_last(),
    ]
    return order


def latest_events(
    keyed: DataFrame,
    keys: Sequence[str],
    version_field: str | None = None,
) -> DataFrame:
    """The winning event of every key, deletes included."""
    w = Window.partitionBy(*keys).orderBy(*winner_order(version_field))
    return keyed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def current_state(
    raw: DataFrame,
    key_fields: Mapping[str, str],
    version_field: str | None = None,
) -> DataFrame:
    """Winning non-delete event per key: key columns plus the log columns."""
    keyed = with_event_keys(raw, key_fields)
    winners = latest_events(keyed, list(key_fields), version_field)
    return winners.where(~is_delete())


def touched_keys(delta: DataFrame, key_fields: Mapping[str, str]) -> DataFrame:
    """Distinct keys that have at least one event in ``delta``."""
    return with_event_keys(delta, key_fields).select(*key_fields).distinct()


def changed_state(
    history: DataFrame,
    touched: DataFrame,
    key_fields: Mapping[str, str],
    version_field: str | None = None,
) -> DataFrame:
    """Re-rank only the ``touched`` keys, each over its whole ``history``.

    Returns the winning event per touched key, deletes included, so that the
    caller can remove deleted keys from its target.
    """
    keys = list(key_fields)
    keyed = with_event_keys(history, key_fields).join(touched, keys, "left_semi")
    return latest_events(keyed, keys, version_field)


def upsert_by_key(target: DataFrame, replacements: DataFrame, removed_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace rows of ``target`` whose key is in ``removed_keys`` by ``replacements``.

    ``removed_keys`` holds every key that was touched (including deleted
    ones); ``replacements`` holds the new live rows. All other target rows
    stay as they are.
    """
    kept = target.join(removed_keys.select(*keys), list(keys), "left_anti")
    return kept.unionByName(replacements.select(*target.columns))
