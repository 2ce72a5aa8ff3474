"""Every version that the rows of a captured table went through, with its period of validity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyledger.operators.current_state import is_delete
from supplyledger.plans.staging import NEWEST_FIRST, StagingSpec, keyed_events, staging_from_winners


def row_versions(change_log: DataFrame, spec: StagingSpec, columns: Sequence[str]) -> DataFrame:
    """Key, ``valid_from``, ``valid_to`` and ``columns`` of each version of each row of one table.

    An event holds from its commit time until the next one; of events with
    equal times only the newest counts, so late and repeated events change nothing
    else. Neighbours with equal ``columns`` form one version. A delete ends a
    version; whatever follows begins a new one. ``valid_to`` is NULL for the versions that the staging table holds.
    """
    events = keyed_events(change_log.where(F.col("_topic") == spec.topic), {spec.name: spec})
    at_once = Window.partitionBy("_key", "ts_ms").orderBy(*[F.col(c).desc_nulls_last() for c in NEWEST_FIRST])
    events = events.withColumn("_rank", F.row_number().over(at_once)).where("_rank = 1")
    typed = staging_from_winners(events, replace(spec, change_metadata=True))
    values = F.when(~is_delete(F.col("_cdc_op")), F.struct(*columns))
    steps = typed.select(*spec.keys, "_cdc_ts", values.alias("_values"))
    in_time = Window.partitionBy(*spec.keys).orderBy("_cdc_ts")
    turns = steps.withColumn("_last", F.lag("_values").over(in_time)).where(~F.col("_values").eqNullSafe(F.col("_last")))
    versions = turns.withColumn("valid_to", F.lead("_cdc_ts").over(in_time)).where(F.col("_values").isNotNull())
    return versions.select(*spec.keys, F.col("_cdc_ts").alias("valid_from"), "valid_to", "_values.*")
