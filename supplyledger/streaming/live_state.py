"""Current state kept up to date from the message stream, between two scheduled refreshes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from supplyledger.plans.incremental import ReportingStore
from supplyledger.sources.landing import land_messages


def start_live_state(messages: DataFrame, store: ReportingStore, topics: Sequence[str], checkpoint_path: str,
                     available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Take each batch of a message stream into ``store``, whose staging tables can be read all the while.

    The store keeps the newest event of every row, deletes included, so messages may
    repeat and arrive in any order or batch: an older one changes nothing and
    brings no deleted row back. A batch that is repeated after a stop is harmless for the same reason.
    """

    def take(batch: DataFrame, _: int) -> None:
        store.absorb(land_messages(batch, topics))

    writer = messages.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
