"""Start streaming queries that process micro-batches with an idempotent function."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from songtide.sources.tables import Warehouse


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query in update mode, resuming from its checkpoint.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the query keeps running; otherwise
    it processes the available data and stops. An interrupted batch is retried with the same batch
    ID. The checkpoint is stored in the warehouse because it is tied to the tables there.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.path(f"checkpoints/{name}"))
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
