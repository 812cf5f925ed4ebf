"""Replay historical tables through a stream to rebuild its output or test a change."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql.functions import lit, percentile_approx, unix_micros

from songtide.sources.dataset import DataSet
from songtide.sources.scratch import create_temp_folder

# Event-time column of each streaming source table.
EVENT_TIME_COLUMNS = {
    "task_messages": "published_at",
    "hot_listings": "fetched_at",
    "post_files": "written_at",
    "track_files": "written_at",
}


def replay(source: DataSet, *tables: str, num_batches: int = 3) -> Iterator[DataSet]:
    """Copy tables to a new dataset in event-time batches, yielding the dataset after each batch.

    If the caller runs its stream to completion after each batch, every run after the first
    resumes from the stream's checkpoint.
    """
    target = DataSet(source.spark, create_temp_folder(source.spark, "inbox"))
    quantiles = [index / num_batches for index in range(1, num_batches + 1)]
    reference_time = unix_micros(EVENT_TIME_COLUMNS[tables[0]])
    cutoffs = (
        source.read(tables[0])
        .agg(percentile_approx(reference_time, quantiles))
        .first()[0]
        or []
    )
    for index in range(num_batches):
        for name in tables:
            event_time = unix_micros(EVENT_TIME_COLUMNS[name])
            batch_id = sum(
                ((event_time > cutoff).cast("int") for cutoff in cutoffs[:-1]), lit(0)
            )
            batch_df = source.read(name).filter(batch_id == index)
            batch_df.write.mode("append").parquet(target.path(name))
        yield target
