"""Replay a stored log through a streaming job to run a backfill or test a change on real data."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from tilth.files import Location
from tilth.sources.tables import read_table
from tilth.streaming.jobs import StreamJob, read_stream

NUM_DELIVERIES = 3


def split_into_deliveries(
    log_df: DataFrame, order_col: Column, num_deliveries: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split the log into consecutive, similarly sized deliveries at quantiles of the numeric ``order_col``."""
    quantiles = [i / num_deliveries for i in range(1, num_deliveries)]
    (boundaries,) = (
        log_df.agg(percentile_approx(order_col, quantiles, 100)).first()
        if quantiles
        else (None,)
    )
    cumulative_filters = [
        lit(False),
        *(order_col <= boundary for boundary in sorted(set(boundaries or []))),
        lit(True),
    ]
    return [
        log_df.filter(~previous_filter & current_filter)
        for previous_filter, current_filter in pairwise(cumulative_filters)
    ]


def new_inbox(job: StreamJob) -> str:
    """Return the replay's input path. Raise if it exists, since a second replay would duplicate every row."""
    inbox_path = f"{job.folder}/inbox"
    if Location(job.spark, inbox_path).exists():
        raise FileExistsError(f"{job.folder} holds an earlier replay")
    return inbox_path


def replay_feed(
    job: StreamJob, data_dir: str, order_col: Column | None = None
) -> DataFrame:
    """Replay ``reading_feed`` in deliveries ordered by ``order_col`` (default ``seq``) and return the job's result.

    The job stops after each delivery and restarts from its checkpoint for the next. Files within a
    delivery are unordered, so each delivery is processed as a single micro-batch.
    """
    inbox_path = new_inbox(job)
    feed_df = read_table(job.spark, data_dir, "reading_feed")
    for delivery_df in split_into_deliveries(
        feed_df, col("seq") if order_col is None else order_col
    ):
        delivery_df.write.mode("append").parquet(inbox_path)
        job.catch_up(read_stream(job.spark, inbox_path, batch_bytes=None))
    return job.result()
