"""Backfill a streaming job's output by replaying a historical table through it."""

import math
from collections.abc import Callable
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from shelfsignal.operators.sizing import estimate_size_bytes, repartition_if_small
from shelfsignal.session import run_concurrently
from shelfsignal.sources import storage
from shelfsignal.sources.landing import land_files
from shelfsignal.streaming.runner import BATCH_BYTES, small_files_conf

# Minimum number of deliveries to split a table into, and maximum number staged ahead of the stream.
NUM_DELIVERIES = 3


def split_into_deliveries(history_df: DataFrame, order_by: str) -> list[DataFrame]:
    """Range-partition a table on the non-null ``order_by`` column into deliveries of up to roughly BATCH_BYTES."""
    n_deliveries = max(
        NUM_DELIVERIES, math.ceil(estimate_size_bytes(history_df) / BATCH_BYTES)
    )
    quantiles = percentile_approx(
        order_by, [i / n_deliveries for i in range(1, n_deliveries)]
    )
    bounds = sorted(set(history_df.agg(quantiles).first()[0] or ()))
    if not bounds:
        return [history_df]
    order_col = col(order_by)
    inner_ranges = [
        (order_col > low) & (order_col <= high) for low, high in pairwise(bounds)
    ]
    return [
        history_df.where(cond)
        for cond in (order_col <= bounds[0], *inner_ranges, order_col > bounds[-1])
    ]


def backfill(
    history_df: DataFrame,
    order_by: str,
    landing_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Publish deliveries to ``landing_dir`` in order, resuming the query from its checkpoint to process each one."""
    spark = history_df.sparkSession
    deliveries = [
        repartition_if_small(df, order_by)
        for df in split_into_deliveries(history_df, order_by)
    ]
    with storage.temporary_path(spark, landing_dir, "_staging") as staging_dir:
        writes = [
            partial(storage.write_parquet, df, f"{staging_dir}/{i}")
            for i, df in enumerate(deliveries)
        ]
        for i in range(len(deliveries)):
            if i % NUM_DELIVERIES == 0:
                run_concurrently(spark, *writes[i : i + NUM_DELIVERIES])
            storage.publish(spark, f"{staging_dir}/{i}", f"{landing_dir}/delivery-{i}")
            start_query(
                spark.readStream.schema(history_df.schema).parquet(
                    f"{landing_dir}/delivery-*"
                )
            ).awaitTermination()


def backfill_files(
    files_df: DataFrame, landing_dir: str, start_query: Callable[[str], StreamingQuery]
) -> None:
    """Like ``backfill``, but replay a table of raw CSV files through a job that ingests them as they land."""
    with small_files_conf(files_df.sparkSession):
        for delivery_df in split_into_deliveries(files_df, "file_id"):
            land_files(delivery_df, landing_dir)
            start_query(landing_dir).awaitTermination()
