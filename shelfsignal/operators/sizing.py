"""Table size estimates and heuristics for broadcasting and partitioning.

These values only select between equivalent query plans; they never affect the results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, octet_length

from shelfsignal.functions.numbers import sum_or_zero

BROADCAST_BYTES = 128 << 20
BROADCAST_HEAP_FRACTION = 1 / 32
# Spark does not create input splits smaller than this.
MIN_SCAN_SPLIT_BYTES = 4 << 20

# A slice is the fraction of a table above which a key is considered hot and is split. Each task gets several slices
# so that hash partitioning balances the load. MAX_SLICES caps the hot-key metadata that is collected and broadcast.
SLICES_PER_TASK = 16
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 64


def slice_count(spark: SparkSession, per_task: int = SLICES_PER_TASK) -> int:
    """Return the number of equal slices to divide a shuffled table into."""
    n_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return min(per_task * n_tasks, MAX_SLICES)


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``. For a scan it is based on file sizes, so no job is triggered."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def measure_size_bytes(df: DataFrame) -> int:
    """Run a job to measure the uncompressed size of a DataFrame of numeric and string columns."""
    string_bytes = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    fixed_bytes = lit(8 * (len(df.columns) + 1)).cast("long")
    return df.agg(sum_or_zero(sum(string_bytes, fixed_bytes))).first()[0]


def get_broadcast_limit(spark: SparkSession) -> float:
    """Return the maximum broadcast size in bytes: BROADCAST_BYTES, capped at a small fraction of the driver heap."""
    return min(
        BROADCAST_BYTES,
        spark._jvm.java.lang.Runtime.getRuntime().maxMemory() * BROADCAST_HEAP_FRACTION,
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of ``df`` is within ``get_broadcast_limit``.

    The estimate can only rule out a broadcast, since compressed text may be arbitrarily large once decompressed.
    """
    limit = get_broadcast_limit(df.sparkSession)
    return estimate_size_bytes(df) <= limit and measure_size_bytes(df) <= limit


def repartition_if_small(df: DataFrame, *row_id: str) -> DataFrame:
    """Repartition ``df`` across all cores if it is too small for its scan to use them all; otherwise return it as is."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(df) >= n_cores * MIN_SCAN_SPLIT_BYTES:
        return df
    return df.repartition(n_cores, *row_id)
