"""Skew-resistant window and ranking operations that avoid processing a large group in one task.

A window sorts each key in a single task. Here, hot keys are first split into ranges by sort order. Each range is
windowed independently, then offset by the totals of the preceding ranges, so the results are exact.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from shelfsignal.operators.ranges import find_range_boundaries
from shelfsignal.operators.sizing import SLICES_PER_TASK, slice_count
from shelfsignal.sources.scratch import materialize

# Sorting this many rows in one task is faster than splitting them into ranges.
SMALLEST_RANGE_ROWS = 50_000
# In a global ordering each range gets its own partition, so fewer ranges are needed to balance the load.
SEQUENCE_RANGES_PER_TASK = 2

Aggregates = Mapping[str, Column]


def _build_running_aggregates(
    partition_cols: Sequence[str],
    order: Sequence[str],
    sums: Aggregates,
    lasts: Aggregates,
) -> dict:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sum_exprs = {
        name: coalesce(F.sum(value).over(window), lit(0))
        for name, value in sums.items()
    }
    last_exprs = {
        name: last(value, ignorenulls=True).over(window)
        for name, value in lasts.items()
    }
    return sum_exprs | last_exprs


def _compute_range_offsets(
    ranged_df: DataFrame,
    key: str,
    order: Sequence[str],
    sums: Aggregates,
    lasts: Aggregates,
) -> DataFrame:
    """Return one row per key and range, with aggregates over the key's preceding ranges as ``_carried_<name>``."""
    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    range_totals = ranged_df.groupBy(
        col(key).alias("_carried_key"), col("_range").alias("_carried_range")
    ).agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(
            max_by(value, when(value.isNotNull(), sort_key)).alias(name)
            for name, value in lasts.items()
        ),
    )
    offset_exprs = _build_running_aggregates(
        ["_carried_key"],
        ["_carried_range"],
        sums={f"_carried_{name}": col(name) for name in sums},
        lasts={f"_carried_{name}": col(name) for name in lasts},
    )
    return range_totals.withColumns(offset_exprs).drop(*sums, *lasts)


def with_running_totals(
    df: DataFrame,
    key: str | None,
    order: Sequence[str],
    sums: Aggregates,
    lasts: Aggregates | None = None,
    n_rows: int | None = None,
    smallest_range: int | None = None,
    rows_like: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates over the strictly preceding rows with the same ``key``, shuffling ``df`` once.

    Args:
        df: Input rows. Read more than once unless ``rows_like`` is given, so ideally a plain scan.
        key: Partition column. If None, the ordering is global and the output partitions follow that order.
        order: Sort columns, which together must be unique within a key.
        sums: Maps output column names to expressions to sum; the first row of each key gets 0.
        lasts: Maps output column names to expressions whose last non-null value is carried forward.
        n_rows: Row count, if known, to avoid a count job.
        smallest_range: Minimum range size; keys with fewer rows are not split.
        rows_like: The same rows in a DataFrame that is cheaper to scan. Needs only the key, sort and value columns.
    """
    lasts = lasts or {}
    output_cols = [*df.columns, *sums, *lasts]
    scan_df = df if rows_like is None else rows_like
    is_global = key is None
    if is_global:
        key = "_all"
        df = df.withColumn("_all", lit(0))
        scan_df = scan_df.withColumn("_all", lit(0))

    n_rows = scan_df.count() if n_rows is None else n_rows
    n_ranges = slice_count(
        df.sparkSession, SEQUENCE_RANGES_PER_TASK if is_global else SLICES_PER_TASK
    )
    range_rows = max(smallest_range or SMALLEST_RANGE_ROWS, n_rows // n_ranges)
    boundaries = (
        find_range_boundaries(scan_df, key, order, range_rows)
        if n_rows > range_rows
        else None
    )
    if boundaries is None or not boundaries.points:
        return df.withColumns(
            _build_running_aggregates([key], order, sums, lasts)
        ).select(*output_cols)

    ranged_df = boundaries.with_range(df, "_range")
    hot_key_df = boundaries.with_range(scan_df, "_range").where(boundaries.is_cut())
    # There are at most two offset rows per boundary, so they are safe to broadcast.
    offsets_df = broadcast(_compute_range_offsets(hot_key_df, key, order, sums, lasts))
    if is_global:
        ranged_df = ranged_df.repartitionById(len(boundaries.points) + 1, "_range")
    else:
        # Repartition first: the window's own shuffle would include each aggregate input as well as its source columns.
        ranged_df = ranged_df.repartition(key, "_range")
    join_condition = col(key).eqNullSafe(col("_carried_key")) & (
        col("_range") == col("_carried_range")
    )
    return (
        ranged_df.withColumns(
            _build_running_aggregates([key, "_range"], order, sums, lasts)
        )
        .join(offsets_df, join_condition, "left")
        .withColumns(
            {name: col(name) + coalesce(f"_carried_{name}", lit(0)) for name in sums}
        )
        .withColumns({name: coalesce(name, f"_carried_{name}") for name in lasts})
        .select(*output_cols)
    )


def with_row_number(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    key: str | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Add consecutive zero-based row numbers, either globally or per ``key``."""
    return with_running_totals(df, key, order, {name: lit(1)}, n_rows=n_rows)


def first_rows(
    df: DataFrame, order: Sequence[Column | str], n: int, name: str, start: int = 1
) -> DataFrame:
    """Return the first ``n`` rows, numbered from ``start``. Each task emits only its local top ``n``."""
    # The window runs over at most n rows, in the single partition left after the limit.
    row_number = F.row_number().over(
        Window.partitionBy(spark_partition_id()).orderBy(*order)
    )
    return (
        df.orderBy(*order)
        .limit(n)
        .coalesce(1)
        .select((row_number + (start - 1)).alias(name), "*")
    )


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str], n: int, name: str
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1. Spark also limits before the shuffle, which reduces skew."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(name, row_number).where(col(name) <= n)


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row in sort order."""
    return top_n_per_key(df, key, order, 1, "_place").drop("_place")


def exact_median(df: DataFrame, column: str) -> float | None:
    """Compute the interpolated median of the non-null values from cumulative counts per distinct value.

    Spark's built-in ``median`` would collect all distinct values in one task.
    """
    non_null_df = df.where(col(column).isNotNull())
    counts = materialize(
        non_null_df.groupBy(col(column).alias("value")).count(), "value-counts"
    )
    n_distinct, total = counts.agg(count("*"), F.sum("count")).first()
    if not n_distinct:
        return None
    running_df = with_running_totals(
        counts, None, ["value"], {"before": col("count")}, n_rows=n_distinct
    )
    is_middle_value = (col("before") <= total // 2) & (
        col("before") + col("count") > (total - 1) // 2
    )
    return (
        running_df.where(is_middle_value)
        .agg(F.min("value") / 2 + F.max("value") / 2)
        .first()[0]
    )
