"""Range partitioning that splits the sorted rows of hot keys into contiguous ranges of roughly equal size.

Boundaries are chosen from a sample and embedded in the plan as literals, so every pass and every task retry
assigns a row to the same range. ``repartitionByRange`` does not guarantee this across passes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    get,
    lit,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from shelfsignal.operators.sizing import SAMPLES_PER_SLICE


@dataclass(frozen=True)
class RangeBoundaries:
    """Range start points in ascending order, stored as JSON objects of the ``key`` and ``order`` columns."""

    key: str
    order: Sequence[str]
    points: Sequence[str]
    key_hashes: Sequence[int]

    def is_cut(self) -> Column:
        """Return a predicate for rows whose key has at least one range boundary."""
        return xxhash64(self.key).isin(*self.key_hashes)

    def with_range(self, df: DataFrame, name: str) -> DataFrame:
        """Add each row's range id: the number of boundaries at or before it, or 0 if its key is not split.

        Uses a binary search, unrolled so that it stays in generated code. Each step determines one bit of the
        id and embeds only the boundaries that it can probe.
        """
        point_type = df.select(self.key, *self.order).schema.toNullable()
        point = when(self.is_cut(), struct(self.key, *self.order).cast(point_type))
        df = df.withColumns({"_point": point, name: lit(0)})
        range_id = col(name)
        for bit in reversed(range(len(self.points).bit_length())):
            probes = self.points[2**bit - 1 :: 2 ** (bit + 1)]
            probe = get(
                from_json(lit(f"[{','.join(probes)}]"), ArrayType(point_type)), range_id
            )
            df = df.withColumn(
                name, 2 * range_id + when(probe <= col("_point"), 1).otherwise(0)
            )
        # The explode stops the optimiser from inlining the steps, each of which would double the expression size.
        return df.drop("_point").withColumn(name, explode(array(range_id)))


def find_range_boundaries(
    df: DataFrame, key: str, order: Sequence[str], range_rows: int
) -> RangeBoundaries:
    """Find boundaries that split each key into ranges of roughly ``range_rows`` rows.

    The sample targets a fixed number of rows per range, so its size is bounded as long as the number of ranges is.
    """
    stride = min(SAMPLES_PER_SLICE, range_rows)
    sample_df = (
        df.select(key, *order).sample(stride / range_rows, seed=0).repartition(1)
    )
    boundaries = (
        sample_df.withColumn(
            "_place", row_number().over(Window.partitionBy(key).orderBy(*order))
        )
        .where(col("_place") % stride == 0)
        .sortWithinPartitions(key, *order)
        .select(
            to_json(struct(key, *order)).alias("point"), xxhash64(key).alias("key_hash")
        )
        .collect()
    )
    return RangeBoundaries(
        key,
        order,
        [row.point for row in boundaries],
        sorted({row.key_hash for row in boundaries}),
    )
