"""Partitioning of train and validation rows into bounded-size shards that tasks can process independently."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from shelfsignal.operators.combining import union_all
from shelfsignal.operators.sizing import slice_count
from shelfsignal.operators.splitting import SplitSizes
from shelfsignal.schema import FEATURES, ROW_KEY
from shelfsignal.session import clone_session
from shelfsignal.sources.scratch import materialize

# Maximum number of shard results summed at one node of the tree aggregation.
FAN_IN = 64
# Below this many train rows per shard, a single aggregation is too short to justify its own task.
DEDICATED_TASK_MIN_ROWS = 65_536
# Setting the file open cost to the maximum partition size stops Spark from combining files into one task.
TASK_PER_FILE_CONFIG = dict.fromkeys(
    ("spark.sql.files.openCostInBytes", "spark.sql.files.maxPartitionBytes"), "128m"
)


@dataclass(frozen=True)
class ShardSizing:
    """Limits on the number of train rows per shard.

    Averaging many short runs converges more slowly per epoch than averaging a few long ones, so ``preferred_count``
    shards are used unless that violates a row limit. The count is independent of the cluster, so training results
    are too. ``ShardSizing(fewest_rows=1, preferred_count=n)`` gives n shards, or a multiple if they would be too large.
    """

    fewest_rows: int = 8_192
    most_rows: int = 262_144
    preferred_count: int = 8

    def count(self, n_rows: int) -> int:
        """Return the number of shards for ``n_rows`` train rows."""
        multiplier = math.ceil(n_rows / (self.most_rows * self.preferred_count))
        return max(
            1, min(multiplier * self.preferred_count, n_rows // self.fewest_rows)
        )


class ShardAggregation(NamedTuple):
    """A function of (shard, features, labels) that returns a vector of sums over a shard's rows in ``split``."""

    split: str
    run: Callable[[int, np.ndarray, np.ndarray], np.ndarray]

    def on(self, shard: int, packed_matrix: pa.BinaryScalar) -> bytes:
        """Run the aggregation on a serialised matrix and return the result vector as bytes."""
        matrix = np.frombuffer(packed_matrix.as_buffer(), np.float32).reshape(
            -1, len(FEATURES) + 1
        )
        return np.asarray(
            self.run(shard, matrix[:, :-1], matrix[:, -1]), np.float64
        ).tobytes()


@dataclass(frozen=True)
class Shards:
    """A materialised table with one row per shard; ``train`` and ``val`` hold matrices of features and labels."""

    table: DataFrame
    count: int
    sizes: SplitSizes

    def totals(self, aggregations: Sequence[ShardAggregation]) -> list[np.ndarray]:
        """Run all ``aggregations`` on every shard in a single job, and sum each one's vectors across shards.

        The aggregation tree is fixed, so results are bitwise identical regardless of task placement or retries.
        """

        def aggregate_partition(
            indices: Sequence[int], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index, shard in enumerate(batch["shard"].to_pylist()):
                    vectors = [
                        (
                            aggregation.on(shard, batch[aggregation.split][row_index])
                            if index in indices
                            else None
                        )
                        for index, aggregation in enumerate(aggregations)
                    ]
                    yield pa.record_batch({"shard": [shard], "vectors": [vectors]})

        def merge(group: pa.Table) -> pa.Table:
            vectors = [total.tobytes() for total in _sum_in_order(group)]
            return pa.table({"shard": group["parent"][:1], "vectors": [vectors]})

        schema = "shard long, vectors array<binary>"
        partial_dfs = []
        for indices in self._works_by_task(len(aggregations)):
            splits = sorted({aggregations[index].split for index in indices})
            partial_dfs.append(
                self.table.select("shard", *splits).mapInArrow(
                    partial(aggregate_partition, indices), schema
                )
            )
        sums_df = union_all(*partial_dfs)
        n_partials = self.count
        while n_partials > FAN_IN:
            sums_df = sums_df.withColumn("parent", expr(f"shard div {FAN_IN}"))
            sums_df = sums_df.groupBy("parent").applyInArrow(merge, schema)
            n_partials = math.ceil(n_partials / FAN_IN)
        return _sum_in_order(sums_df.toArrow())

    def _works_by_task(self, n_aggregations: int) -> list[Sequence[int]]:
        """Group aggregation indices by task, using one task per shard unless that leaves cores idle for long.

        The last aggregation belongs to the latest epoch. It usually runs gradient descent and takes longest, so it
        is scheduled first.
        """
        n_cores = self.table.sparkSession.sparkContext.defaultParallelism
        if (
            self.count < n_cores
            and self.sizes.n_rows("train") >= self.count * DEDICATED_TASK_MIN_ROWS
        ):
            return [[index] for index in reversed(range(n_aggregations))]
        return [range(n_aggregations)]


def _sum_in_order(results: pa.Table) -> list[np.ndarray]:
    vectors_by_aggregation = zip(*results.sort_by("shard")["vectors"].to_pylist())
    return [
        sum(map(np.frombuffer, filter(None, vectors)))
        for vectors in vectors_by_aggregation
    ]


def _pack_shard(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([(name, "ascending") for name in ROW_KEY])
    matrix = np.column_stack([rows[name].to_numpy() for name in (*FEATURES, "label")])
    is_train = rows["is_train"].to_numpy()
    train_bytes = matrix[is_train].tobytes()
    val_bytes = matrix[~is_train].tobytes()
    return pa.table(
        {
            "shard": [rows["shard"][0].as_py()],
            "train": [train_bytes],
            "val": [val_bytes],
        }
    )


def _get_shard_read_session(spark: SparkSession, rows_per_shard: float) -> SparkSession:
    """Return a session that reads one file per task, or ``spark`` itself if the shards are small.

    Spark packs files into tasks by size, but a shard of a few megabytes takes seconds to process. Packing would give
    little more than one task per core, leaving most cores idle while the last few tasks run.
    """
    return (
        clone_session(spark, TASK_PER_FILE_CONFIG)
        if rows_per_shard >= DEDICATED_TASK_MIN_ROWS
        else spark
    )


def pack_shards(
    features: DataFrame, sizes: SplitSizes, sizing: ShardSizing = ShardSizing()
) -> Shards:
    """Hash-partition the train and val rows of a feature table into shards by row key, and materialise them.

    This is the only shuffle of these rows during training. Every epoch reads the stored matrices, 36 bytes per row.
    """
    if not sizes.n_rows("train"):
        raise ValueError("There are no train rows to fit on")
    n_shards = sizing.count(sizes.n_rows("train"))
    sharded_df = features.where(col("split").isin("train", "val")).select(
        pmod(F.hash(*ROW_KEY), lit(n_shards)).alias("shard"),
        (col("split") == "train").alias("is_train"),
        *ROW_KEY,
        *(col(name).cast("float") for name in (*FEATURES, "label")),
    )
    by_shard = sharded_df.repartitionById(
        min(n_shards, slice_count(sharded_df.sparkSession)), "shard"
    ).groupBy("shard")
    packed_df = by_shard.applyInArrow(
        _pack_shard, "shard long, train binary, val binary"
    )
    read_session = _get_shard_read_session(
        sharded_df.sparkSession, sizes.n_rows("train") / n_shards
    )
    return Shards(materialize(packed_df, "shards", read_session), n_shards, sizes)
