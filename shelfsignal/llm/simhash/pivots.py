"""Search for all fingerprint pairs within a Hamming distance, using pivot distance tables (Micó et al., 1994).

Each table row holds a fingerprint's distances to fixed reference fingerprints (the pivots). By the triangle
inequality, two rows that differ by more than d in any column belong to fingerprints more than d apart. Those pairs
are pruned, and the remaining candidates are verified by their exact Hamming distance.

A single table cannot be distributed: pivot distances concentrate around 32, so range partitioning would be heavily
skewed. Instead, Spark groups the fingerprints into buckets of bounded size, such that every matching pair shares a
bucket, and each bucket gets its own table.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, from_json, lit, size

from shelfsignal.llm.arrays import slice_by_size, flatten
from shelfsignal.operators.combining import union_all
from shelfsignal.sources.scratch import materialize

PIVOT_TABLE_BATCH_ROWS = 200_000
BUCKET_KEY = ["mask", "bits"]


def choose_pivots(n_pivots: int) -> np.ndarray:
    """Generate random pivot fingerprints. They are about 32 bits apart, so distances to them are nearly independent."""
    return np.random.default_rng(0).integers(1 << 64, size=n_pivots, dtype=np.uint64)


def find_candidate_pairs(
    fingerprints: np.ndarray,
    bucket_ids: np.ndarray,
    pivots: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the fingerprint pairs that share a bucket and are not pruned by any pivot.

    Rows are sorted by distance to the first pivot. Each row is compared with subsequent rows only while that
    distance differs by at most ``max_distance``.
    """
    distances = np.stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in pivots], axis=1
    ).astype(np.int8)
    # The gap between buckets in the sort key exceeds any distance, so comparisons never cross buckets.
    sort_key = bucket_ids * 256 + distances[:, 0]
    order = np.argsort(sort_key)
    fingerprints, distances, sort_key = (
        fingerprints[order],
        distances[order],
        sort_key[order],
    )
    rows = np.arange(len(sort_key))
    n_in_range = np.searchsorted(sort_key, sort_key + max_distance, "right") - rows - 1
    for offset in range(1, n_in_range.max(initial=0) + 1):
        rows = rows[n_in_range[rows] >= offset]
        candidates = rows[
            np.abs(distances[rows] - distances[rows + offset]).max(axis=1)
            <= max_distance
        ]
        yield fingerprints[candidates], fingerprints[candidates + offset]


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Extend ``mask`` with each of d + 1 disjoint bands of its unset bits. A pair within d bits matches on a band."""
    unset_bits = [
        bit
        for bit in (*(1 << shift for shift in range(63)), -(1 << 63))
        if not mask & bit
    ]
    return [
        mask | sum(unset_bits[band :: max_distance + 1])
        for band in range(max_distance + 1)
    ]


def _bucket_fingerprints(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return buckets of 2 to ``cell_size`` ``members`` that cover every matching pair, splitting oversized ones."""
    pending, masks, assigned = (
        fingerprints.withColumn("mask", lit(0).cast("long")),
        [0],
        [],
    )
    while True:
        # The number of masks depends only on the split depth, which is bounded by the 64-bit fingerprint width.
        splits_json = json.dumps(
            {mask: _refine_mask(mask, max_distance) for mask in masks}
        )
        refined_masks = from_json(lit(splits_json), "map<string, array<long>>")[
            col("mask").cast("string")
        ]
        members = pending.select("fingerprint", explode(refined_masks).alias("mask"))
        members = members.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        oversized = (
            members.groupBy(BUCKET_KEY)
            .count()
            .where(col("count") > cell_size)
            .select(BUCKET_KEY)
        )
        oversized = materialize(oversized, "crowded-cells")
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            buckets = (
                union_all(members, *assigned)
                .groupBy(BUCKET_KEY)
                .agg(collect_set("fingerprint").alias("members"))
            )
            return buckets.where(size("members") > 1).select("members")
        assigned.append(members.join(oversized, BUCKET_KEY, "anti"))
        pending = materialize(
            members.join(oversized, BUCKET_KEY, "semi").drop("bits").distinct(),
            "crowded-members",
        )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, n_pivots: int, cell_size: int
) -> DataFrame:
    """Return all (left, right) pairs of distinct ``fingerprint`` values within ``max_distance``. Pairs may repeat."""
    pivots = choose_pivots(n_pivots)

    def search_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["members"].value_lengths().to_numpy(), PIVOT_TABLE_BATCH_ROWS
            ):
                members, bucket_ids = flatten(batch["members"][row_slice])
                for left, right in find_candidate_pairs(
                    members.view(np.uint64), bucket_ids, pivots, max_distance
                ):
                    is_match = np.bitwise_count(left ^ right) <= max_distance
                    if is_match.any():
                        yield pa.record_batch(
                            [side[is_match].view(np.int64) for side in (left, right)],
                            ["left", "right"],
                        )

    return _bucket_fingerprints(fingerprints, max_distance, cell_size).mapInArrow(
        search_buckets, "left long, right long"
    )
