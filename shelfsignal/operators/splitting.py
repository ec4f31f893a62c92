"""Train, validation and test splits for labelled rows.

A splitter first assigns each row a ``draw``, a seeded hash of its key. The draw can be persisted with the row to
avoid rehashing in later passes.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, product
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    floor,
    lit,
    md5,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from shelfsignal.operators import ordering
from shelfsignal.schema import LABELS, ROW_KEY, SEED, SPLITS
from shelfsignal.sources.scratch import materialize

HELD_OUT_FRACTION = Fraction(3, 10)
TEST_FRACTION_OF_HELD_OUT = Fraction(1, 3)
# Seven hexadecimal digits fit an integer column.
HASH_DIGITS = 7
BUCKETS_PER_LABEL = 1024


@dataclass(frozen=True)
class SplitSizes:
    """Row counts by (split, label) and the statistics derived from them."""

    counts: Mapping[tuple[str, int], int]

    def n_rows(self, split: str | None = None, label: int | None = None) -> int:
        """Return the row count, optionally filtered by split and label."""
        return sum(
            n
            for (name, y), n in self.counts.items()
            if split in (None, name) and label in (None, y)
        )

    @property
    def prior(self) -> float | None:
        """The positive rate in the training split, used as the smoothing prior and the default for unseen values."""
        return (
            self.n_rows("train", 1) / self.n_rows("train")
            if self.n_rows("train")
            else None
        )

    @property
    def class_weights(self) -> dict[int, float]:
        """Balanced class weights for the training split: equal total weight per label and a mean row weight of 1."""
        label_counts = {
            label: n for label in LABELS if (n := self.n_rows("train", label))
        }
        return {
            label: self.n_rows("train") / (len(label_counts) * n)
            for label, n in label_counts.items()
        }


def allocate_proportionally(n_rows: int, sizes: Mapping[int, int]) -> Counter:
    """Allocate ``n_rows`` in proportion to ``sizes`` by the largest remainder method. Ties go to the lower label."""
    total = sum(sizes.values()) or 1
    allocation = Counter({label: n_rows * n // total for label, n in sizes.items()})
    by_remainder = sorted(
        sizes, key=lambda label: (-(n_rows * sizes[label] % total), label)
    )
    allocation.update(by_remainder[: n_rows - allocation.total()])
    return allocation


def compute_split_sizes(label_counts: Mapping[int, int]) -> SplitSizes:
    """Compute exact 70/20/10 split sizes, stratified by label."""
    counts = Counter(label_counts)
    n_held_out = math.ceil(counts.total() * HELD_OUT_FRACTION)
    train = allocate_proportionally(counts.total() - n_held_out, counts)
    val = allocate_proportionally(
        n_held_out - math.ceil(n_held_out * TEST_FRACTION_OF_HELD_OUT), counts - train
    )
    allocations = {"train": train, "val": val, "test": counts - train - val}
    return SplitSizes(
        {
            (split, label): sizes[label]
            for split, sizes in allocations.items()
            for label in LABELS
        }
    )


class SplitResult(NamedTuple):
    """Labelled rows with a ``split`` column, and the split sizes."""

    rows: DataFrame
    sizes: SplitSizes


def count_splits(df: DataFrame) -> SplitSizes:
    """Count rows by their existing ``split`` and ``label`` columns."""
    return SplitSizes(
        {
            (split, label): n
            for split, label, n in df.groupBy("split", "label").count().collect()
        }
    )


class Splitter(Protocol):
    """Strategy for assigning labelled rows to splits."""

    def draw(self) -> Column:
        """Return a pseudo-random number derived from the row key and the seed."""

    def divide(self, df: DataFrame) -> SplitResult:
        """Replace the ``draw`` column of labelled rows with their assigned ``split``."""


class _SplitBoundary(NamedTuple):
    """The start of a split in one label's sort order, ``offset`` rows into ``bucket``."""

    split: str
    label: int
    bucket: int
    offset: int


def _hash_bucket() -> Column:
    """Return an order-preserving bucket ID from the label and the leading bits of ``draw``."""
    return col("label") * BUCKETS_PER_LABEL + floor(
        col("draw") / (16**HASH_DIGITS // BUCKETS_PER_LABEL)
    )


def _find_split_boundaries(
    bucket_counts: Mapping[int, int], sizes: SplitSizes
) -> list[_SplitBoundary]:
    """Find where the val and test splits start for each label, skipping splits with no rows of that label."""
    buckets = sorted(bucket_counts)
    cumulative_counts = [0, *accumulate(bucket_counts[bucket] for bucket in buckets)]
    boundaries, rank = [], 0
    for label, split in product(LABELS, SPLITS):
        if split != "train" and sizes.n_rows(split, label):
            index = bisect_right(cumulative_counts, rank) - 1
            boundaries.append(
                _SplitBoundary(
                    split, label, buckets[index], rank - cumulative_counts[index]
                )
            )
        rank += sizes.n_rows(split, label)
    return boundaries


@dataclass(frozen=True)
class StratifiedSplitter:
    """Deterministic stratified splitter with exact split sizes.

    Each label's rows are ordered by a seeded MD5 of ``draw_from``, then by ``row_key``, and cut at the target sizes,
    train first. This needs no global sort or shuffle, because only the first rows of val and test have to be found.
    Row counts per hash bucket identify the buckets that contain them, only those buckets are ranked, and every row
    is then compared with the boundary values as literals.
    """

    seed: int = SEED
    draw_from: str = "rating_pos"
    row_key: Sequence[str] = ROW_KEY

    def draw(self) -> Column:
        """Return the leading hex digits of the digest as an integer."""
        return conv(substring(self._digest(), 1, HASH_DIGITS), 16, 10).cast("int")

    def divide(self, df: DataFrame) -> SplitResult:
        """Replace the ``draw`` column of labelled rows with their assigned ``split``. Scans the input twice."""
        bucket_counts = dict(df.groupBy(_hash_bucket()).count().collect())
        label_counts = Counter()
        for bucket, n_rows in bucket_counts.items():
            label_counts[bucket // BUCKETS_PER_LABEL] += n_rows
        sizes = compute_split_sizes(label_counts)

        boundaries = _find_split_boundaries(bucket_counts, sizes)
        sort_keys = self._places_around(boundaries, df, bucket_counts)
        split = lit("train")
        for name, label, bucket, offset in boundaries:
            reached_boundary = self._has_reached(
                sort_keys[bucket, offset], before=sort_keys.get((bucket, offset - 1))
            )
            split = when((col("label") == label) & reached_boundary, name).otherwise(
                split
            )
        return SplitResult(df.withColumn("split", split).drop("draw"), sizes)

    def _digest(self) -> Column:
        return md5(concat(lit(f"{self.seed}:"), col(self.draw_from).cast("string")))

    def _place_in_line(self) -> Column:
        return struct("draw", self._digest().alias("digest"), *self.row_key)

    def _places_around(
        self,
        boundaries: Sequence[_SplitBoundary],
        df: DataFrame,
        bucket_counts: Mapping[int, int],
    ) -> dict[tuple[int, int], Row]:
        """Collect the sort keys of the rows on both sides of each boundary, keyed by (bucket, offset)."""
        buckets = {boundary.bucket for boundary in boundaries}
        candidates = df.where(_hash_bucket().isin(buckets)).select(
            _hash_bucket().alias("bucket"), self._place_in_line().alias("at")
        )
        n_rows = sum(bucket_counts[bucket] for bucket in buckets)
        if n_rows > ordering.SMALLEST_RANGE_ROWS:
            candidates = materialize(candidates, "split-borders")
        ranked = ordering.with_row_number(
            candidates, ["at"], "offset", key="bucket", n_rows=n_rows
        )
        offsets = {
            boundary.offset + delta for boundary in boundaries for delta in (-1, 0)
        }
        return {
            (row.bucket, row.offset): row.at
            for row in ranked.where(col("offset").isin(offsets)).collect()
        }

    def _has_reached(self, boundary: Row, before: Row | None) -> Column:
        """Check whether a row sorts at or after ``boundary``. Compares only ``draw`` unless ``before`` ties on it."""
        draw = col("draw")
        if before is None or before.draw < boundary.draw:
            return draw >= boundary.draw
        boundary_key = struct(
            *(lit(value).alias(name) for name, value in boundary.asDict().items())
        )
        return when(
            draw == boundary.draw, self._place_in_line() >= boundary_key
        ).otherwise(draw > boundary.draw)


@dataclass(frozen=True)
class StableSplitter:
    """Splitter with approximate sizes that hashes only the row key, so assignments stay stable as the data grows."""

    seed: int = SEED
    row_key: Sequence[str] = ROW_KEY
    n_draws: int = 1000

    def draw(self) -> Column:
        """Return a seeded hash of the row key, modulo ``n_draws``."""
        return pmod(xxhash64(lit(self.seed), *self.row_key), lit(self.n_draws)).cast(
            "int"
        )

    def split_of(self, draw: Column) -> Column:
        """Map ``draw`` to a split, independently of all other rows."""
        held_out_cutoff = self.n_draws * HELD_OUT_FRACTION
        test_cutoff = held_out_cutoff * TEST_FRACTION_OF_HELD_OUT
        return (
            when(draw < int(test_cutoff), "test")
            .when(draw < int(held_out_cutoff), "val")
            .otherwise("train")
        )

    def divide(self, df: DataFrame) -> SplitResult:
        """Replace the ``draw`` column of labelled rows with their assigned ``split``. Scans once to count them."""
        split_df = df.withColumn("split", self.split_of(col("draw"))).drop("draw")
        return SplitResult(split_df, count_splits(split_df))
