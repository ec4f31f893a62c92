"""Skew-aware joins that use broadcasting and key salting."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfsignal.operators import sizing
from shelfsignal.operators.combining import union_all
from shelfsignal.session import create_small_df
from shelfsignal.sources.scratch import materialize

# An input is small if its join keys take at most this fraction of the lookup table's size.
SMALL_INPUT_FRACTION = 0.1
# Frequent keys are found by sampling one row per this many bytes of the broadcast limit. The second, smaller sample is
# a fallback for high-cardinality keys, where the first yields too many to broadcast.
BYTES_PER_SAMPLED_KEY = (32, 128)
# Rows to sample per slice, before excluding broadcast keys, to detect hot keys among the remaining rows.
SAMPLES_BEFORE_BROADCAST = 16 * sizing.SAMPLES_PER_SLICE


def _sample_keys(keys: DataFrame, samples_per_slice: int, seed: int) -> DataFrame:
    return keys.sample(
        min(
            1.0,
            sizing.slice_count(keys.sparkSession)
            * samples_per_slice
            / max(keys.count(), 1),
        ),
        seed=seed,
    )


def hot_keys(keys: DataFrame, repeated_in: DataFrame | None = None) -> dict[int, int]:
    """Map the hash of each key whose join load exceeds one slice to the number of salt buckets it needs.

    Both DataFrames have the join key as their only column. A row of ``keys`` counts once, plus once per match in
    ``repeated_in``, because a rare key with high fan-out also causes skew. A fixed-size sample is sufficient, and
    the number of hot keys never exceeds the slice count, regardless of data size.
    """
    n_slices = sizing.slice_count(keys.sparkSession)
    sample = _sample_keys(keys, sizing.SAMPLES_PER_SLICE, seed=0)
    key_counts = sample.groupBy(xxhash64(*keys.columns).alias("hash")).count()
    if repeated_in is not None:
        lookup_hashes = repeated_in.select(xxhash64(*repeated_in.columns).alias("hash"))
        # The counts have no more rows than the sample, so they can be broadcast.
        key_counts = union_all(
            key_counts, lookup_hashes.join(broadcast(key_counts), "hash")
        )
    # The rollup adds a grand total row with a null hash.
    load_per_key = key_counts.rollup("hash").agg(F.sum("count").alias("work"))
    top_loads = dict(load_per_key.orderBy(desc("work")).limit(n_slices + 1).collect())
    load_per_slice = max(top_loads.pop(None, 0) / n_slices, sizing.SAMPLES_PER_SLICE)
    return {
        key_hash: math.ceil(load / load_per_slice)
        for key_hash, load in top_loads.items()
        if load > load_per_slice
    }


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    condition: Column,
    how: str,
    row_id: str,
    salt_counts: dict[int, int],
) -> DataFrame:
    """Join by salting each hot key's ``rows`` and replicating its ``table`` rows for every salt value."""
    salt_counts_df = broadcast(
        create_small_df(
            rows.sparkSession, salt_counts.items(), "_hash long, _slices int"
        )
    )
    n_salts = coalesce("_slices", lit(1))

    def with_salt(df: DataFrame, join_key: str, salt: Column) -> DataFrame:
        key_hash = xxhash64(col(join_key).try_cast(rows.schema[key].dataType))
        return df.join(salt_counts_df, key_hash == col("_hash"), "left").select(
            *df.columns, salt
        )

    salted = with_salt(rows, key, pmod(F.hash(row_id), n_salts).alias("_salt"))
    replicated = with_salt(
        table, "_key", explode(sequence(lit(0), n_salts - 1)).alias("_copy")
    )
    return salted.join(
        replicated, condition & (col("_salt") == col("_copy")), how
    ).drop("_salt", "_copy")


def _get_broadcast_subset(
    table: DataFrame, keys: DataFrame, may_omit: bool
) -> tuple[DataFrame | None, bool]:
    """Return the ``table`` rows for a bounded key sample (None if not broadcastable) and whether all keys are covered.

    Unless ``may_omit`` is set, only a 100% sample is tried. The subset is materialized so that every scan and task
    retry sees the same frequent keys.
    """
    limit = sizing.get_broadcast_limit(keys.sparkSession)
    n_rows = max(keys.count(), 1)
    for fraction in sorted(
        {min(1.0, limit / size / n_rows) for size in BYTES_PER_SAMPLED_KEY},
        reverse=True,
    ):
        if fraction < 1 and not may_omit:
            break
        hashes = broadcast(
            keys.sample(fraction, seed=1)
            .select(xxhash64(*keys.columns).alias("_hash"))
            .distinct()
        )
        subset = materialize(
            table.join(hashes, xxhash64("_key") == col("_hash"), "semi"),
            "frequent-keys",
        )
        if sizing.fits_broadcast(subset):
            return broadcast(subset), fraction == 1
    return None, False


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    row_id: str,
    null_safe: bool = False,
    may_repeat: bool = False,
    keys_like: DataFrame | None = None,
    plain_scan: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``table`` on ``key``, using a broadcast join if it fits and a salted shuffle join otherwise.

    Args:
        how: 'inner' or 'left'.
        row_id: A column that distinguishes rows with the same key. The salt is derived from its hash, so it is
            deterministic across task retries.
        null_safe: Whether to use null-safe equality on the join key.
        may_repeat: Whether ``table`` can have many rows per key.
        keys_like: A DataFrame that contains all the keys of ``rows`` and is cheaper to scan.
        plain_scan: Whether ``rows`` is cheap to read twice, from files or from a reused shuffle. If so, rows with
            frequent keys use a broadcast join and only the rest are shuffled.
    """
    table = table.withColumnRenamed(key, "_key")
    condition = (
        col(key).eqNullSafe(col("_key")) if null_safe else col(key) == col("_key")
    )
    keys = (rows if keys_like is None else keys_like).select(key)
    threshold = sizing.broadcast_threshold(rows.sparkSession)
    table_bytes = sizing.estimate_size_bytes(table)

    def shuffle_join(left: DataFrame, left_keys: DataFrame) -> DataFrame:
        if salt_counts := hot_keys(
            left_keys, table.select("_key") if may_repeat else None
        ):
            return _salted_join(left, table, key, condition, how, row_id, salt_counts)
        return left.join(table, condition, how)

    def partial_broadcast_join() -> DataFrame:
        subset, covers_all_keys = _get_broadcast_subset(
            table, keys, may_omit=plain_scan
        )
        if subset is None:
            return shuffle_join(rows, keys)
        if covers_all_keys:
            return rows.join(subset, condition, how)
        sampled_keys = _sample_keys(keys, SAMPLES_BEFORE_BROADCAST, seed=2)
        shuffle_joined = shuffle_join(
            rows.join(subset, condition, "anti"),
            sampled_keys.join(subset, condition, "anti"),
        )
        return union_all(rows.join(subset, condition), shuffle_joined)

    if table_bytes <= threshold:
        joined = rows.join(table, condition, how)
    elif sizing.estimate_size_bytes(keys) <= min(
        threshold, table_bytes * SMALL_INPUT_FRACTION
    ):
        # Semi-join first to avoid shuffling a large table for a small input, such as a micro-batch of requests.
        joined = rows.join(
            table.join(keys.distinct(), condition, "semi"), condition, how
        )
    elif threshold < 0:
        joined = shuffle_join(rows, keys)
    elif sizing.fits_broadcast(table):
        joined = rows.join(broadcast(table), condition, how)
    elif (
        rows.schema[key].dataType
        == keys.schema[key].dataType
        == table.schema["_key"].dataType
    ):
        joined = partial_broadcast_join()
    else:
        # Equal keys of different types have different hashes, which rules out a partial broadcast.
        joined = shuffle_join(rows, keys)
    return joined.drop("_key")
