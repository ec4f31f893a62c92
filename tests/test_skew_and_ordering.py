import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, count, desc, floor, lit, spark_partition_id, when

from shelfsignal.operators import ordering, ranges, sizing, skew
from shelfsignal.session import create_small_df
from shelfsignal.sources.scratch import materialize
from tests.support import get_executed_plan, collect_sorted_tuples


@pytest.fixture
def uncoalesced(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def max_partition_fraction(df) -> float:
    row_counts = [
        n
        for _, n in df.groupBy(spark_partition_id())
        .agg(count(df.columns[-1]))
        .collect()
    ]
    return max(row_counts) / sum(row_counts)


def make_skewed_df(spark, n_rows: int):
    """Create a DataFrame where a third of the rows have key 0 and another third have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 500)
    return spark.range(n_rows).withColumn("key", key)


@pytest.mark.parametrize(
    ("how", "null_safe"), [("inner", True), ("inner", False), ("left", False)]
)
def test_salted_join_matches_unsalted_join(spark, as_if_large, how, null_safe):
    df = make_skewed_df(spark, 6000)
    lookup_df = create_small_df(
        spark,
        [(key, i) for i, key in enumerate([0, None, None, *range(400)])],
        "key long, value long",
    )
    condition = (
        df.key.eqNullSafe(lookup_df.key) if null_safe else df.key == lookup_df.key
    )
    result = skew.lookup_join(
        df, lookup_df, "key", how, row_id="id", null_safe=null_safe
    )
    assert "_salt" in get_executed_plan(result)
    assert collect_sorted_tuples(result) == collect_sorted_tuples(
        df.join(lookup_df, condition, how).select("id", df.key, "value")
    )


def test_salted_join_distributes_hot_keys_across_partitions(
    spark, as_if_large, uncoalesced
):
    lookup_df = create_small_df(
        spark, [(key, 1) for key in (None, *range(500))], "key long, value long"
    )
    result = skew.lookup_join(
        make_skewed_df(spark, 60_000), lookup_df, "key", row_id="id", null_safe=True
    )
    assert max_partition_fraction(result) < 0.25


def test_rare_key_with_high_fanout_is_distributed_across_partitions(
    spark, as_if_large, uncoalesced
):
    df = spark.range(30_000).withColumn("key", when(col("id") % 300 > 0, col("id")))
    lookup_df = spark.range(31_000).select(
        when(col("id") < 30_000, col("id")).alias("key"), lit(1).alias("value")
    )
    result = skew.lookup_join(
        df, lookup_df, "key", row_id="id", null_safe=True, may_repeat=True
    )
    assert result.count() == 29_900 + 100 * 1000
    assert max_partition_fraction(result) < 0.25


@pytest.mark.parametrize(("how", "null_safe"), [("inner", True), ("left", False)])
def test_frequent_keys_are_joined_without_shuffle(spark, monkeypatch, how, null_safe):
    shuffled, hot_keys = [], skew.hot_keys
    monkeypatch.setattr(
        skew,
        "hot_keys",
        lambda keys, partners: shuffled.append(keys) or hot_keys(keys, partners),
    )
    monkeypatch.setattr(sizing, "broadcast_threshold", lambda spark: 0)
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 30_000)
    df = make_skewed_df(spark, 6000)
    keys = [0, None, None, *range(400), *range(300, 400), *range(500, 3000)]
    lookup_df = create_small_df(
        spark, [(key, i) for i, key in enumerate(keys)], "key long, value long"
    )
    condition = (
        df.key.eqNullSafe(lookup_df.key) if null_safe else df.key == lookup_df.key
    )
    result = skew.lookup_join(
        df, lookup_df, "key", how, row_id="id", null_safe=null_safe, plain_scan=True
    )
    assert collect_sorted_tuples(result) == collect_sorted_tuples(
        df.join(lookup_df, condition, how).select("id", df.key, "value")
    )
    shuffled_key_set = {row.key for row in shuffled[0].collect()}
    assert shuffled_key_set and 0 not in shuffled_key_set


def test_large_lookup_is_prefiltered_with_semi_join_for_small_input(spark):
    lookup_df = spark.range(20_000_000).select(
        col("id").alias("key"), lit(1).alias("value")
    )
    result = skew.lookup_join(
        make_skewed_df(spark, 300), lookup_df, "key", "left", row_id="id"
    )
    assert "LeftSemi" in get_executed_plan(result)
    assert result.agg(count("*"), count("value")).first() == (300, 200)


def test_large_table_with_small_compressed_size_is_not_broadcast(spark, monkeypatch):
    compressed_df = materialize(
        spark.range(50_000).withColumn("text", lit("x" * 1000)), "compressible"
    )
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 10 << 20)
    assert sizing.estimate_size_bytes(compressed_df) < 1 << 20
    assert not sizing.fits_broadcast(compressed_df)
    assert sizing.fits_broadcast(compressed_df.select("id"))


@pytest.mark.parametrize("key", ["key", None])
def test_range_partitioned_running_totals_match_sequential_computation(
    spark, as_if_large, key
):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", None, f"k{rng.randrange(200)}"]),
            rng.randrange(4),
            i,
            rng.choice([i, *[None] * 150]),
        )
        for i in range(4000)
    ]
    expected, values_by_key = [], defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1:3]):
        preceding = values_by_key[key and row[0]]
        non_null = [value for value in preceding if value is not None]
        expected.append(
            (row[2], len(preceding), sum(non_null), non_null[-1] if non_null else None)
        )
        preceding.append(row[3])

    df = materialize(
        create_small_df(spark, rows, "key string, major int, minor long, value long"),
        "rows",
    )
    sum_exprs = {"n": lit(1), "sum": col("value")}
    last_exprs = {"last": col("value")}
    result = ordering.with_running_totals(
        df, key, ["major", "minor"], sum_exprs, last_exprs
    )
    assert "_carried" in get_executed_plan(result)
    assert collect_sorted_tuples(result.select("minor", "n", "sum", "last")) == sorted(
        expected
    )


@pytest.mark.parametrize("n_cuts", [1, 2, 3, 8, 13])
def test_range_index_counts_boundaries_at_or_before_row(spark, n_cuts):
    df = spark.range(5 * n_cuts + 3).withColumn("key", lit("only"))
    result = ranges.find_range_boundaries(df, "key", ["id"], range_rows=5).with_range(
        df, "range"
    )
    assert collect_sorted_tuples(result.select("id", "range")) == [
        (i, (i + 1) // 5) for i in range(5 * n_cuts + 3)
    ]


def test_running_totals_distribute_hot_keys_across_partitions(
    spark, as_if_large, uncoalesced
):
    result = ordering.with_running_totals(
        make_skewed_df(spark, 60_000), "key", ["id"], {}, {"previous": col("id")}
    )
    assert max_partition_fraction(result) < 0.25


def test_row_numbering_scales_to_thousands_of_ranges(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(
        ordering, "slice_count", lambda spark, per_task: sizing.MAX_SLICES
    )
    result = ordering.with_row_number(
        spark.range(200_000).withColumn("key", col("id") % 2), ["id"], "n", key="key"
    )
    assert result.where(col("n") != floor(col("id") / 2)).count() == 0


@pytest.mark.parametrize(
    "values",
    [
        [],
        [7.0],
        [1900.0, 2000.0],
        [0.0, 5.0, 5.0, 5.0, 9.5, 11.0, None],
        list(map(float, range(-50, 250))),
    ],
)
def test_median_is_exact_for_low_and_high_cardinality(spark, as_if_large, values):
    non_null = [value for value in values if value is not None]
    df = create_small_df(spark, [(value,) for value in values], "year double")
    assert ordering.exact_median(df, "year") == (
        statistics.median(non_null) if non_null else None
    )


def test_first_rows_avoids_full_sort(spark):
    result = ordering.first_rows(spark.range(1000), [desc("id")], 3, "place")
    assert result.collect() == [(1, 999), (2, 998), (3, 997)]
    assert "TakeOrderedAndProject" in get_executed_plan(result)


@pytest.mark.parametrize(("how", "null_safe"), [("inner", True), ("left", False)])
@pytest.mark.parametrize("key_type", ["long", "int"])
def test_join_avoids_shuffle_when_filtered_lookup_is_small(
    spark, shuffled_keys, how, null_safe, key_type
):
    df = make_skewed_df(spark, 600)
    keys = [0, None, None, *range(400), *range(500, 3000)]
    lookup_df = create_small_df(
        spark, [(key, i) for i, key in enumerate(keys)], f"key {key_type}, value long"
    )
    condition = (
        df.key.eqNullSafe(lookup_df.key) if null_safe else df.key == lookup_df.key
    )
    result = skew.lookup_join(
        df, lookup_df, "key", how, row_id="id", null_safe=null_safe
    )
    assert collect_sorted_tuples(result) == collect_sorted_tuples(
        df.join(lookup_df, condition, how).select("id", df.key, "value")
    )
    assert bool(shuffled_keys) == (key_type != "long")
