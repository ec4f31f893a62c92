import hashlib
import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfsignal.operators.splitting import (
    SplitSizes,
    StableSplitter,
    StratifiedSplitter,
    compute_split_sizes,
)
from shelfsignal.queries.splitting import approx_stratified_split
from shelfsignal.schema import ARRIVAL_ORDER, SPLITS
from shelfsignal.session import create_small_df
from tests.support import collect_as_pandas, get_executed_plan, collect_sorted_tuples

SCHEMA = "item_pos long, rating_pos long, user_pos long, label int"


def divide(spark, rows, splitter):
    return splitter.divide(
        create_small_df(spark, rows, SCHEMA).withColumn("draw", splitter.draw())
    )


def split_by_sorting(rows, seed):
    sizes = compute_split_sizes(
        {label: sum(row[3] == label for row in rows) for label in (0, 1)}
    )
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            row[3],
            hashlib.md5(f"{seed}:{row[1]}".encode()).hexdigest(),
            row,
        ),
    )
    split_names = [
        split
        for label in (0, 1)
        for split in SPLITS
        for _ in range(sizes.n_rows(split, label))
    ]
    return sorted(
        (*row, name) for row, name in zip(sorted_rows, split_names, strict=True)
    )


@given(st.integers(0, 10**15), st.integers(0, 10**15))
def test_split_sizes_are_exact_and_preserve_class_proportions(dislikes, likes):
    sizes = compute_split_sizes({0: dislikes, 1: likes})
    total = dislikes + likes
    n_held_out = (3 * total + 9) // 10
    assert (sizes.n_rows("train"), sizes.n_rows("test")) == (
        total - n_held_out,
        (n_held_out + 2) // 3,
    )
    assert (sizes.n_rows(label=0), sizes.n_rows(label=1)) == (dislikes, likes)
    for split in SPLITS:
        assert (
            abs(sizes.n_rows(split, 1) * total - likes * sizes.n_rows(split)) <= total
        )


def test_tied_remainder_is_assigned_to_dislike_class():
    sizes = compute_split_sizes({0: 5, 1: 5})
    assert [[sizes.n_rows(split, label) for split in SPLITS] for label in (0, 1)] == [
        [4, 1, 0],
        [3, 1, 1],
    ]


def test_prior_and_class_weights_use_only_train_split():
    sizes = SplitSizes({("train", 0): 2, ("train", 1): 3, ("val", 0): 50})
    assert (sizes.prior, sizes.class_weights) == (3 / 5, {0: 5 / 4, 1: 5 / 6})
    assert SplitSizes({("train", 1): 3}).class_weights == {1: 1}
    assert SplitSizes({}).prior is None


@pytest.mark.parametrize(
    "labels", [[], [1], [0, 1], [1] * 7, [0] + [1] * 30, [0, 1, 1] * 3000]
)
def test_split_assignments_match_full_sort(spark, labels):
    rows = [(i % 5, i - 3, 0, label) for i, label in enumerate(labels)]
    result = divide(spark, rows, StratifiedSplitter(seed=7)).rows
    assert collect_sorted_tuples(result) == split_by_sorting(rows, seed=7)
    assert "Exchange" not in get_executed_plan(result)


def test_split_boundaries_can_fall_between_duplicates_of_one_rating(spark, as_if_large):
    rows = [(book << 40, 5, reader, 1) for book in range(30) for reader in range(20)]
    assert collect_sorted_tuples(
        divide(spark, rows, StratifiedSplitter()).rows
    ) == split_by_sorting(rows, seed=42)


def test_stable_split_preserves_assignments_as_data_grows(spark):
    rows = [(i % 11, i, i % 7, i % 2) for i in range(3000)]
    subset_split, full_split = (
        divide(spark, dataset, StableSplitter()) for dataset in (rows[:500], rows[::-1])
    )
    assert set(collect_sorted_tuples(subset_split.rows)) < set(
        collect_sorted_tuples(full_split.rows)
    )
    assert full_split.sizes.n_rows() == len(rows)


def test_stable_split_is_about_70_20_10_in_each_class_and_its_older_half(
    spark, larger_tables
):
    result = collect_as_pandas(
        approx_stratified_split(spark, larger_tables.path)
    ).sort_values(list(ARRIVAL_ORDER))
    for _, class_df in result.groupby("label"):
        for subset in (class_df, class_df[: len(class_df) // 2]):
            for split, fraction in zip(SPLITS, (0.7, 0.2, 0.1)):
                assert abs(
                    (subset.split == split).sum() - fraction * len(subset)
                ) <= 3 * math.sqrt(len(subset))
