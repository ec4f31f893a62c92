import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfsignal.models import shards as sharding
from shelfsignal.models.networks import LSTM
from shelfsignal.models.shards import ShardSizing, ShardAggregation, pack_shards
from shelfsignal.operators.splitting import count_splits
from shelfsignal.queries.features_sql import FEATURE_TABLE, MODEL_INPUT_VECTORS
from shelfsignal.schema import FEATURES


@given(st.integers(1, 10**13))
def test_shard_size_is_bounded_for_any_row_count(n_rows):
    assert n_rows / ShardSizing().count(n_rows) <= ShardSizing().most_rows


@pytest.fixture(scope="module")
def features(spark, scored_features):
    return spark.createDataFrame(scored_features)


@pytest.fixture(scope="module")
def shards(features):
    return pack_shards(
        features,
        count_splits(features),
        ShardSizing(fewest_rows=100, preferred_count=5),
    )


def test_tree_aggregation_over_shards_counts_each_row_once(
    shards, scored_features, monkeypatch
):
    monkeypatch.setattr(sharding, "FAN_IN", 2)
    aggs = [
        ShardAggregation(
            split, lambda shard, features, labels: [1, len(labels), labels.sum()]
        )
        for split in ("val", "train")
    ]
    for agg, totals in zip(aggs, shards.totals(aggs), strict=True):
        rows = scored_features[scored_features.split == agg.split]
        assert totals.tolist() == [5, len(rows), rows.label.sum()]


def test_shards_are_unchanged_when_one_task_packs_multiple_shards(
    features, shards, monkeypatch
):
    monkeypatch.setattr(sharding, "slice_count", lambda spark: 2)
    repacked = pack_shards(
        features, shards.sizes, ShardSizing(fewest_rows=100, preferred_count=5)
    )
    assert len(repacked.table.inputFiles()) == 2
    assert (
        repacked.table.orderBy("shard").collect()
        == shards.table.orderBy("shard").collect()
    )


class LocalShards:
    """Packed shards aggregated on the driver to avoid the hundreds of Spark jobs in a long training run."""

    def __init__(self, packed_shards):
        self.table = packed_shards.table
        self.count = packed_shards.count
        self.sizes = packed_shards.sizes
        self.rows = sorted(packed_shards.table.collect())
        self.n_passes = 0

    def totals(self, aggs):
        self.n_passes += 1
        return [
            sum(
                np.frombuffer(agg.on(row.shard, pa.scalar(row[agg.split])))
                for row in self.rows
            )
            for agg in aggs
        ]


XFAIL_TOO_FEW_STEPS = pytest.mark.xfail(
    reason="shards of some 300 rows make three steps an epoch, too few for the LSTM"
)
