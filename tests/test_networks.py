import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfsignal import schema
from shelfsignal.models.networks import (
    ARCHITECTURES,
    CNN,
    CNN_ALL_FEATURES,
    LSTM,
    cross_entropy,
    initialize_network,
)
from shelfsignal.models.scoring import predict_like_probability, with_prediction
from shelfsignal.session import create_small_df
from shelfsignal.sources.weights import (
    load_networks,
    read_networks,
    build_weights_table,
)
from tests import brute_force
from tests.support import assert_same_rows

FEATURES = np.random.default_rng(0).random((300, 8))


def test_weight_counts():
    assert (CNN.n_weights, LSTM.n_weights, CNN_ALL_FEATURES.n_weights) == (
        5129,
        17729,
        5897,
    )


@pytest.mark.parametrize("name", ARCHITECTURES)
def test_gradients_agree_with_finite_differences(name):
    architecture = ARCHITECTURES[name]
    rng = np.random.default_rng(1)
    weights = initialize_network(architecture, seed=1).weights + rng.normal(
        0, 0.05, architecture.n_weights
    )
    features = FEATURES[:12]
    labels = np.arange(12) % 2

    def forward(flat_weights):
        return architecture.forward(
            features, architecture.views(flat_weights.copy()), np.random.default_rng(2)
        )

    gradient = np.zeros_like(weights)
    probabilities, backward = forward(weights)
    backward(probabilities - labels, architecture.views(gradient))
    for layer, tensor, _, weight_slice in architecture.tensors():
        delta = np.zeros_like(weights)
        delta[weight_slice] = rng.normal(0, 1e-7, len(delta[weight_slice]))
        loss_pos, loss_neg = (
            cross_entropy(forward(weights + sign * delta)[0], labels).sum()
            for sign in (1, -1)
        )
        assert gradient @ delta == pytest.approx(
            (loss_pos - loss_neg) / 2, rel=1e-4, abs=1e-13
        ), f"{layer}/{tensor}"


@pytest.mark.parametrize(
    ("architecture", "sees_popularity"),
    [(CNN, False), (CNN_ALL_FEATURES, True), (LSTM, True)],
)
def test_sensitivity_to_popularity_feature(architecture, sees_popularity):
    network = initialize_network(architecture, seed=3)
    masked_features = FEATURES * [1, 1, 1, 1, 1, 1, 1, 0]
    assert (
        network.predict(FEATURES) != network.predict(masked_features)
    ).any() == sees_popularity


@pytest.mark.parametrize("name", ARCHITECTURES)
def test_predictions_are_independent_of_batch_size_and_order(name):
    network = initialize_network(ARCHITECTURES[name], seed=4)
    batch_scores = network.predict(FEATURES)
    assert np.array_equal(network.predict(FEATURES[::-1])[::-1], batch_scores)
    assert network.predict(FEATURES[7:8]) == batch_scores[7]
    assert len(network.predict(FEATURES[:0])) == 0


def test_extreme_feature_values_are_scored_without_clipping(spark, tables):
    extreme = np.random.default_rng(3).normal(size=(200, 8)) * 10.0 ** np.arange(30, 38)
    extreme[0] = [1e37 / 95, 0.5, 0.5, 1e33 / 126, 0.5, 0.5, 0.5, 0]
    expected = brute_force.probabilities(
        tables.read("network_weights"), brute_force.make_frame(extreme, schema.FEATURES)
    )
    for network in read_networks(spark, tables.path):
        assert network.predict(extreme) == pytest.approx(
            expected[network.name], abs=1e-9
        )
        # At this magnitude the score depends only on the vector's direction, even when its sums overflow.
        overflowing = extreme / np.abs(extreme).max(axis=1, keepdims=True) * 1.7e308
        assert network.predict(overflowing[1:]) == pytest.approx(
            expected[network.name][1:], abs=1e-9
        )


def test_null_feature_returns_null_probability(spark):
    df = create_small_df(spark, [([0.5, None] * 4,)], "features array<double>")
    assert (
        df.select(predict_like_probability(initialize_network(CNN, seed=5))).first()[0]
        is None
    )


def test_threshold_is_inclusive_and_nan_predicts_dislike(spark):
    df = create_small_df(
        spark, [(0.5,), (0.4999,), (float("nan"),), (None,)], "probability double"
    )
    predictions = with_prediction(df).select("prediction", "class_name").collect()
    assert predictions == [
        (1, "Suka"),
        (0, "Tidak Suka"),
        (0, "Tidak Suka"),
        (None, None),
    ]


def test_weights_table_round_trip(spark, tables):
    assert_same_rows(
        build_weights_table(spark, read_networks(spark, tables.path)),
        tables.read("network_weights"),
        0,
    )


def test_missing_tensor_error_includes_tensor_path(spark):
    incomplete_df = build_weights_table(spark, [initialize_network(CNN, seed=6)]).where(
        col("tensor_path") != "CNN/norm2/beta"
    )
    with pytest.raises(ValueError, match="CNN/norm2/beta"):
        load_networks(incomplete_df, [CNN])
