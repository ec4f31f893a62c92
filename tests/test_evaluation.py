import numpy as np
import pytest

from shelfsignal.operators import evaluation
from shelfsignal.queries import evaluation as queries
from shelfsignal.schema import ROW_KEY
from shelfsignal.session import create_small_df
from tests import brute_force
from tests.brute_force import MODELS
from tests.support import assert_same_rows, collect_sorted_tuples

SCHEMA = "split string, label int, a double, b double, twin double"
SCORED = [
    ("test", y, p, 0.1, p)
    for y, p in [(1, 0.9), (1, 0.5), (1, 0.4), (1, 0.2), (0, 0.7), (0, 0.1)]
]


def test_metrics_match_worked_example_and_first_model_wins_ties(spark):
    counts = evaluation.confusion_counts(
        create_small_df(spark, SCORED, SCHEMA), ["b", "twin", "a"]
    )
    assert collect_sorted_tuples(evaluation.compare_models(counts)) == [
        ("a", 2, 1, 2, 1, 1 / 2, 2 / 3, 1 / 2, 4 / 7, False),
        ("b", 0, 0, 4, 2, 1 / 3, 0, 0, 0, False),
        ("twin", 2, 1, 2, 1, 1 / 2, 2 / 3, 1 / 2, 4 / 7, True),
    ]
    report = (
        evaluation.classification_report(counts).where("model_name = 'a'").collect()
    )
    assert {row.row_name: row[2:] for row in report} == {
        "Tidak Suka (<8)": (1 / 3, 1 / 2, 2 / 5, 2),
        "Suka (>=8)": (2 / 3, 1 / 2, 4 / 7, 4),
        "accuracy": (None, None, 1 / 2, 6),
        "macro avg": pytest.approx((1 / 2, 1 / 2, 17 / 35, 6)),
        "weighted avg": pytest.approx((5 / 9, 1 / 2, 18 / 35, 6)),
    }


def test_reports_preserve_shape_on_empty_input(spark):
    empty_df = create_small_df(spark, [], SCHEMA)
    counts = evaluation.confusion_counts(empty_df, ["a"])
    assert [row.n_rows for row in evaluation.confusion_matrix(counts).collect()] == [
        0
    ] * 4
    assert [row[-2:] for row in evaluation.classification_report(counts).collect()] == [
        (0, 0)
    ] * 5
    assert evaluation.validation_losses(empty_df, {"a": 0.25}).collect() == [
        ("a", None, 0.25, None, None)
    ]


@pytest.mark.parametrize(
    ("model", "query"),
    [("CNN", queries.score_stored_cnn), ("LSTM", queries.score_stored_lstm)],
)
def test_stored_network_scores(spark, tables, scored_features, model, query):
    expected = scored_features[[*ROW_KEY, "split"]].assign(
        probability=scored_features[model]
    )
    assert_same_rows(query(spark, tables.path), expected)


def test_held_out_predictions(spark, tables, scored_features):
    held_out = scored_features.query("split != 'train'")
    expected = held_out.melt(
        [*ROW_KEY, "split", "label"], MODELS, "model_name", "probability"
    )
    expected["prediction"] = (expected.probability >= 0.5).astype(int)
    expected["class_name"] = expected.prediction.map({0: "Tidak Suka", 1: "Suka"})
    result = queries.held_out_predictions(spark, tables.path)
    assert_same_rows(result, expected[result.columns])


def test_validation_loss(spark, tables, scored_features):
    val = scored_features.query("split == 'val'")
    kernels = tables.read("network_weights").query(
        "tensor_name == 'kernel' and layer_name != 'output'"
    )
    result = {
        row.model_name: row[1:]
        for row in queries.validation_loss(spark, tables.path).collect()
    }
    for model in MODELS:
        log_loss = -np.log(
            np.where(val.label == 1, val[model], 1 - val[model]).clip(1e-7, 1 - 1e-7)
        ).mean()
        l2_penalty = 1e-4 * sum(
            weights @ weights
            for weights in kernels.weights[kernels.model_name == model]
        )
        accuracy = ((val[model] >= 0.5) == val.label).mean()
        assert result[model] == pytest.approx(
            (log_loss, l2_penalty, log_loss + l2_penalty, accuracy), rel=1e-9
        )


@pytest.fixture
def cells(scored_features):
    test = scored_features.query("split == 'test'")
    return {model: brute_force.cells(test.label, test[model]) for model in MODELS}


def test_confusion_matrix(spark, tables, cells):
    label_pairs = ((1, 1), (0, 1), (1, 0), (0, 0))
    expected = [
        (model, *pair, n)
        for model in MODELS
        for pair, n in zip(label_pairs, cells[model])
    ]
    assert collect_sorted_tuples(
        queries.confusion_matrix(spark, tables.path)
    ) == sorted(expected)


def test_classification_report(spark, tables, cells):
    report = {
        row[:2]: row
        for row in queries.classification_report(spark, tables.path).collect()
    }
    assert len(report) == 10
    for model, (tp, fp, fn, tn) in cells.items():
        assert report[model, "Suka (>=8)"][3:] == (
            tp / (tp + fn),
            2 * tp / (2 * tp + fp + fn),
            tp + fn,
        )
        assert report[model, "Tidak Suka (<8)"][3:] == (
            tn / (tn + fp),
            2 * tn / (2 * tn + fp + fn),
            tn + fp,
        )


def test_compare_stored_models(spark, tables, scored_features, cells):
    result = queries.compare_stored_models(spark, tables.path).collect()
    assert {row.model_name: row[1:5] for row in result} == cells
    assert [row.model_name for row in result if row.is_best] == [
        brute_force.best_model(scored_features)
    ]


def test_best_model_is_selected_on_validation_split(spark, tables, scored_features):
    best = brute_force.best_model(scored_features, "val")
    f1_scores = (
        brute_force.f1(scored_features[scored_features.split == split], best)
        for split in ("val", "test")
    )
    assert queries.best_model_on_validation(spark, tables.path).collect() == [
        (best, *f1_scores)
    ]


def test_prediction_sample(spark, tables, scored_features):
    sample = (
        scored_features.query("split == 'test'").sort_values(list(ROW_KEY)).head(30)
    )
    predictions = {
        f"{model.lower()}_prediction": (sample[model] >= 0.5).astype(int)
        for model in MODELS
    }
    result = queries.prediction_sample(spark, tables.path)
    assert_same_rows(
        result, sample.assign(row_no=range(30), **predictions)[result.columns]
    )


def test_roc_auc_gives_ties_half_credit_and_is_null_for_single_class(spark):
    scored_df = create_small_df(spark, SCORED, SCHEMA)
    assert collect_sorted_tuples(evaluation.compute_roc_auc(scored_df, ["a", "b"])) == [
        ("a", 5 / 8),
        ("b", 1 / 2),
    ]
    assert collect_sorted_tuples(
        evaluation.compute_roc_auc(scored_df.where("label = 1"), ["a"])
    ) == [("a", None)]


def test_stored_model_roc_auc_matches_pairwise_computation(
    spark, tables, scored_features, as_if_large
):
    likes, dislikes = (
        scored_features.query(f"split == 'test' and label == {label}")
        for label in (1, 0)
    )
    margins = {
        name: np.subtract.outer(likes[name].values, dislikes[name].values)
        for name in (*MODELS, "like_rate")
    }
    expected = {
        name: (np.sign(margin.round(13)).mean() + 1) / 2
        for name, margin in margins.items()
    }
    assert dict(
        queries.stored_model_roc_auc(spark, tables.path).collect()
    ) == pytest.approx(expected)


def test_cold_start_model_comparison_ignores_reader_history(
    spark, tables, scored_features
):
    prior = scored_features.query("split == 'train'").label.mean()
    test = scored_features.query("split == 'test'").assign(
        prev_label=0.5, like_rate=prior
    )
    scores = brute_force.probabilities(tables.read("network_weights"), test)
    result = queries.compare_models_for_new_readers(spark, tables.path).collect()
    assert {row.model_name: row[1:5] for row in result} == {
        model: brute_force.cells(test.label, scores[model]) for model in MODELS
    }
