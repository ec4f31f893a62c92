"""Queries that score the ratings with the stored networks and evaluate the predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfsignal.models.networks import CNN, LSTM, Architecture
from shelfsignal.models.scoring import unpivot_predictions, score
from shelfsignal.operators import evaluation
from shelfsignal.operators.history import with_default_history
from shelfsignal.plans.modelling import BASELINE_SCORE_COLUMN, compute_confusion_counts
from shelfsignal.plans.preparation import prepare
from shelfsignal.schema import HELD_OUT_SPLITS, ROW_KEY
from shelfsignal.sources.weights import read_networks


def _score_all(
    spark: SparkSession, data_dir: str, architecture: Architecture
) -> DataFrame:
    scored_df = score(
        prepare(spark, data_dir).features(),
        read_networks(spark, data_dir, [architecture]),
    )
    return scored_df.select(
        *ROW_KEY, "split", col(architecture.name).alias("probability")
    )


def _counts(
    spark: SparkSession, data_dir: str, splits: Sequence[str] = ("test",)
) -> DataFrame:
    return compute_confusion_counts(
        prepare(spark, data_dir).features(splits),
        read_networks(spark, data_dir),
        splits,
    )


def score_stored_cnn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the like probability of every cleaned rating with the stored CNN."""
    return _score_all(spark, data_dir, CNN)


def score_stored_lstm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the like probability of every cleaned rating with the stored LSTM."""
    return _score_all(spark, data_dir, LSTM)


def held_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored network's probability and predicted class for every validation and test row."""
    networks = read_networks(spark, data_dir)
    scored_df = score(prepare(spark, data_dir).features(HELD_OUT_SPLITS), networks)
    predictions_df = unpivot_predictions(
        scored_df, [network.name for network in networks]
    )
    return predictions_df.select(
        "model_name",
        *ROW_KEY,
        "split",
        "label",
        "probability",
        "prediction",
        "class_name",
    )


def validation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored network's validation loss and accuracy, using the same definitions as training."""
    networks = read_networks(spark, data_dir)
    scored_df = score(prepare(spark, data_dir).features(["val"]), networks)
    return evaluation.validation_losses(
        scored_df, {network.name: network.penalty() for network in networks}
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test rows by actual and predicted class for each stored network."""
    return evaluation.confusion_matrix(_counts(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support on the test split, plus accuracy and averages."""
    return evaluation.classification_report(_counts(spark, data_dir))


def compare_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both stored networks on the same test rows, flagging the one with the higher F1 as best."""
    return evaluation.compare_models(_counts(spark, data_dir))


def best_model_on_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best stored network by validation F1 only, and return its validation and test F1."""
    counts_df = _counts(spark, data_dir, HELD_OUT_SPLITS)
    best_model_df = evaluation.with_metrics(counts_df).where(
        col("model_name") == evaluation.select_best_model(counts_df, "val")
    )
    f1_df = (
        best_model_df.groupBy("model_name")
        .pivot("split", list(HELD_OUT_SPLITS))
        .max("f1_score")
    )
    return f1_df.withColumnsRenamed({split: f"{split}_f1" for split in HELD_OUT_SPLITS})


def prediction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 30 test rows with the actual label and each stored network's prediction."""
    networks = read_networks(spark, data_dir)
    sample_df = evaluation.select_first_test_rows(
        prepare(spark, data_dir).features(["test"])
    )
    return evaluation.prediction_sample(
        score(sample_df, networks), [network.name for network in networks]
    )


def stored_model_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test ROC AUC for each stored network, with the reader's like rate as a baseline."""
    networks = read_networks(spark, data_dir)
    scored_df = score(prepare(spark, data_dir).features(["test"]), networks)
    return evaluation.compute_roc_auc(
        scored_df, [*(network.name for network in networks), BASELINE_SCORE_COLUMN]
    )


def compare_models_for_new_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored networks' cold-start test metrics, using default history features for every reader.

    Requests include no reader history, so this is the expected performance of the prediction service.
    """
    pipeline = prepare(spark, data_dir)
    cold_start_df = pipeline.with_other_features(
        with_default_history(pipeline.rows_of("test"), pipeline.sizes.prior)
    )
    return evaluation.compare_models(
        compute_confusion_counts(cold_start_df, read_networks(spark, data_dir))
    )
