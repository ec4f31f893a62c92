"""Classifier evaluation on labelled rows with one probability column per model.

The rows are scanned once to compute four confusion counts per model. Every report on predicted labels is derived
from those counts, lists both classes even if one is absent, and returns 0 on division by zero.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    greatest,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from shelfsignal.functions.labels import predicted_label
from shelfsignal.functions.numbers import ratio_or_zero
from shelfsignal.functions.shapes import inline_rows
from shelfsignal.models.networks import PROBABILITY_CLIP
from shelfsignal.operators.ordering import first_rows, with_running_totals
from shelfsignal.schema import LABEL_NAMES, ROW_KEY
from shelfsignal.session import create_small_df
from shelfsignal.sources.scratch import materialize

# Each cell of the confusion matrix as (label, prediction).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")
SAMPLE_ROWS = 30


def confusion_counts(
    scored_df: DataFrame, models: Sequence[str], splits: Sequence[str] = ("test",)
) -> DataFrame:
    """Return the four confusion counts per model and split, with ``model_pos`` as the index in ``models``."""
    predictions = inline_rows(
        {"model_name": model, "prediction": predicted_label(col(model))}
        for model in models
    )
    predictions_df = scored_df.where(col("split").isin(*splits)).select(
        "split", "label", predictions
    )
    counts = predictions_df.groupBy(
        "model_name", "split", "label", "prediction"
    ).count()
    counts_by_cell = {tuple(cell): n for *cell, n in counts.collect()}
    rows = [
        (
            model,
            model_pos,
            split,
            *(
                counts_by_cell.get((model, split, *cell), 0)
                for cell in CONFUSION_CELLS.values()
            ),
        )
        for model_pos, model in enumerate(models)
        for split in splits
    ]
    schema = "model_name string, model_pos int, split string, tp long, fp long, fn long, tn long"
    return create_small_df(scored_df.sparkSession, rows, schema)


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    precision = ratio_or_zero(tp, tp + fp)
    recall = ratio_or_zero(tp, tp + fn)
    return dict(
        zip(
            METRIC_COLUMNS, (precision, recall, ratio_or_zero(2 * tp, 2 * tp + fp + fn))
        )
    )


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, and the precision, recall and F1 of the positive class (like)."""
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    return counts.withColumns(
        {"accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn)}
        | _class_metrics(tp, fp, fn)
    )


def select_best_model(counts: DataFrame, split: str = "test") -> str:
    """Return the name of the model with the highest F1 on ``split``, breaking ties by lowest ``model_pos``."""
    ranked_df = (
        with_metrics(counts)
        .where(col("split") == split)
        .orderBy(desc("f1_score"), "model_pos")
    )
    return ranked_df.first().model_name


def compare_models(counts: DataFrame, selection_split: str = "test") -> DataFrame:
    """Return each model's test counts and metrics, flagging the best model on ``selection_split`` as ``is_best``."""
    is_best = col("model_name") == select_best_model(counts, selection_split)
    return (
        with_metrics(counts)
        .where("split = 'test'")
        .withColumn("is_best", is_best)
        .drop("model_pos", "split")
    )


def confusion_matrix(counts: DataFrame, split: str = "test") -> DataFrame:
    """Unpivot the counts to one row per model, label and prediction."""
    cells = (
        {"label": y, "prediction": pred, "n_rows": col(cell)}
        for cell, (y, pred) in CONFUSION_CELLS.items()
    )
    return counts.where(col("split") == split).select("model_name", inline_rows(cells))


def classification_report(counts: DataFrame, split: str = "test") -> DataFrame:
    """Return per-class metrics, accuracy, and macro and support-weighted averages for each model."""
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    neg_metrics = _class_metrics(tn, fn, fp)
    pos_metrics = _class_metrics(tp, fp, fn)
    n_neg, n_pos = tn + fp, tp + fn
    total = n_neg + n_pos
    macro = [(neg_metrics[name] + pos_metrics[name]) / 2 for name in METRIC_COLUMNS]
    weighted = [
        ratio_or_zero(neg_metrics[name] * n_neg + pos_metrics[name] * n_pos, total)
        for name in METRIC_COLUMNS
    ]
    entries = [
        (LABEL_NAMES[0], neg_metrics.values(), n_neg),
        (LABEL_NAMES[1], pos_metrics.values(), n_pos),
        ("accuracy", (None, None, ratio_or_zero(tp + tn, total)), total),
        ("macro avg", macro, total),
        ("weighted avg", weighted, total),
    ]
    rows = (
        {"row_name": name, **dict(zip(METRIC_COLUMNS, scores)), "support": support}
        for name, scores, support in entries
    )
    return counts.where(col("split") == split).select("model_name", inline_rows(rows))


def select_first_test_rows(df: DataFrame) -> DataFrame:
    """Return the first ``SAMPLE_ROWS`` test rows in catalogue order, numbered from 0, for row-level reports."""
    return first_rows(
        df.where("split = 'test'"), ROW_KEY, SAMPLE_ROWS, "row_no", start=0
    )


def prediction_sample(scored_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return the label and each model's prediction for the scored output of ``select_first_test_rows``."""
    predictions = (
        predicted_label(col(model)).alias(f"{model.lower()}_prediction")
        for model in models
    )
    return scored_df.select("row_no", *ROW_KEY, "label", *predictions)


def validation_losses(
    scored_df: DataFrame, penalties: Mapping[str, float]
) -> DataFrame:
    """Return each model's unweighted cross-entropy, total loss including its penalty, and accuracy."""
    agg_exprs = []
    for model in penalties:
        probability = col(model)
        clipped = least(
            greatest(probability, lit(PROBABILITY_CLIP)), lit(1 - PROBABILITY_CLIP)
        )
        loss = -log(when(col("label") == 1, clipped).otherwise(1 - clipped))
        is_correct = (predicted_label(probability) == col("label")).cast("int")
        agg_exprs.append(
            struct(avg(loss).alias("loss"), avg(is_correct).alias("right")).alias(model)
        )
    rows = (
        {
            "model_name": model,
            "cross_entropy": col(model)["loss"],
            "penalty": penalty,
            "val_loss": col(model)["loss"] + penalty,
            "val_accuracy": col(model)["right"],
        }
        for model, penalty in penalties.items()
    )
    return scored_df.agg(*agg_exprs).select(inline_rows(rows))


def compute_roc_auc(scored_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute each model's ROC AUC, or null if either class is absent. Tied scores count as half.

    The result is exact without a pairwise join: each like outranks the running total of dislikes with lower scores.
    """
    scores = scored_df.select(
        "label",
        inline_rows({"model_name": model, "score": col(model)} for model in models),
    )
    n_pos = count_if(col("label") == 1)
    n_neg = count_if(col("label") == 0)
    counts = scores.groupBy("model_name", "score").agg(
        n_pos.alias("likes"), n_neg.alias("dislikes")
    )
    running_df = with_running_totals(
        materialize(counts, "score-counts"),
        "model_name",
        ["score"],
        sums={"lower": col("dislikes")},
    )
    concordant_pairs = F.sum(col("likes") * (col("lower") + col("dislikes") / 2))
    total_pairs = F.sum("likes").cast("double") * F.sum("dislikes")
    return running_df.groupBy("model_name").agg(
        try_divide(concordant_pairs, total_pairs).alias("roc_auc")
    )
