"""Features from a reader's rating history: the previous label and the running like rate."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    element_at,
    isnotnull,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from shelfsignal.functions.numbers import double_literal
from shelfsignal.operators.encoding import label_counts
from shelfsignal.operators.ordering import with_running_totals
from shelfsignal.operators.skew import lookup_join
from shelfsignal.schema import ROW_KEY, SPLITS
from shelfsignal.sources.scratch import materialize

DEFAULT_PREV_LABEL = 0.5


def laplace_smoothed_rate(n_liked: Column, n_rows: Column) -> Column:
    """Return the like rate with add-one smoothing (one extra like and one extra dislike)."""
    return (n_liked + 1) / (n_rows + 2)


def with_default_history(df: DataFrame, prior: float | None) -> DataFrame:
    """Set ``prev_label`` and ``like_rate`` to the defaults for a reader with no ratings."""
    return df.withColumns(
        {"prev_label": lit(DEFAULT_PREV_LABEL), "like_rate": double_literal(prior)}
    )


def with_history(
    df: DataFrame,
    prior: float | None,
    order: Sequence[str] = ROW_KEY,
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``prev_label`` and ``like_rate`` to rows from any split, using only train labels.

    A train row gets the unsmoothed mean of the reader's strictly preceding train labels. Held-out rows sort
    after all train rows, so the same pass gives them the reader's final state, with a smoothed like rate.
    """
    # Encode the split as its 1-based position in SPLITS for the shuffle, so that train sorts first.
    split_names = lit(list(SPLITS))
    is_held_out = col("_split") > 1
    train_label = when(~is_held_out, col("label"))
    running_df = with_running_totals(
        df.withColumn(
            "_split", array_position(split_names, col("split")).cast("int")
        ).drop("split"),
        "user_id",
        ["_split", *order],
        sums={"_seen": (~is_held_out).cast("int"), "_liked": train_label},
        lasts={"_last": train_label},
        n_rows=n_rows,
    ).withColumn("split", element_at(split_names, col("_split")))
    n_seen, n_liked = col("_seen"), col("_liked")
    like_rate = (
        when(n_seen == 0, double_literal(prior))
        .when(is_held_out, laplace_smoothed_rate(n_liked, n_seen))
        .otherwise(n_liked / n_seen)
    )
    prev_label = coalesce("_last", lit(DEFAULT_PREV_LABEL))
    return running_df.select(
        *df.columns, prev_label.alias("prev_label"), like_rate.alias("like_rate")
    )


def compute_final_states(
    labelled_df: DataFrame, order: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Return each reader's counts, smoothed like rate and last label. Also supports streaming DataFrames."""
    last_label = max_by("label", struct(*order) if len(order) > 1 else order[0])
    states = labelled_df.groupBy("user_id").agg(
        *label_counts(), last_label.cast("double").alias("prev_label")
    )
    like_rate = laplace_smoothed_rate(col("n_liked"), col("n_rows"))
    return states.select(
        "user_id", "n_rows", "n_liked", like_rate.alias("like_rate"), "prev_label"
    )


def with_final_state(
    df: DataFrame, states: DataFrame, prior: float | None
) -> DataFrame:
    """Look up ``user_seen``, ``prev_label`` and ``like_rate``, with defaults for unseen readers.

    For held-out rows this is equivalent to ``with_history``, but avoids shuffling the train rows.
    """
    states = states.select("user_id", "prev_label", "like_rate")
    return lookup_join(
        df, states, "user_id", "left", row_id="rating_pos", plain_scan=True
    ).withColumns(
        {
            "user_seen": isnotnull("like_rate"),
            "prev_label": coalesce("prev_label", lit(DEFAULT_PREV_LABEL)),
            "like_rate": coalesce("like_rate", double_literal(prior)),
        }
    )


def extend_history(
    ratings: DataFrame, load_states: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Update the reader states fetched by ``load_states`` with labelled ratings, which must all be more recent.

    Returns the ratings with ``n_before``, ``prev_label`` and the unsmoothed ``like_rate`` (null for a reader's
    first rating), and the updated states of the readers in the batch.
    """
    order, label = ["rating_pos"], col("label")
    batch_states = materialize(
        compute_final_states(ratings, order).drop("like_rate"), "added-states"
    )
    old_states = load_states(batch_states).withColumnsRenamed(
        {name: f"old_{name}" for name in ("n_rows", "n_liked", "prev_label")}
    )
    old_states = materialize(old_states, "stored-states")
    # These expressions add the stored counts to both the per-row running counts and the per-reader batch totals.
    n_rows = col("n_rows") + coalesce("old_n_rows", lit(0))
    n_liked = col("n_liked") + coalesce("old_n_liked", lit(0))

    running_df = with_running_totals(
        ratings, "user_id", order, {"n_rows": lit(1), "n_liked": label}, {"last": label}
    )
    features_df = lookup_join(
        running_df,
        old_states,
        "user_id",
        "left",
        row_id="rating_pos",
        keys_like=ratings,
    ).select(
        *ratings.columns,
        n_rows.alias("n_before"),
        coalesce("last", "old_prev_label", lit(DEFAULT_PREV_LABEL)).alias("prev_label"),
        try_divide(n_liked, n_rows).alias("like_rate"),
    )
    new_states = batch_states.join(old_states, "user_id", "left").withColumns(
        {"n_rows": n_rows, "n_liked": n_liked}
    )
    return features_df, new_states.select(*batch_states.columns)
