"""Convert ratings and predicted probabilities to binary "like" labels."""

from pyspark.sql import Column
from pyspark.sql.functions import isnan, when

from shelfsignal.schema import CLASS_NAMES

LIKE_RATING_THRESHOLD = 8
LIKE_PROBABILITY_THRESHOLD = 0.5


def binarize(value: Column, threshold: float) -> Column:
    """Return 1 at or above the threshold, else 0. NaN is mapped to 0 explicitly, as Spark orders it above all numbers."""
    return (~isnan(value) & (value >= threshold)).cast("int")


def predicted_label(
    probability: Column, threshold: float = LIKE_PROBABILITY_THRESHOLD
) -> Column:
    """Convert a probability to a binary label, preserving nulls."""
    return binarize(probability, threshold)


def class_name(label: Column) -> Column:
    """Map a label to the class name used in responses, preserving nulls."""
    return when(label == 1, CLASS_NAMES[1]).when(label == 0, CLASS_NAMES[0])
