"""Batch inference on a column of feature vectors."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col

from shelfsignal.functions.labels import class_name, predicted_label
from shelfsignal.functions.shapes import inline_rows
from shelfsignal.models.networks import Network
from shelfsignal.schema import FEATURES


def predict_like_probability(
    network: Network, features_col: Column | str = "features"
) -> Column:
    """Return the predicted like probability for each feature vector, or null if the vector contains a null.

    Only the vectors are sent to Python, in Arrow batches. The weights (under 150 kB) are serialised with the task.
    """

    @arrow_udf("double")
    def predict(vectors: pa.Array) -> pa.Array:
        matrix = (
            vectors.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(vectors), len(FEATURES))
        )
        return pa.array(
            network.predict(matrix), pa.float64(), mask=np.isnan(matrix).any(axis=1)
        )

    return predict(features_col)


def score(features_df: DataFrame, networks: Sequence[Network]) -> DataFrame:
    """Add one probability column per network to a feature table, named after the network."""
    vector = array(*FEATURES)
    return features_df.withColumns(
        {
            network.name: predict_like_probability(network, vector)
            for network in networks
        }
    )


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add ``prediction`` and ``class_name`` columns derived from ``probability``."""
    prediction = predicted_label(col("probability"))
    return scored_df.withColumns(
        {"prediction": prediction, "class_name": class_name(prediction)}
    )


def unpivot_predictions(scored_df: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Unpivot the models' probability columns into one row per model and add the predicted class."""
    model_rows = inline_rows(
        {"model_name": name, "probability": col(name)} for name in model_names
    )
    return with_prediction(scored_df.select("*", model_rows).drop(*model_names))
