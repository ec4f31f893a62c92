"""A logistic regression baseline on the same inputs as the neural networks, used to measure their improvement."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

from shelfsignal.models.networks import L2_STRENGTH


def fit_logistic(train: DataFrame) -> Column:
    """Fit on ``features``, ``label`` and ``weight``, and return the like probability as a column expression.

    Uses the same loss as the networks: mean weighted cross-entropy plus an L2 penalty on unscaled coefficients.
    """
    # MLlib halves its L2 penalty, so double the strength to match.
    estimator = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=2 * L2_STRENGTH,
        standardization=False,
        maxIter=500,
        tol=1e-13,
    )
    model = estimator.fit(
        train.select(array_to_vector("features").alias("features"), "label", "weight")
    )
    terms = (
        col("features")[index] * weight
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
