"""Out-of-fold prediction: each row is scored by a model trained without its recording.

Spark ML fits a linear model on all rows of each fold. Only the coefficients are returned to the
driver, so scoring is a plain column expression.
"""

import warnings
from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, pmod, when

from gapwatch.functions.numeric import sum_of

DEFAULT_PROBABILITY = 0.5
_MAX_ITERATIONS = 500


def fold() -> Column:
    """Assign fold 0 to even recording IDs and 1 to odd, keeping correlated rows in one fold."""
    return pmod("recording_id", lit(2)).cast("int").alias("fold")


def _predict_out_of_fold(
    examples: DataFrame, fit: Callable[[DataFrame], Column]
) -> Column:
    is_even = col("fold") == 0
    return when(is_even, fit(examples.filter(~is_even))).otherwise(
        fit(examples.filter(is_even))
    )


def _build_training_set(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    return examples.filter(col(label_col).isNotNull()).select(
        array_to_vector(array(*feature_cols)).alias("features"),
        col(label_col).cast("double").alias("label"),
    )


def _linear_predictor(
    model: LogisticRegressionModel | LinearRegressionModel, feature_cols: Sequence[str]
) -> Column:
    weights = model.coefficients.toArray().tolist()
    return (
        sum_of(col(name) * weight for name, weight in zip(feature_cols, weights))
        + model.intercept
    )


def predict_probability(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, penalty: float
) -> Column:
    """Predict the out-of-fold probability of a boolean label using logistic regression.

    Returns 0.5 if the training fold lacks a class. ``examples`` should be materialised and have
    finite features. Unlabelled rows are excluded from training.
    """

    def fit(train_df: DataFrame) -> Column:
        if train_df.agg(F.min(label_col) < F.max(label_col)).first()[0] is not True:
            return lit(DEFAULT_PROBABILITY)
        estimator = LogisticRegression(
            regParam=penalty, tol=1e-4, maxIter=_MAX_ITERATIONS
        )
        model = estimator.fit(_build_training_set(train_df, feature_cols, label_col))
        if model.summary.totalIterations >= _MAX_ITERATIONS:
            warnings.warn(
                f"{label_col} had not converged after {_MAX_ITERATIONS} passes",
                stacklevel=2,
            )
        return 1 / (1 + exp(-_linear_predictor(model, feature_cols)))

    return _predict_out_of_fold(examples, fit)


def predict_value(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, penalty: float
) -> Column:
    """Predict a numeric label by single-pass ridge regression; null if the training fold is empty."""

    def fit(train_df: DataFrame) -> Column:
        if train_df.isEmpty():
            return lit(None).cast("double")
        estimator = LinearRegression(regParam=penalty, solver="normal")
        return _linear_predictor(
            estimator.fit(_build_training_set(train_df, feature_cols, label_col)),
            feature_cols,
        )

    return _predict_out_of_fold(examples, fit)
