"""Fit linear models with Spark ML and convert them to column expressions for scoring."""

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.measures import sum_or_zero
from tillwise.plans.stages import materialize

_FEATURE_PREFIX = "x_"
_WEIGHT_COLUMN = "examples"


def feature_columns(expressions: Mapping[str, str]) -> list[str]:
    """Build SQL expressions for the prefixed feature columns that the fitting functions expect."""
    return [
        f"CAST({expr} AS double) AS {_FEATURE_PREFIX}{name}"
        for name, expr in expressions.items()
    ]


def collapse_duplicate_examples(examples: DataFrame, label_col: str) -> DataFrame:
    """Collapse identical training examples into one weighted row.

    The model is unchanged, but much cheaper to fit when the features have low cardinality.
    """
    return materialize(
        examples.groupBy(label_col, *_get_feature_names(examples)).agg(
            F.count("*").alias(_WEIGHT_COLUMN)
        )
    )


def fit_logistic_regression(examples: DataFrame, label_col: str) -> Column:
    """Fit a logistic regression on the feature columns and return the probability that `label_col` is true.

    Falls back to the smoothed base rate unless both classes are present.
    """
    weight = _get_weight_column(examples)
    num_positives, num_examples = examples.agg(
        sum_or_zero(F.when(F.col(label_col), weight)), sum_or_zero(weight)
    ).first()
    if num_positives in (0, num_examples):
        return F.lit((num_positives + 1) / (num_examples + 2))
    # Iteratively reweighted least squares converges in a few passes. The L2 penalty has the weight of one example.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=1 / num_examples, tol=1e-3
    )
    return 1 / (1 + F.exp(-_fit_linear_predictor(estimator, examples, label_col)))


def fit_ridge_regression(
    examples: DataFrame, label_col: str, reg_param: float
) -> Column:
    """Fit a ridge regression on the feature columns and return the prediction for `label_col`."""
    return _fit_linear_predictor(
        LinearRegression(solver="normal", regParam=reg_param), examples, label_col
    )


def _fit_linear_predictor(
    estimator: Estimator, examples: DataFrame, label_col: str
) -> Column:
    feature_names = _get_feature_names(examples)
    assembled = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(examples)
    training_data = assembled.select(
        "features",
        F.col(label_col).cast("double").alias("label"),
        _get_weight_column(examples).alias(_WEIGHT_COLUMN),
    )
    model = estimator.setWeightCol(_WEIGHT_COLUMN).fit(training_data)
    # Round coefficients to eight significant digits so that scores do not depend on task completion order.
    terms = [
        f"{coefficient:.7e} * {name}"
        for name, coefficient in zip(feature_names, model.coefficients)
    ]
    return F.expr(" + ".join([f"{model.intercept:.7e}", *terms]))


def _get_feature_names(examples: DataFrame) -> list[str]:
    return [name for name in examples.columns if name.startswith(_FEATURE_PREFIX)]


def _get_weight_column(examples: DataFrame) -> Column:
    return F.col(_WEIGHT_COLUMN) if _WEIGHT_COLUMN in examples.columns else F.lit(1)
