"""Small Spark ML models. Fitted models are returned as column expressions, so scoring stays in generated code."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, lit, stddev_pop, struct, when

from tallyloom.concurrency import map_concurrently
from tallyloom.sources.scratch import checkpoint

# L2 regularisation, expressed as the precision of a normal prior on each standardised coefficient. It keeps the
# solution stable and unique on small training sets, and its effect diminishes as the training set grows.
RIDGE_PENALTY = 2.0


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is neither infinite nor NaN, or null for null input."""
    return F.abs(value) < float("inf")


def fit_linear(df: DataFrame, features: Sequence[Column], label: Column) -> Column:
    """Fit a ridge regression and return its prediction, or null if it is non-finite or there is no training data."""
    train_df = _training_set(df, features, label, weight=None)
    total_weight, min_label, max_label = _summarise_labels(train_df)
    if min_label == max_label:
        return lit(min_label).cast("double")
    model = LinearRegression(
        solver="normal", regParam=RIDGE_PENALTY / total_weight
    ).fit(train_df)
    return _linear_predictor(features, model.coefficients, model.intercept)


def fit_logistic(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | None = None,
) -> Column:
    """Fit a logistic regression with an optional sample ``weight`` and return the probability that ``label`` is true.

    If all labels are equal, return their Laplace-smoothed mean. If there is no training data, return null.
    """
    train_df = _training_set(df, features, label, weight)
    total_weight, min_label, max_label = _summarise_labels(train_df)
    if min_label == max_label:
        return lit(
            total_weight and (min_label * total_weight + 1) / (total_weight + 2)
        ).cast("double")
    model = LogisticRegression(
        regParam=RIDGE_PENALTY / total_weight, tol=1e-4, weightCol="weight"
    ).fit(train_df)
    return 1 / (
        1 + exp(-_linear_predictor(features, model.coefficients, model.intercept))
    )


def standardise(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Scale ``columns`` to mean 0 and population variance 1 over ``df``. Constant columns become 0."""
    moments = df.agg(
        *(struct(avg(column), stddev_pop(column)) for column in columns)
    ).first()
    return [
        (col(c) - mean) / stddev if stddev else lit(0.0)
        for c, (mean, stddev) in zip(columns, moments)
    ]


def assign_clusters(
    df: DataFrame, features: Sequence[Column], num_clusters: int, restarts: int = 4
) -> DataFrame:
    """Add ``cluster_id`` from the lowest-cost of several k-means runs, as one run can reach a poor local optimum."""
    features_df = df.withColumn("features", _to_vector(features))
    if df.isEmpty():
        return df.withColumn("cluster_id", lit(0))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, tol=1e-2, predictionCol="cluster_id"
        ).fit(features_df)

    models = map_concurrently(df.sparkSession, fit, range(restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def _to_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(array(*(feature.cast("double") for feature in features)))


def _training_set(
    df: DataFrame, features: Sequence[Column], label: Column, weight: Column | None
) -> DataFrame:
    label = label.cast("double")
    weight = lit(1.0) if weight is None else weight.cast("double")
    valid = df.filter(
        is_finite(sum((feature.cast("double") for feature in features), label))
    )
    return checkpoint(
        valid.select(
            _to_vector(features).alias("features"),
            label.alias("label"),
            weight.alias("weight"),
        )
    )


def _summarise_labels(train_df: DataFrame) -> Row:
    """Return the total sample weight and the minimum and maximum label. All are null for an empty training set."""
    return train_df.agg(F.sum("weight"), F.min("label"), F.max("label")).first()


def _linear_predictor(
    features: Sequence[Column], coefficients: Sequence[float], intercept: float
) -> Column:
    terms = (
        feature.cast("double") * float(coefficient)
        for feature, coefficient in zip(features, coefficients)
    )
    prediction = sum(terms, lit(intercept))
    return when(is_finite(prediction), prediction)
