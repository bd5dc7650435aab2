"""Linear models trained with MLlib and persisted as a small table of feature weights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipehouse.session import create_small_df

_INTERCEPT = "(intercept)"
_WEIGHTS_SCHEMA = "feature string, weight double"

# The trailing digits of fitted weights depend on task completion order; rounding keeps scores reproducible.
_WEIGHT_DIGITS = 6


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column. With no weights, every row gets the same score."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def prediction(self) -> Column:
        terms = [
            f"{weight!r}D * `{name}`" for name, weight in sorted(self.weights.items())
        ]
        return F.expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.prediction()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet to a new directory."""
        create_small_df(
            spark,
            [(_INTERCEPT, self.intercept), *self.weights.items()],
            _WEIGHTS_SCHEMA,
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        weights = dict(spark.read.schema(_WEIGHTS_SCHEMA).parquet(path).collect())
        return cls(weights.pop(_INTERCEPT), weights)


def _fit(
    estimator: Predictor, train_df: DataFrame, feature_cols: Sequence[str]
) -> LinearModel:
    model = estimator.fit(
        VectorAssembler(inputCols=list(feature_cols), outputCol="features").transform(
            train_df
        )
    )
    weights = model.coefficients.toArray().round(_WEIGHT_DIGITS).tolist()
    return LinearModel(
        round(model.intercept, _WEIGHT_DIGITS),
        dict(zip(feature_cols, weights, strict=True)),
    )


def _label_range(train_df: DataFrame) -> tuple[float | None, float | None]:
    return tuple(train_df.agg(F.min("label"), F.max("label")).first())


def fit_logistic(
    train_df: DataFrame, feature_cols: Sequence[str], reg_param: float = 1e-3
) -> LinearModel:
    """Fit a logistic regression on ``label``, weighted by ``weight``. Single-class data yields a constant model."""
    min_label, max_label = _label_range(train_df)
    if min_label == max_label:
        return LinearModel()
    return _fit(
        LogisticRegression(weightCol="weight", regParam=reg_param, tol=1e-4),
        train_df,
        feature_cols,
    )


def fit_least_squares(
    train_df: DataFrame, feature_cols: Sequence[str], reg_param: float = 1e-2
) -> LinearModel:
    """Fit a ridge regression on ``label`` using the single-pass normal equation solver."""
    min_label, max_label = _label_range(train_df)
    if min_label == max_label:
        return LinearModel(min_label or 0.0)
    return _fit(
        LinearRegression(solver="normal", regParam=reg_param), train_df, feature_cols
    )
