"""Elastic-net logistic regression, bundled with its encoding and scaling as one persistable model.

``examples`` always has a ``label`` of 0 or 1 and no null or NaN inputs. Training minimises
``mean log-loss + penalty * (l1_share * sum|w| + (1 - l1_share) * sum(w^2) / 2)``, where ``w`` are
the coefficients of the features scaled to unit sample variance. The intercept is not penalised.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, nvl, zeroifnull

from tallymap.operators.learning.features import (
    Encoding,
    Feature,
    fit_encoding,
    with_sparse_vector,
)
from tallymap.session import create_small_dataframe

# MLlib's relative convergence tolerance. Probabilities end up within about 0.0002 of their limit.
_TOLERANCE = 1e-7
_MODEL_SCHEMA = (
    "encoding array<struct<column: string, category: string>>, coefficients array<double>, "
    "deviations array<double>, intercept double, objective double"
)


class Hyperparameters(NamedTuple):
    """Classifier hyperparameters. The default iteration limit is high enough for convergence."""

    max_iterations: int = 200
    penalty: float = 0.01
    l1_share: float = 0.5


@dataclass(frozen=True)
class LogisticModel:
    """A fitted classifier. Coefficients are on the original scale, so scoring needs no scaling."""

    encoding: Encoding = ()
    coefficients: tuple[float, ...] = ()
    deviations: tuple[float, ...] = ()
    intercept: float = 0.0
    objective: float | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``raw_score`` (the log-odds of label 1), ``probability`` and ``prediction``.

        The prediction is 1 if the probability exceeds 0.5. All three are null if any input is null.
        """
        n_inputs = len({feature.column for feature in self.encoding})
        entries = (col("entries")[i] for i in range(n_inputs))
        margin = sum(
            (zeroifnull(e.label) * e.value for e in entries), lit(self.intercept)
        )
        return (
            with_sparse_vector(df, self.encoding, self.coefficients, "double")
            .withColumn("raw_score", margin)
            .drop("entries")
            .withColumn("probability", expr("1 / (1 + exp(-raw_score))"))
            .withColumn("prediction", expr("int(probability > 0.5)"))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new one-row Parquet table."""
        row = (
            self.encoding,
            self.coefficients,
            self.deviations,
            self.intercept,
            self.objective,
        )
        create_small_dataframe(spark, [row], _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        """Load a model written by :meth:`save`."""
        row = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        features, coefficients, stddevs, intercept, objective = row
        encoding = tuple(Feature(*feature) for feature in features)
        return cls(encoding, tuple(coefficients), tuple(stddevs), intercept, objective)


def fit_logistic(
    examples: DataFrame,
    input_cols: Sequence[str],
    params: Hyperparameters = Hyperparameters(),
    drop_last: bool = True,
) -> LogisticModel:
    """Fit the encoding, scaler and classifier on the same rows. Empty input gives probability 0.5.

    If ``drop_last`` is false, the least frequent category of a string column is also encoded.
    """
    cached = examples.select("label", *input_cols).persist()
    try:
        if not cached.count():
            return LogisticModel()
        return _fit_pipeline(
            cached, fit_encoding(cached, input_cols, drop_last), params
        )
    finally:
        cached.unpersist()


def has_both_labels(examples: DataFrame) -> bool:
    """Return whether both classes are present. With only one, the loss has no minimum."""
    return tuple(examples.agg(F.min("label"), F.max("label")).first()) == (0, 1)


def _fit_pipeline(
    examples: DataFrame, encoding: Encoding, params: Hyperparameters
) -> LogisticModel:
    feature_groups = [
        list(features) for _, features in groupby(encoding, lambda f: f.column)
    ]
    category_indices = [
        index for features in feature_groups for index in range(len(features))
    ]
    columns, encoders = [], []
    for i, features in enumerate(feature_groups):
        entry = col("entries")[i]
        if features[0].category is None:
            columns.append(entry.value.alias(f"x{i}"))
            continue
        # Reserve an extra last category for "no indicator", which OneHotEncoder drops.
        nominal = {"ml_attr": {"type": "nominal", "num_vals": len(features) + 1}}
        columns.append(
            nvl(entry.label, lit(len(features))).alias(f"no{i}", metadata=nominal)
        )
        encoders.append(OneHotEncoder(inputCol=f"no{i}", outputCol=f"x{i}"))

    stages = [
        *encoders,
        VectorAssembler(
            inputCols=[f"x{i}" for i in range(len(feature_groups))],
            outputCol="unscaled",
        ),
        StandardScaler(inputCol="unscaled", outputCol="features"),
        LogisticRegression(
            family="binomial",
            maxIter=params.max_iterations,
            regParam=params.penalty,
            elasticNetParam=params.l1_share,
            tol=_TOLERANCE,
        ),
    ]
    indexed_df = with_sparse_vector(examples, encoding, category_indices).select(
        "label", *columns
    )
    *_, scaler, classifier = Pipeline(stages=stages).fit(indexed_df).stages
    stddevs = tuple(scaler.std.toArray().tolist())
    weights_and_scales = zip(classifier.coefficients.toArray().tolist(), stddevs)
    coefficients = tuple(
        weight / scale if scale else 0.0 for weight, scale in weights_and_scales
    )
    objective = classifier.summary.objectiveHistory[-1]
    return LogisticModel(
        encoding, coefficients, stddevs, classifier.intercept, objective
    )
