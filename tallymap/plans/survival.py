"""Profile the labelled passenger data, and train and evaluate a survival classifier.

An example is a passenger with a known label and all seven input columns. Splits and folds are
assigned by hashing the passenger ID, so they are deterministic across queries and runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, when

from tallymap.functions import splits
from tallymap.operators import profiling
from tallymap.operators.learning import features, metrics, tuning
from tallymap.operators.learning.joint_fit import MultiModelTrainer
from tallymap.operators.learning.logistic import (
    LogisticModel,
    Hyperparameters,
    fit_logistic,
    has_both_labels,
)
from tallymap.operators.passengers import (
    INPUT_COLUMNS,
    has_complete_inputs,
    get_labelled_examples,
)
from tallymap.operators.skew import ensure_parallelism
from tallymap.session import create_small_dataframe
from tallymap.sources.tables import read_table
from tallymap.storage import new_output_path

KEY = "passenger_id"


def passenger_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passenger count, labelled count and survival rate per port, sex and class."""
    return profiling.value_counts(
        read_table(spark, data_dir, "passengers"),
        ["embarked", "sex", "pclass"],
        count("*").alias("n_passengers"),
        expr("count_if(survived IN (0, 1)) AS n_labelled"),
        expr("avg(IF(survived IN (0, 1), survived, NULL)) AS survival_rate"),
    )


def labelled_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the examples with ``label`` cast to double, as MLlib expects."""
    return _read_examples(spark, data_dir).withColumn(
        "label", col("label").cast("double")
    )


def passenger_train_test_split(
    spark: SparkSession, data_dir: str, seed: int = splits.SEED
) -> DataFrame:
    """Assign a random 30% of the examples to the test set and split the rest into three folds."""
    is_test = splits.is_test([KEY], seed=seed)
    fold = when(~is_test, splits.fold([KEY], seed=seed))
    examples = _read_examples(spark, data_dir)
    return examples.select(KEY, "label", is_test.alias("is_test"), fold.alias("fold"))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of each categorical column by frequency, as used for encoding."""
    return features.build_category_index(
        _read_examples(spark, data_dir), ["sex", "embarked"]
    )


def passenger_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each example's unscaled feature vector, one-hot encoding the categorical columns."""
    examples = _read_examples(spark, data_dir)
    vectors = features.with_dense_vector(
        examples, features.fit_encoding(examples, INPUT_COLUMNS)
    )
    return vectors.select(KEY, "label", "features")


def scaled_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero feature values, scaled to unit standard deviation but not centred."""
    examples = _read_examples(spark, data_dir)
    return features.scale_features(
        examples, KEY, features.fit_encoding(examples, INPUT_COLUMNS)
    )


def feature_roc_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each numeric input as a predictor of survival."""
    columns = ["pclass", "age", "sibsp", "parch", "fare"]
    return _compute_auc_per_input(
        read_table(spark, data_dir, "passengers"), columns, metrics.roc_areas
    )


def approx_feature_roc_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC of age and fare with about 1,000 bins, shuffling only bin counts."""
    columns = ["age", "fare"]
    labelled = read_table(spark, data_dir, "passengers").filter("survived IN (0, 1)")
    binned = metrics.with_score_bins(labelled, columns)
    return _compute_auc_per_input(binned, columns, metrics.binned_roc_areas)


def fare_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve for predicting survival, using each distinct fare as a threshold."""
    passengers = read_table(spark, data_dir, "passengers")
    return metrics.roc_curve(
        passengers.selectExpr("survived AS label", "fare AS score")
    )


def survival_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression coefficients (log-odds), or no rows if a class is missing."""
    examples = _read_examples(spark, data_dir)
    terms = []
    if has_both_labels(examples):
        model = fit_logistic(examples, INPUT_COLUMNS)
        feature_names = [feature.name for feature in model.encoding]
        terms.append(("intercept", model.intercept, None))
        terms.extend(zip(feature_names, model.coefficients, model.deviations))
    return create_small_dataframe(
        spark, terms, "term string, coefficient double, feature_stddev double"
    )


def survival_penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the converged objective and non-zero coefficient count along the regularisation path."""
    examples, models = _read_examples(spark, data_dir), {}
    if has_both_labels(examples):
        param_grid = product(tuning.REG_PARAMS, sorted(tuning.L1_RATIOS))
        with MultiModelTrainer(
            ensure_parallelism(examples, KEY), INPUT_COLUMNS
        ) as trainer:
            models = trainer.fit(
                [
                    Hyperparameters(penalty=reg_param, l1_share=l1_ratio)
                    for reg_param, l1_ratio in param_grid
                ]
            )
    rows = [
        (
            params.penalty,
            params.l1_share,
            model.objective,
            sum(map(bool, model.coefficients)),
        )
        for (params, _), model in models.items()
    ]
    schema = "penalty double, l1_share double, objective double, n_nonzero int"
    return create_small_dataframe(spark, rows, schema)


def survival_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all examples, scoring the 30% holdout set with a model trained on the rest."""
    scored = _with_holdout_scores(_read_examples(spark, data_dir))
    return scored.select(
        KEY, "label", "is_test", "raw_score", "probability", "prediction"
    )


def survival_confusion_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout confusion counts, precision and recall per travel class for error analysis."""
    count_aggs = [count("*").alias("n_complete"), F.sum("label").alias("n_survived")]
    scored = _with_holdout_scores(_read_examples(spark, data_dir))
    return scored.groupBy("pclass").agg(*count_aggs, *metrics.confusion_summary())


def survival_out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's out-of-fold survival probability and the ROC AUC of its fold."""
    scored = tuning.predict_out_of_fold(
        _read_examples_with_folds(spark, data_dir), INPUT_COLUMNS
    )
    fold_aucs = metrics.roc_areas(
        scored.withColumnRenamed("probability", "score"), "fold"
    )
    # Broadcast the AUC table, which has only one row per fold.
    return scored.join(broadcast(fold_aucs), "fold").selectExpr(
        KEY, "label", "fold", "probability", "roc_area AS fold_roc_area"
    )


def survival_grid_search(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return the cross-validated ROC AUC of all 100 parameter sets, and refit and save the best."""
    examples = _read_examples_with_folds(spark, data_dir)
    search = tuning.grid_search(ensure_parallelism(examples, KEY), INPUT_COLUMNS)
    search.model.save(spark, model_path or new_output_path(spark, "survival-model"))
    return search.table(spark).withColumn(
        "n_rows", lit(examples.count()).cast("bigint")
    )


def survival_batch_scoring(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and save a model on all examples, then load it to score unlabelled passengers.

    Passengers with missing inputs are retained with a null probability and prediction.
    """
    model_path = model_path or new_output_path(spark, "survival-model")
    fit_logistic(_read_examples(spark, data_dir), INPUT_COLUMNS).save(spark, model_path)
    unlabelled = read_table(spark, data_dir, "passengers").filter("survived IS NULL")
    scored = _score_where(
        has_complete_inputs(), LogisticModel.load(spark, model_path), unlabelled
    )
    return scored.select(KEY, "probability", "prediction")


def _read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labelled_examples(read_table(spark, data_dir, "passengers"), KEY)


def _read_examples_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_examples(spark, data_dir).withColumn("fold", splits.fold([KEY]))


def _with_holdout_scores(examples: DataFrame) -> DataFrame:
    examples = examples.withColumn("is_test", splits.is_test([KEY]))
    model = fit_logistic(examples.filter("NOT is_test"), INPUT_COLUMNS)
    return _score_where(col("is_test"), model, examples)


def _score_where(condition: Column, model: LogisticModel, df: DataFrame) -> DataFrame:
    score_columns = ("raw_score", "probability", "prediction")
    return model.score(df).withColumns(
        {name: when(condition, col(name)) for name in score_columns}
    )


def _compute_auc_per_input(
    passengers: DataFrame,
    columns: Sequence[str],
    auc_fn: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    labelled = passengers.withColumnRenamed("survived", "label")
    aucs = auc_fn(
        labelled.unpivot("label", list(columns), "score_name", "score"), "score_name"
    )
    # Left join so that inputs with no valid values still appear in the result.
    inputs = create_small_dataframe(
        passengers.sparkSession, [[name] for name in columns], "score_name string"
    )
    return inputs.join(aucs, "score_name", "left").fillna(
        0, ["n_positive", "n_negative"]
    )
