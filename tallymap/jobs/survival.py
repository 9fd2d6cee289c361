"""Tune a survival classifier on labelled passenger files and evaluate it on a held-out test set."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import xxhash64

from tallymap.functions import splits
from tallymap.jobs.output import JobOutput
from tallymap.operators import profiling
from tallymap.operators.learning import metrics, tuning
from tallymap.operators.passengers import INPUT_COLUMNS, get_labelled_examples
from tallymap.operators.skew import ensure_parallelism
from tallymap.sources import csv
from tallymap.sources.deliveries import load_passengers


def classify_survival(
    spark: SparkSession,
    passenger_files: csv.Paths,
    output_folder: str | None = None,
    seed: int = splits.SEED,
) -> JobOutput:
    """Clean passenger data, tune a classifier on 70% of it and test the best model on the rest.

    Writes the ``passengers`` and ``test_scores`` tables and saves the best model as ``model``. The
    reports are ``ports``, ``settings``, ``best_setting`` and ``confusion_matrix``, in which
    ``n_test`` counts the test rows in each cell and ``n_label`` counts all examples with its label.
    """
    output = JobOutput(spark, "survival-classification", output_folder)
    # Source IDs may be missing or duplicated, so derive a surrogate key from each row's content.
    indexed_df = splits.with_duplicate_index(load_passengers(spark, passenger_files))
    keyed_df = indexed_df.withColumn("row_id", xxhash64(*indexed_df.columns)).drop(
        "copy_no"
    )
    passengers = output.add_table("passengers", keyed_df)
    examples = get_labelled_examples(passengers, "row_id", "passenger_id")

    is_test = splits.is_test(["row_id"], seed=seed)
    train_df = examples.filter(~is_test).withColumn(
        "fold", splits.fold(["row_id"], seed=seed)
    )
    search = tuning.grid_search(ensure_parallelism(train_df, "row_id"), INPUT_COLUMNS)
    search.model.save(spark, f"{output.folder}/model")
    test_scores = search.model.score(examples.filter(is_test))

    confusion_matrix = (
        metrics.confusion_matrix(output.add_table("test_scores", test_scores))
        .join(examples.groupBy("label").count(), "label", "left")
        .selectExpr(
            "label", "prediction", "n_rows AS n_test", "coalesce(count, 0) AS n_label"
        )
    )
    tuning_results = search.table(spark)
    output.add_reports(
        ports=profiling.value_counts(passengers, ["embarked"]),
        settings=tuning_results,
        best_setting=tuning_results.filter("is_best"),
        confusion_matrix=confusion_matrix,
    )
    return output
