"""Compare the classifier and its hyperparameter tuning against a single-machine reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallymap.functions import splits
from tallymap.operators.learning import features, tuning
from tallymap.operators.learning.joint_fit import ALL_ROWS, MultiModelTrainer
from tallymap.operators.learning.logistic import (
    LogisticModel,
    Hyperparameters,
    fit_logistic,
)
from tallymap.operators.passengers import INPUT_COLUMNS, get_labelled_examples
from tallymap.plans import survival, survival_sql
from tallymap.sources.tables import read_table
from tests import brute_force
from tests.awkward_rows import TABLES
from tests.support import run_sql, collect_tuples, write_tables


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def examples(folder):
    return (
        run_sql(survival_sql.LABELLED_PASSENGERS, folder)
        .to_pandas()
        .set_index("passenger_id")
    )


@pytest.fixture(scope="module")
def folded(spark, data_dir):
    df = get_labelled_examples(
        read_table(spark, data_dir, "passengers"), "passenger_id"
    )
    return df.withColumn("fold", splits.fold(["passenger_id"]))


def test_coefficients_minimise_the_objective(spark, folder, examples):
    feature_names, x = brute_force.design_matrix(examples, examples, INPUT_COLUMNS)
    terms = survival.survival_coefficients(spark, folder).toPandas().set_index("term")
    assert list(terms.index) == ["intercept", *feature_names]
    assert list(terms.feature_stddev[feature_names]) == pytest.approx(
        x.std(axis=0, ddof=1)
    )

    actual_fit = (
        terms.coefficient[feature_names].to_numpy(),
        terms.coefficient["intercept"],
    )
    reference_fit = brute_force.fit_logistic(x, examples.label)
    min_objective = brute_force.logistic_objective(x, examples.label, *reference_fit)
    assert (
        brute_force.logistic_objective(x, examples.label, *actual_fit)
        < min_objective + 1e-6
    )


def test_regularisation_path_matches_reference_objectives(spark, folder, examples):
    _, x = brute_force.design_matrix(examples, examples, INPUT_COLUMNS)
    penalty_path = survival.survival_penalty_path(spark, folder).collect()
    assert len(penalty_path) == 20
    for penalty, l1_ratio, objective, n_nonzero in penalty_path:
        reference_fit = brute_force.fit_logistic(x, examples.label, penalty, l1_ratio)
        min_objective = brute_force.logistic_objective(
            x, examples.label, *reference_fit, penalty, l1_ratio
        )
        assert objective == pytest.approx(min_objective, abs=1e-6)
        assert (n_nonzero == 0) == (not reference_fit[0].any())


def test_holdout_model_is_fitted_on_training_rows_only(spark, folder, examples):
    scores = (
        survival.survival_holdout_scores(spark, folder)
        .toPandas()
        .set_index("passenger_id")
    )
    test_scores = scores[scores.is_test]
    train_scores = scores[~scores.is_test]
    train_examples = examples.loc[train_scores.index]
    expected = brute_force.predict_probabilities(
        examples.loc[test_scores.index], train_examples, INPUT_COLUMNS
    )
    assert sorted(scores.index) == sorted(examples.index)
    assert list(test_scores.probability) == pytest.approx(expected, abs=2e-3)
    assert list(test_scores.prediction) == list(test_scores.raw_score > 0)
    assert (
        train_scores[["raw_score", "probability", "prediction"]].isna().all(axis=None)
    )


def test_out_of_fold_models_are_fitted_on_remaining_folds(spark, folder, examples):
    scores = survival.survival_out_of_fold_scores(spark, folder)
    scores = scores.toPandas().set_index("passenger_id")
    assert sorted(scores.index) == sorted(examples.index)
    for _, fold in scores.groupby("fold"):
        train_examples = examples.drop(fold.index)
        expected = brute_force.predict_probabilities(
            examples.loc[fold.index], train_examples, INPUT_COLUMNS
        )
        assert list(fold.probability) == pytest.approx(expected, abs=2e-3)
        auc = brute_force.roc_area(fold.label, fold.probability)
        assert list(fold.fold_roc_area.unique()) == pytest.approx([auc])


def test_batch_scoring_applies_saved_model_to_unlabelled_rows(
    spark, folder, examples, tmp_path
):
    scores = survival.survival_batch_scoring(spark, folder, f"{tmp_path}/model")
    scores = scores.toPandas().set_index("passenger_id")
    unlabelled = run_sql("FROM passengers WHERE survived IS NULL", folder).to_pandas()
    complete_cases = unlabelled.set_index("passenger_id").dropna(
        subset=list(INPUT_COLUMNS)
    )
    expected = brute_force.predict_probabilities(
        complete_cases, examples, INPUT_COLUMNS
    )
    assert (
        len(scores)
        == len(unlabelled)
        > len(complete_cases)
        == scores.prediction.count()
    )
    assert list(scores.probability[complete_cases.index]) == pytest.approx(
        expected, abs=2e-3
    )


def test_model_save_load_round_trip(spark, tmp_path):
    encoding = tuple(
        features.Feature("sex", category) for category in (None, "", "'ø`")
    )
    model = LogisticModel(
        encoding, (0.1, 0.0, -1 / 3), (2.0, 0.0, 0.5), -math.inf, 0.25
    )
    model.save(spark, f"{tmp_path}/model")
    assert LogisticModel.load(spark, f"{tmp_path}/model") == model


def test_confusion_by_class_has_expected_counts_accuracy_and_recall(spark, data_dir):
    classes = survival.survival_confusion_by_class(spark, data_dir).toPandas()
    correct = classes.true_pos + classes.true_neg
    incorrect = classes.false_pos + classes.false_neg
    assert 0.25 < (correct + incorrect).sum() / classes.n_complete.sum() < 0.35
    assert correct.sum() / (correct + incorrect).sum() > 0.73
    survivors = classes.true_pos + classes.false_neg
    assert list(classes.recall_rate) == list(classes.true_pos / survivors)


def test_grid_search_flags_first_candidate_with_highest_auc(spark, data_dir, tmp_path):
    rows = survival.survival_grid_search(spark, data_dir, f"{tmp_path}/model").collect()
    best = max(rows, key=lambda row: row.mean_roc_area)
    assert len({row[:3] for row in rows}) == 100
    assert [row for row in rows if row.is_best] == [best]
    assert best.mean_roc_area > 0.83
    assert {row.mean_roc_area for row in rows if row.penalty * row.l1_share >= 0.5} == {
        0.5
    }
    assert any(LogisticModel.load(spark, f"{tmp_path}/model").coefficients)


def test_multi_model_fit_matches_mllib_and_improves_each_iteration(folded):
    param_grid = [Hyperparameters(max_iter) for max_iter in (1, 2, 3)] + [
        Hyperparameters()
    ]
    with MultiModelTrainer(folded, INPUT_COLUMNS, folds=3) as trainer:
        models = trainer.fit(param_grid, [1])
        (auc,) = trainer.roc_areas([(models[Hyperparameters(), 1], 1)])
    objectives = [model.objective for model in models.values()]
    assert objectives == sorted(set(objectives), reverse=True)

    mllib_model = fit_logistic(folded.where("fold != 1"), INPUT_COLUMNS)
    assert models[Hyperparameters(), 1].encoding == mllib_model.encoding
    assert models[Hyperparameters(), 1].deviations == pytest.approx(
        mllib_model.deviations
    )
    assert objectives[-1] == pytest.approx(mllib_model.objective, abs=1e-6)
    validation_df = mllib_model.score(folded.where("fold = 1")).select(
        "label", "raw_score"
    )
    assert auc == pytest.approx(
        brute_force.roc_area(*zip(*collect_tuples(validation_df))), abs=1e-3
    )


def test_validation_fold_does_not_leak_into_training(folded):
    def fit_without_fold_0(df):
        with MultiModelTrainer(df, INPUT_COLUMNS, folds=3) as trainer:
            return trainer.fit([Hyperparameters(2)], [0])[Hyperparameters(2), 0]

    overrides = {
        "label": "1 - label",
        "fare": "fare * 3 + 50",
        "embarked": "'elsewhere'",
    }
    perturbed_df = folded.withColumns(
        {
            name: F.expr(f"IF(fold = 0, {expr}, {name})")
            for name, expr in overrides.items()
        }
    )
    before = fit_without_fold_0(folded)
    after = fit_without_fold_0(perturbed_df)
    assert before.encoding == after.encoding
    assert before.coefficients == pytest.approx(after.coefficients, abs=1e-6)


def test_high_cardinality_in_validation_fold_does_not_affect_optimiser_step(folded):
    is_validation = col("fold") == 0
    wide_df = folded.withColumn(
        "deck", when(is_validation, F.hex("passenger_id")).otherwise("main")
    )
    models = []
    for input_columns in (INPUT_COLUMNS, (*INPUT_COLUMNS, "deck")):
        with MultiModelTrainer(wide_df, input_columns, folds=3) as trainer:
            models.append(trainer.fit([Hyperparameters(1)], [0, ALL_ROWS]))
    narrow_model, wide_model = (fitted[Hyperparameters(1), 0] for fitted in models)
    assert len(models[1][Hyperparameters(1), ALL_ROWS].encoding) > 1_000
    assert wide_model.coefficients == pytest.approx(narrow_model.coefficients)


def test_fits_and_scores_high_cardinality_features(spark):
    code_expr = "string(IF(id % 2 = 0, id, id % 6)) AS code"
    examples = spark.range(24_000).selectExpr(
        "int(id % 6 = 1 OR id % 50 = 3) AS label", code_expr, "id"
    )
    params = Hyperparameters(penalty=0.05)
    input_columns = ["code", "id"]
    mllib_model = fit_logistic(examples, input_columns, params)
    with MultiModelTrainer(examples, input_columns) as trainer:
        trainer_model = trainer.fit([params])[params, ALL_ROWS]
    assert len(mllib_model.encoding) > 12_000
    assert trainer_model.objective == pytest.approx(mllib_model.objective, abs=1e-5)
    assert mllib_model.score(examples).where("prediction != int(code = '1')").isEmpty()


@pytest.mark.parametrize("age", [999_999, 19_850_101])
def test_validation_auc_is_robust_to_age_outlier(folded, age):
    is_first = col("passenger_id") == folded.first().passenger_id
    df = folded.withColumn("age", when(is_first, age).otherwise(col("age")))
    with MultiModelTrainer(df, INPUT_COLUMNS, folds=3) as trainer:
        models = trainer.fit(
            [Hyperparameters(1), Hyperparameters(10, 0.1, 0.01)], range(3)
        )
        trials = [(model, fold) for (_, fold), model in models.items()]
        aucs = trainer.roc_areas(trials)
    for (model, fold), auc in zip(trials, aucs):
        validation_df = model.score(df.where(col("fold") == fold)).select(
            "label", "raw_score"
        )
        assert auc == pytest.approx(
            brute_force.roc_area(*zip(*collect_tuples(validation_df))), abs=2e-4
        )


def test_split_holds_out_30_percent_and_assigns_folds_to_training_rows(spark, data_dir):
    split = survival.passenger_train_test_split(spark, data_dir).toPandas()
    expected = run_sql(survival_sql.LABELLED_PASSENGERS, data_dir).select(
        ["passenger_id", "label"]
    )
    assert sorted(zip(split.passenger_id, split.label)) == sorted(
        collect_tuples(expected)
    )
    assert split.is_test.mean() == pytest.approx(0.3, abs=0.02)
    assert list(split.fold.isna()) == list(split.is_test)
    fold_fractions = split.fold.value_counts(normalize=True).to_dict()
    assert fold_fractions == pytest.approx(dict.fromkeys(range(3), 1 / 3), abs=0.03)


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_input_yields_scores_but_no_coefficients(spark, tmp_path, label):
    rows = [(row[0], label, *row[2:]) for row in TABLES["passengers"]]
    folder = write_tables(tmp_path, passengers=rows)
    assert survival.survival_coefficients(spark, folder).isEmpty()
    assert survival.survival_penalty_path(spark, folder).isEmpty()
    scores = survival.survival_holdout_scores(spark, folder).where("is_test")
    assert {row.prediction for row in scores.collect()} == {label}
    best_params_df = survival.survival_grid_search(spark, folder).where("is_best")
    assert collect_tuples(best_params_df)[0][:4] == (*tuning.PARAM_GRID[0], 0.5)


def test_binned_auc_approximates_exact_auc(spark, folder):
    exact = {
        row[0]: row[1:]
        for row in collect_tuples(run_sql(survival_sql.FEATURE_ROC_AREAS, folder))
    }
    binned = {
        row[0]: row[1:]
        for row in collect_tuples(survival.approx_feature_roc_areas(spark, folder))
    }
    assert binned == {
        name: pytest.approx(exact[name], abs=0.005) for name in ("age", "fare")
    }
