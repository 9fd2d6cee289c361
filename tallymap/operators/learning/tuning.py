"""Cross-validation of the logistic classifier. ``examples`` must have a ``fold`` column."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymap.functions.splits import N_FOLDS
from tallymap.operators.learning.joint_fit import ALL_ROWS, MultiModelTrainer
from tallymap.operators.learning.logistic import LogisticModel, Hyperparameters
from tallymap.session import create_small_dataframe

# Hyperparameter values to search. Ties go to the earliest combination in this order.
MAX_ITER_VALUES = (1, 5, 10, 20, 30)
REG_PARAMS = (0.01, 0.1, 1.0, 10.0, 100.0)
L1_RATIOS = (0.01, 0.5, 0.1, 1.0)

PARAM_GRID = tuple(
    Hyperparameters(*values)
    for values in product(MAX_ITER_VALUES, REG_PARAMS, L1_RATIOS)
)


@dataclass(frozen=True)
class GridSearchResult:
    """Mean validation ROC AUC per parameter set, the best set, and its model fitted on all rows."""

    mean_roc_areas: dict[Hyperparameters, float]
    best: Hyperparameters
    model: LogisticModel

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per parameter set, with the best flagged by ``is_best``."""
        return create_small_dataframe(
            spark,
            [
                (*params, auc, params == self.best)
                for params, auc in self.mean_roc_areas.items()
            ],
            "max_iterations int, penalty double, l1_share double, "
            "mean_roc_area double, is_best boolean",
        )


def grid_search(
    examples: DataFrame,
    input_cols: Sequence[str],
    param_grid: Sequence[Hyperparameters] = PARAM_GRID,
    folds: int = N_FOLDS,
) -> GridSearchResult:
    """Cross-validate every parameter set and return the scores and the best model.

    Each parameter set is also fitted on all examples in the same scans, avoiding a final refit.
    """
    trials = list(product(param_grid, range(folds)))
    with MultiModelTrainer(examples, input_cols, folds) as trainer:
        models = trainer.fit(param_grid, [*range(folds), ALL_ROWS])
        aucs = dict(
            zip(
                trials,
                trainer.roc_areas([(models[p, fold], fold) for p, fold in trials]),
            )
        )
    mean_aucs = {
        params: fmean(aucs[params, fold] for fold in range(folds))
        for params in param_grid
    }
    best_params = max(mean_aucs, key=mean_aucs.get)
    return GridSearchResult(mean_aucs, best_params, models[best_params, ALL_ROWS])


def predict_out_of_fold(
    examples: DataFrame,
    input_cols: Sequence[str],
    params: Hyperparameters = Hyperparameters(),
    folds: int = N_FOLDS,
) -> DataFrame:
    """Score every example with the model trained on the other folds."""
    with MultiModelTrainer(examples, input_cols, folds) as trainer:
        models = trainer.fit([params], range(folds))
    predictions = (
        model.score(examples.filter(col("fold") == fold))
        for (_, fold), model in models.items()
    )
    return reduce(DataFrame.union, predictions)
