"""Train and validate many logistic regression models using shared scans of the data.

``CrossValidator`` scans the data once per iteration, parameter set and fold, which is thousands of
scans for a grid of 100. Here one scan aggregates the loss and gradient of all models, and
parameter sets that differ only in their iteration limit share one optimiser run. The same solver
is used for any number of features, and it converges to the same minimum as :func:`fit_logistic`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, var_pop

from tallymap.functions.splits import uniform
from tallymap.operators.learning import quasi_newton
from tallymap.operators.learning.features import (
    Encoding,
    fit_encodings,
    with_sparse_vector,
)
from tallymap.operators.learning.logistic import LogisticModel, Hyperparameters

# A training set is identified by its held-out fold. This sentinel means no fold is held out.
ALL_ROWS = -1
ROC_BINS = 2_000

_ROWS_PER_BLOCK = 1_024


class _Moments(NamedTuple):
    n_rows: int
    positive_share: float
    means: np.ndarray
    deviations: np.ndarray


class _InstanceBlock(NamedTuple):
    """A block of examples: numeric features, plus the active slot of each categorical column.

    Numeric features occupy the first slots. The features are followed by a "no indicator" slot,
    whose weight is always 0, and then by the intercept.
    """

    fold: np.ndarray
    label: np.ndarray
    numbers: np.ndarray
    indicators: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return log-odds of shape (rows, models), given ``weights`` of shape (slots, models)."""
        numeric_margins = self.numbers @ weights[: self.numbers.shape[1]] + weights[-1]
        return sum((weights[slots] for slots in self.indicators.T), numeric_margins)


class MultiModelTrainer:
    """Fits multiple models to encoded examples, which are cached within a ``with`` block.

    If ``folds`` is not 0 the examples need a ``fold`` column. Every training set gets its own
    encoding and scaling, which prevents data leakage from the held-out fold.
    """

    def __init__(self, examples: DataFrame, input_cols: Sequence[str], folds: int = 0):
        examples = examples if folds else examples.withColumn("fold", lit(0))
        training_sets = [ALL_ROWS, *range(folds)]
        encodings = fit_encodings(
            examples, input_cols, [col("fold") != i for i in training_sets]
        )
        self._encodings = dict(zip(training_sets, encodings))
        features = dict.fromkeys(
            feature for encoding in encodings for feature in encoding
        )
        features = tuple(
            sorted(features, key=lambda feature: feature.category is not None)
        )
        self._slots = {feature: slot for slot, feature in enumerate(features)}
        self._n_numbers = sum(feature.category is None for feature in features)
        self._width = len(features) + 2
        n_entries = len({feature.column for feature in features})
        self._matrix = with_sparse_vector(examples, features).selectExpr(
            "fold",
            "label",
            *(f"entries[{i}].value AS x{i}" for i in range(self._n_numbers)),
            *(
                f"nvl(entries[{i}].label, {len(features)}) AS x{i}"
                for i in range(self._n_numbers, n_entries)
            ),
        )
        self._moments = self._measure()

    def __enter__(self) -> MultiModelTrainer:
        self._matrix.persist()
        return self

    def __exit__(self, *_) -> None:
        self._matrix.unpersist()

    def fit(
        self,
        param_grid: Sequence[Hyperparameters],
        training_sets: Sequence[int] = (ALL_ROWS,),
    ) -> dict[tuple[Hyperparameters, int], LogisticModel]:
        """Fit a model for every parameter set on every training set."""
        trials = list(product(param_grid, training_sets))
        runs = list(
            dict.fromkeys((held_out, p.penalty, p.l1_share) for p, held_out in trials)
        )
        max_steps = max(params.max_iterations for params in param_grid)
        paths = dict(zip(runs, self._descend(runs, max_steps)))
        models = {}
        for params, held_out in trials:
            steps = paths[held_out, params.penalty, params.l1_share][
                : params.max_iterations + 1
            ]
            models[params, held_out] = self._model(held_out, *steps[-1])
        return models

    def roc_areas(self, trials: Sequence[tuple[LogisticModel, int]]) -> list[float]:
        """Return each model's ROC AUC on the given fold, or 0.5 if the fold lacks either class.

        All rows are counted, in bins whose edges lie between the scores of a sample. Each bin
        therefore holds about 1 / ``ROC_BINS`` of the distinct rows, regardless of outliers.
        """
        unique_trials = list(dict.fromkeys(trials))
        weights = np.zeros((self._width, len(unique_trials)))
        for i, (model, _) in enumerate(unique_trials):
            weights[self._slots_of(model.encoding), i] = model.coefficients
        inputs = self._matrix.withColumns({"fold": lit(0), "label": lit(0)}).distinct()
        sample = (
            inputs.orderBy(uniform(inputs.columns, "bins")).limit(ROC_BINS).toArrow()
        )
        unique_scores = map(
            np.unique, _build_block(sample, self._n_numbers).margins(weights).T
        )
        bin_edges = [(scores[:-1] + scores[1:]) / 2 for scores in unique_scores]
        accumulate = partial(
            _accumulate_bin_counts,
            weights,
            bin_edges,
            [fold for _, fold in unique_trials],
        )
        counts = np.rint(
            self._sum_over_rows(accumulate, len(unique_trials), 2 * ROC_BINS)
        )

        negative, positive = np.hsplit(counts, 2)
        concordant = (positive * (negative.cumsum(axis=1) - negative / 2)).sum(axis=1)
        n_pairs = positive.sum(axis=1) * negative.sum(axis=1)
        aucs = dict(
            zip(
                unique_trials,
                np.where(n_pairs, concordant / np.maximum(n_pairs, 1), 0.5).tolist(),
            )
        )
        return [aucs[trial] for trial in trials]

    def _descend(
        self, runs: Sequence[tuple[int, float, float]], max_steps: int
    ) -> list[quasi_newton.Path]:
        """Optimise each (training set, penalty, L1 ratio), starting from the intercept-only model.

        The weights apply to features standardised on the corresponding training set.
        """
        left_out, penalty, l1_ratio = map(np.array, zip(*runs))
        means, inv_stddevs = map(np.array, zip(*map(self._standard_units, left_out)))
        n_rows = np.array(
            [[max(self._moments[held_out].n_rows, 1)] for held_out in left_out]
        )
        prior = np.clip(
            [self._moments[i].positive_share for i in left_out], 1e-15, 1 - 1e-15
        )

        def compute_loss_and_gradient(
            model_ids: np.ndarray, weights: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            unscaled = _unscale_weights(
                weights, means[model_ids], inv_stddevs[model_ids]
            )
            accumulate = partial(
                _accumulate_gradient_and_loss, unscaled.T.copy(), left_out[model_ids]
            )
            averages = (
                self._sum_over_rows(accumulate, len(model_ids), self._width + 1)
                / n_rows[model_ids]
            )
            gradient = averages[:, :-1]
            intercept_gradient = averages[:, -2:-1]
            loss = averages[:, -1]
            return (
                loss,
                (gradient - means[model_ids] * intercept_gradient)
                * inv_stddevs[model_ids],
            )

        initial_weights = np.zeros_like(means)
        is_penalised = np.arange(self._width) < self._width - 1
        initial_weights[:, -1] = np.log(prior / (1 - prior))
        l1, l2 = (
            np.outer(penalty * ratio, is_penalised)
            for ratio in (l1_ratio, 1 - l1_ratio)
        )
        return quasi_newton.minimise_objectives(
            compute_loss_and_gradient,
            initial_weights,
            prior * (1 - prior),
            l1,
            l2,
            max_steps,
        )

    def _standard_units(self, held_out: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each slot's mean and 1 / stddev. Both are 0 for absent or constant features."""
        means, inv_stddevs = np.zeros((2, self._width))
        slots = self._slots_of(self._encodings[held_out])
        moments = self._moments[held_out]
        slots = slots[moments.deviations[slots] > 0]
        means[slots], inv_stddevs[slots] = (
            moments.means[slots],
            1 / moments.deviations[slots],
        )
        inv_stddevs[-1] = 1
        return means, inv_stddevs

    def _sum_over_rows(
        self,
        accumulate: Callable[[np.ndarray, _InstanceBlock], None],
        n_models: int,
        width: int,
    ) -> np.ndarray:
        """Aggregate a vector per model in one scan: ``accumulate`` per partition, then sum."""
        n_numeric = self._n_numbers

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((n_models, width))
            for batch in batches:
                for start in range(0, len(batch), _ROWS_PER_BLOCK):
                    accumulate(
                        sums,
                        _build_block(batch.slice(start, _ROWS_PER_BLOCK), n_numeric),
                    )
            yield pa.record_batch({"model": np.arange(n_models), "sums": list(sums)})

        totals = (
            self._matrix.mapInArrow(sum_partition, "model bigint, sums array<double>")
            .groupBy("model")
            .agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
        )
        return np.stack(totals.toArrow().sort_by("model")["sums"].to_numpy())

    def _model(
        self, held_out: int, weights: np.ndarray, objective: float
    ) -> LogisticModel:
        unscaled = _unscale_weights(weights, *self._standard_units(held_out))
        slots = self._slots_of(self._encodings[held_out])
        return LogisticModel(
            self._encodings[held_out],
            tuple(unscaled[slots].tolist()),
            tuple(self._moments[held_out].deviations[slots].tolist()),
            float(unscaled[-1]),
            objective,
        )

    def _slots_of(self, encoding: Encoding) -> np.ndarray:
        return np.array([self._slots[feature] for feature in encoding], int)

    def _measure(self) -> dict[int, _Moments]:
        """Compute the moments of every training set from a single aggregation by fold and slot."""
        entries = [
            f"{i}, {name}" if i < self._n_numbers else f"{name}, 1D"
            for i, name in enumerate(self._matrix.columns[2:])
        ]
        entries.append(f"{self._width - 1}, double(label)")
        stack_expr = f"stack({len(entries)}, {', '.join(entries)}) AS (slot, value)"
        group_stats = (
            self._matrix.selectExpr("fold", stack_expr)
            .groupBy("fold", "slot")
            .agg(
                count("*"),
                avg("value"),
                var_pop("value"),
                F.min("value"),
                F.max("value"),
            )
            .toArrow()
            .sort_by("fold")
        )
        fold, *columns = (column.to_numpy() for column in group_stats.columns)
        return {
            held_out: _merge_moments(
                self._width, *(column[fold != held_out] for column in columns)
            )
            for held_out in self._encodings
        }


def _build_block(batch: pa.RecordBatch | pa.Table, n_numeric: int) -> _InstanceBlock:
    values = np.column_stack(batch.columns).astype(float)
    fold, label, numeric_features, indicators = np.hsplit(values, [1, 2, 2 + n_numeric])
    return _InstanceBlock(fold, label, numeric_features, indicators.astype(int))


def _unscale_weights(
    weights: np.ndarray, means: np.ndarray, inv_stddevs: np.ndarray
) -> np.ndarray:
    unscaled = weights * inv_stddevs
    unscaled[..., -1] -= (unscaled * means).sum(axis=-1)
    return unscaled


def _accumulate_gradient_and_loss(
    weights: np.ndarray, left_out: np.ndarray, sums: np.ndarray, block: _InstanceBlock
) -> None:
    """Add each model's log-loss gradient to ``sums`` in place, with the loss in the last column."""
    margin = block.margins(weights)
    train_mask = block.fold != left_out
    exp_term = np.exp(-abs(margin))
    residuals = (
        np.where(margin > 0, 1, exp_term) / (1 + exp_term) - block.label
    ) * train_mask
    loss = np.maximum(margin, 0) + np.log1p(exp_term) - block.label * margin
    sums[:, : block.numbers.shape[1]] += residuals.T @ block.numbers
    for slots in block.indicators.T:
        sort_order = np.argsort(slots)
        unique_slots, offsets = np.unique(slots[sort_order], return_index=True)
        sums[:, unique_slots] += np.add.reduceat(residuals[sort_order], offsets).T
    sums[:, -2] += residuals.sum(axis=0)
    sums[:, -1] += (loss * train_mask).sum(axis=0)


def _accumulate_bin_counts(
    weights: np.ndarray,
    cuts: Sequence[np.ndarray],
    folds: Sequence[int],
    counts: np.ndarray,
    block: _InstanceBlock,
) -> None:
    """Count the rows of each model's fold by label and score bin, updating ``counts`` in place."""
    label_offsets = ROC_BINS * block.label.ravel().astype(int)
    for histogram, scores, bin_edges, fold in zip(
        counts, block.margins(weights).T, cuts, folds
    ):
        in_fold = block.fold.ravel() == fold
        np.add.at(
            histogram,
            label_offsets[in_fold] + np.searchsorted(bin_edges, scores[in_fold]),
            1.0,
        )


def _merge_moments(
    width: int, slot: np.ndarray, n: np.ndarray, *statistics: np.ndarray
) -> _Moments:
    """Merge per-group statistics into per-slot moments, treating missing entries as zeros."""
    mean, variance, group_min, group_max = statistics
    if not np.isfinite(variance).all():
        raise ValueError("The classifier's inputs must be finite")
    n_entries = np.bincount(slot, n, width)
    n_rows = int(n_entries[-1])
    slot_min = np.full(width, np.inf)
    slot_max = np.full(width, -np.inf)
    np.minimum.at(slot_min, slot, group_min)
    np.maximum.at(slot_max, slot, group_max)
    means = np.bincount(slot, n * mean, width) / max(n_rows, 1)
    sum_sq = np.bincount(slot, n * (variance + (mean - means[slot]) ** 2), width)
    stddevs = np.sqrt((sum_sq + (n_rows - n_entries) * means**2) / max(n_rows - 1, 1))
    stddevs[(slot_min == slot_max) & (n_entries == n_rows)] = 0
    return _Moments(n_rows, means[-1] if n_rows else 0.5, means, stddevs)
