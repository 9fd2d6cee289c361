"""The driver-side optimiser that runs between data scans when training multiple logistic models.

Every array has one row per model. This is the proximal L-BFGS method of Lee, Sun and Saunders
(2014): a step minimises a quadratic approximation of the loss plus the exact penalty. The Hessian
is approximated from recent gradients, so time and memory are linear in the number of features.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

LossAndGradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
Path = list[tuple[np.ndarray, float]]

_HISTORY_SIZE = 12
_OBJECTIVE_TOLERANCE = 1e-9
_STEP_TOLERANCE = 1e-9
_MAX_INNER_STEPS = 1_000


def minimise_objectives(
    loss_and_gradient_fn: LossAndGradientFn,
    initial_weights: np.ndarray,
    curvature: np.ndarray,
    l1: np.ndarray,
    l2: np.ndarray,
    max_steps: int,
) -> list[Path]:
    """Return each model's weights and objective at the start and after every accepted step.

    ``loss_and_gradient_fn(model_ids, weights)`` returns the loss and gradient of the given models.
    ``curvature`` scales each model's initial Hessian approximation, and ``l1`` and ``l2`` hold the
    per-weight penalties. A backtracking line search halves steps that do not reduce the objective.
    """
    paths: list[Path] = [[] for _ in initial_weights]
    histories = [deque(maxlen=_HISTORY_SIZE) for _ in initial_weights]
    last_gradient = np.zeros_like(initial_weights)
    candidates = dict(enumerate(initial_weights))
    while candidates:
        model_ids, weights = np.array(list(candidates)), np.array(
            list(candidates.values())
        )
        loss, gradient = loss_and_gradient_fn(model_ids, weights)
        objectives = loss + _elastic_net_penalty(weights, l1[model_ids], l2[model_ids])
        candidates, active = {}, []
        for i, model_id in enumerate(model_ids):
            path = paths[model_id]
            if path and not objectives[i] < path[-1][1]:
                if abs(weights[i] - path[-1][0]).max() > _STEP_TOLERANCE:
                    candidates[model_id] = (weights[i] + path[-1][0]) / 2
                continue
            if path:
                gradient_delta = gradient[i] - last_gradient[model_id]
                histories[model_id].append((weights[i] - path[-1][0], gradient_delta))
            path.append((weights[i], float(objectives[i])))
            last_gradient[model_id] = gradient[i]
            if len(path) <= max_steps:
                active.append(i)

        if active:
            model_ids, weights, gradient = (
                model_ids[active],
                weights[active],
                gradient[active],
            )
            hessians = _Hessians(
                [histories[m] for m in model_ids],
                curvature[model_ids],
                initial_weights.shape[1],
            )
            next_weights = _minimise_approximation(
                weights, gradient, hessians, l1[model_ids], l2[model_ids]
            )
            penalty, next_penalty = (
                _elastic_net_penalty(w, l1[model_ids], l2[model_ids])
                for w in (weights, next_weights)
            )
            unconverged = (
                penalty
                - next_penalty
                - (gradient * (next_weights - weights)).sum(axis=1)
                > _OBJECTIVE_TOLERANCE
            )
            candidates.update(zip(model_ids[unconverged], next_weights[unconverged]))
    return paths


class _Hessians:
    """L-BFGS Hessian approximations, each a scaled identity plus signed rank-one updates."""

    def __init__(
        self, histories: Sequence[deque], curvature: np.ndarray, n_weights: int
    ):
        self.scale = curvature[:, None]
        self.signs = np.tile([1.0, -1.0], _HISTORY_SIZE)
        self.vectors = np.zeros((len(histories), 2 * _HISTORY_SIZE, n_weights))
        for vectors, scale, history in zip(self.vectors, curvature, histories):
            for i, (step, gradient_delta) in enumerate(history):
                predicted_delta = (
                    scale * step + (self.signs * (vectors @ step)) @ vectors
                )
                if gradient_delta @ step > 1e-8 * (predicted_delta @ step) > 0:
                    vectors[2 * i] = gradient_delta / np.sqrt(gradient_delta @ step)
                    vectors[2 * i + 1] = predicted_delta / np.sqrt(
                        predicted_delta @ step
                    )

    def times(self, steps: np.ndarray) -> np.ndarray:
        projections = self.signs * np.einsum("mkw,mw->mk", self.vectors, steps)
        return self.scale * steps + np.einsum("mk,mkw->mw", projections, self.vectors)

    def largest_eigenvalues(self) -> np.ndarray:
        r_factor = np.linalg.qr(self.vectors.mT, mode="r")
        return self.scale + np.linalg.eigvalsh(r_factor * self.signs @ r_factor.mT)[
            :, -1:
        ].clip(0)


def _elastic_net_penalty(
    weights: np.ndarray, l1: np.ndarray, l2: np.ndarray
) -> np.ndarray:
    return (l1 * abs(weights) + l2 * weights**2 / 2).sum(axis=1)


def _minimise_approximation(
    weights: np.ndarray,
    gradient: np.ndarray,
    hessians: _Hessians,
    l1: np.ndarray,
    l2: np.ndarray,
) -> np.ndarray:
    """Solve the subproblem by accelerated proximal gradient descent with adaptive restart."""
    step_size = 1 / hessians.largest_eigenvalues()
    current = lookahead = weights
    momentum_steps = np.zeros_like(step_size)
    for _ in range(_MAX_INNER_STEPS):
        prox_input = lookahead - step_size * (
            gradient + hessians.times(lookahead - weights)
        )
        updated = (
            np.sign(prox_input)
            * np.maximum(abs(prox_input) - step_size * l1, 0)
            / (1 + step_size * l2)
        )
        if abs(updated - lookahead).max() < _STEP_TOLERANCE:
            break
        restart = ((lookahead - updated) * (updated - current)).sum(
            axis=1, keepdims=True
        ) > 0
        momentum_steps = np.where(restart, 0, momentum_steps + 1)
        current, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - current)
    return updated
