"""A linear-chain conditional random field (CRF), vectorised across sequences.

Tags follow the BIO scheme: 0 is outside, ``2 * k + 1`` begins a span of kind ``k`` and
``2 * k + 2`` continues it. Each token has one feature per feature set. A tag's emission score is
the sum of the feature weights of the token and its neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallymap.llm.texts import segment_positions

CONTEXT_WINDOW = 3
EPOCHS = 6
LEARNING_RATE = 0.3
REG_PARAM = 0.003

_INVALID_TRANSITION_SCORE = -1e4


class SequenceBatch(NamedTuple):
    """Token features for a batch of sequences, with indices for time-major traversal.

    Each time step lists longer sequences first, so those that continue always form a prefix.
    """

    features: np.ndarray
    order: np.ndarray
    steps: list[slice]

    @classmethod
    def of(cls, features: np.ndarray, lengths: np.ndarray) -> SequenceBatch:
        """Build a batch from ``features`` of shape (feature sets, tokens) and sequence ``lengths``."""
        longest_first = np.argsort(-lengths, kind="stable")
        positions = segment_positions(lengths[longest_first])
        starts = (np.cumsum(lengths) - lengths)[longest_first].repeat(
            lengths[longest_first]
        )
        bounds = np.cumsum(np.bincount(positions)).tolist()
        steps = [slice(start, stop) for start, stop in pairwise([0, *bounds])]
        return cls(
            features, (starts + positions)[np.argsort(positions, kind="stable")], steps
        )

    def around(self, values: np.ndarray) -> list[np.ndarray]:
        """Return ``values`` shifted by each offset in the context window, in time-major order."""
        offsets = range(-CONTEXT_WINDOW, CONTEXT_WINDOW + 1)
        return [
            values.take(self.order + offset, axis=-1, mode="wrap") for offset in offsets
        ]


class Crf(NamedTuple):
    """Emission ``weights`` by offset, feature and tag, and tag transition scores (``moves``).

    Each sequence starts with an implicit transition from the outside tag.
    """

    weights: np.ndarray
    moves: np.ndarray

    def scores(self, batch: SequenceBatch) -> np.ndarray:
        """Compute emission scores of shape (tokens, tags), in time-major order."""
        dims = [self.weights.shape[1]] * len(batch.features)
        distinct, codes = np.unique_inverse(np.ravel_multi_index(batch.features, dims))
        tables = self.weights[:, np.unravel_index(distinct, dims)].sum(axis=1)
        emissions = np.zeros((len(codes), len(self.moves)), self.weights.dtype)
        for table, neighbours in zip(tables, batch.around(codes)):
            emissions += table.take(neighbours, axis=0)
        return emissions

    def decode(self, batch: SequenceBatch) -> np.ndarray:
        """Return each token's tag on the highest-scoring path, using Viterbi decoding."""
        path_scores = self.scores(batch).T.copy()
        path_scores[:, batch.steps[0]] += self.moves[0, :, None]
        for prev_step, step in pairwise(batch.steps):
            candidates = (
                path_scores[:, None, _continuing_slice(prev_step, step)]
                + self.moves[:, :, None]
            )
            path_scores[:, step] += candidates.max(axis=0) - candidates[0, 0]

        path = np.empty(len(batch.order), np.intp)
        next_step = slice(0, 0)
        for step in reversed(batch.steps):
            path_scores[:, _continuing_slice(step, next_step)] += self.moves[
                :, path[next_step]
            ]
            path[step], next_step = path_scores[:, step].argmax(axis=0), step
        tags = np.empty_like(path)
        tags[batch.order] = path
        return tags

    def gradient(self, batch: SequenceBatch, tags: np.ndarray) -> Crf:
        """Compute the gradient of the true tags' negative log-likelihood using forward-backward."""
        emissions = self.scores(batch)
        transitions = np.exp(self.moves)
        tags = tags[batch.order]
        likelihoods = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        forward = likelihoods.copy()
        backward = np.ones_like(emissions)
        first_step = batch.steps[0]
        forward[first_step] = _normalise_rows(forward[first_step] * transitions[0])
        for prev_step, step in pairwise(batch.steps):
            forward[step] = _normalise_rows(
                forward[step]
                * (forward[_continuing_slice(prev_step, step)] @ transitions)
            )

        transition_grad = np.zeros_like(transitions)
        for step, prev_step in pairwise(reversed(batch.steps)):
            prev_tokens = _continuing_slice(prev_step, step)
            messages = likelihoods[step] * backward[step]
            messages /= (forward[prev_tokens] @ transitions * messages).sum(
                axis=1, keepdims=True
            )
            backward[prev_tokens] = messages @ transitions.T
            transition_grad += transitions * (forward[prev_tokens].T @ messages)
            np.subtract.at(transition_grad, (tags[prev_tokens], tags[step]), 1)

        errors = _normalise_rows(forward * backward) - np.eye(len(transitions))[tags]
        transition_grad[0] += errors[first_step].sum(axis=0)
        weight_grad = np.zeros_like(self.weights)
        for offset_grad, features in zip(weight_grad, batch.around(batch.features)):
            for indices in features[..., None] * len(transitions) + np.arange(
                len(transitions)
            ):
                offset_grad += np.bincount(
                    indices.ravel(), errors.ravel(), offset_grad.size
                ).reshape(offset_grad.shape)
        return Crf(weight_grad, transition_grad)


def train(
    batches: Sequence[tuple[SequenceBatch, np.ndarray]], n_features: int, n_kinds: int
) -> Crf:
    """Fit a CRF to labelled batches by maximising the L2-regularised likelihood with AdaGrad."""
    tags = np.arange(2 * n_kinds + 1)
    is_inside = (tags > 0) & (tags % 2 == 0)
    kinds = (tags + 1) // 2
    valid_transitions = ~is_inside | (kinds[:, None] == kinds)
    weights = np.zeros((2 * CONTEXT_WINDOW + 1, n_features, len(tags)))
    model = Crf(weights, np.where(valid_transitions, 0, _INVALID_TRANSITION_SCORE))
    accumulators = [np.full_like(param, 0.1) for param in model]
    for batch, true_tags in list(batches) * EPOCHS:
        for param, gradient, accumulator in zip(
            model, model.gradient(batch, true_tags), accumulators
        ):
            gradient += REG_PARAM * param
            accumulator += gradient**2
            param -= LEARNING_RATE * gradient / np.sqrt(accumulator)
        model.moves[~valid_transitions] = _INVALID_TRANSITION_SCORE
    return Crf(*(param.astype(np.float32) for param in model))


def _continuing_slice(step: slice, next_step: slice) -> slice:
    """Return the prefix of ``step`` whose sequences continue into ``next_step``."""
    return slice(step.start, step.start + next_step.stop - next_step.start)


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
