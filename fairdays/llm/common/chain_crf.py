"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001).

Computation is vectorised across all sequences in a block, one time step per array operation.
Score and probability arrays have shape ``(num_labels, num_tokens)``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from fairdays.llm.common.arrays import (
    invert_permutation,
    lengths_to_offsets,
    concat_ranges,
)
from fairdays.llm.common.fitting import NUM_FEATURE_SLOTS, minimise_lbfgs


@dataclass(frozen=True)
class SparseFeatures:
    """Sparse binary features, computed once for each of ``size`` token types.

    Token ``i`` has type ``kinds[i]``. Each template is a pair of parallel arrays: token type ids
    and the slot of a feature that is active for each of them.
    """

    kinds: np.ndarray
    size: int
    templates: Sequence[tuple[np.ndarray, np.ndarray]]

    def add_scores(self, weights: np.ndarray, scores: np.ndarray) -> None:
        """Add the sum of each token's feature weights to ``scores`` in place, for every label."""
        for label_weights, label_scores in zip(weights, scores, strict=True):
            template_scores = (
                np.bincount(type_ids, label_weights[slots], self.size)
                for type_ids, slots in self.templates
            )
            label_scores += sum(template_scores)[self.kinds]

    def add_gradient(self, residuals: np.ndarray, gradient: np.ndarray) -> None:
        """Add each token's residual to the gradient of its features in place, for every label."""
        for label_residuals, label_gradient in zip(residuals, gradient, strict=True):
            type_residuals = np.bincount(self.kinds, label_residuals, self.size)
            for type_ids, slots in self.templates:
                label_gradient += np.bincount(
                    slots, type_residuals[type_ids], NUM_FEATURE_SLOTS
                )


class PackedSequences:
    """Sequences packed in time-major order: all first tokens, then all second tokens, and so on.

    Sequences are sorted longest first, so those active at a time step are a prefix of those
    active at the previous step.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        batch_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
        step_offsets = lengths_to_offsets(batch_sizes)
        self.places = step_offsets[concat_ranges(0, lengths)] + np.repeat(
            ranks, lengths
        )
        self.size = len(self.places)
        self.opening = slice(0, int(np.count_nonzero(lengths)))
        self._steps = np.column_stack(
            [step_offsets[:-2], step_offsets[1:-1], batch_sizes[1:]]
        )

    def arranged(self, values: np.ndarray) -> np.ndarray:
        """Reorder values from text order to packed order."""
        return values.take(invert_permutation(self.places), axis=-1)

    def steps(self, backwards: bool = False) -> Iterable[tuple[slice, slice]]:
        """Yield slices of the previous and current tokens for each time step after the first."""
        columns = (self._steps[::-1] if backwards else self._steps).T.tolist()
        for prev_start, curr_start, batch_size in zip(*columns, strict=True):
            yield slice(prev_start, prev_start + batch_size), slice(
                curr_start, curr_start + batch_size
            )

    def predecessors(self) -> np.ndarray:
        """Return the packed index of the previous token for each token after ``opening``."""
        return concat_ranges(self._steps[:, 0], self._steps[:, 2])


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with emission weights per (label, feature) and transition weights per label pair."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Sequence[SparseFeatures],
        sequences: PackedSequences,
        labels: np.ndarray,
        num_labels: int,
        ridge: float,
        iterations: int,
    ) -> ChainCrf:
        """Fit the model by maximising the L2-penalised conditional likelihood of ``labels``."""
        num_weights = num_labels * NUM_FEATURE_SLOTS
        one_hot = np.eye(num_labels)[:, sequences.arranged(labels)]
        prev = sequences.predecessors()
        curr = slice(sequences.opening.stop, None)
        transition_counts = one_hot[:, prev] @ one_hot[:, curr].T

        def unpack_params(params: np.ndarray) -> ChainCrf:
            return cls(
                *(
                    part.reshape(num_labels, -1)
                    for part in (params[:num_weights], params[num_weights:])
                )
            )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = unpack_params(params)
            gradient = np.zeros_like(params)
            scores = model._scores(features, sequences)
            exp_transitions = np.exp(model.transitions)
            potentials = np.exp(scores)
            forward, backward, scales = _forward_backward(
                potentials, exp_transitions, sequences
            )
            loss = (
                np.log(scales).sum()
                - (scores * one_hot).sum()
                - (model.transitions * transition_counts).sum()
            )

            gradient_view = unpack_params(gradient)
            weighted_backward = (potentials * backward / scales)[:, curr]
            gradient_view.transitions[:] = (
                exp_transitions * (forward[:, prev] @ weighted_backward.T)
                - transition_counts
            )
            residuals = (forward * backward - one_hot).take(sequences.places, axis=1)
            for group in features:
                group.add_gradient(residuals, gradient_view.weights)
            return loss, gradient

        return unpack_params(
            minimise_lbfgs(objective, num_weights + num_labels**2, ridge, iterations)
        )

    def marginals(
        self, features: Iterable[SparseFeatures], sequences: PackedSequences
    ) -> np.ndarray:
        """Return the marginal probability of each label at each token, given its sequence."""
        potentials = self._scores(features, sequences)
        np.exp(potentials, out=potentials)
        forward, backward, _ = _forward_backward(
            potentials, np.exp(self.transitions), sequences
        )
        forward *= backward
        return forward.take(sequences.places, axis=1)

    def viterbi(
        self, features: Iterable[SparseFeatures], sequences: PackedSequences
    ) -> np.ndarray:
        """Return each token's label on the most probable path through its sequence."""
        best_scores = self._scores(features, sequences)
        transitions = self.transitions[:, :, None]
        for prev, curr in sequences.steps():
            best_scores[:, curr] += (best_scores[:, None, prev] + transitions).max(
                axis=0
            )
        labels = best_scores.argmax(axis=0)
        for prev, curr in sequences.steps(backwards=True):
            labels[prev] = (
                best_scores[:, prev] + self.transitions[:, labels[curr]]
            ).argmax(axis=0)
        return labels[sequences.places]

    def _scores(
        self, features: Iterable[SparseFeatures], sequences: PackedSequences
    ) -> np.ndarray:
        scores = np.zeros((len(self.weights), sequences.size))
        for group in features:
            group.add_scores(self.weights, scores)
        scores -= scores.max(axis=0)
        return sequences.arranged(scores)


def _forward_backward(
    potentials: np.ndarray, exp_transitions: np.ndarray, sequences: PackedSequences
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return forward and backward messages, rescaled per token to avoid underflow, and the scales."""
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    exp_transitions_t = exp_transitions.T.copy()
    scales = forward.sum(axis=0)
    forward[:, sequences.opening] /= scales[sequences.opening]
    for prev, curr in sequences.steps():
        message = exp_transitions_t.dot(forward[:, prev])
        message *= potentials[:, curr]
        scales[curr] = scale = np.add.reduce(message)
        forward[:, curr] = message / scale
    scaled_potentials = potentials / scales
    for prev, curr in sequences.steps(backwards=True):
        backward[:, prev] = exp_transitions.dot(
            scaled_potentials[:, curr] * backward[:, curr]
        )
    return forward, backward, scales
