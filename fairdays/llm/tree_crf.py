"""A tree-structured conditional random field with exact sum-product inference.

Each node's features define a potential for every (parent state, node state) pair.
Message passing is vectorised over all nodes at the same depth, across all trees in a batch.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np

from fairdays.llm.common.arrays import lengths_to_offsets, stable_argsort
from fairdays.llm.common.fitting import NUM_FEATURE_SLOTS, minimise_lbfgs


class TreeBatch:
    """Tree nodes grouped by depth, roots first. Roots have a virtual parent in state 0."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray) -> None:
        self.parents = parents
        level_offsets = lengths_to_offsets(np.bincount(depths))[1:-1]
        self.roots, *self.levels = np.split(stable_argsort(depths), level_offsets)

    def sums_below(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node and its descendants."""
        sums = values.astype(np.int64)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def sums_above(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node and its ancestors."""
        sums = values.astype(np.int64)
        for level in self.levels:
            sums[level] += sums[self.parents[level]]
        return sums

    def sum_product(self, log_potentials: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the pairwise marginals and log Z, both from one upward and one downward pass.

        The log potentials and the marginals are indexed by (node, parent state, node state).
        """
        incoming = np.zeros(log_potentials.shape[:2])
        conditionals = np.empty_like(log_potentials)

        def compute_upward_messages(level: np.ndarray) -> np.ndarray:
            scores = log_potentials[level] + incoming[level, None, :]
            max_score = reduce(np.maximum, np.moveaxis(scores, 2, 0))
            scores = np.exp(scores - max_score[:, :, None])
            total = np.einsum("nps->np", scores)
            conditionals[level] = scores / total[:, :, None]
            return max_score + np.log(total)

        for level in reversed(self.levels):
            np.add.at(incoming, self.parents[level], compute_upward_messages(level))
        log_partition = compute_upward_messages(self.roots)[:, 0].sum()

        # Downward pass: the joint marginal is the child's conditional times the parent's marginal.
        joint = conditionals
        joint[self.roots, 1:] = 0
        for level in self.levels:
            joint[level] *= np.einsum("nps->ns", joint[self.parents[level]])[:, :, None]
        return joint, log_partition


@dataclass(frozen=True)
class TreeCrf:
    """A tree CRF with weights indexed by (feature, parent state, node state).

    The ``slots`` argument of each method has one row per feature template.
    """

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        slots: np.ndarray,
        trees: TreeBatch,
        states: np.ndarray,
        num_states: int,
        ridge: float,
        iterations: int,
    ) -> TreeCrf:
        """Maximise the regularised conditional likelihood of the nodes' ``states``.

        Each weight is the sum of a parent-specific parameter and one shared by all parent states,
        so a feature generalises to parent states it was never observed with.
        """
        patterns, pattern_ids = np.unique(slots, axis=1, return_inverse=True)
        active_slots, features = np.unique(patterns, return_inverse=True)
        targets = np.zeros((len(states), num_states, num_states))
        targets[
            np.arange(len(states)), states[trees.parents] * (trees.parents >= 0), states
        ] = 1

        def unpack_weights(flat_params: np.ndarray) -> np.ndarray:
            params = flat_params.reshape(len(active_slots), num_states + 1, num_states)
            return params[:, :-1] + params[:, -1:]

        def objective(flat_params: np.ndarray) -> tuple[float, np.ndarray]:
            log_potentials = unpack_weights(flat_params)[features].sum(axis=0)[
                pattern_ids
            ]
            joint, log_partition = trees.sum_product(log_potentials)
            weight_grads = [
                np.bincount(
                    features.ravel(),
                    np.tile(np.bincount(pattern_ids, residual), len(slots)),
                )
                for residual in (joint - targets).reshape(len(states), -1).T
            ]
            weight_grads = np.transpose(weight_grads).reshape(
                -1, num_states, num_states
            )
            gradient = np.concatenate(
                [weight_grads, weight_grads.sum(axis=1, keepdims=True)], axis=1
            )
            return log_partition - (log_potentials * targets).sum(), gradient.ravel()

        num_params = len(active_slots) * (num_states + 1) * num_states
        weights = np.zeros((NUM_FEATURE_SLOTS, num_states, num_states), np.float32)
        weights[active_slots] = unpack_weights(
            minimise_lbfgs(objective, num_params, ridge, iterations)
        )
        return cls(weights)

    def marginals(self, slots: np.ndarray, trees: TreeBatch) -> np.ndarray:
        """Return the marginal probability of each state at each node, given its whole tree."""
        log_potentials = sum(self.weights[row].astype(np.float64) for row in slots)
        return trees.sum_product(log_potentials)[0].sum(axis=1)
