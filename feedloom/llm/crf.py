"""A binary linear-chain conditional random field, vectorised over many chains (Lafferty et al., 2001).

The score of a labelling is the sum of ``features @ weights`` over its positive items, minus ``coupling`` for each
label change. With two labels, each forward and backward message is a single log-odds value.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from feedloom.llm.arrays import lengths_to_offsets, ranges

# Chains are split into blocks of this many items, and the scan is vectorised across blocks.
BLOCK_ITEMS = 512

_FINITE_DIFFERENCE_STEP = 1e-4
_MIN_PROBABILITY = 1e-4


class Chains:
    """A batch of concatenated chains with the given ``lengths``. Each chain must have at least one item."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.starts = lengths_to_offsets(lengths)[:-1]

    def marginals(self, scores: np.ndarray, coupling: float) -> np.ndarray:
        """Compute each item's marginal probability of the positive label with the forward-backward algorithm."""
        backward = _forward_messages(scores[::-1], self.lengths[::-1], coupling)[::-1]
        return 0.5 + 0.5 * np.tanh(
            (_forward_messages(scores, self.lengths, coupling) + scores + backward) / 2
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)

    def shares(self, sizes: np.ndarray) -> np.ndarray:
        """Return each item's size as a fraction of its chain's total size."""
        return sizes / np.repeat(self.totals(sizes), self.lengths)


def _forward_messages(
    scores: np.ndarray, lengths: np.ndarray, coupling: float
) -> np.ndarray:
    """Compute each item's forward message: the log-odds contributed by all preceding items in its chain.

    Each block acts on its incoming message as a 2 x 2 transfer matrix. These matrices are computed first and used to
    propagate messages between blocks, so a chain of a million items takes only a few thousand steps.
    """
    n_blocks = -(-lengths // BLOCK_ITEMS)
    block_indices = ranges(np.zeros_like(n_blocks), n_blocks)
    starts = (
        np.repeat(lengths_to_offsets(lengths)[:-1], n_blocks)
        + block_indices * BLOCK_ITEMS
    )
    sizes = np.minimum(
        np.repeat(lengths, n_blocks) - block_indices * BLOCK_ITEMS, BLOCK_ITEMS
    )
    messages = np.zeros_like(scores)

    boundaries = starts[block_indices > 0]
    boundary_block_indices = block_indices[block_indices > 0]
    # Log-space transfer matrices, indexed by [label of the block's first item, label of the item after it ends, block].
    log_transfer = np.where(
        np.eye(2, dtype=bool)[:, :, None], np.zeros(len(boundaries)), -np.inf
    )
    for step in range(BLOCK_ITEMS if len(boundaries) else 0):
        log_transfer[:, 1] += scores[boundaries - BLOCK_ITEMS + step]
        log_transfer = np.logaddexp(log_transfer, log_transfer[:, ::-1] - coupling)
    for block_index in range(1, block_indices.max(initial=0) + 1):
        idx = np.flatnonzero(boundary_block_indices == block_index)
        log_neg, log_pos = np.logaddexp(
            log_transfer[0][:, idx],
            log_transfer[1][:, idx] + messages[boundaries[idx] - BLOCK_ITEMS],
        )
        messages[boundaries[idx]] = log_pos - log_neg

    for step in range(1, sizes.max(initial=0)):
        starts = starts[sizes > step]
        sizes = sizes[sizes > step]
        log_odds = messages[starts + step - 1] + scores[starts + step - 1]
        messages[starts + step] = np.logaddexp(log_odds, -coupling) - np.logaddexp(
            log_odds - coupling, 0
        )
    return messages


@dataclass(frozen=True)
class ChainModel:
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, features: Iterable[np.ndarray], chains: Chains) -> np.ndarray:
        """Compute item marginals from consecutive chunks of ``features``, reducing each to one score per item."""
        scores = np.concatenate(
            [np.einsum("ij,j", chunk, self.weights) for chunk in features]
        )
        return chains.marginals(scores + self.bias, self.coupling)


def loss_and_gradient(
    parameters: np.ndarray,
    features: np.ndarray,
    chains: Chains,
    item_weights: np.ndarray,
    labels: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the log loss of the chain labels and its gradient with respect to ``parameters``, (*weights, coupling).

    A chain's predicted probability is the sum of its item marginals, weighted by ``item_weights``. The marginals are
    the gradient of the log partition function, so their Jacobian is symmetric and one extra pass with perturbed
    scores gives the gradient for all items (Domke, "Implicit differentiation by perturbation", 2010).
    """
    scores = np.einsum("ij,j", features, parameters[:-1])
    coupling = parameters[-1]
    marginals = chains.marginals(scores, coupling)
    chain_probs = chains.totals(item_weights * marginals)
    likelihood = np.where(labels, chain_probs, 1 - chain_probs) + _MIN_PROBABILITY
    prob_grad = np.repeat(
        np.where(labels, -1, 1) / likelihood / len(labels), chains.lengths
    )
    score_grad = (
        prob_grad
        * (
            chains.marginals(scores + _FINITE_DIFFERENCE_STEP * item_weights, coupling)
            - marginals
        )
        / _FINITE_DIFFERENCE_STEP
    )
    coupling_grad = (
        np.sum(
            prob_grad
            * item_weights
            * (chains.marginals(scores, coupling + _FINITE_DIFFERENCE_STEP) - marginals)
        )
        / _FINITE_DIFFERENCE_STEP
    )
    return -np.log(likelihood).mean(), np.append(
        np.einsum("i,ij", score_grad, features), coupling_grad
    )


def fit_chain_model(
    features: np.ndarray,
    chains: Chains,
    sizes: np.ndarray,
    labels: np.ndarray,
    l2: float = 1e-4,
    steps: int = 120,
) -> ChainModel:
    """Fit to one label per chain using Adam. Item labels are latent: a positive chain may contain negative items."""
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.05
    scaled_features = np.column_stack(
        [(features - mean) / scale, np.ones(len(features))]
    )
    item_weights = chains.shares(sizes)
    parameters = np.append(np.zeros(scaled_features.shape[1]), 1.0)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, steps + 1):
        gradient = (
            loss_and_gradient(
                parameters, scaled_features, chains, item_weights, labels
            )[1]
            + l2 * parameters
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        bias_correction = 1 - 0.9**step
        parameters -= (
            0.2
            * (1 - (step - 1) / steps)
            * first_moment
            / bias_correction
            / (np.sqrt(second_moment / bias_correction) + 1e-8)
        )
    weights = parameters[:-2] / scale
    return ChainModel(
        weights, float(parameters[-2] - mean @ weights), float(parameters[-1])
    )
