"""A linear-chain conditional random field over (position, tag, window) emission scores.

``transitions[a, b]`` is the score of a transition from tag ``a`` to tag ``b``.
"""

from __future__ import annotations

import numpy as np


def loss_and_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood of (position, window) ``tags`` by forward-backward.

    Returns the loss and its gradients with respect to ``emissions`` and ``transitions``.
    """
    scores = emissions.astype(float) - emissions.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions.astype(float))
    forward = np.empty_like(exp_scores)
    backward = np.ones_like(exp_scores)
    scales = np.empty((len(exp_scores), 1, exp_scores.shape[2]))
    for position, exp_score in enumerate(exp_scores):
        unscaled = (
            exp_score * (exp_transitions.T @ forward[position - 1])
            if position
            else exp_score
        )
        scales[position] = unscaled.sum(axis=0)
        forward[position] = unscaled / scales[position]
    exp_scores /= scales
    for position in reversed(range(len(exp_scores) - 1)):
        backward[position] = exp_transitions @ (
            exp_scores[position + 1] * backward[position + 1]
        )

    one_hot = (tags[:, None] == np.arange(len(transitions))[:, None]).astype(float)
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (one_hot * scores).sum()
        - (observed_counts * transitions).sum()
    )
    d_emissions = (forward * backward - one_hot).astype(emissions.dtype)
    return (
        loss,
        d_emissions,
        (expected_counts - observed_counts).astype(transitions.dtype),
    )


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the (position, window) tags with the highest total score."""
    best = emissions.copy()
    for position in range(1, len(best)):
        best[position] += (best[position - 1, :, None] + transitions[:, :, None]).max(
            axis=0
        )
    tags = [best[-1].argmax(axis=0)]
    for scores in best[-2::-1]:
        tags.append((scores + transitions.take(tags[-1], axis=1)).argmax(axis=0))
    return np.stack(tags[::-1])
