"""A batched linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001).

The tokens of all chains are concatenated. `emissions` has one row per token and one column per tag.
`transitions[a, b]` scores tag `b` following tag `a`, and its last row holds the start scores.
"""

from itertools import pairwise

import numpy as np


class Chains:
    """A time-major token layout, with the longest chains first so that each time step is a contiguous slice."""

    def __init__(self, starts: np.ndarray, n_tokens: int) -> None:
        lengths = np.diff(starts, append=n_tokens)
        batch_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
        offsets = np.append(0, np.cumsum(batch_sizes))
        step = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        self.order = (
            starts[np.argsort(-lengths, kind="stable")][
                np.arange(n_tokens) - offsets[step]
            ]
            + step
        )
        self.first, *later_steps = (slice(*pair) for pair in pairwise(offsets.tolist()))
        # (previous, current) slice pairs, with the previous step restricted to the chains that continue.
        self.moves = [
            (slice(prev.start, prev.start + curr.stop - curr.start), curr)
            for prev, curr in pairwise([self.first, *later_steps])
        ]

    def restored(self, time_major: np.ndarray) -> np.ndarray:
        """Restore time-major values to the original token order."""
        values = np.empty_like(time_major)
        values[self.order] = time_major
        return values


def viterbi(
    chains: Chains, emissions: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return each token's tag on the highest-scoring path through its chain."""
    scores = np.ascontiguousarray(emissions.take(chains.order, axis=0).T)
    scores[:, chains.first] += transitions[-1, :, None]
    for prev, curr in chains.moves:
        scores[:, curr] += (scores[:, None, prev] + transitions[:-1, :, None]).max(
            axis=0
        )
    tags = scores.argmax(axis=0)
    for prev, curr in reversed(chains.moves):
        tags[prev] = (
            scores[:, prev] + transitions[:-1].take(tags[curr], axis=1)
        ).argmax(axis=0)
    return chains.restored(tags)


def negative_log_likelihood(
    chains: Chains, emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss of the true tags and its emission and transition gradients using forward-backward."""
    scores = emissions[chains.order]
    tags = tags[chains.order]
    scores[chains.first] += transitions[-1]
    scores -= scores.max(axis=1, keepdims=True)
    potentials = np.exp(scores)
    exp_trans = np.exp(transitions[:-1])

    forward = potentials.copy()
    scale = potentials.sum(axis=1, keepdims=True)
    forward[chains.first] /= scale[chains.first]
    for prev, curr in chains.moves:
        forward[curr] *= forward[prev] @ exp_trans
        scale[curr] = forward[curr].sum(axis=1, keepdims=True)
        forward[curr] /= scale[curr]

    backward = np.ones_like(forward)
    expected = np.zeros_like(exp_trans)
    observed = np.zeros_like(exp_trans)
    for prev, curr in reversed(chains.moves):
        message = potentials[curr] * backward[curr] / scale[curr]
        backward[prev] = message @ exp_trans.T
        expected += exp_trans * (forward[prev].T @ message)
        np.add.at(observed, (tags[prev], tags[curr]), 1)

    true_indices = np.arange(len(tags)), tags
    residuals = forward * backward
    residuals[true_indices] -= 1
    loss = (
        np.log(scale).sum()
        - scores[true_indices].sum()
        - np.vdot(observed, transitions[:-1])
    )
    return (
        loss,
        chains.restored(residuals),
        np.vstack([expected - observed, residuals[chains.first].sum(axis=0)]),
    )
