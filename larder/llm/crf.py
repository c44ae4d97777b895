"""Batched inference in a linear-chain conditional random field (CRF) over variable-length sequences."""

import numpy as np

from larder.llm.arrays import start_offsets

# Message passing starts at this stride, so that one long sequence vectorises as well as many short ones.
_SEGMENT_LENGTH = 32

# Relative tolerance for message convergence, in multiples of machine epsilon.
_ROUNDINGS = 64


def _forward_messages(
    potentials: np.ndarray, is_first: np.ndarray, transition_potentials: np.ndarray
) -> np.ndarray:
    """Compute the unnormalised forward message into each position from the earlier positions of its sequence.

    All segments are processed in parallel, each starting from a uniform message. Each pass then continues into
    the following segments and updates their messages until it reaches one that has already converged.
    """
    messages = np.ones_like(potentials)
    tolerance = _ROUNDINGS * np.finfo(potentials.dtype).eps
    positions = np.arange(1, len(is_first), _SEGMENT_LENGTH)
    n_steps = 0
    while len(positions):
        beliefs = messages.take(positions - 1, axis=1) * potentials.take(
            positions - 1, axis=1
        )
        updated = np.where(
            is_first[positions],
            1,
            transition_potentials.T @ (beliefs / beliefs.sum(axis=0)),
        )
        is_active = positions + 1 < len(is_first)
        if n_steps >= _SEGMENT_LENGTH:
            is_active &= (
                np.abs(updated - messages.take(positions, axis=1)) > tolerance * updated
            ).any(axis=0)
        messages[:, positions] = updated
        positions = positions[is_active] + 1
        n_steps = n_steps + 1
    return messages


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities at each position and the expected transition counts.

    ``scores[label, position]`` covers concatenated sequences of the given ``lengths``, and
    ``transitions[a, b]`` scores label b following label a. Sequences may be empty.
    """
    potentials = np.exp(scores - scores.max(axis=0))
    transition_potentials = np.exp(transitions - transitions.max())
    is_first = np.zeros(scores.shape[1], bool)
    is_first[start_offsets(lengths)[lengths > 0]] = True
    is_last = np.roll(is_first, -1)

    forward_messages = _forward_messages(potentials, is_first, transition_potentials)
    backward_messages = _forward_messages(
        potentials[:, ::-1].copy(), is_last[::-1], transition_potentials.T
    )[:, ::-1]
    forward = forward_messages * potentials
    backward = backward_messages * potentials
    forward /= forward.sum(axis=0)
    backward /= (forward_messages * backward).sum(axis=0)
    pair_weights = np.einsum(
        "ap,bp->ab", forward[:, :-1], backward[:, 1:] * ~is_first[1:]
    )
    return forward_messages * backward, pair_weights * transition_potentials
