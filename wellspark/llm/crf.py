"""Batched inference for a linear-chain conditional random field (CRF)."""

import numpy as np

from wellspark.llm.arrays import concat_ranges

BLOCK_STEPS = 96


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-position label marginals and expected transition counts.

    Args:
        scores: Emission scores, with one row per position and all sequences concatenated.
        lengths: Length of each sequence.
        transitions: Transition scores, indexed by ``[from_label, to_label]``.
    """
    scores_by_label = np.ascontiguousarray(scores.T)
    emission_weights = np.exp(scores_by_label - scores_by_label.max(axis=0))
    transition_weights = np.exp(transitions - transitions.max()).astype(scores.dtype)
    is_first = concat_ranges(0, lengths) == 0
    is_last = np.roll(is_first, -1)

    forward_messages = _compute_messages(emission_weights, is_first, transition_weights)
    backward_messages = _compute_messages(
        emission_weights[:, ::-1], is_last[::-1], transition_weights.T
    )[:, ::-1]
    alpha = forward_messages * emission_weights
    marginals = alpha * backward_messages
    marginals /= marginals.sum(axis=0)
    posterior_ratio = (
        marginals[:, 1:] / (transition_weights.T @ alpha[:, :-1]) * ~is_first[1:]
    )
    return marginals.T, transition_weights * (alpha[:, :-1] @ posterior_ratio.T)


def _compute_messages(
    emission_weights: np.ndarray, is_first: np.ndarray, transition_weights: np.ndarray
) -> np.ndarray:
    """Compute the message into each position from the preceding positions in its sequence.

    Positions are split into blocks that are processed in parallel, so one long sequence is no
    slower than many short ones. Each iteration initializes a block with the preceding block's final
    message from the previous iteration. Once these initial messages converge, the recurrence holds
    at every position. The influence of an initial message decays quickly, so convergence usually
    takes two iterations and never more than the number of blocks.
    """
    num_labels, num_positions = emission_weights.shape
    padding = BLOCK_STEPS - num_positions % BLOCK_STEPS
    padded = np.pad(emission_weights, ((0, 0), (0, padding)), constant_values=1)
    weights_by_step = np.ascontiguousarray(
        padded.reshape(num_labels, -1, BLOCK_STEPS).transpose(2, 0, 1)
    )
    reset_mask = (
        np.pad(is_first, (0, padding), constant_values=True).reshape(-1, BLOCK_STEPS).T
    )

    messages = np.empty_like(weights_by_step)
    initial_messages = np.ones_like(weights_by_step[0])
    while True:
        message = initial_messages
        for step in range(BLOCK_STEPS):
            messages[step] = np.where(reset_mask[step], 1, message)
            message = transition_weights.T @ (messages[step] * weights_by_step[step])
            message /= message.sum(axis=0)
        previous = initial_messages
        initial_messages = np.roll(message, 1, axis=1)
        if np.allclose(
            initial_messages,
            previous,
            16 * np.finfo(initial_messages.dtype).eps,
            0,
            equal_nan=True,
        ):
            return messages.transpose(1, 2, 0).reshape(num_labels, -1)[
                :, :num_positions
            ]
