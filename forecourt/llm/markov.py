"""Forward-backward algorithm for hidden Markov models, vectorized across sequences."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from forecourt.llm.arrays import sizes_to_offsets, offsets_to_segment_ids, concat_ranges

# Initial self-transition weight. Sticky states learn to represent languages and topics.
INITIAL_PERSISTENCE = 0.95
# Pseudocounts per symbol used to smooth each state's emissions toward the corpus distribution.
PRIOR_TOKENS_PER_SYMBOL = 0.25


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM defined by its start, transition and emission probabilities."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(cls, frequencies: np.ndarray, num_states: int) -> HiddenMarkovModel:
        """Initialize a model by randomly perturbing `frequencies` for each state, with a fixed seed."""
        perturbed = frequencies * np.random.default_rng(0).lognormal(
            size=(num_states, len(frequencies))
        )
        uniform = np.full(num_states, 1 / num_states)
        transitions = (
            INITIAL_PERSISTENCE * np.eye(num_states)
            + (1 - INITIAL_PERSISTENCE) * uniform
        )
        return cls(uniform, transitions, _normalize(perturbed))

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, frequencies: np.ndarray
    ) -> HiddenMarkovModel:
        """Estimate a smoothed maximum-likelihood model from summed `expected_counts` (the M-step)."""
        emissions = counts[: len(frequencies)].T
        transitions = counts[len(frequencies) : -1]
        starts = counts[-1]
        prior = (
            PRIOR_TOKENS_PER_SYMBOL
            * max(np.count_nonzero(emissions.any(axis=0)), 1)
            * frequencies
        )
        return cls(
            _normalize(starts + 1),
            _normalize(transitions + 0.01),
            _normalize(emissions + prior),
        )

    @property
    def counts_shape(self) -> tuple[int, int]:
        num_states, num_symbols = self.emissions.shape
        return num_symbols + num_states + 1, num_states

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        lengths = np.diff(offsets)
        positions, sequence_ids, step_offsets = _pack_by_timestep(offsets[:-1], lengths)
        emission_probs = self.emissions.take(symbols[positions], axis=1)
        _, scales = _forward(
            self.start[:, None], self.transitions, emission_probs, step_offsets
        )
        return np.bincount(sequence_ids, np.log10(scales), len(lengths))

    def expected_counts(
        self, symbols: np.ndarray, offsets: np.ndarray, segment: int
    ) -> np.ndarray:
        """Return Baum-Welch counts, with a column per state and rows for symbols, source states and the start.

        All tokens and transitions are counted. Sequences are split every `segment` tokens so long ones
        can be vectorized. Probabilities propagate across boundaries, so splitting does not affect counts.
        """
        segment_counts = -(-np.diff(offsets) // segment)
        relative_starts = (
            concat_ranges(np.zeros_like(segment_counts), segment_counts) * segment
        )
        starts = np.repeat(offsets[:-1], segment_counts) + relative_starts
        lengths = np.minimum(np.repeat(offsets[1:], segment_counts) - starts, segment)
        start_probs, suffix_probs = self._across_cuts(
            symbols, starts, lengths, segment_counts
        )
        positions, segment_ids, step_offsets = _pack_by_timestep(starts, lengths)
        order = segment_ids[: step_offsets[1]]
        is_first = relative_starts[order] == 0
        has_next = np.roll(relative_starts, -1)[order] > 0

        tokens = symbols[positions].astype(np.intp)
        transitions = self.transitions.astype(np.float32)
        emission_probs = self.emissions.astype(np.float32).take(tokens, axis=1)
        state_probs, scales = _forward(
            start_probs[:, order], transitions, emission_probs, step_offsets
        )

        last_indices = np.take(step_offsets, lengths[order] - 1) + np.arange(len(order))
        final_probs = state_probs[:, last_indices]
        suffix_probs = suffix_probs[:, order]
        suffix_probs /= (final_probs * (self.transitions @ suffix_probs)).sum(axis=0)
        beta = (self.transitions @ suffix_probs).astype(np.float32, order="C")
        state_probs[:, last_indices] *= beta
        transition_counts = (final_probs * has_next) @ suffix_probs.T * self.transitions
        transition_counts += _backward(
            transitions, emission_probs, state_probs, scales, step_offsets, beta
        )

        emissions = [
            np.bincount(tokens, posterior, self.emissions.shape[1])
            for posterior in state_probs
        ]
        return np.vstack(
            [
                np.column_stack(emissions),
                transition_counts,
                state_probs[:, : step_offsets[1]] @ is_first,
            ]
        )

    def _across_cuts(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        segment_counts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute forward and backward messages at segment boundaries, with one column per segment.

        Returns the distribution of the segment's first state given all earlier tokens, and the relative
        likelihood of all later tokens given the state that follows the segment.
        """
        start_probs = np.repeat(self.start[:, None], len(starts), axis=1)
        suffix_probs = np.ones_like(start_probs)
        split_ids = np.flatnonzero(np.repeat(segment_counts > 1, segment_counts))
        if not len(split_ids):
            return start_probs, suffix_probs
        transfer = np.empty((len(starts), *self.transitions.shape))
        transfer[split_ids] = self._spans(
            symbols, starts[split_ids], lengths[split_ids]
        )
        packed_ids, _, step_offsets = _pack_by_timestep(
            sizes_to_offsets(segment_counts)[:-1], segment_counts
        )
        ids_by_step = [
            packed_ids[start:end] for start, end in pairwise(step_offsets[1:])
        ]
        for ids in ids_by_step:
            start_probs[:, ids] = _normalize(
                np.einsum("nij,in->nj", transfer[ids - 1], start_probs[:, ids - 1])
            ).T
        for ids in reversed(ids_by_step):
            suffix_probs[:, ids - 1] = _normalize(
                np.einsum("nij,jn->ni", transfer[ids], suffix_probs[:, ids])
            ).T
        return start_probs, suffix_probs

    def _spans(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each segment's transfer matrix, proportional to P(tokens, next state | first state)."""
        positions, segment_ids, step_offsets = _pack_by_timestep(starts, lengths)
        emission_probs = self.emissions.astype(np.float32).take(
            symbols[positions], axis=1
        )
        transitions_t = self.transitions.T.astype(np.float32)
        transfer = np.repeat(
            np.eye(len(transitions_t), dtype=np.float32)[:, :, None],
            step_offsets[1],
            axis=2,
        )
        for start, end in pairwise(step_offsets):
            joint = transfer[:, :, : end - start] * emission_probs[:, None, start:end]
            joint /= joint.sum(axis=(0, 1))
            transfer[:, :, : end - start] = (
                transitions_t @ joint.reshape(len(transitions_t), -1)
            ).reshape(joint.shape)
        return transfer.T[np.argsort(segment_ids[: step_offsets[1]])]


def _pack_by_timestep(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Pack tokens in time-major order, longest sequence first, so each timestep is a contiguous slice.

    Returns each token's input position and sequence ID, and the offsets of the timesteps.
    """
    active_counts = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
    sequence_ids = np.argsort(-lengths, kind="stable")[
        concat_ranges(np.zeros_like(active_counts), active_counts)
    ]
    step_offsets = sizes_to_offsets(active_counts)
    return (
        starts[sequence_ids] + offsets_to_segment_ids(step_offsets),
        sequence_ids,
        step_offsets.tolist(),
    )


def _forward(
    start_probs: np.ndarray,
    transitions: np.ndarray,
    emission_probs: np.ndarray,
    step_offsets: list[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward pass and return each token's filtered state probabilities and scaling factor.

    The scaling factor is the token's probability given earlier tokens, and is used to prevent underflow.
    """
    state_probs = np.empty_like(emission_probs)
    scales = np.empty(emission_probs.shape[1], emission_probs.dtype)
    predicted = start_probs
    transitions_t = transitions.T.copy()
    for start, end in pairwise(step_offsets):
        joint = predicted[:, : end - start] * emission_probs[:, start:end]
        scales[start:end] = scale = np.add.reduce(joint)
        predicted = transitions_t @ np.divide(
            joint, scale, out=state_probs[:, start:end]
        )
    return state_probs, scales


def _backward(
    transitions: np.ndarray,
    emission_probs: np.ndarray,
    state_probs: np.ndarray,
    scales: np.ndarray,
    step_offsets: list[int],
    beta: np.ndarray,
) -> np.ndarray:
    """Run the backward pass, smoothing `state_probs` in place, and return expected transition counts.

    `beta` holds the backward message for each sequence's last token, and is overwritten.
    """
    transition_counts = np.zeros(transitions.shape)
    for prev_start, start, end in zip(
        step_offsets[-3::-1], step_offsets[-2::-1], step_offsets[::-1]
    ):
        num_active = end - start
        evidence = (
            emission_probs[:, start:end] * beta[:, :num_active] / scales[start:end]
        )
        prev_probs = state_probs[:, prev_start : prev_start + num_active]
        transition_counts += prev_probs @ evidence.T
        beta[:, :num_active] = transitions @ evidence
        prev_probs *= beta[:, :num_active]
    return transition_counts * transitions


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
