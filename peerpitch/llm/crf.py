"""A linear-chain conditional random field (CRF) that uses the shapes of the surrounding tokens as features.

Shape 0 is a line break and tag 0 means *outside*. Line breaks are always tagged outside, and every sequence is padded
with ``CONTEXT_RADIUS`` of them on both sides, so any number of sequences can be decoded as one array.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from peerpitch.llm.arrays import random_uint64

BREAK = OUTSIDE = 0

# Number of context tokens on each side of a position.
CONTEXT_RADIUS = 4

_PAIR_BUCKETS = 4093
_TOKENS_PER_BATCH = 1 << 13
_CHAINS_PER_BATCH = 1 << 12
_CHAINS_PER_STEP = 32


def _extract_features(shapes: np.ndarray, n_shapes: int) -> list[np.ndarray]:
    """Return feature indices for the shape at each context offset and the hashed bigrams with both neighbours.

    The first and last ``CONTEXT_RADIUS`` positions are used only as context.
    """
    width = shapes.shape[-1] - 2 * CONTEXT_RADIUS
    context = [
        shapes[..., shift : shift + width].astype(np.int64)
        for shift in range(2 * CONTEXT_RADIUS + 1)
    ]
    bigrams = [
        (context[left] * n_shapes + context[left + 1]) % _PAIR_BUCKETS
        for left in (CONTEXT_RADIUS - 1, CONTEXT_RADIUS)
    ]
    return [
        *(i * n_shapes + shape for i, shape in enumerate(context)),
        *(
            len(context) * n_shapes + i * _PAIR_BUCKETS + bigram
            for i, bigram in enumerate(bigrams)
        ),
    ]


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return tag marginals and expected transition counts for emissions of shape (position, sequence, tag)."""
    exp_emissions = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    scales = np.ones((*exp_emissions.shape[:2], 1))
    for t in range(len(exp_emissions)):
        if t:
            forward[t] *= forward[t - 1] @ exp_transitions
        scales[t] = forward[t].sum(axis=1, keepdims=True)
        forward[t] /= scales[t]
    weighted_backward = exp_emissions / scales
    for t in range(len(exp_emissions) - 1, 0, -1):
        weighted_backward[t] *= backward[t]
        backward[t - 1] = weighted_backward[t] @ exp_transitions.T
    return forward * backward, exp_transitions * np.tensordot(
        forward[:-1], weighted_backward[1:], axes=([0, 1], [0, 1])
    )


def viterbi(
    emissions: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
) -> np.ndarray:
    """Return the best tag for each row of ``emissions``, which holds segments that each lie between two outside tags.

    Segments are sorted longest first and decoded in lockstep, so the active ones are always a prefix of the batch.
    """
    tags = np.zeros(len(emissions), np.int8)
    backpointers = np.zeros(emissions.shape, np.int8)
    by_length = np.argsort(-lengths)
    for batch_start in range(0, len(by_length), _CHAINS_PER_BATCH):
        batch = by_length[batch_start : batch_start + _CHAINS_PER_BATCH]
        start, length = starts[batch], lengths[batch]
        n_active = np.searchsorted(-length, -np.arange(length[0]))
        best_scores = transitions[OUTSIDE] + emissions[start]
        for step in range(1, length[0]):
            pos = start[: n_active[step]] + step
            path_scores = best_scores[: len(pos), :, None] + transitions
            backpointers[pos], best_scores[: len(pos)] = (
                path_scores.argmax(axis=1),
                path_scores.max(axis=1) + emissions[pos],
            )
        tags[start + length - 1] = (best_scores + transitions[:, OUTSIDE]).argmax(
            axis=1
        )
        for step in range(length[0] - 1, 0, -1):
            pos = start[: n_active[step]] + step
            tags[pos - 1] = backpointers[pos, tags[pos]]
    return tags


@dataclass(frozen=True)
class ChainModel:
    """A linear-chain CRF with ``weights`` indexed by (feature, tag) and ``transitions`` by (tag, next tag)."""

    n_shapes: int
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        sequences: Sequence[tuple[np.ndarray, np.ndarray]],
        n_shapes: int,
        n_tags: int,
        n_steps: int = 500,
        learning_rate: float = 0.3,
    ) -> "ChainModel":
        """Maximize the conditional likelihood of (shapes, tags) sequences with AdaGrad. Training is deterministic."""
        n_features = (2 * CONTEXT_RADIUS + 1) * n_shapes + 2 * _PAIR_BUCKETS
        model = cls(
            n_shapes, np.zeros((n_features, n_tags)), np.zeros((n_tags, n_tags))
        )
        model.weights[:, OUTSIDE] = 0.5
        parameters = model.weights, model.transitions
        accumulators = [np.full_like(param, 1e-2) for param in parameters]
        minibatches = (
            random_uint64(n_steps * _CHAINS_PER_STEP, 6).reshape(n_steps, -1)
            % len(sequences)
            if sequences
            else []
        )
        for minibatch in minibatches:
            gradients = model._gradients([sequences[i] for i in minibatch])
            for param, accumulator, gradient in zip(
                parameters, accumulators, gradients
            ):
                accumulator += gradient**2
                param += learning_rate * gradient / np.sqrt(accumulator)
        return cls(n_shapes, model.weights.astype(np.float32), model.transitions)

    def _gradients(
        self, sequences: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and transition gradients, computed as observed minus expected counts.

        Sequences are padded with line breaks, which add equally to both counts and cancel out.
        """
        n_tags = len(self.transitions)
        margin = CONTEXT_RADIUS + 1
        padded = np.zeros(
            (
                2,
                len(sequences),
                max(len(shapes) for shapes, _ in sequences) + 2 * margin,
            ),
            np.int64,
        )
        for i, sequence in enumerate(sequences):
            padded[:, i, margin : margin + len(sequence[0])] = sequence
        shapes, tags = padded[..., CONTEXT_RADIUS:-CONTEXT_RADIUS].transpose(0, 2, 1)
        emissions = self.emissions(padded[0]).transpose(1, 0, 2)
        emissions[shapes == BREAK, OUTSIDE + 1 :] = -np.inf
        marginals, expected_transitions = _forward_backward(emissions, self.transitions)

        is_token = shapes != BREAK
        residuals = np.eye(n_tags)[tags[is_token]] - marginals[is_token]
        indices = (
            np.stack(
                [
                    feature.T[is_token]
                    for feature in _extract_features(padded[0], self.n_shapes)
                ]
            )[..., None]
            * n_tags
        )
        indices, residuals = np.broadcast_arrays(indices + np.arange(n_tags), residuals)
        weight_gradient = np.bincount(
            indices.ravel(), residuals.ravel(), self.weights.size
        ).reshape(self.weights.shape)
        observed_transitions = np.bincount(
            (tags[:-1] * n_tags + tags[1:]).ravel(), minlength=n_tags**2
        ).reshape(n_tags, n_tags)
        return weight_gradient, observed_transitions - expected_transitions

    def emissions(self, shapes: np.ndarray) -> np.ndarray:
        """Return each tag's emission score at all but the first and last ``CONTEXT_RADIUS`` positions."""
        first_feature, *other_features = _extract_features(shapes, self.n_shapes)
        scores = self.weights.take(first_feature, axis=0)
        for feature in other_features:
            scores += self.weights.take(feature, axis=0)
        return scores

    def decode(self, shapes: np.ndarray) -> np.ndarray:
        """Return the most likely tag sequence, using exact decoding.

        If the outside tag outscores every other tag by more than any two transitions could offset, it is on the best
        path regardless of the neighbours. This holds for most tokens, so Viterbi only runs on the segments between them.
        """
        transitions = self.transitions
        max_gain = (transitions - transitions[:, [OUTSIDE]]).max(axis=0) + (
            transitions - transitions[OUTSIDE]
        ).max(axis=1)
        needs_viterbi = np.zeros(len(shapes), bool)
        emissions = [np.empty((0, len(transitions)), np.float32)]
        for batch_start in range(
            CONTEXT_RADIUS, len(shapes) - CONTEXT_RADIUS, _TOKENS_PER_BATCH
        ):
            scores = self.emissions(
                shapes[
                    batch_start
                    - CONTEXT_RADIUS : batch_start
                    + _TOKENS_PER_BATCH
                    + CONTEXT_RADIUS
                ]
            )
            block = slice(batch_start, batch_start + len(scores))
            is_ambiguous = (scores.T + max_gain[:, None] > scores[:, OUTSIDE]).any(
                axis=0
            )
            needs_viterbi[block] = is_ambiguous & (shapes[block] != BREAK)
            emissions.append(scores[needs_viterbi[block]])
        positions = np.flatnonzero(needs_viterbi)
        starts = np.flatnonzero(np.diff(positions, prepend=-2) > 1)
        tags = np.zeros(len(shapes), np.int8)
        tags[positions] = viterbi(
            np.concatenate(emissions),
            starts,
            np.diff(starts, append=len(positions)),
            transitions,
        )
        return tags
