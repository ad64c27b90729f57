"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001).

Sequences are concatenated into a flat token array. Training and decoding sort them by descending length
and process one time step at a time, which vectorizes the work without padding or truncation.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)

_SEQUENCES_PER_BATCH = 2048
_INVALID_TRANSITION_SCORE = -1e4

Batch = list[np.ndarray]
"""The first tokens of some sequences, their second tokens and so on, with the longest sequence first."""


@dataclass(frozen=True)
class Sequences:
    """Sequences encoded as token type IDs. Row ``t`` of ``features`` holds the feature IDs of type ``t``.

    Type 0 represents context positions beyond either end of a sequence. Sequences must be non-empty.
    """

    features: np.ndarray
    types: np.ndarray
    lengths: np.ndarray

    def neighbors(self) -> list[np.ndarray]:
        """Return the type ID of every token's neighbor at each offset in :data:`CONTEXT_OFFSETS`."""
        max_offset = max(map(abs, CONTEXT_OFFSETS))
        sequence_ids = np.repeat(np.arange(len(self.lengths)), self.lengths)
        positions = np.arange(len(self.types)) + max_offset * (sequence_ids + 1)
        padded = np.zeros(
            len(self.types) + max_offset * (len(self.lengths) + 1), np.int64
        )
        padded[positions] = self.types
        return [padded[positions + offset] for offset in CONTEXT_OFFSETS]

    def batches(self) -> Iterator[Batch]:
        starts = np.cumsum(self.lengths) - self.lengths
        order = np.argsort(-self.lengths, kind="stable")
        for offset in range(0, len(order), _SEQUENCES_PER_BATCH):
            sequence_ids = order[offset : offset + _SEQUENCES_PER_BATCH]
            batch_starts, lengths = starts[sequence_ids], self.lengths[sequence_ids]
            active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
            yield [
                batch_starts[:count] + step for step, count in enumerate(active_counts)
            ]


@dataclass(frozen=True)
class Crf:
    """A CRF with parameters ``weights[feature, offset, tag]`` and ``transitions[tag, next]``.

    The last row of ``transitions`` holds the start scores.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        sequences: Sequences,
        tags: np.ndarray,
        allowed: np.ndarray,
        l2_penalty: float = 0.05,
        steps: int = 80,
        learning_rate: float = 0.15,
    ) -> "Crf":
        """Maximize the L2-regularized likelihood of ``tags`` with Adam, using only ``allowed`` transitions."""
        shape = sequences.features.max() + 1, len(CONTEXT_OFFSETS), allowed.shape[1]
        neighbors = sequences.neighbors()
        batches = list(sequences.batches())
        prev_tags = np.roll(tags, 1)
        prev_tags[np.cumsum(sequences.lengths) - sequences.lengths] = -1
        observed_counts = np.zeros(allowed.shape)
        np.add.at(observed_counts, (prev_tags, tags), 1)

        def build_model(params: np.ndarray) -> "Crf":
            transitions = np.where(
                allowed,
                params[: allowed.size].reshape(allowed.shape),
                _INVALID_TRANSITION_SCORE,
            )
            return cls(
                params[allowed.size :].reshape(shape).astype(np.float32), transitions
            )

        params, mean, variance = np.zeros((3, allowed.size + np.prod(shape)))
        for step in range(1, steps + 1):
            crf = build_model(params)
            errors, expected_counts = crf.marginals(
                crf.emissions(sequences, neighbors), batches
            )
            errors[np.arange(len(tags)), tags] -= 1
            type_grad = np.hstack(
                [
                    _sum_rows_by_group(errors, types, len(sequences.features))
                    for types in neighbors
                ]
            )
            feature_grad = sum(
                _sum_rows_by_group(type_grad, ids, shape[0])
                for ids in sequences.features.T
            )
            gradient = (
                np.append(expected_counts - observed_counts, feature_grad)
                + l2_penalty * params
            )
            mean = 0.8 * mean + 0.2 * gradient
            variance = 0.9 * variance + 0.1 * gradient**2
            decayed_lr = learning_rate * (1 - step / (steps + 1))
            params = params - decayed_lr * mean / (1 - 0.8**step) / (
                np.sqrt(variance / (1 - 0.9**step)) + 1e-3
            )
        return build_model(params)

    def emissions(
        self, sequences: Sequences, neighbors: list[np.ndarray]
    ) -> np.ndarray:
        """Compute the emission score of each tag at each token."""
        type_scores = sum(self.weights[ids] for ids in sequences.features.T)
        return sum(
            type_scores[:, i].take(types, axis=0) for i, types in enumerate(neighbors)
        )

    def marginals(
        self, emissions: np.ndarray, batches: list[Batch]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag probabilities and expected transition counts with forward-backward."""
        factors = np.exp(
            (emissions - emissions.max(axis=1, keepdims=True)).astype(np.float64)
        )
        transition_factors = np.exp(self.transitions[:-1])
        start_factors = np.exp(self.transitions[-1])
        probs = np.empty_like(factors)
        expected_counts = np.zeros_like(self.transitions)
        for batch in batches:
            incoming = start_factors[None, :]
            for tokens in batch:
                forward = incoming[: len(tokens)] * factors[tokens]
                probs[tokens] = forward = forward / forward.sum(axis=1, keepdims=True)
                incoming = forward @ transition_factors
            for tokens in reversed(batch[1:]):
                forward = probs[tokens - 1]
                correction = probs[tokens] / np.maximum(
                    forward @ transition_factors, 1e-300
                )
                expected_counts[:-1] += transition_factors * (forward.T @ correction)
                probs[tokens - 1] = forward * (correction @ transition_factors.T)
            expected_counts[-1] += probs[batch[0]].sum(axis=0)
        return probs, expected_counts

    def decode(self, sequences: Sequences) -> np.ndarray:
        """Return the most likely tag path for each sequence using the Viterbi algorithm."""
        emissions = self.emissions(sequences, sequences.neighbors())
        transitions = self.transitions[:-1].astype(np.float32)
        start_scores = self.transitions[-1].astype(np.float32)
        tags = np.zeros(len(emissions), np.int64)
        for batch in sequences.batches():
            incoming, trellis = start_scores[:, None], []
            for tokens in batch:
                scores = incoming[:, : len(tokens)] + np.ascontiguousarray(
                    emissions.take(tokens, axis=0).T
                )
                # Only relative scores matter; subtracting the max preserves precision on long sequences.
                trellis.append(scores - scores.max(axis=0))
                incoming = (trellis[-1][:, None, :] + transitions[:, :, None]).max(
                    axis=0
                )
            next_tags = tags[:0]
            for tokens, scores in zip(reversed(batch), reversed(trellis)):
                scores[:, : len(next_tags)] += transitions.take(next_tags, axis=1)
                tags[tokens] = next_tags = scores.argmax(axis=0)
        return tags


def _sum_rows_by_group(
    values: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    num_cols = values.shape[1]
    flat_indices = group_ids[:, None] * num_cols + np.arange(num_cols)
    return np.bincount(
        flat_indices.ravel(), values.ravel(), num_groups * num_cols
    ).reshape(num_groups, num_cols)
