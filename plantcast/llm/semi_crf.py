"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over candidate segments.

A labelling selects non-overlapping segments and assigns each an entity type. Its score is the sum of each segment's
feature weights for that type, plus a weight for each label transition. Label 0 (outside) covers all remaining text and
has a score of zero.
"""

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segments(NamedTuple):
    """Candidate segments of a text: token indices (end exclusive) and one row of feature hashes per segment."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class SemiCRF:
    """Semi-CRF model. `weights` has one row per entry in the sorted `features`, plus a final zero row for unknowns."""

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Map feature hashes to row indices in `weights`."""
        indices = np.minimum(self.features.searchsorted(hashes), len(self.features) - 1)
        return np.where(
            self.features[indices] == hashes, indices, len(self.features)
        ).astype(np.int32)

    def decode(self, candidates: Iterable[Segments]) -> list[tuple[int, int, int]]:
        """Run Viterbi decoding over one text's candidate batches and return the best (start, end, label) segments."""
        # Dropping a segment changes at most two transitions, so segments scoring below this threshold can be pruned.
        min_score = -2 * np.ptp(self.transitions)
        viable = []
        for batch in candidates:
            scores = self.weights[self.rows(batch.features)].sum(axis=1)
            idx, types = np.nonzero(scores > min_score)
            viable += zip(
                batch.ends[idx].tolist(),
                batch.starts[idx].tolist(),
                (types + 1).tolist(),
                scores[idx, types].tolist(),
            )

        trans = self.transitions.tolist()
        # Track the best (score, last segment) per end position and label, and the best that has returned to label 0.
        best_by_end: dict[int, dict[int, tuple[float, int]]] = {}
        end_positions, best_outside = [-1], [(0.0, -1)]
        backpointers = []
        for end, start, label, score in sorted(viable):
            total, prev_idx = best_outside[bisect_left(end_positions, start) - 1]
            adjacent = (
                (acc + trans[prev][label], i)
                for prev, (acc, i) in best_by_end.get(start, {}).items()
            )
            total, prev_idx = max([(total + trans[0][label], prev_idx), *adjacent])
            hypothesis = (total + score, len(backpointers))
            best_by_label = best_by_end.setdefault(end, {})
            best_by_label[label] = max(hypothesis, best_by_label.get(label, hypothesis))
            end_positions.append(end)
            best_outside.append(
                max(
                    best_outside[-1],
                    (hypothesis[0] + trans[label][0], len(backpointers)),
                )
            )
            backpointers.append(((start, end, label), prev_idx))

        best_path, prev_idx = [], best_outside[-1][1]
        while prev_idx >= 0:
            segment, prev_idx = backpointers[prev_idx]
            best_path.append(segment)
        return best_path[::-1]

    def expectations(
        self, texts: Sequence[Segments], rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward and return the marginals per candidate and type, and the expected transition counts."""
        # Only candidate boundaries are lattice states, plus an initial and a final state for each text.
        states = [
            np.unique([text.starts, text.ends], return_inverse=True)[1].reshape(2, -1)
            + 1
            for text in texts
        ]
        text_idx = np.repeat(
            np.arange(len(texts)), [len(text.starts) for text in texts]
        )
        starts, ends = np.concatenate(states, axis=1)
        last_pos = ends.max() + 1
        num_labels = len(self.transitions)
        scores = self.weights[rows].sum(axis=1)

        alpha, alpha_out, beta, beta_out = np.full(
            (4, last_pos + 1, len(texts), num_labels), -np.inf
        )
        alpha[0, :, 0] = beta[last_pos, :, 0] = 0
        for pos in range(last_pos):
            alpha_out[pos] = _log_matmul(alpha[pos], self.transitions)
            idx = np.flatnonzero(starts == pos)
            target = ends[idx], text_idx[idx], slice(1, None)
            alpha[target] = np.logaddexp(
                alpha[target], alpha_out[pos, text_idx[idx], 1:] + scores[idx]
            )
            alpha[pos + 1, :, 0] = alpha_out[pos, :, 0]
        for pos in range(last_pos, 0, -1):
            idx = np.flatnonzero(ends == pos)
            source = starts[idx], text_idx[idx], slice(1, None)
            beta_out[source] = np.logaddexp(
                beta_out[source], beta[pos, text_idx[idx], 1:] + scores[idx]
            )
            beta_out[pos - 1, :, 0] = beta[pos, :, 0]
            beta[pos - 1] = _log_matmul(beta_out[pos - 1], self.transitions.T)

        log_z = alpha[last_pos, :, :1]
        marginals = np.exp(
            alpha_out[starts, text_idx, 1:]
            + scores
            + beta[ends, text_idx, 1:]
            - log_z[text_idx]
        )
        counts = np.exp(
            (alpha - log_z)[..., :, None] + self.transitions + beta_out[..., None, :]
        ).sum(axis=(0, 1))
        return marginals, counts


def fit_semi_crf(
    texts: Sequence[Segments],
    labels: Sequence[np.ndarray],
    num_types: int,
    epochs: int = 4,
    batch_size: int = 64,
) -> SemiCRF:
    """Maximize the conditional likelihood with AdaGrad. `labels` holds each candidate's gold label, 0 for non-entities.

    Features that occur in only one text are dropped, so that the model learns to handle unseen words.
    """
    features, counts = np.unique(
        np.concatenate([np.unique(text.features) for text in texts]), return_counts=True
    )
    features = features[counts >= min(2, len(texts))]
    model = SemiCRF(
        features,
        np.zeros((len(features) + 1, num_types)),
        np.zeros((num_types + 1, num_types + 1)),
    )
    rows_by_text = [model.rows(text.features) for text in texts]
    weight_grad_sq = np.full_like(model.weights, 1.0)
    transition_grad_sq = np.full_like(model.transitions, 1.0)

    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for batch in np.array_split(
            rng.permutation(len(texts)), -(-len(texts) // batch_size)
        ):
            rows = np.concatenate([rows_by_text[i] for i in batch])
            marginals, expected_transitions = model.expectations(
                [texts[i] for i in batch], rows
            )
            residuals = (
                np.eye(num_types + 1)[np.concatenate([labels[i] for i in batch]), 1:]
                - marginals
            )
            active_mask = np.abs(residuals).max(axis=1) > 1e-4
            active_rows, inverse = np.unique(rows[active_mask], return_inverse=True)
            gradient = np.zeros((len(active_rows), num_types))
            np.add.at(
                gradient,
                inverse.reshape(-1, rows.shape[1]),
                residuals[active_mask, None],
            )
            weight_grad_sq[active_rows] += gradient**2
            model.weights[active_rows] += (
                0.5 * gradient / np.sqrt(weight_grad_sq[active_rows])
            )

            gradient = (
                sum(_gold_transitions(texts[i], labels[i], num_types) for i in batch)
                - expected_transitions
            )
            transition_grad_sq += gradient**2
            model.transitions[:] += 0.1 * gradient / np.sqrt(transition_grad_sq)
            model.weights[-1] = model.transitions[0, 0] = 0
    return model


def _gold_transitions(
    segments: Segments, labels: np.ndarray, num_types: int
) -> np.ndarray:
    path, prev_end = [], None
    for i in sorted(np.flatnonzero(labels), key=segments.starts.__getitem__):
        path += [labels[i]] if segments.starts[i] == prev_end else [0, labels[i]]
        prev_end = segments.ends[i]
    counts = np.zeros((num_types + 1, num_types + 1))
    for from_label, to_label in zip(path, [*path[1:], 0]):
        counts[from_label, to_label] += 1
    return counts


def _log_matmul(log_values: np.ndarray, log_matrix: np.ndarray) -> np.ndarray:
    row_max = log_values.max(axis=1, keepdims=True)
    return np.log(np.exp(log_values - row_max) @ np.exp(log_matrix)) + row_max
