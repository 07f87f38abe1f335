"""Support vector machine using the gap-weighted subsequence kernel (Lodhi et al., JMLR 2002).

The kernel measures string similarity by shared character subsequences, down-weighting those with more gaps.
It is approximated using landmarks (Nyström method; Williams and Seeger, NIPS 2000). The fitted SVM is collapsed
into one weight per subsequence, so scoring cost is independent of the number of landmarks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

from epilake.llm.batches import mix64, run_starts

_SLOT_BITS = 22
_GAP_BITS = 4
_SUBSEQUENCE_BATCH_SIZE = 200_000


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel over subsequences of length ``order`` with up to ``max_gaps`` gaps, each penalised by a ``decay`` factor.

    Strings are padded with a boundary character at each end. The kernel is normalised, so self-similarity is 1.
    """

    order: int = 3
    decay: float = 0.7
    max_gaps: int = 3

    def features(
        self, strings: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of sparse unit vectors for non-empty strings as (row indices, row starts, slots, values)."""
        strings = np.asarray(strings, object)
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        for length in np.unique(lengths).tolist():
            width = max(length + 2, self.order)
            positions, gaps = self._subsequences(width)
            group = np.flatnonzero(lengths == length)
            for rows in np.array_split(
                group,
                min(len(group), 1 + len(group) * len(gaps) // _SUBSEQUENCE_BATCH_SIZE),
            ):
                code_points = np.zeros((len(rows), width), np.uint64)
                encoded = np.frombuffer(
                    "".join(strings[rows]).encode("utf-32-le"), "<u4"
                )
                code_points[:, 1 : length + 1] = encoded.reshape(len(rows), length)
                yield rows, *self._unit_vectors(code_points, positions, gaps)

    def matrix(self, strings: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between the strings and the landmarks."""
        landmark_slots, landmark_features = self.dense(landmarks)
        kernel_matrix = np.zeros((len(strings), len(landmarks)), np.float32)
        for rows, starts, slots, weights in self.features(strings):
            slot_indices = np.searchsorted(landmark_slots, slots).clip(
                max=len(landmark_slots) - 1
            )
            weights = weights * (landmark_slots[slot_indices] == slots)
            for row, (start, stop) in zip(
                rows.tolist(), pairwise([*starts.tolist(), len(slots)])
            ):
                kernel_matrix[row] = (
                    weights[start:stop] @ landmark_features[slot_indices[start:stop]]
                )
        return kernel_matrix

    def dense(self, strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the active hash slots and a dense slot-by-string feature matrix. Intended for small inputs."""
        batches = list(self.features(strings))
        active_slots = np.unique(np.concatenate([slots for _, _, slots, _ in batches]))
        matrix = np.zeros((len(active_slots), len(strings)), np.float32)
        for rows, starts, slots, values in batches:
            matrix[
                np.searchsorted(active_slots, slots),
                np.repeat(rows, np.diff(starts, append=len(slots))),
            ] = values
        return active_slots, matrix

    def _subsequences(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the character positions and gap count of every subsequence in a string of length ``width``."""
        patterns = [
            (0, *offsets)
            for offsets in combinations(
                range(1, self.order + self.max_gaps), self.order - 1
            )
        ]
        positions = np.concatenate(
            [np.arange(width - pattern[-1])[:, None] + pattern for pattern in patterns]
        )
        return positions, (positions[:, -1] - positions[:, 0] + 1 - self.order).astype(
            np.uint32
        )

    def _unit_vectors(
        self, code_points: np.ndarray, positions: np.ndarray, gaps: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        keys = np.zeros((len(code_points), len(positions)), np.uint32)
        for i in range(self.order):
            keys ^= (
                mix64(code_points * self.order + i + 1)
                .astype(np.uint32)
                .take(positions[:, i], axis=1)
            )
        keys = np.sort(keys >> (32 - _SLOT_BITS) << _GAP_BITS | gaps, axis=1).ravel()
        slots = keys >> _GAP_BITS
        row_ids = np.repeat(np.arange(len(code_points), dtype=np.int32), len(positions))
        decays = (self.decay ** np.arange(1 << _GAP_BITS)).astype(np.float32)
        slot_starts = run_starts(slots, row_ids)
        values = np.add.reduceat(decays[keys & (1 << _GAP_BITS) - 1], slot_starts)
        row_ids = row_ids[slot_starts]
        row_starts = run_starts(row_ids)
        return (
            row_starts,
            slots[slot_starts],
            values / np.sqrt(np.add.reduceat(values**2, row_starts))[row_ids],
        )


@dataclass(frozen=True)
class KernelSvm:
    """A fitted SVM, stored as ``weights`` for the hashed subsequences in ``slots`` plus a ``bias``."""

    kernel: SubsequenceKernel
    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, strings: Sequence[str]) -> np.ndarray:
        """Return each string's decision value: roughly >= 1 for the positive class and <= -1 for the negative."""
        weight_table = np.zeros(1 << _SLOT_BITS, np.float32)
        margins = np.full(len(strings), self.bias, np.float32)
        weight_table[self.slots] = self.weights
        for rows, starts, slots, values in self.kernel.features(strings):
            margins[rows] += np.add.reduceat(weight_table[slots] * values, starts)
        return margins


def fit_svm(
    kernel: SubsequenceKernel,
    strings: Sequence[str],
    labels: np.ndarray,
    costs: np.ndarray,
    landmarks: Sequence[str],
) -> KernelSvm:
    """Fit an SVM by minimising the squared hinge loss, weighted by ``costs``, in the span of the landmarks."""
    eigvals, eigvecs = np.linalg.eigh(kernel.matrix(landmarks, landmarks).astype(float))
    whitening = (eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])).astype(
        np.float32
    )
    features = np.column_stack(
        [
            kernel.matrix(strings, landmarks) @ whitening,
            np.ones(len(strings), np.float32),
        ]
    )
    solution = _solve_primal_newton(
        features, np.where(labels, 1, -1).astype(np.float32), costs.astype(np.float32)
    )
    slots, landmark_features = kernel.dense(landmarks)
    return KernelSvm(
        kernel,
        slots,
        landmark_features @ (whitening @ solution[:-1]),
        float(solution[-1]),
    )


def _solve_primal_newton(
    features: np.ndarray, targets: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Solve the primal SVM with Newton's method (Chapelle, 2007), iterating least squares on the margin violators."""

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - targets * (features @ weights), 0) ** 2
        )

    weights = np.zeros(features.shape[1], np.float32)
    while True:
        is_support = targets * (features @ weights) < 1
        scaled = features[is_support] * np.sqrt(costs[is_support])[:, None]
        hessian = scaled.T @ scaled + np.eye(len(weights), dtype=np.float32)
        newton_weights = np.linalg.solve(
            hessian, (costs * targets)[is_support] @ features[is_support]
        )
        next_weights = min(
            (
                weights + (newton_weights - weights) / 2**halvings
                for halvings in range(4)
            ),
            key=loss,
        )
        if loss(next_weights) > 0.999 * loss(weights):
            return min(weights, next_weights, key=loss)
        weights = next_weights
