"""Gap-weighted subsequence kernel for short strings, and a support vector machine (SVM) on its Nyström features.

Similarity is based on shared three-letter subsequences, each weighted by a decay factor per skipped letter
(Lodhi et al., "Text Classification using String Kernels", 2002). This makes the kernel robust to inserted
letters. Inputs are byte strings over an alphabet of 64 codes starting at `FIRST_CODE`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickmill.llm.batches import pack_binary

FIRST_CODE, N_CODES = ord("z") - 63, 64
# Marks both ends of a string, to distinguish a word from a longer word that contains it.
BOUNDARY_CODE = ord("a") - 1

_CELLS_PER_BATCH = 1 << 17


class KernelMachine(NamedTuple):
    """A trained kernel SVM. The sum over landmarks is precomputed as one equivalent weight per subsequence."""

    weights: np.ndarray
    bias: float
    decay: float

    def margins(self, strings: pa.Array) -> np.ndarray:
        margins = np.full(len(strings), self.bias, np.float32)
        for rows, subsequences, gap_weights, norms in _iter_subsequences(
            strings, self.decay
        ):
            margins[rows] += gap_weights @ self.weights.take(subsequences) / norms
        return margins


class NystromMap:
    """Nyström feature map built from landmark strings. Inner products of its features approximate the kernel."""

    def __init__(self, landmarks: pa.Array, decay: float):
        self._decay = decay
        self._used = np.unique(
            np.concatenate(
                [
                    subsequences.ravel()
                    for _, subsequences, _, _ in _iter_subsequences(landmarks, decay)
                ]
            )
        )
        self._column = np.full(N_CODES**3, len(self._used))
        self._column[self._used] = np.arange(len(self._used))
        self._vectors = np.zeros((len(landmarks), len(self._used)), np.float32)
        for rows, vectors in self._explicit(landmarks):
            self._vectors[rows] = vectors
        eigenvalues, eigenvectors = np.linalg.eigh(
            (self._vectors @ self._vectors.T).astype(np.float64)
        )
        self._whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )

    def kernel(self, strings: pa.Array) -> np.ndarray:
        """Compute the normalised kernel matrix between `strings` and the landmarks."""
        kernel = np.zeros((len(strings), len(self._vectors)), np.float32)
        for rows, vectors in self._explicit(strings):
            kernel[rows] = vectors @ self._vectors.T
        return kernel

    def fit(
        self, strings: pa.Array, labels: np.ndarray, sample_weights: np.ndarray
    ) -> KernelMachine:
        """Train an SVM on `strings` with +1/-1 labels and per-sample weights."""
        features = np.c_[self.kernel(strings) @ self._whitening, np.ones(len(strings))]
        *coefficients, bias = _fit_svm(features, labels, sample_weights)
        weights = np.zeros(N_CODES**3, np.float32)
        weights[self._used] = (self._whitening @ coefficients).astype(
            np.float32
        ) @ self._vectors
        return KernelMachine(weights, float(bias), self._decay)

    def _explicit(self, strings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and normalised explicit feature vectors, restricted to the landmarks' subsequences."""
        width = len(self._used) + 1
        for rows, subsequences, gap_weights, norms in _iter_subsequences(
            strings, self._decay, most_rows=128
        ):
            flat_indices = self._column[subsequences] + np.arange(len(rows)) * width
            sums = np.bincount(
                flat_indices.ravel(),
                (gap_weights[:, None] / norms).ravel(),
                len(rows) * width,
            )
            yield rows, sums.reshape(-1, width)[:, :-1].astype(np.float32)


def _iter_subsequences(
    strings: pa.Array, decay: float, most_rows: int = 4096
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices, subsequence ids (one column per string), gap weights and norms per equal-length batch."""
    data, offsets = pack_binary(strings)
    lengths = np.diff(offsets)
    for length in np.unique(lengths[lengths > 0]):
        positions = np.arange(length + 2)
        first, second, third = np.transpose(list(combinations(positions, 3)))
        gap_weights = (decay ** (third - first - 2)).astype(np.float32)
        decay_matrix = np.tril(
            decay ** (positions[:, None] - positions - 1.0), -1
        ).astype(np.float32)
        same_length_rows = np.flatnonzero(lengths == length)
        batch_size = min(most_rows, _CELLS_PER_BATCH // len(first) + 1)
        for rows in np.split(
            same_length_rows, range(batch_size, len(same_length_rows), batch_size)
        ):
            codes = np.full(
                (length + 2, len(rows)), BOUNDARY_CODE - FIRST_CODE, np.int32
            )
            codes[1:-1] = data[offsets[rows] + positions[:-2, None]] - FIRST_CODE
            subsequences = (
                (codes * N_CODES**2)[first] + (codes * N_CODES)[second] + codes[third]
            )
            yield rows, subsequences, gap_weights, np.sqrt(
                _self_kernel(codes, decay_matrix)
            )


def _self_kernel(codes: np.ndarray, decay_matrix: np.ndarray) -> np.ndarray:
    """Compute K(s, s) per column by summing prefix matches times suffix matches over all matching middle letters."""
    matches = (codes[:, None] == codes).astype(np.float32)
    prefix, suffix = (
        matrix @ (matrix @ matches).reshape(len(codes), -1)
        for matrix in (decay_matrix, decay_matrix.T.copy())
    )
    return (
        (matches.reshape(prefix.shape) * prefix * suffix)
        .reshape(-1, codes.shape[1])
        .sum(axis=0)
    )


def _fit_svm(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Minimise |w|^2 + sum(sample_weight * max(0, 1 - label * w.x)^2) by Newton steps on the active support vectors."""

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + sample_weights @ np.maximum(0, 1 - labels * (features @ weights)) ** 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        is_support = labels * (features @ weights) < 1
        scaled = features[is_support] * np.sqrt(sample_weights[is_support, None])
        targets = (labels * np.sqrt(sample_weights))[is_support]
        step = (
            np.linalg.solve(np.eye(len(weights)) + scaled.T @ scaled, targets @ scaled)
            - weights
        )
        candidate = min(
            (weights + step / 2**halvings for halvings in range(6)), key=objective
        )
        if objective(candidate) > objective(weights) * (1 - 1e-4):
            return min(weights, candidate, key=objective)
        weights = candidate
