"""Shingling, MinHash signatures and Bayesian early pruning of candidate pairs.

After comparing n hashes of which m match, a pair's Jaccard similarity has the posterior Beta(m + 1, n - m + 1).
The pair is pruned once the probability mass above the threshold falls below a tolerance; surviving pairs are verified
exactly (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search", 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from clickmill.llm.batches import (
    counts_to_offsets,
    hash_strings,
    parent_indices,
    concat_ranges,
    split_words,
)

# Hashes are truncated to 16 bits. Collisions only cause a pair to survive pruning longer.
SIGNATURE_DTYPE = np.dtype("<u2")
HASHES_PER_BAND = 4
HASHES_PER_STEP = 32

_SHINGLE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria. `tolerance` bounds the false negative rate of LSH banding and of each pruning step."""

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-7

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not (
            0 < self.threshold < 1 and 0 < self.tolerance < 1
        ):
            raise ValueError(
                "a shingle needs a word, and threshold and tolerance must lie between 0 and 1"
            )

    @property
    def n_values(self) -> int:
        """Signature length needed for a pair at the threshold to share a band with probability 1 - `tolerance`."""
        n_bands = math.log(self.tolerance) / math.log1p(
            -(self.threshold**HASHES_PER_BAND)
        )
        return math.ceil(n_bands * HASHES_PER_BAND / HASHES_PER_STEP) * HASHES_PER_STEP

    def posterior(self, n_compared: int) -> np.ndarray:
        """Return P(similarity >= threshold) for each match count from 0 to `n_compared`.

        The upper tail of the Beta posterior equals the lower tail of a binomial with one more trial.
        """
        matches = np.arange(n_compared + 1)
        log_binom_coeffs = np.r_[
            0, np.cumsum(np.log((n_compared + 2 - matches[1:]) / matches[1:]))
        ]
        log_probs = matches * math.log(self.threshold) + (
            n_compared + 1 - matches
        ) * math.log1p(-self.threshold)
        return np.cumsum(np.exp(log_binom_coeffs + log_probs))

    def least_agreeing(self) -> list[int]:
        """Return the minimum cumulative match count a pair needs to survive each pruning step."""
        steps = range(HASHES_PER_STEP, self.n_values + 1, HASHES_PER_STEP)
        return [
            int(np.searchsorted(self.posterior(n_compared), self.tolerance))
            for n_compared in steps
        ]


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of each `width`-word shingle and the count per text. A shorter text is one shingle."""
    words = split_words(texts)
    starts = words.bounds[:-1] + np.arange(len(texts)) * width
    padded = np.zeros(len(words.codes) + (len(texts) + 1) * width, np.uint64)
    padded[concat_ranges(starts, words.counts)] = hash_strings(words.vocabulary)[
        words.codes
    ]
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _SHINGLE_MULTIPLIER
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return hashes[concat_ranges(starts, counts)], counts


def compute_signatures(
    hashes: np.ndarray, counts: np.ndarray, n_values: int
) -> np.ndarray:
    """Return one MinHash signature row per text. Texts without shingles get all zeros."""
    signatures = np.zeros((n_values, len(counts)), SIGNATURE_DTYPE)
    non_empty = np.flatnonzero(counts)
    starts = counts_to_offsets(counts)[non_empty]
    hashes32 = (hashes >> np.uint64(32)).astype(np.uint32)
    permuted = np.empty_like(hashes32)
    multipliers = (
        hash_strings(pa.array(map(str, range(n_values)))).astype(np.uint32) | 1
    )
    for row, multiplier in zip(signatures, multipliers):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(hashes32, multiplier, out=permuted), starts
        )
    return np.ascontiguousarray(signatures.T)


def prune_candidates(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray, min_matches: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of `signatures` row indices that pass every step. Each step compares only surviving pairs."""
    match_counts = np.zeros(len(left), np.int32)
    for step_hashes, required_matches in zip(
        np.hsplit(signatures, len(min_matches)), min_matches
    ):
        is_match = step_hashes.take(left, axis=0) == step_hashes.take(right, axis=0)
        match_counts += np.bitwise_count(np.packbits(is_match).view(np.uint32))
        surviving = np.flatnonzero(match_counts >= required_matches)
        left = left[surviving]
        right = right[surviving]
        match_counts = match_counts[surviving]
    return left, right


def jaccard_matrix(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise intersection sizes and per-text sizes of the shingle sets, for a bounded number of texts.

    Near-duplicates share most of their shingles, so a binary matrix product is far cheaper than intersecting sets.
    """
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    text_idx = parent_indices(counts)[order]
    is_first = np.r_[True, hashes[1:] != hashes[:-1]]
    is_distinct = is_first | np.r_[True, text_idx[1:] != text_idx[:-1]]
    is_first = is_first[is_distinct]
    text_idx = text_idx[is_distinct]
    sizes = np.bincount(text_idx, minlength=len(counts))
    is_shared = ~(is_first & np.r_[is_first[1:], True])
    column_idx = np.cumsum(is_first[is_shared]) - 1
    text_idx = text_idx[is_shared]

    intersections = np.zeros((len(counts), len(counts)), np.int32)
    n_columns = np.count_nonzero(is_first[is_shared])
    chunk_width = max(1, min(n_columns, _MAX_MATRIX_CELLS // len(counts)))
    for start in range(0, n_columns, chunk_width):
        chunk = slice(*np.searchsorted(column_idx, [start, start + chunk_width]))
        incidence = np.zeros((len(counts), chunk_width), np.float32)
        incidence[text_idx[chunk], column_idx[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections, sizes
