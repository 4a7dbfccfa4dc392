"""Extract short candidate spans for toxicity detection, including spaced-out or obfuscated insults.

Text is normalised to lowercase letters without accents, so `I.d.i.ö.t` becomes `idiot`. A span is a word, a sliding
window over a long word, or adjacent fragments merged together, as in `i d i o t` or `stu pid`. A fragment is a
single letter or a short out-of-vocabulary (OOV) word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickmill.llm.batches import (
    counts_to_offsets,
    parent_indices,
    pack_binary,
    concat_ranges,
    split_words,
    unpack_binary,
)
from clickmill.llm.subsequence_kernel import BOUNDARY_CODE, FIRST_CODE

SPAN_LETTERS = 16
FRAGMENT_LETTERS = 5

_WINDOW_LETTERS, _WINDOW_STEP = 12, 4


class Spans(NamedTuple):
    """Dictionary-encoded spans: source `text` index, starting `word` index, and letters in `vocabulary[codes]`."""

    text: np.ndarray
    word: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def extract_short_words(texts: pa.Array) -> pa.Array:
    """Return the distinct normalised words in `texts` that have at most `FRAGMENT_LETTERS` letters."""
    letters = _encode_letters(split_words(texts).vocabulary)
    return pc.unique(
        letters.filter(pc.less_equal(pc.binary_length(letters), FRAGMENT_LETTERS))
    )


def find_spans(texts: pa.Array, known_words: pa.Array) -> Spans:
    """Extract all candidate spans from a batch of complete texts, in input order."""
    words = split_words(texts)
    letters = _encode_letters(words.vocabulary)
    lengths = pc.binary_length(letters).to_numpy()
    positions = np.flatnonzero(lengths[words.codes])
    codes = words.codes[positions]
    text_indices = parent_indices(words.counts)[positions]
    data, offsets = pack_binary(letters.take(codes))

    is_short_oov = (lengths <= FRAGMENT_LETTERS) & ~pc.is_in(
        letters, known_words
    ).to_numpy(zero_copy_only=False)
    merge_words, merge_sizes = _find_merge_candidates(
        text_indices,
        offsets,
        is_short_oov[codes],
        (is_short_oov | (lengths == 1))[codes],
    )
    is_long = lengths[codes] > SPAN_LETTERS
    window_words, window_starts = _sliding_windows(np.flatnonzero(is_long), offsets)
    sizes = np.r_[merge_sizes, np.full(len(window_words), _WINDOW_LETTERS)]
    substrings = unpack_binary(
        data[concat_ranges(np.r_[offsets[merge_words], window_starts], sizes)],
        counts_to_offsets(sizes),
    )

    whole_words = pc.if_else(lengths > SPAN_LETTERS, b"", letters)
    encoded = pa.concat_arrays([whole_words, substrings]).dictionary_encode()
    start_words = np.r_[np.flatnonzero(~is_long), merge_words, window_words]
    order = np.argsort(start_words, kind="stable")
    start_words = start_words[order]
    span_indices = np.r_[
        codes[~is_long], len(whole_words) + np.arange(len(substrings))
    ][order]
    word_indices = (
        positions[start_words] - words.bounds[text_indices[start_words]]
    ).astype(np.int32)
    return Spans(
        text_indices[start_words],
        word_indices,
        encoded.indices.to_numpy()[span_indices],
        encoded.dictionary,
    )


def _encode_letters(words: pa.Array) -> pa.Array:
    """Encode each word's letters as kernel codes. a-z map to themselves; other letters hash to the remaining codes."""
    words = pc.utf8_lower(pc.utf8_normalize(words, "NFKD"))
    code_points = np.frombuffer(
        pack_binary(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    code_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        if chr(code_point).isalpha():
            code_lookup[code_point] = (
                code_point
                if code_point <= ord("z")
                else FIRST_CODE + code_point % (BOUNDARY_CODE - FIRST_CODE)
            )
    codes = code_lookup[code_points]
    return unpack_binary(
        codes[codes > 0],
        counts_to_offsets(codes > 0)[
            counts_to_offsets(pc.utf8_length(words).to_numpy())
        ],
    )


def _find_merge_candidates(
    text_indices: np.ndarray,
    offsets: np.ndarray,
    is_short_oov: np.ndarray,
    is_fragment: np.ndarray,
) -> np.ndarray:
    """Return the first word index and letter count of each fragment run and each word pair with a short OOV word."""
    has_next = np.r_[text_indices[1:] == text_indices[:-1], False][: len(text_indices)]
    in_run = has_next & is_fragment & np.roll(is_fragment, -1)
    pair_starts = np.flatnonzero(
        has_next & ~in_run & (is_short_oov | np.roll(is_short_oov, -1))
    )
    candidates = [(pair_starts, offsets[pair_starts + 2] - offsets[pair_starts])]
    run_starts = np.flatnonzero(in_run)
    for n_words in range(2, SPAN_LETTERS + 1):
        candidates.append(
            (run_starts, offsets[run_starts + n_words] - offsets[run_starts])
        )
        run_starts = run_starts[in_run[run_starts + n_words - 1]]
    merges = np.hstack(candidates)
    return merges[:, merges[1] <= SPAN_LETTERS]


def _sliding_windows(
    long_words: np.ndarray, word_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and start offset of each overlapping window covering the long words."""
    last_start = (
        word_offsets[long_words + 1] - word_offsets[long_words] - _WINDOW_LETTERS
    )
    n_windows = -(-last_start // _WINDOW_STEP) + 1
    window_offsets = np.minimum(
        concat_ranges(np.zeros_like(n_windows), n_windows) * _WINDOW_STEP,
        np.repeat(last_start, n_windows),
    )
    return (
        np.repeat(long_words, n_windows),
        np.repeat(word_offsets[long_words], n_windows) + window_offsets,
    )
