"""Toxicity scoring with a string-kernel support vector machine (SVM) trained on labelled sentences.

A sentence is as toxic as its highest-scoring span (see `spans`), so training is multiple-instance learning
(Andrews et al., 2002). Every span of a clean sentence is a negative example. The highest-scoring (witness) span
of a toxic sentence is a positive example, augmented by random letter insertion. Training alternates between
fitting and reselecting witnesses. The Nystrom landmarks are the most frequent witnesses and the hard negatives.

A group of sentences, such as a document, may share one label; a toxic label then means at least one is toxic.
A text's score is a logistic function of its most severe window. Scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    octet_length,
    split,
    when,
    xxhash64,
)

from clickmill.llm.batches import (
    counts_to_offsets,
    group_bounds,
    map_values,
    parent_indices,
)
from clickmill.llm.documents import (
    WHITESPACE_PATTERN,
    WORD_CHAR_PATTERN,
    sample_rows,
    sanitized_text,
)
from clickmill.llm.spans import Spans, extract_short_words, find_spans
from clickmill.llm.subsequence_kernel import N_CODES, KernelMachine, NystromMap
from clickmill.storage import checkpoint_frame

# A full stop after a single letter does not end a sentence, so `i. d. i. o. t` is not split.
SENTENCE_BREAK_PATTERN = rf"\n|(?<={WORD_CHAR_PATTERN}{{2}}[.!?]){WHITESPACE_PATTERN}+"

_SLICE_BYTES = 8 << 20
_NUM_FITS = 4
_NEGATIVES_PER_FIT = 1000
_NUM_OBFUSCATIONS = 4
_WINDOW_SPANS = 100
# The SVM targets a margin of 1 for positive examples, but some end up slightly below it.
_CONFIDENT_MARGIN = 0.9


@dataclass(frozen=True)
class ToxicityOptions:
    """Sampling limits and hyperparameters for training.

    Each label is sampled up to `sample_docs` documents, stopping once `sample_bytes` of text is reached.
    `decay` is the kernel's decay factor per skipped letter, and `cost` is the SVM penalty on margin violations.
    """

    sample_docs: int = 5000
    sample_bytes: int = 4 << 20
    landmarks: int = 384
    decay: float = 0.6
    cost: float = 3.0


class ToxicityModel(NamedTuple):
    """A fitted SVM (`machine`), the short words seen in clean text (`familiar`), and Platt scaling parameters."""

    machine: KernelMachine
    familiar: pa.Array
    offset: float
    slope: float

    def score(self, texts: pa.Array) -> pa.Array:
        spans = find_spans(texts, self.familiar)
        severity, worst_span = _compute_severity(
            self.machine.margins(spans.vocabulary)[spans.codes], spans.text, len(texts)
        )
        worst_word = pa.array(spans.word).take(
            pa.array(worst_span, mask=worst_span < 0)
        )
        score = _sigmoid(self.offset + self.slope * severity)
        return pa.StructArray.from_arrays([score, worst_word], ["score", "worst_word"])


def sample_labelled_sentences(
    docs: DataFrame, labels: DataFrame, options: ToxicityOptions = ToxicityOptions()
) -> DataFrame:
    """Split a bounded sample of the labelled documents into rows of `group`, `sentence` and `toxic`.

    `labels` has `doc_id` and `toxic` (0 or 1). Null ids and labels are dropped, and a document with conflicting
    labels counts as toxic. The sample is deterministic and independent of row order.
    """
    any_toxic = F.max(col("toxic").cast("boolean")).alias("toxic")
    doc_labels = (
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(any_toxic, xxhash64("doc_id").alias("group"))
    )
    toxic, clean = (
        sample_rows(doc_labels.filter(condition), col("group"), options.sample_docs)
        for condition in ("toxic", "NOT toxic")
    )
    sample = docs.select("doc_id", sanitized_text().alias("text")).join(
        broadcast(toxic.union(clean)), "doc_id"
    )
    sample = checkpoint_frame(
        sample.groupBy("toxic", "group").agg(F.max("text").alias("text"))
    )

    used_bytes, last_group = Counter(), {}
    for label, group, size in sorted(
        sample.select("toxic", "group", octet_length("text")).collect()
    ):
        if used_bytes[label] < options.sample_bytes:
            used_bytes[label], last_group[label] = used_bytes[label] + size, group
    cutoff = when(col("toxic"), last_group.get(True, 0)).otherwise(
        last_group.get(False, 0)
    )
    sentence = explode(split("text", SENTENCE_BREAK_PATTERN)).alias("sentence")
    return (
        sample.filter(col("group") <= cutoff)
        .select("group", sentence, "toxic")
        .filter("sentence != ''")
    )


def train_toxicity(
    sentences: DataFrame, options: ToxicityOptions = ToxicityOptions()
) -> ToxicityModel:
    """Fit a model to a bounded table of `group`, `sentence` and `toxic`. Sentences in a group share a label.

    Rows containing nulls are dropped. Unless both classes have examples, the model scores every text with the
    smoothed fraction of toxic groups, which is low for empty input.
    """
    rows = sentences.select(
        "group",
        sanitized_text("sentence").alias("sentence"),
        col("toxic").cast("boolean"),
    ).dropna()
    return fit_toxicity_model(rows.toArrow(), options)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1), `predicted` (1 if `score` >= 0.5) and `worst_word` for each input row.

    The full text is scored and other columns are ignored, so duplicate rows get equal scores. `worst_word` is the
    zero-based index of the word where the highest-scoring span starts; ties go to the first span. A text that is
    null or has no letters gets a null `worst_word` and the same score as a fully clean text.
    """
    scored = map_values(
        model.score, "score double, worst_word int", sanitized_text(), _SLICE_BYTES
    )
    rows = docs.select("doc_id", scored.alias("scored")).select("doc_id", "scored.*")
    return rows.select(
        "doc_id",
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "worst_word",
    )


def fit_toxicity_model(table: pa.Table, options: ToxicityOptions) -> ToxicityModel:
    table = table.sort_by(
        [("toxic", "ascending"), ("group", "ascending"), ("sentence", "ascending")]
    )
    texts = table["sentence"].combine_chunks()
    is_toxic = table["toxic"].to_numpy()
    group_sizes = np.diff(
        np.union1d(group_bounds(table["group"].to_numpy()), group_bounds(is_toxic))
    )
    keep_mask = _non_duplicate_group_mask(texts, group_sizes)
    is_toxic_group = is_toxic[counts_to_offsets(group_sizes)[:-1]][keep_mask]
    texts = texts.filter(np.repeat(keep_mask, group_sizes))
    group_ids = parent_indices(group_sizes[keep_mask])

    clean_words = extract_short_words(texts.filter(~is_toxic_group[group_ids]))
    spans = find_spans(texts, clean_words)
    if len(np.unique(is_toxic_group[group_ids[spans.text]])) < 2:
        constant_svm = KernelMachine(
            np.zeros(N_CODES**3, np.float32), -1.0, options.decay
        )
        odds = (np.count_nonzero(is_toxic_group) + 0.1) / (
            np.count_nonzero(~is_toxic_group) + 0.9
        )
        return ToxicityModel(constant_svm, clean_words, np.log(odds), 0.0)
    svm = _fit_kernel_machine(spans, group_ids, is_toxic_group, options)
    return ToxicityModel(
        svm, clean_words, *_calibrate(svm, spans, group_ids, is_toxic_group)
    )


def _non_duplicate_group_mask(
    sentences: pa.Array, group_sizes: np.ndarray
) -> np.ndarray:
    """Return a mask of the groups in which at least half of the sentences are first occurrences.

    Duplicate groups would make every rare word of the repeated text look like an insult.
    """
    first_seen = np.unique(
        sentences.dictionary_encode().indices.to_numpy(), return_index=True
    )[1]
    return (
        2
        * np.bincount(
            parent_indices(group_sizes)[first_seen], minlength=len(group_sizes)
        )
        >= group_sizes
    )


def _fit_kernel_machine(
    spans: Spans,
    group_ids: np.ndarray,
    is_toxic_group: np.ndarray,
    options: ToxicityOptions,
) -> KernelMachine:
    vocab = spans.vocabulary
    rng = np.random.default_rng(0)
    pair_groups, pair_codes = np.divmod(
        pc.unique(group_ids[spans.text] * len(vocab) + spans.codes).to_numpy(),
        len(vocab),
    )
    toxic_counts, clean_counts = (
        np.bincount(
            pair_codes[is_toxic_group[pair_groups] == label], minlength=len(vocab)
        )
        for label in (1, 0)
    )
    margins = _initial_margins(toxic_counts, clean_counts)
    candidates = np.flatnonzero(is_toxic_group[group_ids[spans.text]])
    clean_codes = np.flatnonzero(clean_counts)
    sampling_probs = clean_counts[clean_codes] / clean_counts.sum()
    hard_negatives = negatives = rng.choice(
        clean_codes,
        min(len(clean_codes), _NEGATIVES_PER_FIT),
        replace=False,
        p=sampling_probs,
    )
    for _ in range(_NUM_FITS):
        witnesses, counts = _select_witness_spans(
            spans.codes[candidates], spans.text[candidates], group_ids, margins
        )
        obfuscated = _insert_random_letters(
            vocab.take(np.repeat(witnesses[: options.landmarks], _NUM_OBFUSCATIONS)),
            rng,
        )
        landmarks = np.r_[witnesses[: options.landmarks // 2], hard_negatives][
            : options.landmarks
        ]
        examples = pa.concat_arrays(
            [vocab.take(witnesses), obfuscated, vocab.take(negatives)]
        )
        weights = np.r_[
            counts,
            np.repeat(counts[: options.landmarks], _NUM_OBFUSCATIONS)
            / _NUM_OBFUSCATIONS**2,
            clean_counts[negatives],
        ]
        labels = np.where(
            np.arange(len(examples)) < len(examples) - len(negatives), 1, -1
        )
        svm = NystromMap(vocab.take(landmarks), options.decay).fit(
            examples, labels, weights * options.cost
        )
        margins = svm.margins(vocab)
        hard_negatives = clean_codes[
            np.argsort(-margins[clean_codes], kind="stable")[:_NEGATIVES_PER_FIT]
        ]
        negatives = np.union1d(negatives, hard_negatives)
    return svm


def _initial_margins(toxic_counts: np.ndarray, clean_counts: np.ndarray) -> np.ndarray:
    """Estimate the log odds that each span is an insult, assuming insults are rare and 20 times rarer in clean groups."""
    toxic_share = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())
    insult_share = 20 * toxic_share / (19 * toxic_share + 1)
    log_likelihood_ratio = toxic_counts * np.log(
        insult_share / toxic_share
    ) + clean_counts * np.log((1 - insult_share) / (1 - toxic_share))
    return log_likelihood_ratio - np.log(len(toxic_counts))


def _select_witness_spans(
    codes: np.ndarray,
    sentence_ids: np.ndarray,
    group_ids: np.ndarray,
    margins: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-margin spans of the toxic sentences and their sentence counts, most frequent first.

    A sentence in a toxic group counts as toxic if its margin is positive or is the highest in the group.
    """
    top_spans = _highest(margins[codes], sentence_ids)
    is_toxic = margins[codes[top_spans]] > 0
    is_toxic[
        _highest(margins[codes[top_spans]], group_ids[sentence_ids[top_spans]])
    ] = True
    witnesses, counts = np.unique(codes[top_spans[is_toxic]], return_counts=True)
    order = np.argsort(-counts, kind="stable")
    return witnesses[order], counts[order]


def _insert_random_letters(strings: pa.Array, rng: np.random.Generator) -> pa.Array:
    obfuscated = []
    for string in strings.to_pylist():
        for _ in range(rng.integers(1, 3) * bool(string)):
            pos = rng.integers(len(string))
            letter = rng.choice([string[pos], rng.integers(ord("a"), ord("z") + 1)])
            string = string[:pos] + bytes([letter]) + string[pos:]
        obfuscated.append(string)
    return pa.array(obfuscated, strings.type)


def _highest(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each run of equal keys (a segmented argmax)."""
    bounds = group_bounds(keys)
    max_indices = np.flatnonzero(
        values == np.repeat(np.maximum.reduceat(values, bounds[:-1]), np.diff(bounds))
    )
    return max_indices[np.searchsorted(max_indices, bounds[:-1])]


def _compute_severity(
    margins: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's maximum window severity and the index of its highest-margin span.

    Taking the maximum means surrounding text cannot dilute the severity. A confident margin is used as is. A lower
    one may be a false positive, so it is averaged with the second-highest margin in its window.
    """
    severity = np.full(n_texts, -1.0)
    worst_span = np.full(n_texts, -1)
    max_indices = _highest(margins, text_ids)
    worst_span[text_ids[max_indices]] = max_indices
    clipped = np.clip(margins, -1, 1)
    preceding_max = _max_preceding_margin(clipped, text_ids)
    high = np.maximum(clipped, preceding_max)
    low = np.minimum(clipped, preceding_max)
    window_severity = np.where(high >= _CONFIDENT_MARGIN, high, (high + low) / 2)
    severity[text_ids[max_indices]] = window_severity[
        _highest(window_severity, text_ids)
    ]
    return severity, worst_span


def _max_preceding_margin(margins: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return the maximum preceding margin in each span's trailing window, or -1 for the first span of a text."""
    rolling_max = np.full_like(margins, -1)
    lookback = 1
    rolling_max[1:] = np.where(text_ids[1:] == text_ids[:-1], margins[:-1], -1)
    while step := min(lookback, _WINDOW_SPANS - 1 - lookback):
        rolling_max[step:] = np.maximum(
            rolling_max[step:],
            np.where(text_ids[step:] == text_ids[:-step], rolling_max[:-step], -1),
        )
        lookback += step
    return rolling_max


def _calibrate(
    svm: KernelMachine, spans: Spans, group_ids: np.ndarray, is_toxic_group: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling on the original groups plus a copy in which the toxic groups' insults are obfuscated."""
    margins = svm.margins(spans.vocabulary)
    insults = np.flatnonzero(margins > 0)
    obfuscated_margins = margins.copy()
    obfuscated_margins[insults] = svm.margins(
        _insert_random_letters(spans.vocabulary.take(insults), np.random.default_rng(1))
    )
    severity, _ = _compute_severity(
        margins[spans.codes], group_ids[spans.text], len(is_toxic_group)
    )
    obfuscated_severity, _ = _compute_severity(
        obfuscated_margins[spans.codes], group_ids[spans.text], len(is_toxic_group)
    )
    return _fit_platt_scaling(
        np.r_[severity, np.where(is_toxic_group, obfuscated_severity, severity)],
        np.tile(is_toxic_group, 2),
    )


def _fit_platt_scaling(severity: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic curve's offset and slope with Newton's method. A small L2 penalty keeps them finite."""
    features = np.c_[np.ones(len(severity)), severity]
    weights = np.zeros(2)
    penalty = 0.1 * np.eye(2)
    while True:
        scores = _sigmoid(features @ weights)
        hessian = (features.T * scores * (1 - scores)) @ features + penalty
        step = np.linalg.solve(
            hessian, features.T @ (is_toxic - scores) - penalty @ weights
        )
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
