"""Document quality filtering based on repetition counts and length-dependent compression ratio bands.

The compression ratio of prose falls in a narrow band that depends on its length. Text below the band is repetitive,
and text above it is noise or encoded data. Fixed-size chunks are also checked, because a document that mixes both
can have a normal overall ratio. The first pass fits the bands on the corpus (see `compression_bands`), and the
second evaluates each document against them. Document text is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct

from clickmill.llm.batches import hash_strings, map_values, split_words
from clickmill.llm.compression_bands import (
    Bands,
    CorpusBands,
    fit_bands,
    interpolate_bands,
    detect_script,
)
from clickmill.llm.documents import sanitized_text

SYMBOLS = b"#*$%&|<>"

# (text length in bytes, min ratio, max ratio) for prose compressed with zstandard at level 3.
# The lower bounds allow for two-byte alphabets, and the upper bounds are just below the ratio of Base64.
PROSE_BANDS = (
    (64, 0.60, 1.30),
    (256, 0.40, 0.92),
    (1024, 0.32, 0.76),
    (4096, 0.25, 0.70),
    (16384, 0.21, 0.66),
    (131072, 0.17, 0.62),
)

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_ARROW_TYPE = pa.struct(
    [(name, pa.int64()) for name in _COUNT_COLUMNS]
    + [
        ("ratio", pa.float64()),
        ("n_chunks", pa.int64()),
        ("n_odd_chunks", pa.int64()),
        ("fault", pa.string()),
    ]
    + [("script", pa.string()), ("n_bytes", pa.int64()), ("family", pa.int64())]
)
_METRICS_SCHEMA = (
    f"{', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}, "
    "ratio double, n_chunks bigint, n_odd_chunks bigint, fault string, "
    "script string, n_bytes bigint, family bigint"
)
_FAMILY_SHINGLE_WIDTH = 5


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. `bands` are interpolated on a log scale between lengths and clamped beyond the ends.

    Within `bands`, a ratio may be up to `deviations` robust standard deviations from the median for its script and
    length; 3.5 is the conventional outlier threshold (Iglewicz and Hoaglin, 1993). Estimating a median requires at
    least `min_texts` texts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Bands = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3
    deviations: float = 3.5
    min_texts: int = 50

    def band(self, n_bytes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the corpus-independent minimum and maximum compression ratios for the given text lengths."""
        return interpolate_bands(self.bands, n_bytes)


def learn_bands(docs: DataFrame, rules: QualityRules = QualityRules()) -> CorpusBands:
    """Fit compression ratio bands on the documents that pass the word count and repetition rules."""
    metrics_df = docs.select(
        _metrics_column(rules, CorpusBands(rules.bands)).alias("measures")
    ).select("measures.*")
    valid_df = metrics_df.filter(
        ~_fails_base_rules(col("n_words"), col("n_repeat_words"), rules)
        & isnotnull("ratio")
    )
    return fit_bands(valid_df, rules.bands, rules.deviations, rules.min_texts)


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    bands: CorpusBands | None = None,
) -> DataFrame:
    """Return `doc_id`, quality metrics and pass/fail flags for each row of `docs`. Other columns are ignored.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, code points in words, and `SYMBOLS` characters.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a word trigram that occurs more than once in the text.
    - `base_failed`: true if the text has too few words or too many repeated words.
    - `kept`: true if `base_failed` is false and `fault` is null.
    - `ratio`: compressed size divided by uncompressed size.
    - `n_chunks`, `n_odd_chunks`: number of chunks, and number of chunks outside their band.
    - `fault`: `repetitive`, `incompressible`, `repetitive_chunks`, `incompressible_chunks`, or null.

    Null text is treated as empty: its counts are 0, its ratio is null, and it is not kept. Ratio bounds are
    inclusive. Texts are never truncated, and duplicate rows get identical results.
    If `bands` is omitted, the bands are fitted on `docs`.
    """
    metrics = _metrics_column(rules, bands or learn_bands(docs, rules))
    metrics_df = docs.select("doc_id", metrics.alias("measures")).select(
        "doc_id", "measures.*"
    )
    base_failed = _fails_base_rules(col("n_words"), col("n_repeat_words"), rules)
    flag_cols = base_failed.alias("base_failed"), (
        ~base_failed & isnull("fault")
    ).alias("kept")
    return metrics_df.select(
        "doc_id",
        *_COUNT_COLUMNS,
        *flag_cols,
        "ratio",
        "n_chunks",
        "n_odd_chunks",
        "fault",
    )


def filter_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    bands: CorpusBands | None = None,
) -> DataFrame:
    """Return the rows of `docs` that pass `assess_quality`, preserving all columns."""
    metrics = _metrics_column(rules, bands or learn_bands(docs, rules))
    metrics_df = docs.select(struct("*").alias("document"), metrics.alias("measures"))
    base_failed = _fails_base_rules(
        col("measures.n_words"), col("measures.n_repeat_words"), rules
    )
    return metrics_df.filter(~base_failed & isnull("measures.fault")).select(
        "document.*"
    )


def _fails_base_rules(
    n_words: Column, n_repeat_words: Column, rules: QualityRules
) -> Column:
    return (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )


def _metrics_column(rules: QualityRules, bands: CorpusBands) -> Column:
    return map_values(
        partial(_compute_metrics, rules, bands), _METRICS_SCHEMA, sanitized_text()
    )


def _compute_metrics(
    rules: QualityRules, bands: CorpusBands, texts: pa.Array
) -> pa.Array:
    words = split_words(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    word_hashes = hash_strings(words.vocabulary).view(np.int64)
    compressor = zstandard.ZstdCompressor(level=rules.level, write_content_size=False)
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    scripts = [detect_script(text) for text in raw_texts]
    chunk_bands = zip(
        *bands.limits(np.array(scripts), np.full(len(texts), rules.chunk_bytes))
    )
    text_bands = zip(
        *bands.limits(np.array(scripts), pc.binary_length(texts).to_numpy())
    )
    text_codes = np.split(words.codes.astype(np.int64), words.bounds[1:-1])
    rows = []
    for text, codes, script, (min_ratio, max_ratio), chunk_band in zip(
        raw_texts, text_codes, scripts, text_bands, chunk_bands
    ):
        lines = [line for line in text.split(b"\n") if line.strip()]
        n_symbols = len(text) - len(text.translate(None, SYMBOLS))
        counts = (
            len(codes),
            word_lengths[codes].sum(),
            n_symbols,
            len(lines) - len(set(lines)),
        )

        ratio = len(compressor.compress(text)) / len(text) if text else None
        chunk_ratios = [
            len(compressor.compress(chunk)) / len(chunk)
            for chunk in _split_chunks(text, rules.chunk_bytes)
        ]
        min_chunk_ratio, max_chunk_ratio = chunk_band
        n_below = sum(r < min_chunk_ratio for r in chunk_ratios)
        n_above = sum(r > max_chunk_ratio for r in chunk_ratios)
        failure_reason = None
        if text and not min_ratio <= ratio <= max_ratio:
            failure_reason = "repetitive" if ratio < min_ratio else "incompressible"
        elif (
            chunk_ratios
            and (n_below + n_above) / len(chunk_ratios) > rules.max_odd_chunk_share
        ):
            failure_reason = (
                "repetitive_chunks" if n_below >= n_above else "incompressible_chunks"
            )
        n_repeat_words = _count_repeated_words(codes, len(word_lengths))
        fit_fields = script, len(text), _family_hash(word_hashes[codes])
        rows.append(
            (
                *counts,
                n_repeat_words,
                ratio,
                len(chunk_ratios),
                n_below + n_above,
                failure_reason,
                *fit_fields,
            )
        )
    return pa.array(rows, _METRICS_ARROW_TYPE)


def _family_hash(word_hashes: np.ndarray) -> int:
    """Return the MinHash of a text's word shingles, which is shared by exact duplicates and most near duplicates."""
    shingle_hashes = word_hashes
    for start in range(1, min(_FAMILY_SHINGLE_WIDTH, len(word_hashes))):
        shingle_hashes = shingle_hashes[:-1] * 31 + word_hashes[start:]
    return int(shingle_hashes.min()) if len(shingle_hashes) else 0


def _split_chunks(text: bytes, size: int) -> list[memoryview]:
    """Split text into `size`-byte chunks; the last may overlap the previous one. Shorter text yields no chunks."""
    if len(text) < size:
        return []
    view = memoryview(text)
    return [
        view[start : start + size]
        for start in [*range(0, len(text) - size, size), len(text) - size]
    ]


def _count_repeated_words(codes: np.ndarray, n_codes: int) -> int:
    bigrams = codes[:-2] * n_codes + codes[1:-1]
    if n_codes**3 >= 2**63:
        bigrams = np.unique(bigrams, return_inverse=True)[1]
    trigrams = bigrams * n_codes + codes[2:]
    sorted_trigrams = np.sort(trigrams)
    duplicates = sorted_trigrams[1:][sorted_trigrams[1:] == sorted_trigrams[:-1]]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(
        duplicates.take(duplicates.searchsorted(trigrams), mode="clip") == trigrams
    )
    return 3 + np.minimum(starts[1:] - starts[:-1], 3).sum()
