"""Document scoring with a recurrent language model trained on the full training corpus.

Tokens are words, with A-Z lowercased, plus one end token per text. The `gru` network predicts the frequent words
and a single rare-word token, whose probability is split among the other words by add-one smoothed corpus counts.
The network and the unigram baseline therefore share an event space, and their scores are comparable.

Training is data-parallel: starting from a shared warm start, each partition trains on all its documents, and the
weights are averaged, weighted by token count. Word counts stay in a DataFrame. Tasks hold only a bounded
vocabulary of the most frequent words in memory, and counts for out-of-vocabulary (OOV) words come from a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    isnull,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
)

from clickmill.llm.batches import (
    TokenizedTexts,
    map_values,
    iter_releasing_memory,
    split_by_bytes,
    split_words,
)
from clickmill.llm.documents import sanitized_text
from clickmill.llm.gru import END, TOKEN, Network, Trainer, init_unigram_network
from clickmill.storage import checkpoint_frame, checkpoint_with_metrics

_RARE, _FIRST_WORD = 1, 2
_BATCH_BYTES = 16 << 20
_WEIGHTS_SCHEMA = "place bigint, weight float, n_tokens bigint"
_SCORES_SCHEMA = "n_tokens bigint, n_rare bigint, network double, held_logs double, rare_logs double, others array<string>"


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and training schedule.

    The network predicts at most `shortlist` words, and tasks hold at most `held_words` words in memory.
    Backpropagation through time is truncated to `window` steps. The warm start trains on about `warm_up_tokens`
    tokens, and each of the subsequent `epochs` trains on the full corpus.
    """

    hidden: int = 16
    shortlist: int = 8192
    classes: int = 64
    window: int = 32
    rate: float = 0.02
    warm_up_tokens: int = 500_000
    epochs: int = 1
    held_words: int = 262_144

    def __post_init__(self) -> None:
        if (
            self.shortlist + _FIRST_WORD > np.iinfo(TOKEN).max
            or self.shortlist > self.held_words
        ):
            raise ValueError(
                "the shortlist must fit 16-bit ids and lie within the held words"
            )


class Vocabulary(NamedTuple):
    """In-memory vocabulary, sorted by descending frequency. The first `n_predicted` words have their own token ids."""

    words: pa.Array
    counts: np.ndarray
    n_predicted: int

    def look_up(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
        """Return the tokenized texts and each word's vocabulary index, which is `len(self.words)` for OOV words."""
        tokenized = _tokenize_lowercase(texts)
        vocab_indices = pc.index_in(tokenized.vocabulary, self.words).fill_null(
            len(self.words)
        )
        return tokenized, vocab_indices.to_numpy()[tokenized.codes]

    def tokens(
        self, tokenized: TokenizedTexts, vocab_indices: np.ndarray
    ) -> np.ndarray:
        token_ids = np.where(
            vocab_indices < self.n_predicted, vocab_indices + _FIRST_WORD, _RARE
        ).astype(TOKEN)
        return np.insert(token_ids, tokenized.bounds[1:], END)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with the corpus word `counts` and the numbers of tokens, end tokens and distinct tokens.

    `rare_total` is the sum of the smoothed counts of all words that the network does not predict directly.
    """

    counts: DataFrame
    n_tokens: int
    n_ends: int
    n_distinct: int
    rare_total: int
    lexicon: Vocabulary
    network: Network
    weights: np.ndarray


def train_language_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on the `text` of every row, including duplicates. A null text is treated as empty: just an end token.

    Empty input produces an untrained model that can still score documents.
    """
    texts = docs.select(sanitized_text().alias("text"))
    counts = texts.mapInArrow(_count_words, "word string, count bigint").groupBy("word")
    counts, metrics = checkpoint_with_metrics(
        counts.agg(F.sum("count").alias("count")),
        tokens=F.sum("count"),
        distinct=count("*"),
        ends=F.sum(when(isnull("word"), col("count"))),
    )
    n_tokens = metrics["tokens"] or 0
    n_ends = metrics["ends"] or 0
    counts = counts.filter("word IS NOT NULL")
    lexicon = _build_vocabulary(counts, training)
    shortlist_counts = lexicon.counts[: lexicon.n_predicted] + 1
    rare_total = (
        n_tokens
        - n_ends
        + metrics["distinct"]
        - bool(n_ends)
        + 1
        - int(shortlist_counts.sum())
    )
    network, weights = init_unigram_network(
        np.r_[n_ends + 1, rare_total, shortlist_counts],
        training.hidden,
        training.classes,
    )

    if n_tokens:
        # Warm-start on one partition: replicas trained from a random init have misaligned units and cannot be averaged.
        sample = texts.sample(min(1.0, training.warm_up_tokens / n_tokens), seed=0)
        sample = sample.repartition(1).sortWithinPartitions(xxhash64("text"))
        for epoch, epoch_texts in enumerate([sample, *[texts] * training.epochs]):
            new_trainer = partial(
                Trainer,
                network,
                weights,
                training.window,
                training.rate / (1 + 2 * epoch),
            )
            weights = _average_weights(
                epoch_texts.mapInArrow(
                    partial(_train_partition, lexicon, new_trainer), _WEIGHTS_SCHEMA
                ),
                weights,
            )
    return LanguageModel(
        counts,
        n_tokens,
        n_ends,
        metrics["distinct"],
        rare_total,
        lexicon,
        network,
        weights,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each row of `docs`.

    `score` is the model's log10 probability of the full, untruncated text, and `base_score` is that of the add-one
    smoothed unigram model. `n_known` counts the tokens seen in training. Null texts are treated as empty.
    Null ids and duplicate rows are scored normally, and other input columns are ignored.
    """
    scorer = partial(_score_texts, model.lexicon, model.network, model.weights)
    score = map_values(scorer, _SCORES_SCHEMA, sanitized_text(), _BATCH_BYTES)
    scored = docs.select("doc_id", score.alias("scored")).select("doc_id", "scored.*")
    scored = checkpoint_frame(
        scored.withColumn("row_id", monotonically_increasing_id())
    )
    oov_stats = (
        scored.select("row_id", explode("others").alias("word"))
        .join(model.counts, "word")
        .groupBy("row_id")
        .agg(
            count("*").alias("n_found"),
            F.sum(log10(col("count") + 1)).alias("other_logs"),
        )
    )
    doc_stats = scored.withColumn("others", size("others")).join(
        oov_stats, "row_id", "left"
    )
    doc_stats = doc_stats.fillna(0, ["n_found", "other_logs"])
    log_count_sum = col("held_logs") + col("other_logs") + np.log10(model.n_ends + 1)
    base_score = log_count_sum - col("n_tokens") * np.log10(
        model.n_tokens + model.n_distinct + 1
    )
    score = (
        col("network")
        + col("rare_logs")
        + col("other_logs")
        - col("n_rare") * np.log10(model.rare_total)
    )
    n_known = col("n_tokens") - col("others") + col("n_found") - int(model.n_ends == 0)
    return doc_stats.select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )


def _build_vocabulary(counts: DataFrame, training: TrainingConfig) -> Vocabulary:
    """Collect the most frequent words, taking the cutoff from a count histogram so that no task sorts all words."""
    count_bin = floor(8 * log2("count"))
    histogram = sorted(counts.groupBy(count_bin).count().collect(), reverse=True)
    n_top_bins = np.count_nonzero(
        np.cumsum([n_words for _, n_words in histogram]) <= training.held_words
    )
    top_words = counts.filter(
        count_bin >= histogram[n_top_bins - 1][0] if n_top_bins else lit(False)
    ).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    frequencies = top_words["count"].to_numpy()
    # Words seen only once map to the rare token, so that the network learns how often to expect unseen words.
    n_predicted = min(training.shortlist, int(np.count_nonzero(frequencies > 1)))
    return Vocabulary(top_words["word"].combine_chunks(), frequencies, n_predicted)


def _average_weights(
    partition_weights: DataFrame, previous_weights: np.ndarray
) -> np.ndarray:
    weighted_mean = F.sum(col("weight").cast("double") * col("n_tokens")) / F.sum(
        "n_tokens"
    )
    averaged = (
        partition_weights.groupBy("place")
        .agg(weighted_mean.alias("weight"))
        .toArrow()
        .sort_by("place")
    )
    return (
        averaged["weight"].to_numpy().astype(previous_weights.dtype)
        if len(averaged)
        else previous_weights
    )


def _tokenize_lowercase(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts for each batch. End tokens are counted under a null word."""
    for batch in iter_releasing_memory(batches):
        tables = [
            pa.table({"word": pa.nulls(1, batch["text"].type), "count": [len(batch)]})
        ]
        for chunk in split_by_bytes(batch["text"]):
            tokenized = _tokenize_lowercase(batch["text"][chunk])
            counts = np.bincount(tokenized.codes, minlength=len(tokenized.vocabulary))
            tables.append(
                pa.table({"word": tokenized.vocabulary, "count": counts}).filter(
                    counts > 0
                )
            )
        totals = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from totals.select(["word", "count_sum"]).rename_columns(
            ["word", "count"]
        ).to_batches()


def _train_partition(
    lexicon: Vocabulary,
    new_trainer: partial[Trainer],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and yield each weight with its index and the partition's token count."""
    trainer, n_tokens = new_trainer(), 0
    for batch in iter_releasing_memory(batches):
        chunks = split_by_bytes(batch["text"], _BATCH_BYTES // 4)
        tokens = np.concatenate(
            [lexicon.tokens(*lexicon.look_up(batch["text"][chunk])) for chunk in chunks]
        )
        trainer.learn(tokens)
        n_tokens += len(tokens)
    if n_tokens:
        indices = np.arange(len(trainer.vector))
        yield pa.record_batch(
            {
                "place": indices,
                "weight": trainer.vector,
                "n_tokens": np.full_like(indices, n_tokens),
            }
        )


def _score_texts(
    lexicon: Vocabulary, network: Network, weights: np.ndarray, texts: pa.Array
) -> pa.Array:
    log_counts = np.r_[np.log10(lexicon.counts + 1), 0]
    is_rare = (np.arange(len(log_counts)) >= lexicon.n_predicted).astype(np.int64)
    word_stats = {
        "n_rare": is_rare,
        "held_logs": log_counts,
        "rare_logs": log_counts * is_rare,
    }
    tokens, batches = [], []
    for chunk in split_by_bytes(texts, _BATCH_BYTES // 4):
        tokenized, vocab_indices = lexicon.look_up(texts[chunk])
        tokens.append(lexicon.tokens(tokenized, vocab_indices))
        sums = {
            name: _sum_per_text(values[vocab_indices], tokenized)
            for name, values in word_stats.items()
        }
        oov_positions = np.flatnonzero(vocab_indices == len(lexicon.words))
        oov_words = tokenized.vocabulary.take(tokenized.codes[oov_positions])
        oov_words = pa.ListArray.from_arrays(
            np.searchsorted(oov_positions, tokenized.bounds), oov_words
        )
        batches.append(
            pa.record_batch(
                {"n_tokens": tokenized.counts + 1, **sums, "others": oov_words}
            )
        )
    scored = pa.concat_batches(batches)
    log_likelihoods = network.log_likelihoods(
        weights, np.concatenate(tokens), scored["n_tokens"].to_numpy()
    )
    return scored.add_column(
        2, "network", pa.array(log_likelihoods / np.log(10))
    ).to_struct_array()


def _sum_per_text(values: np.ndarray, tokenized: TokenizedTexts) -> np.ndarray:
    return np.add.reduceat(np.r_[values, 0], tokenized.bounds[:-1]) * (
        tokenized.counts > 0
    )
