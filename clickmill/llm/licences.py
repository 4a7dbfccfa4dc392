"""Licence detection with a trained paragraph classifier, using only DataFrame operations.

A multinomial logistic regression on word unigrams and bigrams labels each paragraph with a licence family or
`unknown`. The softmax temperature and the `unknown` logit offset are calibrated on a holdout set. A prediction
is confirmed if the paragraph also contains most of the n-grams of one of that family's templates.

The features are the templates' n-grams, so the model is small and most paragraphs have no features. The
intercepts alone would classify those paragraphs as `unknown`, so they are filtered out before any shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_max,
    array_position,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    element_at,
    exists,
    exp,
    explode,
    from_json,
    inline,
    lit,
    log,
    lower,
    max_by,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from clickmill.llm import licence_texts
from clickmill.llm.documents import sample_rows, sanitized_text
from clickmill.llm.licence_texts import UNKNOWN
from clickmill.operators.joins import materialize_table
from clickmill.storage import checkpoint_frame

# Split paragraphs at blank lines and after lines that end a sentence. Wrapped lines stay together.
PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*+\n)\s*+"

# N-grams made up entirely of stop words carry no licence information.
STOP_WORDS = "a an and are as at be by for from in is it of on or that the this to was with".split()

_NUM_AUGMENTATIONS = 20
_CALIBRATION_FOLDS = 5
_TEMPERATURES = [2 ** (step / 4) for step in range(-6, 7)]
_UNKNOWN_OFFSETS = [step / 2 for step in range(-6, 7)]


@dataclass(frozen=True)
class LicenceOptions:
    """Training and prediction options for the licence classifier.

    At most `sample_paragraphs` paragraphs from `sample_docs` documents are sampled as negative examples.
    A family is predicted if its probability is at least `min_probability`, and confirmed if the paragraph contains
    at least the fraction `min_overlap` of a template's n-grams. `penalty` is the L2 regularization strength.
    """

    sample_docs: int = 300
    sample_paragraphs: int = 2000
    min_probability: float = 0.5
    min_overlap: float = 0.75
    penalty: float = 1e-4


@dataclass(frozen=True)
class LicenceModel:
    """A trained licence classifier.

    `weights` has one row per n-gram. Each row, like `intercepts`, has one entry per family, with `unknown` first.
    """

    families: list[str]
    ngrams: list[str]
    templates: DataFrame
    options: LicenceOptions
    weights: Sequence[list[float]] = ()
    intercepts: Sequence[float] = ()
    temperature: float = 1.0
    unknown_offset: float = 0.0


def train_licence_model(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    options: LicenceOptions = LicenceOptions(),
) -> LicenceModel:
    """Train a classifier on (family, text) `templates`, by default the built-in ones, with negatives from `docs`.

    The training set consists of the templates, both intact and with word dropout; hard negatives; and a bounded
    sample of the paragraphs in `docs` that match no template. `docs` may be empty.
    """
    templates = list(templates or licence_texts.templates())
    texts = _literal_table(
        docs.sparkSession,
        templates + licence_texts.negative_examples(),
        "family string, text string",
    )
    texts = texts.withColumn("words", _tokenize(col("text")))
    labelled_rows = texts.withColumn("ngrams", _extract_ngrams(col("words"))).collect()
    template_rows = [
        (row.family, row.text, row.ngrams)
        for row in labelled_rows
        if row.family != UNKNOWN and row.ngrams
    ]
    model = LicenceModel(
        [UNKNOWN, *sorted({family for family, _, _ in template_rows})],
        sorted({ngram for row in labelled_rows for ngram in row.ngrams}),
        _literal_table(
            docs.sparkSession,
            template_rows,
            "family string, template string, wanted array<string>",
        ),
        options,
    )
    examples = _augment_texts(texts, model).unionByName(_sample_negatives(docs, model))
    label = array_position(lit(model.families), col("family")) - 1
    # A single sorted partition makes the fit deterministic, and is safe because the templates and sample are bounded.
    examples = checkpoint_frame(
        examples.withColumn("label", label).repartition(1).sortWithinPartitions("lot")
    )
    examples = CountVectorizerModel.from_vocabulary(
        model.ngrams, "ngrams", "features", binary=True
    ).transform(examples)
    is_holdout = pmod("lot", lit(_CALIBRATION_FOLDS)) == 0
    regression = LogisticRegression(
        family="multinomial", regParam=options.penalty, standardization=False, tol=1e-4
    )
    fitted = regression.fit(examples.filter(~is_holdout))
    logits = fitted.transform(examples.filter(is_holdout)).select(
        "label", vector_to_array(col("rawPrediction"))
    )
    temperature, unknown_offset = _fit_calibration(logits.toDF("label", "logits"))
    return replace(
        model,
        weights=fitted.coefficientMatrix.toArray().T.tolist(),
        intercepts=fitted.interceptVector.toArray().tolist(),
        temperature=temperature,
        unknown_offset=unknown_offset,
    )


def classify_paragraphs(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Classify each paragraph that has at least one feature. All others are omitted and implicitly `unknown`.

    The output columns are `doc_id`, the zero-based `paragraph_no`, `family`, `probability`, `unknown_probability`,
    the nearest `template` in that family, its `overlap`, and `confirmed`.
    """
    return _predict_families(_extract_features(docs, model), model).drop("row_id")


def scan_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Return `doc_id`, `licence`, all confirmed `families` and supporting evidence for each row of `docs`.

    `licence` is the family of the most probable confirmed paragraph, with ties going to the earliest. `probability`,
    `overlap` and `paragraph_no` describe that paragraph. If none is confirmed, as for null or empty text, `licence`
    is `unknown`. `n_unconfirmed` counts the paragraphs whose predicted family is not confirmed by a template.
    Texts are not truncated. Null ids and duplicate rows are processed normally; other input columns are ignored.
    """
    features = _extract_features(docs, model)
    is_confirmed = col("confirmed")
    rank = when(is_confirmed, struct("probability", -col("paragraph_no")))
    detections = (
        _predict_families(features, model)
        .filter(col("family") != UNKNOWN)
        .groupBy("row_id")
    )
    detections = detections.agg(
        *(
            max_by(name, rank).alias(name)
            for name in ("family", "probability", "overlap", "paragraph_no")
        ),
        to_json(sort_array(collect_set(when(is_confirmed, col("family"))))).alias(
            "families"
        ),
        count_if(~is_confirmed).alias("n_unconfirmed"),
    )
    return features.join(
        materialize_table(detections).joinable, "row_id", "left"
    ).select(
        "doc_id",
        coalesce("family", lit(UNKNOWN)).alias("licence"),
        from_json(coalesce("families", lit("[]")), "array<string>").alias("families"),
        "probability",
        "overlap",
        "paragraph_no",
        coalesce("n_unconfirmed", lit(0)).alias("n_unconfirmed"),
    )


def _extract_features(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Return each row's `paragraphs` that have features, as (paragraph_no, ngrams) structs."""

    def to_paragraph_struct(words: Column, index: Column) -> Column:
        return struct(
            index.alias("paragraph_no"),
            _in_vocabulary_ngrams(words, model).alias("ngrams"),
        )

    all_paragraphs = transform(
        transform(split(sanitized_text(), PARAGRAPH_BREAK_PATTERN), _tokenize),
        to_paragraph_struct,
    )
    paragraphs = F.filter(
        all_paragraphs, lambda paragraph: size(paragraph["ngrams"]) > 0
    ).alias("paragraphs")
    return checkpoint_frame(
        docs.select("doc_id", paragraphs, monotonically_increasing_id().alias("row_id"))
    )


def _predict_families(features: DataFrame, model: LicenceModel) -> DataFrame:
    # Both lookup tables are safe to broadcast because their size is bounded by the templates.
    weights = _literal_table(
        features.sparkSession,
        list(zip(model.ngrams, model.weights)),
        "ngram string, w array<double>",
    )
    terms = features.select("row_id", "doc_id", inline("paragraphs")).withColumn(
        "ngram", explode("ngrams")
    )
    logits = [
        F.sum(col("w")[index]) + intercept
        for index, intercept in enumerate(model.intercepts)
    ]
    odds = _calibrated_odds(
        col("logits"), lit(model.temperature), lit(model.unknown_offset)
    )
    top_family = element_at(
        lit(model.families), array_position("odds", array_max("odds")).cast("int")
    )
    is_confident = array_max("odds") / col("total") >= model.options.min_probability
    paragraphs = (
        terms.join(broadcast(weights), "ngram")
        .groupBy("row_id", "doc_id", "paragraph_no", "ngrams")
        .agg(array(*logits).alias("logits"))
        .withColumn("odds", odds)
        .withColumn("total", _array_sum(col("odds")))
        .withColumn("family", when(is_confident, top_family).otherwise(UNKNOWN))
    )
    family_templates = model.templates.groupBy("family").agg(
        collect_list(struct("template", "wanted")).alias("forms")
    )
    predictions = paragraphs.join(
        broadcast(family_templates), "family", "left"
    ).withColumn("nearest", _nearest_template())
    return predictions.select(
        "row_id",
        "doc_id",
        "paragraph_no",
        "family",
        (
            when(is_confident, array_max("odds")).otherwise(col("odds")[0])
            / col("total")
        ).alias("probability"),
        (col("odds")[0] / col("total")).alias("unknown_probability"),
        "nearest.template",
        "nearest.overlap",
        coalesce(col("nearest.overlap") >= model.options.min_overlap, lit(False)).alias(
            "confirmed"
        ),
    )


def _nearest_template() -> Column:
    def score_template(template: Column) -> Column:
        overlap = size(array_intersect(template["wanted"], "ngrams")) / size(
            template["wanted"]
        )
        return struct(
            overlap.alias("overlap"),
            size(template["wanted"]),
            template["template"].alias("template"),
        )

    return array_max(transform("forms", score_template))


def _augment_texts(texts: DataFrame, model: LicenceModel) -> DataFrame:
    """Replicate each text, dropping about one word in eight from every other copy.

    One extra variant contains only the text's first word and is labelled `unknown`.
    """
    augmented = texts.withColumn(
        "variant", explode(sequence(lit(0), lit(_NUM_AUGMENTATIONS)))
    )
    augmented = augmented.withColumn("lot", xxhash64("text", "variant"))
    words_after_dropout = F.filter(
        "words", lambda _, index: pmod(xxhash64("lot", index), lit(8)) > 0
    )
    is_truncated = col("variant") == _NUM_AUGMENTATIONS
    words = (
        when(is_truncated, F.slice("words", 1, 1))
        .when(col("variant") % 2 == 1, words_after_dropout)
        .otherwise(col("words"))
    )
    augmented = augmented.withColumns(
        {"words": words, "family": when(is_truncated, UNKNOWN).otherwise(col("family"))}
    )
    return augmented.select(
        "family", "lot", _in_vocabulary_ngrams(col("words"), model).alias("ngrams")
    )


def _sample_negatives(docs: DataFrame, model: LicenceModel) -> DataFrame:
    texts = sample_rows(
        docs.select(sanitized_text().alias("text")),
        xxhash64("text"),
        model.options.sample_docs,
    )
    sample = texts.select(
        explode(split("text", PARAGRAPH_BREAK_PATTERN)).alias("text")
    ).distinct()
    sample = sample.select(
        xxhash64("text").alias("lot"), _tokenize(col("text")).alias("words")
    )
    sample = sample.orderBy("lot").limit(model.options.sample_paragraphs)
    sample = checkpoint_frame(
        sample.select("lot", _in_vocabulary_ngrams(col("words"), model).alias("ngrams"))
    )
    template_ngrams = model.templates.select(
        "template", size("wanted").alias("size"), explode("wanted").alias("ngram")
    )
    overlaps = sample.select("lot", explode("ngrams").alias("ngram")).join(
        broadcast(template_ngrams), "ngram"
    )
    overlaps = overlaps.groupBy("lot", "template", "size").count()
    template_matches = overlaps.filter(
        col("count") / col("size") >= model.options.min_overlap
    )
    return sample.join(broadcast(template_matches), "lot", "left_anti").withColumn(
        "family", lit(UNKNOWN)
    )


def _fit_calibration(holdout: DataFrame) -> tuple[float, float]:
    """Grid-search the temperature and `unknown` offset that minimize log loss on the holdout set."""
    grid = holdout.withColumn("temperature", explode(lit(_TEMPERATURES)))
    grid = grid.withColumn("offset", explode(lit(_UNKNOWN_OFFSETS)))
    scored = grid.withColumn(
        "odds", _calibrated_odds(col("logits"), col("temperature"), col("offset"))
    )
    loss = log(_array_sum(col("odds"))) - log(col("odds")[col("label")] + 1e-300)
    ranked = (
        scored.groupBy("temperature", "offset")
        .agg(F.sum(loss).alias("loss"))
        .orderBy("loss", "temperature", "offset")
    )
    return tuple(ranked.drop("loss").first())


def _calibrated_odds(
    logits: Column, temperature: Column, unknown_offset: Column
) -> Column:
    def to_odds(logit: Column, index: Column) -> Column:
        return exp(
            (logit - array_max(logits) + when(index == 0, unknown_offset).otherwise(0))
            / temperature
        )

    return transform(logits, to_odds)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _tokenize(paragraph: Column) -> Column:
    normalized = F.replace(lower(paragraph), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]++"), 0)


def _unigrams_and_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, size(words))
    return array_union(
        words,
        zip_with(
            words, next_words, lambda word, next_word: concat_ws(" ", word, next_word)
        ),
    )


def _extract_ngrams(words: Column) -> Column:
    stop_word_pattern = f"(?:{'|'.join(STOP_WORDS)})"
    return F.filter(
        _unigrams_and_bigrams(words),
        lambda ngram: ~ngram.rlike(f"^{stop_word_pattern}(?: {stop_word_pattern})?$"),
    )


def _in_vocabulary_ngrams(words: Column, model: LicenceModel) -> Column:
    """Return the n-grams of `words` that are in the model's vocabulary.

    Every such n-gram contains an in-vocabulary unigram, so input without one short-circuits to an empty array.
    """
    has_unigram = exists(
        words,
        lambda word: word.isin([ngram for ngram in model.ngrams if " " not in ngram]),
    )
    known_ngrams = F.filter(
        _unigrams_and_bigrams(words), lambda ngram: ngram.isin(model.ngrams)
    )
    return when(has_unigram, known_ngrams).otherwise(array())


def _literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Build a small DataFrame from a literal in the query plan, so that no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    json_literal = lit(json.dumps([dict(zip(struct_type.names, row)) for row in rows]))
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(json_literal, ArrayType(struct_type)))
    )
