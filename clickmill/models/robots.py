"""Classify visitors as robots or humans from their browsing behaviour, using labelled visitors for training."""

from __future__ import annotations

from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    explode,
    expr,
    lit,
    map_from_arrays,
    unix_millis,
    when,
)

from clickmill.functions.periods import HOUR, MINUTE, period_index

ROBOT_WEIGHTS_SCHEMA = "feature string, weight double"
ROBOT_QUALITY_SCHEMA = "robots bigint, people bigint, area_under_roc double"

# Per-request indicators. Each becomes a visitor feature: the fraction of requests that match it.
_INDICATOR_FEATURES = {
    "without_referrer": "coalesce(referrer, '') = ''",
    "from_outside": "referrer LIKE 'http%'",
    "failed": "status_code >= 400",
    "refused": "status_code IN (403, 429)",
    "from_cache": "status_code = 304",
    "self_declared": "agent RLIKE '(?i)bot|crawl|spider|fetch'",
}
_RATE_FEATURES = {
    "volume": "ln(requests)",
    "requests_per_minute": "ln(requests / minutes)",
    "minutes_per_hour": "ln(minutes / hours)",
    "busiest_minute": "ln(busiest)",
    "seconds_between_requests": "ln((seconds_spanned + 20) / (requests - minutes + 1))",
}
FEATURES = [*_INDICATOR_FEATURES, *_RATE_FEATURES]

_INTERCEPT = "intercept"


def build_visitor_features(requests: DataFrame) -> DataFrame:
    """Return one row per visitor with the number of distinct `requests` and the `FEATURES`.

    Request rates are aggregated per minute and then per visitor, which avoids sorting all of a visitor's
    requests in a single partition, even for skewed keys such as crawlers.
    """
    indicators = (
        expr(f"if({condition}, 1, 0) AS {name}")
        for name, condition in _INDICATOR_FEATURES.items()
    )
    identified = requests.filter(col("visitor_id").isNotNull())
    deduplicated = identified.select(
        "request_id", "visitor_id", "requested_at", *indicators
    ).distinct()
    span_seconds = (
        unix_millis(F.max("requested_at")) - unix_millis(F.min("requested_at"))
    ) / 1000
    minute_stats = deduplicated.groupBy(
        "visitor_id",
        period_index("requested_at", HOUR).alias("hour"),
        period_index("requested_at", MINUTE),
    ).agg(
        count("*").alias("n"),
        span_seconds.alias("spanned"),
        *(F.sum(name).alias(name) for name in _INDICATOR_FEATURES),
    )
    visitor_stats = minute_stats.groupBy("visitor_id").agg(
        F.sum("n").alias("requests"),
        count("*").alias("minutes"),
        count_distinct("hour").alias("hours"),
        F.max("n").alias("busiest"),
        F.sum("spanned").alias("seconds_spanned"),
        *((F.sum(name) / F.sum("n")).alias(name) for name in _INDICATOR_FEATURES),
    )
    rate_exprs = (f"{formula} AS {name}" for name, formula in _RATE_FEATURES.items())
    return visitor_stats.selectExpr(
        "visitor_id", "requests", *_INDICATOR_FEATURES, *rate_exprs
    )


def with_labels(visitors: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `is_robot` and `subset`: 'unlabelled' without a label, 'test' for ids divisible by 5, otherwise 'train'."""
    subset = when(col("is_robot").isNull(), "unlabelled").when(
        col("visitor_id") % 5 == 0, "test"
    )
    return visitors.join(labels, "visitor_id", "left").withColumn(
        "subset", subset.otherwise("train")
    )


def fit_robot_weights(training: DataFrame) -> DataFrame:
    """Fit a logistic regression and return its weights, or only an intercept if either class is missing."""
    num_robots, num_humans = training.agg(
        count_if("is_robot"), count_if(~col("is_robot"))
    ).first()
    weights = {_INTERCEPT: log((num_robots + 1) / (num_humans + 1))}
    if num_robots and num_humans:
        examples = training.select(
            array_to_vector(array(*FEATURES)).alias("features"),
            col("is_robot").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(examples)
        coefficients = model.coefficients.toArray().tolist()
        weights = {
            _INTERCEPT: model.intercept,
            **dict(zip(FEATURES, coefficients, strict=True)),
        }
    weight_map = map_from_arrays(lit(list(weights)), lit(list(weights.values())))
    return training.sparkSession.range(1, numPartitions=1).select(
        explode(weight_map).alias("feature", "weight")
    )


def with_robot_score(visitors: DataFrame, weights: DataFrame) -> DataFrame:
    """Add `robot_score`, the model's probability that the visitor is a robot."""
    terms = (
        lit(weight) if name == _INTERCEPT else col(name) * weight
        for name, weight in weights.collect()
    )
    return visitors.withColumn("robot_score", 1 / (1 + exp(-sum(terms))))


def filter_likely_robots(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return the ids of visitors that are labelled as robots, or are unlabelled and score above `threshold`."""
    return scored.filter(coalesce("is_robot", col("robot_score") > threshold)).select(
        "visitor_id"
    )


def compute_roc_auc(scored: DataFrame) -> DataFrame:
    """Return the class counts and the ROC AUC, with ties counted as half. The AUC is null if either class is missing."""
    num_robots, num_humans = scored.agg(
        count_if("is_robot"), count_if(~col("is_robot"))
    ).first()
    examples = scored.filter("is_robot IS NOT NULL").selectExpr(
        "robot_score", "CAST(is_robot AS DOUBLE) AS label"
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="robot_score", numBins=0)
    auc = evaluator.evaluate(examples) if num_robots and num_humans else None
    return scored.sparkSession.range(1, numPartitions=1).select(
        lit(num_robots).cast("bigint").alias("robots"),
        lit(num_humans).cast("bigint").alias("people"),
        lit(auc).cast("double").alias("area_under_roc"),
    )
