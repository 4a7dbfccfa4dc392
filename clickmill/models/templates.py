"""Route templates such as `/shop/tools/{slug}-{id}/reviews`, learned from the urls alone.

The idea is that of frequent-word log clustering (Vaarandi, 2003). A route's fixed words recur in
many different pages at the same depth, while its ids and slugs do not. Pages count once each, so a
popular article is as much a slug as an obscure one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    split,
    struct,
    substr,
    when,
)

from clickmill.functions.urls import normalize_page_url, join_path_segments
from clickmill.operators.history import count_clicks_per_url
from clickmill.operators.joins import materialize_table
from clickmill.storage import checkpoint_frame

# Placeholders for variable segments. The first matching pattern wins; the default is `{slug}`.
PLACEHOLDERS = {
    "{id}": r"\d+",
    "{date}": r"\d{4}-\d\d-\d\d",
    "{uuid}": r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    "{hash}": r"[0-9a-f]{16,}",
    "{slug}-{id}": r"(?s).+-\d+",
}

# Templates that cover too few pages are generalized in steps. Each pattern replaces static segments
# with `{slug}`: first those between the first and last segments, then the last segment as well.
_GENERALIZATION_PATTERNS = (r"(?!\A)/[^/{][^/]*(?=/)", r"(?!\A)/[^/{][^/]*")


def mine_route_templates(history: DataFrame, min_pages: int = 8) -> DataFrame:
    """Return `clicks`, `pages`, `urls` and the most clicked page (`example_page`) for each `template`.

    A segment is static if at least `min_pages` pages have it at the same depth. A template is accepted
    if it covers that many pages, after generalization if necessary. Each remaining page becomes its
    own template, so every click is counted exactly once.
    """
    pages = checkpoint_frame(
        count_clicks_per_url(history)
        .groupBy(normalize_page_url(col("url")).alias("page"))
        .agg(F.sum("clicks").alias("clicks"), count("*").alias("urls"))
    )
    candidates = checkpoint_frame(_with_template(pages, min_pages))
    for fallback in [
        *(
            regexp_replace("template", pattern, "/{slug}")
            for pattern in _GENERALIZATION_PATTERNS
        ),
        col("page"),
    ]:
        accepted = materialize_table(
            candidates.groupBy("template").count().filter(col("count") >= min_pages)
        )
        template = (
            when(col("count").isNull(), fallback)
            .otherwise(col("template"))
            .alias("template")
        )
        candidates = candidates.join(accepted.joinable, "template", "left").select(
            *pages.columns, template
        )
    return candidates.groupBy("template").agg(
        F.sum("clicks").alias("clicks"),
        count("*").alias("pages"),
        F.sum("urls").alias("urls"),
        min_by("page", struct(-col("clicks"), "page")).alias("example_page"),
    )


def _with_template(pages: DataFrame, min_pages: int) -> DataFrame:
    segments = pages.select(
        "*", posexplode(split(substr("page", lit(2)), "/")).alias("depth", "word")
    )
    segment = col("word")
    frequent_segments = materialize_table(
        segments.groupBy("depth", "word").count().filter(col("count") >= min_pages)
    )
    static_segment = when(col("count").isNotNull() | (segment == ""), segment)
    part = coalesce(_match_placeholder(segment), static_segment, lit("{slug}"))
    parts = array_sort(collect_list(struct("depth", part.alias("part"))))["part"]
    with_counts = segments.join(frequent_segments.joinable, ["depth", "word"], "left")
    return with_counts.groupBy(*pages.columns).agg(
        join_path_segments(parts).alias("template")
    )


def _match_placeholder(segment: Column) -> Column:
    """Return the placeholder for an ID-like segment, else null. Such segments are variable even if frequent."""
    return coalesce(
        *(
            when(segment.rlike(rf"\A(?:{pattern})\z"), name)
            for name, pattern in PLACEHOLDERS.items()
        )
    )
