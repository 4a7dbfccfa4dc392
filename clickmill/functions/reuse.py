"""Memoization of large column expressions, so they are not rebuilt for every DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Cache the columns that `build` returns, keyed by Spark context and arguments.

    Each column function call is a round trip to the JVM, and a decoder makes hundreds. Without caching, a
    streaming job that decodes inside `foreachBatch` would spend a significant part of every trigger on them.
    """

    @lru_cache(maxsize=16)
    def cached_build(_: SparkContext, *args: Hashable) -> Built:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
