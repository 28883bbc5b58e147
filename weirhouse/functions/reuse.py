"""Memoization of column expressions that are expensive to build."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

T = TypeVar("T")


def reusable(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize the columns that ``build`` creates from hashable arguments.

    Every expression node takes several JVM calls to build, which a stream would repeat in each
    micro-batch. Columns are only valid in their own JVM, so they are cached per SparkContext.
    """

    @lru_cache(maxsize=256)
    def build_cached(_: SparkContext, *args: Hashable) -> T:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> T:
        return build_cached(SparkContext.getOrCreate(), *args)

    return wrapper
