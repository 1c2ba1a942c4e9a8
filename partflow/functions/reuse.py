"""Memoization for column expressions that are expensive to build."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

_Built = TypeVar("_Built")


def built_once(build: Callable[..., _Built]) -> Callable[..., _Built]:
    """Memoize the columns returned by ``build``, keyed by SparkContext and hashable arguments.

    Each operator in an expression costs several JVM calls. A transfer needs thousands, and
    streaming or chained transfers need the same ones for every batch. Columns are not bound to a
    DataFrame, so they can be shared, but callers must not mutate a returned list or dict.
    """

    @lru_cache
    def build_cached(_: SparkContext, *args: Hashable) -> _Built:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> _Built:
        return build_cached(SparkContext.getOrCreate(), *args)

    return wrapper
