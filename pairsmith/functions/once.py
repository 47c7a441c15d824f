"""Helpers that avoid rebuilding or re-evaluating expensive column expressions."""

from collections.abc import Callable
from functools import cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once no matter how often `body` references it."""
    return F.transform(F.array(value), body)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so downstream filters do not recompute `value`. Use as a top-level column."""
    return F.explode(F.array(value))


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize expressions built from column names and constants, for reuse across passes and micro-batches.

    Building a large expression takes thousands of JVM calls. The cache is bypassed if any argument is a Column.
    """
    cached_build = cache(lambda _gateway, *args: build(*args))

    @wraps(build)
    def wrapper(*args: object) -> Column:
        if any(isinstance(arg, Column) for arg in args):
            return build(*args)
        return cached_build(SparkContext._gateway, *args)

    return wrapper
