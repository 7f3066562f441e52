"""Column expressions for strings and arrays."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat_ws,
    get,
    greatest,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas or filters, so an expensive
    expression would otherwise be re-evaluated for every reference and every array element.
    """
    return transform(array(value), lambda x: func(x))[0]


def find_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping regex matches, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def interleave(parts: Column, separators: Column) -> Column:
    """Rejoin the ``parts`` produced by ``split``, using ``separators`` instead of the originals."""
    return array_join(
        zip_with(parts, separators, lambda part, sep: concat_ws("", part, sep)), ""
    )


def cumulative_sum(values: Column) -> Column:
    """Return the inclusive running sum of an array."""
    return _prefix_scan(values, operator.add)


def cumulative_max(values: Column) -> Column:
    """Return the inclusive running maximum of an array. Elements must be non-negative."""
    return _prefix_scan(values, greatest)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride on each pass (Hillis-Steele)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return eval_once(
        values.cast("array<bigint>"),
        lambda x: aggregate(_power_of_two_strides(x), x, scan_step),
    )


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search."""

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, index + stride - 1) < value, index + stride
        ).otherwise(index)

    return aggregate(reverse(_power_of_two_strides(sorted_array)), lit(0), advance)


def _power_of_two_strides(items: Column) -> Column:
    """Return ascending powers of two whose sum is at least the array length."""
    exponents = sequence(lit(0), log2(size(items) + 1).cast("int"))
    return transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))
