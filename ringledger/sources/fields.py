"""Convert variant records to typed columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnull, struct, when

from ringledger.functions import payload
from ringledger.functions.rules import any_of


class Field(NamedTuple):
    """A column's source expression, type converter and default for when the field is absent."""

    source: Column
    convert: Callable[[Column], Column]
    if_absent: object = None


def deduplicate_responses(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries by ``response_id``.

    Bodies compress so well that one input split can hold a very large number of them, so this
    shuffle also distributes the expensive downstream parsing across partitions.
    """
    return deliveries.dropDuplicates(["response_id"])


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown through a projection inlines its expressions into the filter, which would
    reparse the body for each reference. Filters on a generator's output are not pushed down.
    """
    struct_col = struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", inline(array(struct_col)))


def with_parsed_body(responses: DataFrame) -> DataFrame:
    """Add the parsed body as ``root``, which is null if the body isn't valid JSON.

    A duplicate JSON key keeps its last value instead of invalidating the whole response. Spark only
    supports this through a config option, so it is enabled on the session that reads the responses.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return with_columns_evaluated_once(responses, {"root": payload.parse_body("body")})


def with_typed_fields(records: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Add one typed column per field, and a ``bad_value`` flag set if any conversion failed."""
    raw_cols = {name: col(f"raw_{name}") for name in fields}
    typed_cols = {
        name: when(raw_cols[name].isNull(), field.if_absent).otherwise(
            field.convert(raw_cols[name])
        )
        for name, field in fields.items()
    }
    has_bad_value = any_of(
        isnull(name) & ~payload.is_missing(raw_cols[name]) for name in fields
    )
    extracted = records.withColumns(
        {f"raw_{name}": field.source for name, field in fields.items()}
    )
    return (
        with_columns_evaluated_once(extracted, typed_cols)
        .withColumn("bad_value", has_bad_value)
        .drop(*[f"raw_{name}" for name in fields])
    )
