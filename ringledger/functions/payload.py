"""Parse semi-structured JSON using Spark's variant type.

The feeds distinguish an absent field from a JSON null: a call without ``duration`` lasted
0 seconds, while one with ``"duration": null`` has an unknown duration. ``from_json`` can't
tell the two apart, whereas a variant is SQL null only when the field is absent.

The ``as_*`` converters return null for values they can't convert.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    get,
    is_variant_null,
    lit,
    map_from_arrays,
    parse_json,
    regexp_extract,
    rint,
    schema_of_variant,
    size,
    substring_index,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"

# An ISO 8601 date with an optional time in group 1, followed by an optional UTC offset.
_ISO_TIME_PATTERN = (
    r"^((?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?)"
    r"(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
)

_END_SENTINEL = "end of body"


def parse_body(body: Column | str) -> Column:
    """Parse the body as a variant, returning null unless it is exactly one JSON value.

    Spark's parser stops after the first value and would accept JSON followed by an error page.
    Wrapping the body in an array with a trailing sentinel forces the parser to read all of it.
    """
    wrapped_body = try_parse_json(concat(lit("["), body, lit(f',"{_END_SENTINEL}"]')))

    def extract_single_value(values: Column) -> Column:
        is_valid = (size(values) == 2) & (
            get(values, 1).try_cast("string") == _END_SENTINEL
        )
        return when(is_valid, get(values, 0))

    return transform(array(as_array(wrapped_body)), extract_single_value)[0]


def get_field(value: Column, *field_names: str) -> Column:
    """Return the first of the named fields that is present, even if it holds JSON null."""
    return coalesce(
        *[try_variant_get(value, f"$.{name}", "variant") for name in field_names]
    )


def is_object(value: Column) -> Column:
    return value.try_cast("struct<_: variant>").isNotNull()


def is_missing(value: Column) -> Column:
    """Check whether a field is absent or holds JSON null."""
    return value.isNull() | is_variant_null(value)


def json_type(value: Column) -> Column:
    """Return the type: ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``."""
    type_names = {
        "VOID": "null",
        "BOOLEAN": "boolean",
        "STRING": "string",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    lookup = map_from_arrays(lit(list(type_names)), lit(list(type_names.values())))
    outer_type = substring_index(schema_of_variant(value), "<", 1)
    return coalesce(
        try_element_at(lookup, outer_type), when(value.isNotNull(), "number")
    )


def as_array(value: Column) -> Column:
    """Cast a JSON array to an array of variants."""
    return value.try_cast("array<variant>")


def unwrap_records(root: Column, field_names: Sequence[str]) -> Column:
    """Extract the array under the first of ``field_names`` present in the root object.

    Return an empty array if none of the fields is present, and null if the root is not an object
    or the field is not an array.
    """
    empty_default = when(is_object(root), parse_json(lit("[]")))
    return as_array(coalesce(get_field(root, *field_names), empty_default))


def as_any_text(value: Column) -> Column:
    """Return strings unchanged and serialise other values as JSON."""
    return value.try_cast("string")


def as_text(value: Column) -> Column:
    """Return strings unchanged and cast integers to strings."""
    dtype = schema_of_variant(value)
    return when(
        dtype.isin("STRING", "BIGINT") | dtype.like("DECIMAL(%,0)"), as_any_text(value)
    )


def as_number(value: Column) -> Column:
    """Convert a number or numeric string to a double."""
    return regexp_extract(as_any_text(value), _NUMBER_PATTERN, 0).try_cast("double")


def as_int(value: Column) -> Column:
    """Convert a number or numeric string to an int, rounding half to even."""
    return rint(as_number(value)).try_cast("int")


def as_wall_time(value: Column) -> Column:
    """Parse ISO 8601 text as ``timestamp_ntz``, ignoring any offset. Dates map to midnight."""
    return regexp_extract(as_any_text(value), _ISO_TIME_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
