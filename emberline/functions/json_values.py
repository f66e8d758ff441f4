"""Strict JSON parsing, independent of document size and session configuration.

Spark's JSON functions are lenient: they ignore text after the first value and coerce between
strings, numbers and booleans. The feeds need strict parsing so that bad input is quarantined
rather than silently coerced: `3` and `3.0` are valid for every numeric type, `3.5` only for
`double` and `"3"` only for `string`.

VARIANT would preserve these types, but it is limited to 128 MiB and rejects duplicate keys. Values
are therefore extracted as text, and Spark strips the quotes from strings. To distinguish `"3"` from
`3`, `mark_strings` first inserts a space after every quote, so only strings start with a space.
In this module, a *value* is a fragment of a marked document; a missing or null field is SQL null.

Helpers that are applied to dozens of fields return SQL strings, because a wide projection is much
faster to build from SQL than from Columns.
"""

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    regexp_like,
    regexp_replace,
    replace,
    substr,
    to_json,
    transform,
    when,
)

from emberline.functions.binding import let
from emberline.schema import struct_ddl

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Integers may be written as `3.0`, which Spark's integer types reject. Read them as intermediate
# types that represent every value exactly and preserve any fractional part. Decimal would also
# work, but a single value like `1e99999999` would stall a task for minutes.
_READ_TYPES = {"int": "double", "bigint": "string"}

# Randomly generated per process so that input documents cannot spoof these sentinels.
END_KEY = f"end{uuid.uuid4().hex}"
_NUMBER_TAG = uuid.uuid4().hex

# Captures the text before the next number that could lose precision as a double, then that number.
_LONG_NUMBER = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|-?[0-9.]{1,15}+(?![0-9.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"
)


def with_end_marker(text: Column | str) -> Column:
    """Wrap text as `[text, marker]`.

    The marker is the second and last element only if the text is one complete JSON value.
    """
    return concat(lit("["), text, lit(f',{{"{END_KEY}":true}}]'))


def mark_strings(text: Column | str) -> Column:
    """Add a leading space to every string in the JSON text, including keys."""
    return replace(text, lit('"'), lit('" '))


def marked_ddl(fields: Mapping[str, str]) -> str:
    """Return the DDL schema for reading these fields from a marked object."""
    return struct_ddl({f" {key}": data_type for key, data_type in fields.items()})


def parse_document(text: Column | str) -> Column:
    """Parse text into a marked value; null unless it is exactly one complete JSON value.

    Long numbers are encoded as tagged strings, because Spark would round them to doubles.
    """

    def extract_if_complete(parsed: Column) -> Column:
        is_complete = (array_size(parsed) == 2) & (
            get(parsed, 1) == f'{{"{END_KEY}":true}}'
        )
        prefix = when(regexp_like(text, lit(r'\A\s*+"')), " ").otherwise("")
        return when(
            is_complete,
            concat(prefix, mark_strings(coalesce(get(parsed, 0), lit("null")))),
        )

    tagged_text = regexp_replace(text, _LONG_NUMBER, f'$1"{_NUMBER_TAG}$2"')
    return let(
        from_json(with_end_marker(tagged_text), "array<string>", STRICT_JSON_OPTIONS),
        extract_if_complete,
    )


def is_object(value: Column) -> Column:
    return coalesce(value.startswith("{"), lit(False))


def is_array(value: Column) -> Column:
    return coalesce(value.startswith("["), lit(False))


def object_keys(value: Column) -> Column:
    """Return an object's keys, including those with null values; null for non-objects."""
    marked_keys = when(is_object(value), json_object_keys(value))
    return transform(marked_keys, lambda key: substr(key, lit(2)))


def get_fields(value: Column, names: Iterable[str]) -> Column:
    """Extract the named fields of an object into a struct; null for non-objects."""
    fields = dict.fromkeys(names, "string")
    return when(is_object(value), from_json(value, marked_ddl(fields))).cast(
        struct_ddl(fields)
    )


def get_field(value: Column, path: str, data_type: str = "string") -> Column:
    """Extract the value at a dotted path, using the last occurrence of a duplicate key."""
    for key in reversed(path.split(".")):
        data_type = marked_ddl({key: data_type})
    parsed = when(is_object(value), from_json(value, data_type))
    for key in path.split("."):
        parsed = parsed[f" {key}"]
    return parsed


def array_elements(value: Column, path: str | None = None) -> Column:
    """Return the elements of an array, optionally at a dotted path; null for non-arrays."""
    if path:
        return get_field(value, path, "array<string>")
    return when(is_array(value), from_json(value, "array<string>"))


def as_json(value: Column) -> Column:
    """Serialize a value to JSON equivalent to the original, preserving full numeric precision."""
    quoted = btrim(to_json(array(_unmark_strings(substr(value, lit(2))))), lit("[]"))
    text = when(value.startswith(" "), quoted).otherwise(_unmark_strings(value))
    return coalesce(regexp_replace(text, f'"{_NUMBER_TAG}([^"]*+)"', "$1"), lit("null"))


def as_text(value: Column) -> Column:
    """Return the content of a string, or the JSON text of any other non-null value."""
    content = replace(_unmark_strings(substr(value, lit(2))), lit(_NUMBER_TAG))
    return when(value.startswith(" "), content).when(value.isNotNull(), as_json(value))


def get_read_type(data_type: str) -> str:
    """Return the intermediate type used to read a `data_type` value before `lossless_cast_sql`."""
    return _READ_TYPES.get(data_type, data_type)


def matches_type_sql(value: str, data_type: str) -> str:
    """Build SQL checking that a value is a string if and only if `data_type` is; null for null."""
    is_string = (
        f"(startswith({value}, ' ') AND NOT startswith({value}, ' {_NUMBER_TAG}'))"
    )
    return is_string if data_type == "string" else f"(NOT {is_string})"


def unwrap_sql(value: str, data_type: str) -> str:
    """Build SQL converting a value to its `get_read_type` type; null on a JSON type mismatch."""
    if data_type == "boolean":
        return f"CASE {value} WHEN 'true' THEN true WHEN 'false' THEN false END"
    if data_type == "string":
        content = f"""replace(substr({value}, 2), '" ', '"')"""
    else:
        content = f"try_cast(replace({value}, ' {_NUMBER_TAG}') AS {get_read_type(data_type)})"
    return f"if({matches_type_sql(value, data_type)}, {content}, NULL)"


def lossless_cast_sql(value: str, data_type: str) -> str:
    """Build SQL casting a value from its `get_read_type` type to `data_type`; null if lossy."""
    if data_type == "double":
        return f"if(abs({value}) < double('inf'), {value}, NULL)"
    if data_type == "int":
        return f"if({value} = rint({value}), try_cast({value} AS int), NULL)"
    if data_type == "bigint":
        as_double = f"try_cast({value} AS double)"
        fits_bigint = (
            f"{as_double} = rint({as_double}) AND abs({as_double}) < pow(2, 63)"
        )
        from_double = f"if({fits_bigint}, try_cast({as_double} AS bigint), NULL)"
        return f"coalesce(try_cast({value} AS bigint), {from_double})"
    return value


def _unmark_strings(text: Column) -> Column:
    return replace(text, lit('" '), lit('"'))
