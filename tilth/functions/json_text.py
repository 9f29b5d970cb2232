"""Writing and strictly reading JSON text with built-in functions."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    regexp_extract,
    regexp_replace,
    sort_array,
    substr,
    to_json,
    transform,
    transform_values,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    MapType,
    NullType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tilth.config import DECIMALS
from tilth.functions.clock import iso_timestamp
from tilth.functions.numbers import fixed_point

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _member_prefix(name: str) -> str:
    return json.dumps(name, ensure_ascii=False) + ":"


def quote_json_string(plain_text: Column) -> Column:
    """A JSON string for text that needs no escapes, such as a time."""
    return concat(lit('"'), plain_text, lit('"'))


def join_json_members(members: Column) -> Column:
    """A JSON object from an array of ``"key":value`` texts; null members are left out."""
    return concat(lit("{"), array_join(members, ","), lit("}"))


def build_json_object(members: Mapping[str, Column]) -> Column:
    """A compact JSON object with fixed keys, from values that are JSON text already."""
    texts = [
        concat(lit(_member_prefix(name)), value) for name, value in members.items()
    ]
    return join_json_members(array(*texts))


def serialize_readings(
    names: Sequence[str], values: Column, decimals: int = DECIMALS
) -> Column:
    """A compact JSON object from names to an array of numbers, each with so many decimals.

    Null and non-finite numbers, which JSON can't express, are left out.
    """
    prefixes = lit([_member_prefix(name) for name in names]).cast("array<string>")
    return join_json_members(
        zip_with(
            prefixes,
            values,
            lambda key, value: concat(key, fixed_point(value, decimals)),
        )
    )


def serialize_payload(
    payload: Column, kind: DataType, decimals: int = DECIMALS
) -> Column:
    """Compact JSON text for a payload of any shape and depth, as one expression built from its type.

    Floating-point and decimal numbers are rounded, times become ISO text, and integers, text and truth
    values pass through. Struct fields keep their order, and map keys are sorted by code point. Nulls
    and non-finite numbers become ``null``.
    """

    def nested(part: Column, part_kind: DataType) -> Column:
        return serialize_payload(part, part_kind, decimals)

    def string(text: Column) -> Column:
        return regexp_extract(to_json(array(text)), r"(?s)\A\[(.*)\]\z", 1)

    match kind:
        case StructType():
            members = {
                field.name: nested(payload[field.name], field.dataType)
                for field in kind
            }
            text = when(payload.isNotNull(), build_json_object(members))
        case MapType():
            texts = transform_values(
                payload, lambda _, value: nested(value, kind.valueType)
            )
            entries = sort_array(
                map_entries(texts).cast("array<struct<key: string, value: string>>")
            )
            text = join_json_members(
                transform(
                    entries, lambda e: concat(string(e["key"]), lit(":"), e["value"])
                )
            )
        case ArrayType():
            elements = transform(
                payload, lambda element: nested(element, kind.elementType)
            )
            text = concat(lit("["), array_join(elements, ","), lit("]"))
        case FractionalType():
            text = fixed_point(payload.cast("double"), decimals)
        case IntegralType() | BooleanType() | NullType():
            text = payload.cast("string")
        case TimestampNTZType() | TimestampType() | DateType():
            text = quote_json_string(iso_timestamp(payload))
        case _:
            text = string(payload)
    return coalesce(text, lit("null"))


def tag_strings(text: Column) -> Column:
    """Put an ``s`` at the start of every string and key in a JSON text.

    ``from_json`` can return members of any type as text, but drops the quotes of strings. The tag
    keeps ``"12"`` apart from ``12`` and ``"{}"`` apart from ``{}``.
    """
    return regexp_replace(text, f'"({_STRING_CONTENT_PATTERN})"', '"s$1"')


def untag_strings(tagged: Column) -> Column:
    """Undo `tag_strings`."""
    return regexp_replace(tagged, f'"s({_STRING_CONTENT_PATTERN})"', '"$1"')


def untag(text: Column) -> Column:
    """The key or string that a tagged one stands for."""
    return substr(text, lit(2))


def parse_object_members(tagged: Column) -> Column:
    """Members of a tagged JSON object as a map of texts, in order and with repeated keys.

    Null unless the whole text is one well-formed object. ``from_json`` ignores whatever follows the
    first value, so the text is parsed inside an array whose last element has an untagged key: it is
    only reached if the object ends where the text ends.
    """
    enclosed = concat(lit("["), tagged, lit(',{"end":0}]'))
    parsed = from_json(enclosed, "array<map<string,string>>", _STRICT_JSON_OPTIONS)

    def first_if_whole(pair: Column) -> Column:
        whole = (array_size(pair) == 2) & map_contains_key(get(pair, 1), "end")
        return when(whole, get(pair, 0))

    # Passing the array through a lambda parses the text once, not once per use.
    return transform(array(parsed), first_if_whole)[0]
