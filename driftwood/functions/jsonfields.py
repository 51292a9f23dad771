"""JSON field access and encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_value(c: Column) -> Column:
    """JSON text as a variant if it is exactly one well-formed value; NULL for anything else.

    The parser stops at the end of the first value. So the text is parsed once as
    the element of an array and once as the field of an object: text after the
    value would have to go on as both.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), c, F.lit("}")))
    return F.when(in_array.isNotNull(), F.try_variant_get(in_object, "$.value", "variant"))


def is_json_object(value: Column) -> Column:
    """Whether a variant is an object."""
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def json_object(c: Column) -> Column:
    """JSON text as a variant if it is exactly one object; NULL for anything else."""
    value = json_value(c)
    return F.when(is_json_object(value), value)


def json_field(c: Column, key: str) -> Column:
    """Top-level ``key`` of JSON object text, as text; NULL when absent or not one JSON object."""
    return F.try_variant_get(json_object(c), f"$.{key}", "string")


def to_json_text(c: Column) -> Column:
    """A struct or array as JSON text, keeping NULL fields."""
    return F.to_json(c, {"ignoreNullFields": "false"})
