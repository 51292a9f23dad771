"""Column builders: native Spark expressions, evaluated inside whole-stage codegen."""

from driftwood.functions.arrays import clean_array, join_array
from driftwood.functions.jsonfields import json_field, to_json_text
from driftwood.functions.numeric import parse_decimal_number, round_half_up
from driftwood.functions.text import lower_or_default, normalize_label, strip_space
from driftwood.functions.timefmt import (
    duration_minutes,
    format_utc_iso,
    parse_iso_instant,
    parse_with_formats,
)

__all__ = [
    "clean_array",
    "duration_minutes",
    "format_utc_iso",
    "join_array",
    "json_field",
    "lower_or_default",
    "normalize_label",
    "parse_decimal_number",
    "parse_iso_instant",
    "parse_with_formats",
    "round_half_up",
    "strip_space",
    "to_json_text",
]
