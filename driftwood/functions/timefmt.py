"""Parsing and formatting of times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date, 'T' or one space, time, an optional fraction of
# up to six digits and an optional 'Z' or +HH:MM / -HH:MM offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"


def parse_iso_instant(c: Column) -> Column:
    """ISO-8601 text to a UTC instant; NULL when it does not parse.

    Text without a zone is read as UTC whatever the session zone is.
    Impossible dates and times (February 30, hour 24, second 60) and any
    other text give NULL.
    """
    # On text that matched ISO_INSTANT, a zone is present exactly when the
    # text ends in Z or its sixth character from the end is a sign.
    has_zone = c.endswith("Z") | F.substring(c, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(ISO_INSTANT), zoned.try_cast("timestamp"))


def is_iso_instant(c: Column) -> Column:
    """True when ``c`` is non-NULL and parses as an ISO-8601 instant."""
    return parse_iso_instant(c).isNotNull()


def parse_with_formats(c: Column, formats: Sequence[str]) -> Column:
    """The first of ``formats`` that parses ``c``; NULL when none does, or none is given."""
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(fmt)) for fmt in formats], F.lit(None).cast("timestamp"))


def duration_minutes(start: Column, end: Column) -> Column:
    """``end - start`` in minutes, rounded half away from zero to 2 places.

    Computed from exact microseconds as a decimal, so no float rounding
    creeps in before the final rounding.
    """
    micros = (F.unix_micros(end) - F.unix_micros(start)).cast("decimal(20,0)")
    return F.round(micros / F.lit(60_000_000), 2).cast("decimal(10,2)")


def format_utc_iso(ts: Column) -> Column:
    """UTC ISO-8601 text ending in ``Z``, with a fraction only when non-zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.regexp_replace(F.date_format(ts, "SSSSSS"), "0+$", "")
    return F.concat(whole, F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")), F.lit("Z"))
