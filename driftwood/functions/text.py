"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.strip() removes: tab, line feed, vertical
# tab, form feed, carriage return, the separators U+001C to U+001F, space,
# next line, no-break space, ogham space mark, U+2000 to U+200A, line and
# paragraph separators, narrow no-break space, medium mathematical space
# and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_space(c: Column) -> Column:
    """Remove surrounding whitespace, Unicode spaces included; NULL stays NULL.

    A character-set trim, not a regular expression, so it runs in generated
    code at the cost of a plain trim.
    """
    return F.btrim(c, F.lit(WHITESPACE))


def normalize_label(c: Column, fallback: str = "unknown") -> Column:
    """Stripped, lower-cased text; ``fallback`` for NULL or blank values."""
    return F.coalesce(F.nullif(F.lower(strip_space(c)), F.lit("")), F.lit(fallback))


def lower_or_default(c: Column, default: str = "unknown") -> Column:
    """``default`` for NULL, then lower-case; surrounding spaces are kept."""
    return F.lower(F.coalesce(c, F.lit(default)))
