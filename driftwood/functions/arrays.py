"""Array cleaning and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_array(c: Column) -> Column:
    """NULL becomes empty; NULL elements and repeats go, first occurrence kept."""
    return F.array_distinct(F.array_compact(F.coalesce(c, F.array().cast("array<string>"))))


def join_array(c: Column, sep: str = ", ") -> Column:
    """Elements joined with ``sep``; NULL elements are skipped, NULL stays NULL."""
    return F.array_join(c, sep)
