"""Upserts of a batch into a table, as DataFrame plans.

Plain Parquet has no MERGE, so an upsert is a new version of the table:
stored rows whose key the batch does not hold, plus the batch. The join is
an anti-join on the key (hash or sort-merge, chosen at runtime by adaptive
execution from measured sizes), followed by a union; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A batch holds the same key more than once."""


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur more than once, with their count ``n``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def require_unique_keys(df: DataFrame, keys: Sequence[str], what: str = "batch") -> None:
    """Raise :class:`DuplicateKeyError` when ``keys`` repeat in ``df``."""
    sample = duplicate_keys(df, keys).limit(5).collect()
    if sample:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in sample)
        raise DuplicateKeyError(f"{what} repeats key {tuple(keys)}: {shown}")


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    stamp: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Insert new keys, replace every other column of matching keys, keep the rest.

    ``stamp`` sets columns on the batch rows only (for example ``loaded_at``
    set to the run's clock), so untouched stored rows keep their values.
    The batch's keys must be unique. An empty batch returns ``target``.
    """
    rows = batch
    for name, value in (stamp or {}).items():
        rows = rows.withColumn(name, value)
    rows = rows.select(*target.columns)
    kept = target.join(batch.select(*keys), list(keys), "left_anti")
    return kept.unionByName(rows)


def upsert_columns(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update: Sequence[str],
) -> DataFrame:
    """Insert whole new rows; for matching keys change only the ``update`` columns.

    Presence flags decide which side a value comes from, so an update to
    NULL is applied rather than lost to ``coalesce``.
    """
    t = target.withColumn("_in_target", F.lit(True))
    b = batch.select(*target.columns).withColumn("_in_batch", F.lit(True))
    joined = t.alias("t").join(b.alias("b"), list(keys), "full_outer")
    in_t = F.col("t._in_target").isNotNull()
    in_b = F.col("b._in_batch").isNotNull()
    cols = []
    for name in target.columns:
        if name in keys:
            cols.append(F.col(name))
        elif name in update:
            cols.append(F.when(in_b, F.col(f"b.{name}")).otherwise(F.col(f"t.{name}")).alias(name))
        else:
            cols.append(F.when(in_t, F.col(f"t.{name}")).otherwise(F.col(f"b.{name}")).alias(name))
    return joined.select(*cols)
