"""Constraint audits: count violations per rule instead of enforcing on write.

File tables do not enforce NOT NULL, keys or CHECK constraints, so a job
audits a table before publishing it. Row-level rules are evaluated in one
aggregation pass; each key-uniqueness rule is one grouped aggregation.
The report is a small DataFrame with one row per rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named constraint. ``violation`` marks a bad row; ``keys`` marks a uniqueness rule."""

    name: str
    violation: Column | None = None
    keys: Sequence[str] = field(default_factory=tuple)


def not_null(column: str) -> Rule:
    return Rule(f"not_null_{column}", violation=F.col(column).isNull())


def allowed_values(name: str, column: str, values: Sequence[str]) -> Rule:
    return Rule(name, violation=~F.col(column).isin(*values))


def check(name: str, violation: Column) -> Rule:
    return Rule(name, violation=violation)


def unique(name: str, keys: Sequence[str]) -> Rule:
    """Every row whose key occurs more than once counts as a violation."""
    return Rule(name, keys=tuple(keys))


def run_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: ``rule``, ``violations``, ``passed``."""
    parts: list[DataFrame] = []
    row_rules = [r for r in rules if r.violation is not None]
    if row_rules:
        counts = df.agg(*[F.count_if(F.coalesce(r.violation, F.lit(False))).alias(f"_{i}")
                          for i, r in enumerate(row_rules)])
        stack = ", ".join(f"'{r.name}', _{i}" for i, r in enumerate(row_rules))
        parts.append(counts.selectExpr(f"stack({len(row_rules)}, {stack}) as (rule, violations)"))
    for r in rules:
        if r.keys:
            dup = (
                df.groupBy(*r.keys)
                .agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") > 1)
                .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
            )
            parts.append(dup.select(F.lit(r.name).alias("rule"), "violations"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select(
        "rule",
        F.col("violations").cast("bigint").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )


class ConstraintViolation(ValueError):
    """A table failed its audit and must not be published."""


def require_passed(report: DataFrame, what: str) -> None:
    """Raise :class:`ConstraintViolation` when any rule of ``report`` failed."""
    failed = report.filter(~F.col("passed")).collect()
    if failed:
        shown = ", ".join(f"{r['rule']}={r['violations']}" for r in failed)
        raise ConstraintViolation(f"{what} breaks its constraints: {shown}")


def publish_if_passed(report: DataFrame, publish) -> bool:
    """Run ``publish()`` only when every rule of ``report`` passed; return whether it ran.

    The report is a handful of rows, so it is collected once and the same
    figures decide and are returned to the caller.
    """
    if all(r["passed"] for r in report.collect()):
        publish()
        return True
    return False


# Constraints of the stored session table.
STORED_SESSION_NOT_NULL = [
    "session_id", "start_time", "user_id", "end_time", "session_duration_minutes",
    "pages_visited", "device", "actions", "loaded_at",
]


def stored_session_rules() -> list[Rule]:
    return [
        *[not_null(c) for c in STORED_SESSION_NOT_NULL],
        unique("duplicate_key", ["session_id", "start_time"]),
        check("end_not_after_start", F.col("end_time") <= F.col("start_time")),
    ]


def popularity_rules() -> list[Rule]:
    return [
        *[not_null(c) for c in ["activity_date", "item_type", "item_value", "hits", "unique_users"]],
        unique("duplicate_key", ["activity_date", "item_type", "item_value"]),
        allowed_values("item_type_allowed", "item_type", ["page", "action"]),
        check("uniques_not_above_hits", F.col("unique_users") > F.col("hits")),
    ]


def shop_order_rules() -> list[Rule]:
    return [
        *[not_null(c) for c in ["order_id", "customer_name", "status", "amount", "created_at"]],
        unique("duplicate_order_id", ["order_id"]),
    ]
