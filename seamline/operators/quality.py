"""Declarative row-level quality rules.

A rule is a reason text and a boolean column that is true when a row
breaks it.  A rule that evaluates to NULL does not fire.  All rules are
evaluated in one projection (no per-rule scans, unions or regrouping), so
splitting a table into clean and quarantined rows costs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASONS = "reasons"


@dataclass(frozen=True)
class Rule:
    """``broken`` builds the column that is true for a row breaking the rule."""

    reason: str
    broken: Callable[[], Column]


def reasons(rules: Sequence[Rule]) -> Column:
    """The sorted reason texts of the rules a row breaks (empty when none)."""
    fired = [F.when(rule.broken(), F.lit(rule.reason)) for rule in rules]
    return F.sort_array(F.array_distinct(F.array_compact(F.array(*fired))))


def with_reasons(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return df.withColumn(REASONS, reasons(rules))


def failing(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows breaking at least one rule, with their ``reasons`` as the last column."""
    return with_reasons(df, rules).filter(F.size(REASONS) > 0)


def passing(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows breaking no rule, unchanged."""
    return with_reasons(df, rules).filter(F.size(REASONS) == 0).drop(REASONS)


def violations(df: DataFrame, rules: Sequence[Rule], column: str = "reason") -> DataFrame:
    """One row per broken rule per row, with the rule's reason text."""
    return failing(df, rules).withColumn(column, F.explode(REASONS)).drop(REASONS)
