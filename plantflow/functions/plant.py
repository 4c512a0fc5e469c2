"""Column expressions that classify a passage: plant, shop, reporting name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantflow import rules as R


def _rule_condition(rule: R.PlantRule) -> Column:
    cond = F.col("werk") == F.lit(rule.werk)
    if rule.op == "always":
        return cond
    col = F.col(rule.column)
    if rule.op == "equals":
        test = col.isin(*rule.values)
    elif rule.op == "endswith":
        test = None
        for v in rule.values:
            t = col.endswith(v)
            test = t if test is None else (test | t)
    elif rule.op == "contains":
        test = None
        for v in rule.values:
            t = col.contains(v)
            test = t if test is None else (test | t)
    else:
        raise ValueError(f"unknown plant rule operation {rule.op!r}")
    return cond & test


def plant_of(rules: Sequence[R.PlantRule] = R.PLANT_RULES) -> Column:
    """Plant of a passage from site, source site, facility and station group.

    The first matching rule wins; a row that matches none has a NULL plant.
    """
    expr = None
    for rule in rules:
        cond = _rule_condition(rule)
        expr = F.when(cond, F.lit(rule.plant)) if expr is None else expr.when(cond, F.lit(rule.plant))
    return expr


def lookup(col: Column | str, mapping: Mapping[str, str]) -> Column:
    """Map exact code values to labels; unlisted values give NULL."""
    col = F.col(col) if isinstance(col, str) else col
    expr = None
    for key, value in mapping.items():
        expr = F.when(col == F.lit(key), F.lit(value)) if expr is None else expr.when(col == F.lit(key), F.lit(value))
    return expr if expr is not None else F.lit(None).cast("string")


def reporting_name(col: Column | str = "status0", names: Mapping[str, str] = R.REPORTING_NAMES) -> Column:
    """Reporting name of a checkpoint (R500 is ZP5, M100 is M01, ...)."""
    return lookup(col, names)


def shop_of(col: Column | str = "status0", shops: Mapping[str, str] = R.SHOPS) -> Column:
    """Shop letter of a checkpoint: A assembly, B body, P paint."""
    return lookup(col, shops)


def is_valid_order(col: Column | str = "knr1") -> Column:
    """A production order: present, and its third character is not ``9``
    (those are test orders)."""
    col = F.col(col) if isinstance(col, str) else col
    return col.isNotNull() & (F.substring(col, 3, 1) != F.lit("9"))
