"""Data-quality rules ("expectations").

A rule is a name and a boolean SQL predicate.  A NULL predicate counts as a
violation.  Two actions exist:

* ``quality_report`` / ``observe_rules`` count passes and failures per rule and
  keep every row (the "expect" action);
* ``fail_on_violation`` aborts the job on the first violating row (the
  "expect or fail" action).  It is a filter, so it runs wherever the rows are
  produced; callers must materialize the checked frame before filtering it
  further, otherwise a pushed-down filter can hide rows from the check.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

Rules = Mapping[str, "str | Column"]


def rule_column(predicate: str | Column) -> Column:
    """The predicate as a Column where NULL is false."""
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return F.coalesce(cond, F.lit(False))


def quality_report(df: DataFrame, rules: Rules) -> DataFrame:
    """One row per rule: ``rule``, ``passed``, ``failed`` over all rows of ``df``.

    All rules are counted in a single aggregation pass (partial counts per
    task, one tiny final merge), then turned into rows with ``stack``.
    """
    if not rules:
        raise ValueError("at least one rule is required")
    aggs = []
    for i, (_, predicate) in enumerate(rules.items()):
        ok = rule_column(predicate)
        aggs.append(F.count_if(ok).alias(f"p{i}"))
        aggs.append(F.count_if(~ok).alias(f"f{i}"))
    counts = df.agg(*aggs)
    stack_args = ", ".join(
        f"{_sql_string(name)}, p{i}, f{i}" for i, name in enumerate(rules)
    )
    return counts.selectExpr(f"stack({len(rules)}, {stack_args}) AS (rule, passed, failed)")


def observe_rules(df: DataFrame, rules: Rules, name: str = "expectations") -> tuple[DataFrame, Observation]:
    """Attach pass/fail counters to ``df``; they fill in when an action runs.

    This lets a table write report rule metrics without a second scan.
    """
    obs = Observation(name)
    exprs = []
    for rule, predicate in rules.items():
        ok = rule_column(predicate)
        exprs.append(F.count_if(ok).alias(f"{rule}.passed"))
        exprs.append(F.count_if(~ok).alias(f"{rule}.failed"))
    return df.observe(obs, *exprs), obs


def observed_counts(obs: Observation, rules: Rules) -> dict[str, tuple[int, int]]:
    """``{rule: (passed, failed)}`` from a finished observation."""
    got = obs.get
    return {rule: (int(got[f"{rule}.passed"]), int(got[f"{rule}.failed"])) for rule in rules}


def fail_on_violation(df: DataFrame, rules: Rules) -> DataFrame:
    """Rows of ``df`` unchanged; evaluating any violating row raises an error.

    ``assert_true`` sits in a filter, so it cannot be pruned away as an unused
    column would be.
    """
    checked = df
    for rule, predicate in rules.items():
        msg = f"expectation {rule} violated"
        checked = checked.where(F.assert_true(rule_column(predicate), msg).isNull())
    return checked


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"
