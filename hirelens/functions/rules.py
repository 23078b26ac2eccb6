"""Ordered keyword rules compiled to ``CASE WHEN`` chains.

A rule list is small configuration (tens of rows), so it is read once on the
driver and turned into one literal expression that Catalyst constant-folds and
whole-stage codegen evaluates per row. Rules are tried in ``rule_pos`` order;
within one position any keyword fires the rule; the first rule that fires wins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    position: int
    label: str
    keywords: tuple[str, ...]


def load_rules(rules: DataFrame) -> dict[str, list[Rule]]:
    """Read a ``(rule_id, rule_kind, rule_pos, label, keyword)`` table into
    ordered rule lists per kind. Ties on position keep ``rule_id`` order."""
    rows = rules.select("rule_id", "rule_kind", "rule_pos", "label", "keyword").collect()
    rows.sort(key=lambda r: (r["rule_kind"], r["rule_pos"], r["rule_id"]))
    out: dict[str, list[Rule]] = {}
    for r in rows:
        kind = out.setdefault(r["rule_kind"], [])
        if kind and kind[-1].position == r["rule_pos"] and kind[-1].label == r["label"]:
            last = kind[-1]
            kind[-1] = Rule(last.position, last.label, last.keywords + (r["keyword"],))
        else:
            kind.append(Rule(r["rule_pos"], r["label"], (r["keyword"],)))
    return out


def first_match(text: Column, rules: list[Rule], default: Column | str | None) -> Column:
    """Label of the first rule with a keyword contained in ``text``."""
    default_col = default if isinstance(default, Column) else F.lit(default).cast("string")
    if not rules:
        return default_col
    expr = None
    for rule in rules:
        cond = None
        for kw in rule.keywords:
            c = text.contains(kw)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(rule.label)) if expr is None else expr.when(cond, F.lit(rule.label))
    return expr.otherwise(default_col)


def any_keyword(text: Column, rules: list[Rule]) -> Column:
    """True when ``text`` contains any keyword of the rules; NULL text is false."""
    cond = F.lit(False)
    for rule in rules:
        for kw in rule.keywords:
            cond = cond | text.contains(kw)
    return F.coalesce(cond, F.lit(False))
