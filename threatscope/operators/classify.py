"""Signature flags and exclusive attack classification.

Flags are built-in expressions (substring scans, and regexes only for rows
that contain a family keyword) evaluated per row with no shuffle.

The flags are produced through a one-row ``inline`` (a ``Generate`` node)
rather than a plain projection. Catalyst pushes a filter through a projection
by copying the projected expressions into the filter; a filter on the attack
type would then run every regex once to filter and again to project. A filter
on a generated column stays above the ``Generate``, so each regex runs once
per row, while filters on input columns (a label, a time range) still reach
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatscope.functions.signatures import DEFAULT_RULES, UNKNOWN, attack_type_expr, rule


def with_flags(logs: DataFrame, rules) -> DataFrame:
    """Add one flag column per rule, computed once per row (see module notes)."""
    flags = F.struct(*[r.flag_expr().alias(r.flag) for r in rules])
    return logs.select("*", F.inline(F.array(flags)))


def flag_sqli(logs: DataFrame) -> DataFrame:
    """Add ``is_sqli``: SQL-injection signature in ``request_path``."""
    return with_flags(logs, [rule("is_sqli")])


def flag_xss(logs: DataFrame) -> DataFrame:
    """Add ``is_xss``: cross-site-scripting signature in ``request_path``."""
    return with_flags(logs, [rule("is_xss")])


def flag_traversal(logs: DataFrame) -> DataFrame:
    """Add ``is_traversal``: case-sensitive path-traversal literal in ``request_path``."""
    return with_flags(logs, [rule("is_traversal")])


def flag_tool_scan(logs: DataFrame) -> DataFrame:
    """Add ``is_tool_scan``: scanner or attack tool named in ``user_agent``."""
    return with_flags(logs, [rule("is_tool_scan")])


def classify_attacks(logs: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Add every family flag and ``attack_type``, the first family that hit.

    ``rules`` is an ordered sequence of signature rules; callers may pass
    their own families. Flags are 1, 0, or NULL when the input text is NULL,
    and a NULL flag counts as no hit.
    """
    return with_flags(logs, rules).withColumn("attack_type", attack_type_expr(rules))


def classified_attacks(classified: DataFrame) -> DataFrame:
    """Rows whose attack type is not ``Unknown``, whatever their label."""
    return classified.where(F.col("attack_type") != UNKNOWN)
