"""Expressions over address and coded text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dest_port(dest_ip: Column) -> Column:
    """Text between the first and second colon of ``dest_ip``.

    With no second colon the token runs to the end; with no colon at all the
    whole value is returned (so plain addresses name the host). ``10.0.0.1:``
    and ``::1`` give empty text and ``2001:db8::1`` gives ``db8``.
    """
    return F.substring_index(F.substring_index(dest_ip, ":", 2), ":", -1)


def is_protocol(protocol: Column, name: str = "TCP") -> Column:
    """Upper-cased, untrimmed equality: ``tcp`` matches, ``'TCP '`` does not."""
    return F.upper(protocol) == F.lit(name.upper())


def is_threat_label(label: Column, labels=("suspicious", "malicious")) -> Column:
    """Exact, case-sensitive label test; NULL and variants are not threats."""
    return label.isin(*labels)


def clean_ip(ip: Column) -> Column:
    """Strip leading and trailing white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(ip, r"^\s+|\s+$", "")
