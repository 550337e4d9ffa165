"""Helpers for operators over very wide tables.

Building one ``Column`` object costs several Python-to-JVM calls, so a projection over hundreds of
columns is written as SQL text and parsed once by ``F.expr`` / ``selectExpr``.  The resulting plan
is identical to the one built from ``Column`` objects.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """Back-quoted identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Single-quoted SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_missing_sql(name: str, dtype: str) -> str:
    """NULL, or NaN for floating-point columns."""
    c = ident(name)
    return f"({c} IS NULL OR isnan({c}))" if dtype in ("double", "float") else f"({c} IS NULL)"


def clean_value_sql(name: str, dtype: str) -> str:
    """The value with NaN turned into NULL."""
    c = ident(name)
    return f"nanvl({c}, CAST(NULL AS {dtype}))" if dtype in ("double", "float") else c
