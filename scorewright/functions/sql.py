"""Literals rendered as Spark SQL text.

Large compiled expressions (a points card, band edges) are emitted as SQL text
and handed to Spark in one call, instead of thousands of small Column objects.
"""

from __future__ import annotations

import math


def dlit(v: float | None) -> str:
    """A DOUBLE literal (``D`` suffix, since a bare ``0.1`` is a DECIMAL in Spark SQL)."""
    if v is None:
        return "CAST(NULL AS DOUBLE)"
    v = float(v)
    if math.isnan(v):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(v):
        return "CAST('Infinity' AS DOUBLE)" if v > 0 else "CAST('-Infinity' AS DOUBLE)"
    text = repr(v)
    return f"({text}D)" if text.startswith("-") else f"{text}D"


def slit(s: str | None) -> str:
    """A STRING literal with quotes and backslashes escaped."""
    if s is None:
        return "CAST(NULL AS STRING)"
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A back-quoted column name."""
    return "`" + name.replace("`", "``") + "`"
