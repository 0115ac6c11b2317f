"""Parsing of month-stamped text such as ``Dec-2015`` or ``Dec-15``.

The extract stores months as a three-letter English abbreviation and a year of
two or four digits. Parsing is done with a regular expression and a literal
month map, so it never raises on junk and behaves the same in every engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations in calendar order (January is 1).
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _month_map() -> Column:
    return F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS, start=1) for x in (F.lit(m), F.lit(i))])


def _parts(text: Column) -> tuple[Column, Column, Column]:
    """Validity, month number and year text of ``Mon-YYYY`` / ``Mon-YY``.

    Built from substring, length and translate rather than a regular
    expression: the parse is inlined into several filters, so it must be cheap.
    """
    t = F.trim(text)
    year_text = F.substring(t, 5, 4)
    digits_only = F.translate(year_text, "0123456789", "") == F.lit("")
    ok = (
        (F.substring(t, 4, 1) == F.lit("-"))
        & F.length(year_text).isin(2, 4)
        & (F.length(t) == F.length(year_text) + F.lit(4))
        & digits_only
    )
    month = F.try_element_at(_month_map(), F.lower(F.substring(t, 1, 3)))
    return ok, month, year_text


def parse_month(text: Column) -> Column:
    """First day of the month named by ``Mon-YYYY`` or ``Mon-YY`` (read as 20YY).

    The abbreviation is case-insensitive after trimming; anything else gives NULL.
    """
    ok, month, year_text = _parts(text)
    year = F.when(F.length(year_text) == 2, F.lit(2000) + year_text.cast("int")).otherwise(
        year_text.cast("int")
    )
    return F.when(ok & month.isNotNull(), F.make_date(year, month, F.lit(1)))


def parse_month_before(text: Column, reference: Column) -> Column:
    """Like :func:`parse_month`, but a two-digit year that would land after the
    year of ``reference`` is read as 19YY (credit lines opened last century)."""
    ok, month, year_text = _parts(text)
    yy = year_text.cast("int")
    two_digit = F.when(yy + 2000 > F.year(reference), yy + 1900).otherwise(yy + 2000)
    year = F.when(F.length(year_text) == 2, two_digit).otherwise(yy)
    return F.when(ok & month.isNotNull(), F.make_date(year, month, F.lit(1)))


def month_key(text: Column) -> Column:
    """``year * 12 + month - 1`` of a ``Mon-YYYY`` / ``Mon-YY`` month (20YY), else NULL.

    An integer key lets window tests reference the parse once.
    """
    ok, month, year_text = _parts(text)
    year = F.when(F.length(year_text) == 2, F.lit(2000) + year_text.cast("int")).otherwise(year_text.cast("int"))
    return F.when(ok & month.isNotNull(), year * F.lit(12) + month - F.lit(1))


def key_of(date) -> int:
    """The month key of a Python date."""
    return date.year * 12 + date.month - 1
