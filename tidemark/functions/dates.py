"""Date parsing and calendar labels.

Landed dates are text in several layouts. ``parse_text_date`` accepts ``yyyy/M/d`` and
``yyyy-M-d`` (zero-padded or not) and the month forms ``yyyy/M`` and ``yyyy-M``, which
mean the first day of that month. Anything else, impossible dates included, is null;
the ``try_`` parsers keep ANSI mode from raising on dirty rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A four-digit year, then month and day with one separator used throughout; or a month alone.
_DAY_PATTERN = r"^\d{4}([/-])\d{1,2}\1\d{1,2}$"
_MONTH_PATTERN = r"^\d{4}[/-]\d{1,2}$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_text_date(text: Column | str) -> Column:
    """Parse day or month text into a DATE; null when it fits no accepted layout.

    One pattern test picks the layout; the parser then reads ``yyyy-M-d``, which takes
    padded and unpadded fields and rejects impossible dates such as ``2021-2-30``.
    """
    s = _as_col(text)
    dashed = F.replace(s, F.lit("/"), F.lit("-"))
    return (F.when(s.rlike(_DAY_PATTERN), F.try_to_date(dashed, "yyyy-M-d"))
            .when(s.rlike(_MONTH_PATTERN), F.try_to_date(F.concat(dashed, F.lit("-1")), "yyyy-M-d")))


def parse_iso_date(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` after removing a leading byte-order mark and surrounding blanks."""
    cleaned = F.trim(F.regexp_replace(_as_col(text), r"^[\x{FEFF}\s]+", ""))
    return F.when(cleaned.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(cleaned, "yyyy-MM-dd"))


def month_end(date: Column | str) -> Column:
    """The last day of the date's month, the label used for monthly buckets."""
    return F.last_day(_as_col(date))


def period_index(year: Column | str, quarter: Column | str) -> Column:
    """``year * 4 + quarter``: consecutive quarters differ by one."""
    return (_as_col(year) * 4 + _as_col(quarter)).cast("int")


def period_label(year: Column | str, quarter: Column | str) -> Column:
    """Quarter label such as ``2020Q1``."""
    return F.concat(_as_col(year).cast("string"), F.lit("Q"), _as_col(quarter).cast("string"))
