"""Numeric text parsing, NaN handling and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with an optional sign and exponent; nothing else is numeric.
_NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(value: Column | str) -> Column:
    """NaN becomes null, so that comparisons and means follow SQL null semantics."""
    v = _as_col(value)
    return F.when(~F.isnan(v), v)


def parse_number_text(text: Column | str, thousands: str | None = ",") -> Column:
    """Parse number text (``12,345.67``, ``4.6E+11``, `` 3.1 ``) into a double.

    The text is trimmed and thousands separators are removed; placeholders such as
    ``.``, ``n/a`` or the empty string, and words such as ``NaN``, give null.
    """
    s = F.trim(_as_col(text))
    if thousands:
        s = F.regexp_replace(s, thousands, "")
    return F.when(s.rlike(_NUMBER_PATTERN), s.try_cast("double"))


def _plain(value: Column, decimals: int) -> Column:
    # format_number rounds half-even on the exact binary value; drop its grouping commas.
    return F.regexp_replace(F.format_number(value, decimals), ",", "")


def format_fixed(value: Column | str, decimals: int, missing: str = "N/A") -> Column:
    """Fixed-point text without thousands separators; ``missing`` for null."""
    v = _as_col(value)
    return F.coalesce(_plain(v, decimals), F.lit(missing))


def format_signed(value: Column | str, decimals: int, missing: str = "N/A") -> Column:
    """Fixed-point text that always carries a sign, such as ``+0.25`` or ``-1.50``."""
    text = _plain(_as_col(value), decimals)
    signed = F.when(text.startswith("-"), text).otherwise(F.concat(F.lit("+"), text))
    return F.coalesce(signed, F.lit(missing))
