"""Ticker and label text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAIR_PATTERN = r"^[A-Z]{6}\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_pair(ticker: Column | str) -> Column:
    """Trim, upper-case, and drop the ``=X`` suffix and ``_`` separators: ``' gbp_usd=x'`` -> ``GBPUSD``."""
    t = F.upper(F.trim(_as_col(ticker)))
    return F.replace(F.replace(t, F.lit("=X"), F.lit("")), F.lit("_"), F.lit(""))


def is_valid_pair(pair: Column | str) -> Column:
    """True for six letters A-Z; never null."""
    return F.coalesce(_as_col(pair).rlike(PAIR_PATTERN), F.lit(False))


def base_currency(pair: Column | str) -> Column:
    """First three letters of a valid pair, else null."""
    p = _as_col(pair)
    return F.when(is_valid_pair(p), F.substring(p, 1, 3))


def quote_currency(pair: Column | str) -> Column:
    """Last three letters of a valid pair, else null."""
    p = _as_col(pair)
    return F.when(is_valid_pair(p), F.substring(p, 4, 3))


def split_pair(ticker: Column | str) -> tuple[Column, Column]:
    """Base and quote of a ticker; a ticker that is neither ``ABCDEF`` nor ``ABC_DEF`` raises.

    For loading paths that must not continue on a malformed ticker; the bar loader
    quarantines such rows instead.
    """
    t = F.replace(F.upper(F.trim(_as_col(ticker))), F.lit("=X"), F.lit(""))
    ok = t.rlike(PAIR_PATTERN) | t.rlike(r"^[A-Z]{3}_[A-Z]{3}\z")
    compact = F.replace(t, F.lit("_"), F.lit(""))
    checked = F.when(ok, compact).otherwise(
        F.raise_error(F.concat(F.lit("malformed ticker: "), F.coalesce(t, F.lit("null")))))
    return F.substring(checked, 1, 3), F.substring(checked, 4, 3)


def title_from_stem(stem: Column | str) -> Column:
    """Readable title from a file stem: ``UK_CPI_Index_Monthly`` -> ``Uk Cpi Index Monthly``."""
    spaced = F.trim(F.regexp_replace(F.replace(_as_col(stem), F.lit("_"), F.lit(" ")), " +", " "))
    return F.initcap(spaced)
