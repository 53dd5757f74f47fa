"""Column expressions shared by the operators: parsing, normalising and formatting."""

from tidemark.functions.dates import (month_end, parse_iso_date, parse_text_date, period_index,
                                      period_label)
from tidemark.functions.numbers import format_fixed, format_signed, nan_to_null, parse_number_text
from tidemark.functions.text import (base_currency, is_valid_pair, normalize_pair, quote_currency,
                                     split_pair, title_from_stem)

__all__ = [
    "month_end", "parse_iso_date", "parse_text_date", "period_index", "period_label",
    "format_fixed", "format_signed", "nan_to_null", "parse_number_text",
    "base_currency", "is_valid_pair", "normalize_pair", "quote_currency", "split_pair",
    "title_from_stem",
]
