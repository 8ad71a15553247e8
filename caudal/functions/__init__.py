"""Native column expressions for cleaning, parsing and deriving values."""

from caudal.functions.cleaning import (
    billing_month,
    locality_city,
    locality_neighbourhood,
    normalize_text,
    normalize_upper,
    parse_date_dmy,
    parse_date_iso,
    parse_decimal,
    parse_double,
    parse_due_date,
    parse_int_truncated,
    remove_spaces,
    safe_percent,
    strip_date_suffix,
)

__all__ = [
    "billing_month",
    "locality_city",
    "locality_neighbourhood",
    "normalize_text",
    "normalize_upper",
    "parse_date_dmy",
    "parse_date_iso",
    "parse_decimal",
    "parse_double",
    "parse_due_date",
    "parse_int_truncated",
    "remove_spaces",
    "safe_percent",
    "strip_date_suffix",
]
