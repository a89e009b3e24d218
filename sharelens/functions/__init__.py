"""Column rules used by every table of the library."""

from sharelens.functions.rules import (
    DATE_PATTERN,
    MISSING_TOKENS,
    NUMBER_PATTERN,
    WHITESPACE,
    clean_header,
    clean_text,
    coerce_double,
    day_start,
    exact_amount,
    is_exact_amount,
    month_start,
    parse_sale_date,
    passes_number_rule,
    percent,
    segment,
    utc_date,
)

__all__ = [
    "DATE_PATTERN",
    "MISSING_TOKENS",
    "NUMBER_PATTERN",
    "WHITESPACE",
    "clean_header",
    "clean_text",
    "coerce_double",
    "day_start",
    "exact_amount",
    "is_exact_amount",
    "month_start",
    "parse_sale_date",
    "passes_number_rule",
    "percent",
    "segment",
    "utc_date",
]
