"""Column-level functions: cleaners, parsers, flags and date helpers."""

from ledgerlake.functions.cleaning import (
    clean_decimal,
    clean_int,
    ensure_prefix,
    flag_above,
    flag_at_least,
    flag_equals,
    is_between,
    is_number,
    is_ssn,
    leading_int,
    number_before_underscore,
    parse_decimal,
    parse_int,
    parse_number,
    replace_value,
    strip_underscores,
)
from ledgerlake.functions.dates import month_floor, month_spine, parse_date, snapshot_month

__all__ = [
    "clean_decimal", "clean_int", "ensure_prefix", "flag_above", "flag_at_least", "flag_equals",
    "is_between", "is_number", "is_ssn", "leading_int", "number_before_underscore", "parse_decimal",
    "parse_int", "parse_number", "replace_value", "strip_underscores", "month_floor", "month_spine",
    "parse_date", "snapshot_month",
]
