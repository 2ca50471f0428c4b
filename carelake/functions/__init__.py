"""Scalar column helpers: every one is a composition of Spark built-ins, so it
stays inside whole-stage code generation."""

from carelake.functions.dates import month_start_ts, parse_date, utc_date, utc_date_text
from carelake.functions.numbers import parse_number, whole_number
from carelake.functions.money import exact_avg, exact_sum, pct, round_half_up, share_pct, to_dec
from carelake.functions.text import (
    digits_only, email_domain_only, keep_last_chars, lower_trim, normalize_header, upper_trim,
)

__all__ = [
    "month_start_ts", "parse_date", "utc_date", "utc_date_text",
    "parse_number", "whole_number",
    "exact_avg", "exact_sum", "pct", "round_half_up", "share_pct", "to_dec",
    "digits_only", "email_domain_only", "keep_last_chars", "lower_trim", "normalize_header", "upper_trim",
]
