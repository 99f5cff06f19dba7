"""Column expressions (``Column -> Column``) built from Spark's built-in functions."""
from tessera.functions.numbers import (
    decimal_number,
    digit_runs,
    extract_numbers,
    parse_rate,
    percent_number,
    range_midpoint,
    to_number,
    truncate_decimals,
    whole_number,
)
from tessera.functions.text import (
    city_of,
    count_tokens,
    csv_field_count,
    join_fields,
    replace_when,
    split_fields,
    strip_cr,
    trim_ws,
)

__all__ = [
    "city_of", "count_tokens", "csv_field_count", "decimal_number", "digit_runs",
    "extract_numbers", "join_fields",
    
    "parse_rate", "percent_number",
    "range_midpoint", "replace_when", "split_fields", "strip_cr", "to_number", "trim_ws",
    "truncate_decimals",
    "whole_number",
]
