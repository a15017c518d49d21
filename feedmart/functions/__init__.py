"""Column-level functions used by the rules, readers and cleaning steps."""

from feedmart.functions.parse import (
    DATE_FORMATS,
    concat_key,
    NUMBER_PATTERN,
    ZIP_PATTERN,
    drop_trailing_cr,
    header_columns,
    matches_zip,
    month_start,
    null_if_token,
    parse_date,
    parse_number,
    split_literal,
    split_quoted,
    strip_line,
)

__all__ = [
    "DATE_FORMATS", "NUMBER_PATTERN", "concat_key", "ZIP_PATTERN", "drop_trailing_cr", "header_columns",
    "matches_zip", "month_start", "null_if_token", "parse_date", "parse_number",
    "split_literal", "split_quoted", "strip_line",
]
