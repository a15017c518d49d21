"""Scalar column functions: parsing feed text into typed values.

All functions return `Column` expressions built from Spark's built-in
functions, so they run inside whole-stage code generation with no Python
in the data path. Failures become NULL, never an exception, so a bad value
cannot abort a job over a large feed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmart.schema import NULL_TOKENS

# Accepted date layouts: (shape check, Spark datetime pattern). The shape check
# ends in \z, not $, because $ also matches before a trailing line break. It
# pins digit counts; the pattern then rejects impossible days like 2021-02-30.
DATE_FORMATS: list[tuple[str, str]] = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", "M/d/yyyy"),
]

# Plain decimal text: optional sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A five-digit US ZIP code, optionally followed by a four-digit extension.
ZIP_PATTERN = r"^[0-9]{5}(-[0-9]{4})?\z"

# Splits a delimited line into fields, honouring fields that begin with a double
# quote: such a field runs to the next quote followed by the separator or the
# end of the line. The line is prefixed with one separator so that every field,
# including empty ones, is matched together with the separator before it.
_QUOTED_FIELD = r'(?s)\|("(?:.*?)"(?=\||\z)|[^|]*)'


def to_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, formats: list[tuple[str, str]] | None = None) -> Column:
    """Text to DATE: trims blanks, tries each accepted layout, NULL if none fits."""
    s = F.trim(to_col(c))
    tries = [F.when(s.rlike(shape), F.try_to_date(s, fmt)) for shape, fmt in (formats or DATE_FORMATS)]
    return F.coalesce(*tries) if len(tries) > 1 else tries[0]


def parse_number(c: str | Column) -> Column:
    """Text to DOUBLE: trimmed plain decimal text only; NaN, '$12', '1,234' give NULL."""
    s = F.trim(to_col(c))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def matches_zip(c: str | Column) -> Column:
    """TRUE when the value, exactly as delivered, is a ZIP or ZIP+4 code; NULL on NULL."""
    return to_col(c).rlike(ZIP_PATTERN)


def strip_line(c: str | Column) -> Column:
    """Removes whitespace (blanks, tabs, carriage returns) at both ends of a line."""
    return F.regexp_replace(to_col(c), r"^\s+|\s+$", "")


def drop_trailing_cr(c: str | Column) -> Column:
    return F.regexp_replace(to_col(c), r"\r$", "")


def split_literal(c: str | Column, sep: str = "|") -> Column:
    """Splits on every separator, keeping empty fields, quotes as ordinary characters."""
    return F.split(to_col(c), "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep, -1)


def split_quoted(c: str | Column) -> Column:
    """Splits a pipe-delimited line outside double-quoted fields.

    A field that begins with a quote and ends at a quote followed by the
    separator (or the line end) loses its enclosing quotes; other quotes are
    literal characters.
    """
    raw = F.regexp_extract_all(F.concat(F.lit("|"), to_col(c)), F.lit(_QUOTED_FIELD), 1)
    return F.transform(
        raw,
        lambda x: F.when(
            (F.length(x) >= 2) & x.startswith('"') & x.endswith('"'),
            F.substring(x, F.lit(2), F.length(x) - 2),
        ).otherwise(x),
    )


def null_if_token(c: str | Column, tokens: list[str] | None = None) -> Column:
    """NULL for an empty field or a NULL token such as NA, null or #N/A."""
    v = to_col(c)
    toks = [""] + list(NULL_TOKENS if tokens is None else tokens)
    return F.when(~v.isin(toks), v)


def header_columns(c: str | Column) -> Column:
    """Header line to its column names: carriage returns and blanks removed at both ends."""
    cleaned = F.regexp_replace(to_col(c), r"^[ \r]+|[ \r]+$", "")
    return F.when(to_col(c).isNull(), F.array().cast("array<string>")).otherwise(split_literal(cleaned))


def month_start(c: str | Column) -> Column:
    return F.trunc(to_col(c), "month")


def concat_key(*cols: str | Column, sep: str = "_") -> Column:
    """A readable label of a composite key: parts joined with `sep`, NULL parts as empty text.

    For display only; keys themselves are compared as tuples, since different
    tuples can give the same joined text.
    """
    return F.concat_ws(sep, *[F.coalesce(to_col(c).cast("string"), F.lit("")) for c in cols])
