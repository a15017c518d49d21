"""Landing-folder readers: file manifest, quarantine and the two line readers.

A landing folder is modelled by two tables: a directory listing
(`feed_files`: folder, file name, size, modification time, first line) and the
physical lines of its files (`feed_lines`: file_name, line_no, line). Both can
be produced from a real folder with `sources.folder.list_folder` and
`sources.folder.read_lines`.

Two readers turn lines into feed rows, each file by its own header:

- typed: honours double-quoted fields, skips blank lines, turns empty fields
  and NULL tokens into NULL. Used for quality profiling and ingestion.
- raw: literal. Strips each line, splits on every '|', keeps empty strings and
  NULL tokens as text, keeps blank lines as rows. Used for the marts.

A file holding a line with more fields than its header is unreadable for that
reader and is skipped whole; `quarantined_files` names it, with the first
offending line, so the other files go on.

Everything is expressed as joins and aggregations keyed by file; a file's
header is one row joined to its lines, never a driver-side variable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.parse import (
    drop_trailing_cr, header_columns, null_if_token, split_literal, split_quoted, strip_line,
)
from feedmart.operators.sequence import number_rows
from feedmart.schema import FEED_COLUMNS, NULL_TOKENS

TYPED = "typed"
RAW = "raw"


def file_manifest(feed_files: DataFrame) -> DataFrame:
    """Delimited files of each folder: (folder, file_name, columns, size_bytes, status).

    A file qualifies when it is not a folder and its name ends with '.csv'
    (case-sensitive). status is 'empty' when the file has no first line or a
    size of 0, else 'ok'.
    """
    return (feed_files
            .filter(~F.coalesce(F.col("is_dir"), F.lit(False)) & F.col("file_name").endswith(".csv"))
            .select("folder", "file_name", header_columns("header_line").alias("columns"),
                    "size_bytes",
                    F.when(F.col("header_line").isNull() | (F.col("size_bytes") == 0), "empty")
                    .otherwise("ok").alias("status")))


def is_blank(line: str | Column) -> Column:
    """Whether the typed reader passes over a line."""
    return drop_trailing_cr(line).rlike(r"^\s*$")


def _typed_fields(line: Column) -> Column:
    return split_quoted(drop_trailing_cr(line))


def _raw_fields(line: Column) -> Column:
    return split_literal(strip_line(line))


def _headers(lines: DataFrame) -> DataFrame:
    """Line 0 of each file as header names for both readers."""
    return (lines.filter(F.col("line_no") == 0)
            .select("file_name",
                    split_literal(drop_trailing_cr(F.col("line"))).alias("__typed_header"),
                    _raw_fields(F.col("line")).alias("__raw_header")))


def _with_headers(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line_no") > 0).join(_headers(lines), "file_name", "inner")


def _long_rows(lines_with_headers: DataFrame) -> DataFrame:
    """Per file: first line_no too long for each reader (NULL when none)."""
    typed_long = (~is_blank("line")
                  & (F.size(_typed_fields(F.col("line"))) > F.size("__typed_header")))
    raw_long = F.size(_raw_fields(F.col("line"))) > F.size("__raw_header")
    return (lines_with_headers.groupBy("file_name")
            .agg(F.min(F.when(typed_long, F.col("line_no"))).alias("__typed_bad"),
                 F.min(F.when(raw_long, F.col("line_no"))).alias("__raw_bad")))


def quarantined_files(feed_files: DataFrame, lines: DataFrame, folder: str = "incoming") -> DataFrame:
    """Files a reader must skip whole: (file_name, reader, reason, first_bad_line).

    reason 'empty' when the file has no line at all; 'long_row' when a line
    after the header has more fields than the header, as that reader splits.
    """
    candidates = (file_manifest(feed_files).filter(F.col("folder") == folder)
                  .select("file_name").distinct())
    present = lines.select("file_name").distinct().withColumn("__present", F.lit(True))
    bad = _long_rows(_with_headers(lines))
    per_file = (candidates.join(present, "file_name", "left").join(bad, "file_name", "left"))
    entries = []
    for reader, col in ((TYPED, "__typed_bad"), (RAW, "__raw_bad")):
        reason = (F.when(F.col("__present").isNull(), "empty")
                  .when(F.col(col).isNotNull(), "long_row"))
        entries.append(F.when(reason.isNotNull(), F.struct(
            F.lit(reader).alias("reader"), reason.alias("reason"),
            F.when(F.col("__present").isNotNull(), F.col(col)).alias("first_bad_line"))))
    return (per_file.select("file_name", F.explode(F.array_compact(F.array(*entries))).alias("__e"))
            .select("file_name", "__e.reader", "__e.reason", "__e.first_bad_line"))


def long_row_files(lines: DataFrame, reader: str = TYPED) -> DataFrame:
    """(file_name, first_bad_line) of the files in `lines` that `reader` must skip."""
    col = "__typed_bad" if reader == TYPED else "__raw_bad"
    return (_long_rows(_with_headers(lines)).filter(F.col(col).isNotNull())
            .select("file_name", F.col(col).alias("first_bad_line")))


def _name_fields(df: DataFrame, fields: str, header: str, nullify: bool) -> DataFrame:
    cols = []
    for c, h in FEED_COLUMNS:
        pos = F.array_position(F.col(header), F.lit(h))
        v = F.when(pos > 0, F.get(F.col(fields), (pos - 1).cast("int")))
        cols.append((null_if_token(v) if nullify else v).alias(c))
    return df.select("file_name", "row_pos", *cols)


def read_feed_typed(lines: DataFrame) -> DataFrame:
    """Feed rows by the typed reader: (file_name, row_pos, 21 feed columns as text).

    row_pos numbers a file's kept data lines from 0 in line order; it is
    computed with bucketed prefix sums, so a very large file is numbered by
    many tasks.
    """
    lh = _with_headers(lines)
    bad = _long_rows(lh).filter(F.col("__typed_bad").isNotNull()).select("file_name")
    data = (lh.join(bad, "file_name", "left_anti")
            .filter(~is_blank("line"))
            .select("file_name", "line_no", "__typed_header",
                    _typed_fields(F.col("line")).alias("__fields")))
    numbered = number_rows(data, ["line_no"], bucket_on="line_no", out="row_pos",
                           partition_by=["file_name"], start=0)
    return _name_fields(numbered, "__fields", "__typed_header", nullify=True)


def read_feed_raw(lines: DataFrame) -> DataFrame:
    """Feed rows by the raw reader: literal text, empty strings kept.

    line_no is the physical line number, so a data line's position is
    line_no - 1 and no numbering shuffle is needed.
    """
    lh = _with_headers(lines)
    bad = _long_rows(lh).filter(F.col("__raw_bad").isNotNull()).select("file_name")
    data = (lh.join(bad, "file_name", "left_anti")
            .select("file_name", (F.col("line_no") - 1).alias("row_pos"), "__raw_header",
                    _raw_fields(F.col("line")).alias("__fields")))
    return _name_fields(data, "__fields", "__raw_header", nullify=False)


def reader_counts(feed_files: DataFrame, lines: DataFrame, folder: str = "incoming") -> DataFrame:
    """What each reader makes of each delimited file: (file_name, reader, readable, data_rows, blank_lines, null_tokens).

    blank_lines are those that the typed reader passes over, null_tokens the
    fields it turns into NULL because of their text; both are 0 for the raw
    reader, which keeps them. All counts of an unreadable file are 0.
    """
    files = file_manifest(feed_files).filter(F.col("folder") == folder).select("file_name").distinct()
    blank = is_blank("line")
    tokens = F.size(F.filter(_typed_fields(F.col("line")), lambda v: v.isin(NULL_TOKENS)))
    counts = lines.filter(F.col("line_no") > 0).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(blank).alias("blank"), F.sum(F.when(~blank, tokens)).alias("tokens"))
    readers = F.explode(F.array(
        F.struct(F.lit(TYPED).alias("reader"), (F.col("lines") - F.col("blank")).alias("data_rows"),
                 F.col("blank").alias("blank_lines"), F.col("tokens").alias("null_tokens")),
        F.struct(F.lit(RAW).alias("reader"), F.col("lines").alias("data_rows"),
                 F.lit(0).cast("bigint").alias("blank_lines"), F.lit(0).cast("bigint").alias("null_tokens"))))
    skipped = quarantined_files(feed_files, lines, folder).select("file_name", "reader", F.lit(True).alias("__skipped"))
    per_reader = files.join(counts, "file_name", "left").select("file_name", readers.alias("r")).select("file_name", "r.*")
    readable = F.col("__skipped").isNull()
    return per_reader.join(skipped, ["file_name", "reader"], "left").select(
        "file_name", "reader", readable.alias("readable"),
        *[F.when(readable, F.coalesce(F.col(c), F.lit(0))).otherwise(0).cast("bigint").alias(c)
          for c in ("data_rows", "blank_lines", "null_tokens")])


def landing_lines(feed_files: DataFrame, lines: DataFrame, folder: str = "incoming") -> DataFrame:
    """Lines of the delimited files that the manifest lists in `folder`."""
    files = file_manifest(feed_files).filter(F.col("folder") == folder).select("file_name").distinct()
    return lines.join(files, "file_name", "left_semi")




def union_feeds(frames: list[DataFrame]) -> DataFrame:
    """Stacks feed frames by column name; a column absent from a frame is NULL there.

    Frames are unioned as text, so differing inferred types can never make the
    union fail or cast values.
    """
    if not frames:
        raise ValueError("no feed frames to stack")
    as_text = [f.select(*[F.col(c).cast("string").alias(c) if c not in ("row_pos", "line_no") else F.col(c)
                          for c in f.columns]) for f in frames]
    out = as_text[0]
    for f in as_text[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
