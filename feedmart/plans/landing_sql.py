"""Reference SQL (DuckDB dialect) for the landing-folder queries.

The typed reader's quote handling needs a look-ahead that DuckDB's regular
expressions lack; it is checked against a plain Python reader in the tests
instead, and has no statement here.
"""

from __future__ import annotations

from feedmart.plans.marts_sql import mart_ctes, mart_stats_sql
from feedmart.schema import FEED_COLUMNS

FILE_MANIFEST_SQL = """
SELECT folder, file_name,
       CASE WHEN header_line IS NULL THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(header_line, '^[ \\r]+|[ \\r]+$', '', 'g'), '|') END AS columns,
       size_bytes,
       CASE WHEN header_line IS NULL OR size_bytes = 0 THEN 'empty' ELSE 'ok' END AS status
FROM feed_files
WHERE NOT coalesce(is_dir, false) AND suffix(file_name, '.csv')
"""


def raw_rows_sql(lines: str = "feed_lines") -> str:
    """Raw-reader rows of the files in `lines`: stripped, split on every pipe, named by header."""
    picks = ",\n       ".join(
        f"CASE WHEN coalesce(list_position(h, '{h}'), 0) > 0 THEN f[list_position(h, '{h}')] END AS {c}"
        for c, h in FEED_COLUMNS)
    return f"""(
WITH split AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), '|') AS f
  FROM {lines}),
hdr AS (SELECT file_name, f AS h FROM split WHERE line_no = 0),
bad AS (
  SELECT s.file_name FROM split s JOIN hdr ON s.file_name = hdr.file_name
  WHERE s.line_no > 0 AND len(s.f) > len(hdr.h) GROUP BY s.file_name)
SELECT s.file_name, s.line_no - 1 AS row_pos,
       {picks}
FROM split s JOIN hdr ON s.file_name = hdr.file_name
WHERE s.line_no > 0 AND s.file_name NOT IN (SELECT file_name FROM bad))"""


READ_FEED_RAW_SQL = "SELECT * FROM " + raw_rows_sql()

_LANDING_LINES = """(SELECT l.* FROM feed_lines l
  WHERE l.file_name IN (SELECT file_name FROM feed_files
                        WHERE folder = 'incoming' AND NOT coalesce(is_dir, false)
                          AND suffix(file_name, '.csv')))"""

DATA_MARTS_JOB_SQL = mart_stats_sql(
    f"raw_rows AS (SELECT * FROM {raw_rows_sql(_LANDING_LINES)}),\n" + mart_ctes("raw_rows"))
