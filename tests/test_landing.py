"""Landing readers, quarantine and the two jobs.

The typed reader is compared with a plain Python reader written from its
specification; the raw reader, the manifest and the marts job with SQL.
"""

from __future__ import annotations

import os

import duckdb
import pandas as pd
import pytest

from feedmart.plans import jobs, landing as landing_plans, landing_sql, quality_sql
from feedmart.schema import FEED_COLUMNS, NULL_TOKENS
from tests.oracle import assert_same, canon, rows_of


def split_quoted_py(s: str) -> list[str]:
    out, i, n = [], 0, len(s)
    while True:
        if i < n and s[i] == '"':
            j, end = i + 1, -1
            while j < n:
                if s[j] == '"' and (j + 1 == n or s[j + 1] == "|"):
                    end = j
                    break
                j += 1
            if end > i:
                out.append(s[i + 1:end])
                i = end + 1
                if i >= n:
                    return out
                i += 1
                continue
        k = s.find("|", i)
        if k < 0:
            out.append(s[i:])
            return out
        out.append(s[i:k])
        i = k + 1


def typed_reference(lines):
    """(file_name, row_pos, 21 columns) by the typed-reader rules, plus files with long rows."""
    by_file = {}
    for f, no, line in lines:
        by_file.setdefault(f, []).append((no, line))
    rows, long_files = [], {}
    for f, ls in by_file.items():
        ls.sort()
        if ls[0][0] != 0:
            continue
        hdr = ls[0][1][:-1] if ls[0][1].endswith("\r") else ls[0][1]
        names = hdr.split("|")
        kept = []
        for no, line in ls[1:]:
            body = line[:-1] if line.endswith("\r") else line
            if body.strip() == "":
                continue
            fields = split_quoted_py(body)
            if len(fields) > len(names) and f not in long_files:
                long_files[f] = no
            kept.append(fields)
        if f in long_files:
            continue
        for pos, fields in enumerate(kept):
            vals = []
            for _, h in FEED_COLUMNS:
                v = fields[names.index(h)] if h in names and names.index(h) < len(fields) else None
                vals.append(None if v is None or v == "" or v in NULL_TOKENS else v)
            rows.append((f, pos, *vals))
    return rows, long_files


def _lines(data_dir):
    con = duckdb.connect()
    return con.execute(f"SELECT file_name, line_no, line FROM '{data_dir}/feed_lines.parquet'").fetchall()


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_typed_reader_matches_python_reader(spark, request, which):
    d = request.getfixturevalue(which)
    expected, _ = typed_reference(_lines(d))
    got = rows_of(landing_plans.read_feed_typed(spark, d))
    assert canon(got) == canon(expected)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_reader_counts_match_a_plain_count(spark, request, which):
    d = request.getfixturevalue(which)
    skipped = {(r.file_name, r.reader) for r in landing_plans.quarantined_files(spark, d).collect()}
    files = {r.file_name for r in landing_plans.file_manifest(spark, d).collect() if r.folder == "incoming"}
    expected = {(f, reader): [0, 0, 0] for f in files for reader in ("typed", "raw")}
    for f, no, line in _lines(d):
        if no and f in files:
            body = line.removesuffix("\r")
            expected[f, "raw"][0] += 1
            expected[f, "typed"][0] += bool(body.strip())
            expected[f, "typed"][1] += not body.strip()
            expected[f, "typed"][2] += sum(v in NULL_TOKENS for v in split_quoted_py(body)) if body.strip() else 0
    expected = [(*k, k not in skipped, *(v if k not in skipped else [0, 0, 0])) for k, v in expected.items()]
    assert canon(rows_of(landing_plans.landing_reader_counts(spark, d))) == canon(expected)


def test_split_quoted_handles_quotes(spark):
    from feedmart.functions.parse import split_quoted
    samples = ['a||b', 'a|', 'x|"q|r"|y', 'x|12" × 9½"|z', '"a""b"|c', '"|"', '"', '""|x', '"a"b|c']
    df = spark.createDataFrame([(s,) for s in samples], "l string")
    got = [r[0] for r in df.select(split_quoted("l")).collect()]
    assert got == [split_quoted_py(s) for s in samples]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_quarantine_matches_python_reader(spark, request, which):
    d = request.getfixturevalue(which)
    lines = _lines(d)
    _, typed_long = typed_reference(lines)
    con = duckdb.connect()
    cands = [r[0] for r in con.execute(
        f"SELECT DISTINCT file_name FROM '{d}/feed_files.parquet' WHERE folder = 'incoming' "
        "AND NOT coalesce(is_dir, false) AND suffix(file_name, '.csv')").fetchall()]
    present = {f for f, _, _ in lines}
    raw_hdr = {f: len(line.strip().split("|")) for f, no, line in lines if no == 0}
    raw_long = {}
    for f, no, line in sorted(lines):
        if no > 0 and f in raw_hdr and len(line.strip().split("|")) > raw_hdr[f] and f not in raw_long:
            raw_long[f] = no
    expected = []
    for f in cands:
        if f not in present:
            expected += [(f, "typed", "empty", None), (f, "raw", "empty", None)]
            continue
        if f in typed_long:
            expected.append((f, "typed", "long_row", typed_long[f]))
        if f in raw_long:
            expected.append((f, "raw", "long_row", raw_long[f]))
    got = rows_of(landing_plans.quarantined_files(spark, d))
    assert canon(got) == canon(expected)


@pytest.mark.parametrize("name,sql", [("file_manifest", landing_sql.FILE_MANIFEST_SQL),
                                      ("read_feed_raw", landing_sql.READ_FEED_RAW_SQL)])
def test_landing_query_matches_reference_sql(spark, sf01, name, sql):
    assert_same(getattr(landing_plans, name)(spark, sf01), sf01, sql)


def test_data_marts_job_writes_marts_and_matches_sql(spark, sf01, scratch):
    stats = jobs.data_marts_job(spark, sf01, scratch)
    assert_same(stats, sf01, landing_sql.DATA_MARTS_JOB_SQL)
    written = sorted(os.listdir(scratch))
    assert "Data_Marts_Rows" in written and "Sales_Fact" in written and len(written) == 9
    fact = spark.read.option("header", True).csv(f"{scratch}/Sales_Fact")
    assert fact.count() == [r for r in stats.collect() if r.mart_name == "Sales_Fact"][0].row_count


def test_data_marts_job_fails_clearly_without_readable_files(spark, scratch, tmp_path):
    # A landing folder whose only file is listed but has no lines.
    d = str(tmp_path)
    pd.DataFrame({"path": ["incoming/a.csv"], "folder": ["incoming"], "file_name": ["a.csv"],
                  "size_bytes": [0], "modified_at": [pd.Timestamp("2024-01-01")], "is_dir": [False],
                  "header_line": [None]}).to_parquet(f"{d}/feed_files.parquet", coerce_timestamps="us")
    pd.DataFrame({"file_name": pd.Series([], dtype=str), "line_no": pd.Series([], dtype="int64"),
                  "line": pd.Series([], dtype=str)}).to_parquet(f"{d}/feed_lines.parquet")
    with pytest.raises(jobs.NoReadableFileError):
        jobs.data_marts_job(spark, d, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_quality_report_job_matches_summary_sql_over_typed_rows(spark, sf01, scratch, tmp_path):
    rows, _ = typed_reference(_lines(sf01))
    d = str(tmp_path)
    cols = ["file_name", "row_pos"] + [c for c, _ in FEED_COLUMNS]
    pd.DataFrame(rows, columns=cols).astype({"row_pos": "int64"}).to_parquet(f"{d}/order_lines.parquet")
    files = duckdb.connect().execute(
        f"SELECT path, 'archive' AS folder, file_name, size_bytes, modified_at, is_dir, header_line "
        f"FROM '{sf01}/feed_files.parquet' WHERE folder = 'incoming'").df()
    files.to_parquet(f"{d}/feed_files.parquet", coerce_timestamps="us")
    summary = jobs.quality_report_job(spark, sf01, scratch)
    assert_same(summary, d, quality_sql.RULE_SUMMARY_SQL)
    assert sorted(os.listdir(scratch)) == sorted(
        ["File_Manifest", "Quarantined_Files", "Inconsistencies_Summary", "Inconsistencies_Examples",
         "Quality_Report"])


def test_real_folder_reads_like_the_line_table(spark, scratch):
    # Files made up for the test: a header-only file, a short row, a blank line,
    # a quoted field holding the separator, a CRLF line end and a hidden file.
    d = f"{scratch}/landing"
    os.makedirs(d)
    head = "|".join(h for _, h in FEED_COLUMNS)
    body = ["1|O1|2020-01-05|2020-01-08|Std|C1|Ann|Consumer|United States|Alpha|NY|10001|East|P1|Tech|"
            "Phones|Phone|100.00|2|0.1|20.00\r",
            "",
            '2|O2|2020-01-05|2020-01-08|Std|C1|Ann|Consumer|United States|Alpha|NY|10001|East|P2|Tech|'
            'Cables|"Cable | long"|10.00|1|0|0',
            "3|O3"]
    with open(f"{d}/a.csv", "w", newline="") as f:
        f.write(head + "\n" + "\n".join(body) + "\n")
    with open(f"{d}/b.csv", "w") as f:
        f.write(head + "\n")
    with open(f"{d}/_hidden.csv", "w") as f:
        f.write(head + "\n")
    from feedmart.sources import folder, landing as src
    lines = folder.read_lines(spark, d)
    got = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    assert got == sorted([("a.csv", 0, head), ("a.csv", 1, body[0]), ("a.csv", 2, ""),
                          ("a.csv", 3, body[2]), ("a.csv", 4, body[3]), ("b.csv", 0, head)])
    rows = src.read_feed_typed(lines).orderBy("row_pos").collect()
    assert [r.row_pos for r in rows] == [0, 1, 2]
    assert rows[1].product_name == "Cable | long" and rows[0].profit == "20.00"
    assert rows[2].order_id == "O3" and rows[2].order_date is None
    listing = folder.list_folder(spark, d, "incoming", lines=lines).collect()
    assert {r.file_name for r in listing} >= {"a.csv", "b.csv"}
    summary = jobs.quality_report_for_folder(spark, d, f"{scratch}/qr")
    assert summary.count() >= 1


def test_union_feeds_aligns_by_name_and_concat_key_labels(spark):
    from feedmart.functions import concat_key
    from feedmart.sources.landing import union_feeds
    a = spark.createDataFrame([("a.csv", 0, "O1", "10001")], "file_name string, row_pos long, order_id string, postal_code string")
    b = spark.createDataFrame([("b.csv", 0, "O2")], "file_name string, row_pos long, order_id string")
    rows = union_feeds([a, b]).orderBy("file_name").collect()
    assert [(r.order_id, r.postal_code) for r in rows] == [("O1", "10001"), ("O2", None)]
    labels = union_feeds([a, b]).select(concat_key("order_id", "postal_code").alias("k")).collect()
    assert sorted(r.k for r in labels) == ["O1_10001", "O2_"]
