"""Profiling, sketches, sampling, identity clusters and history."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import duckdb
import pytest

from feedmart.plans import profiling, profiling_sql
from feedmart.plans.marts_sql import BASIC_CTE, DEDUP_CTE
from tests.oracle import assert_same, duck

EXACT = ["heavy_hitter_customers", "normalized_duplicate_groups", "late_arrival_lines", "customer_scd2_history",
         "monthly_sales_restatements", "feed_format_profile"]


@pytest.mark.parametrize("name", EXACT)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_profiling_query_matches_reference_sql(spark, request, which, name):
    d = request.getfixturevalue(which)
    assert_same(getattr(profiling, name)(spark, d), d, getattr(profiling_sql, name.upper() + "_SQL"))


def _components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = {}
    for cid, name in pairs:
        find(cid)
        if name is not None:
            by_name.setdefault(name, []).append(cid)
    for ids in by_name.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_identity_clusters_match_union_find(spark, request, which):
    d = request.getfixturevalue(which)
    pairs = duckdb.connect().execute(
        f"SELECT DISTINCT customer_id, customer_name FROM '{d}/order_lines.parquet' "
        "WHERE customer_id IS NOT NULL").fetchall()
    expected = _components(pairs)
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in profiling.customer_identity_clusters(spark, d).collect()}
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def test_approx_distinct_within_two_percent(spark, sf01):
    _, exact = duck(sf01, f"WITH {DEDUP_CTE},\n{BASIC_CTE}\nSELECT date_trunc('month', order_date)::DATE, "
                          "count(DISTINCT customer_id), count(*) FROM basic "
                          "WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1")
    want = {m.isoformat(): (n, lines) for m, n, lines in exact}
    got = profiling.approx_distinct_customers_by_month(spark, sf01).collect()
    assert len(got) == len(want)
    for r in got:
        n, lines = want[r.month.isoformat()]
        assert abs(r.customers_est - n) <= 0.02 * n and r.lines == lines


def test_approx_quantiles_within_rank_error(spark, sf01):
    _, vals = duck(sf01, f"WITH {DEDUP_CTE},\n{BASIC_CTE}\nSELECT category, sales FROM basic WHERE sales IS NOT NULL")
    groups = {}
    for cat, s in vals:
        groups.setdefault(cat, []).append(s)
    for r in profiling.approx_sales_quantiles_by_category(spark, sf01).collect():
        xs = sorted(groups[r.category])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_stratified_sample_laws(spark, sf01):
    a = profiling.stratified_row_sample(spark, sf01, seed=7)
    rows = a.collect()
    keys = [(r.file_name, r.row_pos) for r in rows]
    assert len(keys) == len(set(keys))
    counts = dict(duckdb.connect().execute(
        f"SELECT file_name, least(count(*), 100) FROM '{sf01}/order_lines.parquet' GROUP BY 1").fetchall())
    got = {}
    for f, _ in keys:
        got[f] = got.get(f, 0) + 1
    assert got == counts
    again = {(r.file_name, r.row_pos) for r in profiling.stratified_row_sample(spark, sf01, seed=7).collect()}
    other = {(r.file_name, r.row_pos) for r in profiling.stratified_row_sample(spark, sf01, seed=8).collect()}
    assert again == set(keys) and other != set(keys)
    source = spark.read.parquet(f"{sf01}/order_lines.parquet")
    assert a.exceptAll(source.select(*a.columns)).count() == 0


FEED = "customer_id string, order_date date, file_name string, row_pos bigint, customer_name string, segment string"


def test_history_merge_by_hand(spark, scratch):
    day = dt.date
    first = [("A", day(2024, 1, 1), "f1", 0, "Ann", "Home"), ("A", day(2024, 3, 1), "f1", 1, "Ann", "Office"),
             ("B", day(2024, 2, 1), "f1", 2, "Bo", None)]
    later = [("A", day(2024, 2, 1), "f2", 0, "Late", "Home"),  # older than the current version: changes nothing
             ("A", day(2024, 4, 1), "f2", 1, "Ann", "Office"), ("A", day(2024, 5, 1), "f2", 2, "Anna", "Office"),
             ("B", day(2024, 2, 1), "f2", 3, "Bob", None), ("C", day(2024, 6, 1), "f2", 4, "Cy", "Home"),
             (None, day(2024, 6, 1), "f2", 5, "No one", "Home")]
    out = f"{scratch}/history"
    profiling.merge_into_history(spark, out, spark.createDataFrame(first, FEED))
    stored = {f: f.stat().st_mtime_ns for f in Path(out).rglob("*.parquet")}
    expected = [("A", 1, "Ann", "Home", day(2024, 1, 1), day(2024, 3, 1), False),
                ("A", 2, "Ann", "Office", day(2024, 3, 1), day(2024, 5, 1), False),
                ("A", 3, "Anna", "Office", day(2024, 5, 1), None, True),
                ("B", 1, "Bo", None, day(2024, 2, 1), None, True), ("C", 1, "Cy", "Home", day(2024, 6, 1), None, True)]
    for _ in range(2):  # merging the same lines again changes nothing
        merged = profiling.merge_into_history(spark, out, spark.createDataFrame(later, FEED))
        assert sorted(tuple(r) for r in merged.collect()) == expected
    assert all(f.stat().st_mtime_ns == t for f, t in stored.items())
