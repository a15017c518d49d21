"""Warehouse audits, segment totals, customer upsert, load and incremental ingestion."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from feedmart.operators import warehouse as operators
from feedmart.plans import landing as landing_plans, warehouse, warehouse_sql
from feedmart.plans.marts_sql import CLEAN_CTES
from tests.oracle import assert_same, canon, rows_of

CASES = [("primary_key_audit", warehouse_sql.PRIMARY_KEY_AUDIT_SQL),
         ("foreign_key_audit", warehouse_sql.FOREIGN_KEY_AUDIT_SQL),
         ("wh_sales_by_segment", warehouse_sql.WH_SALES_BY_SEGMENT_SQL)]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_warehouse_query_matches_reference_sql(spark, request, which, name, sql):
    d = request.getfixturevalue(which)
    assert_same(getattr(warehouse, name)(spark, d), d, sql)


def test_customer_upsert_keeps_keys_and_adds_fresh_ones(spark, sf01, scratch):
    merged = warehouse.customer_dimension_upsert(spark, sf01, scratch).collect()
    con = duckdb.connect()
    target = dict(con.execute(
        f"SELECT customer_id, customer_key FROM '{sf01}/wh_customers.parquet' "
        "QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at DESC, customer_key) = 1").fetchall())
    max_key = max(r[0] for r in con.execute(f"SELECT customer_key FROM '{sf01}/wh_customers.parquet'").fetchall())
    views = "".join(f"CREATE VIEW {t} AS SELECT * FROM '{sf01}/{t}.parquet';" for t in ["order_lines"])
    con.execute(views)
    source = {r[0]: (r[1]["n"], r[1]["s"]) for r in con.execute(
        f"WITH {CLEAN_CTES} SELECT customer_id, arg_max({{'n': customer_name, 's': segment}}, "
        "(coalesce(order_date, DATE '0001-01-01'), file_name, row_pos)) FROM strict GROUP BY customer_id").fetchall()}
    seg_ids = dict(con.execute(f"SELECT segment_name, segment_id FROM '{sf01}/wh_segments.parquet'").fetchall())
    by_id = {r.customer_id: r for r in merged}
    assert len(by_id) == len(merged) == len(set(target) | set(source))
    keys = [r.customer_key for r in merged]
    assert len(set(keys)) == len(keys)
    for cid, r in by_id.items():
        if cid in target:
            assert r.customer_key == target[cid]
            assert r.action in ("update", "unchanged", "kept")
        else:
            assert r.action == "insert" and r.customer_key > max_key
        if cid in source:
            name, seg = source[cid]
            assert (r.customer_name, r.segment_id) == (name, seg_ids.get(seg))
        else:
            assert r.action == "kept"


def test_customer_upsert_runs_on_its_own_output(spark):
    segments = spark.createDataFrame([(1, "Home")], "segment_id int, segment_name string")
    customers = spark.createDataFrame([(7, "A", "Ann", 1, dt.datetime(2024, 1, 1))],
                                      "customer_key bigint, customer_id string, customer_name string, segment_id int, loaded_at timestamp")
    feed = spark.createDataFrame([("f", 0, dt.date(2024, 2, 1), "A", "Anna", "Home"), ("f", 1, None, "B", "Bo", None)],
                                 "file_name string, row_pos bigint, order_date date, customer_id string, customer_name string, segment string")
    once = operators.customer_upsert(feed, customers, segments)
    assert {(r.customer_id, r.customer_key, r.customer_name, r.action) for r in once.collect()} == {
        ("A", 7, "Anna", "update"), ("B", 8, "Bo", "insert")}
    again = operators.customer_upsert(feed, once.select(customers.columns), segments)
    assert {(r.customer_id, r.customer_key, r.action) for r in again.collect()} == {("A", 7, "unchanged"), ("B", 8, "unchanged")}


def _feed_line(row: int, **values: str) -> dict:
    """A sound order line, made up for the test, with some values replaced."""
    return {"file_name": "f", "row_pos": row, "row_id": str(row), "order_id": f"O{row}", "order_date": "2024-01-02", "ship_date": "2024-01-03",
            "ship_mode": "Ground", "customer_id": "A", "customer_name": "Ann", "segment": "Home", "country": "US", "city": "X", "state": "Y",
            "postal_code": "12345", "region": "East", "product_id": "P", "category": "K", "sub_category": "S", "product_name": "Pen",
            "sales": "10.25", "quantity": "2.0", "discount": "0.1", "profit": "1.5"} | values


def test_warehouse_load_sets_misfits_aside(spark, scratch):
    lines = [_feed_line(0), _feed_line(1, quantity="2.7"), _feed_line(2, sales="12.345", profit="123456789"),
             _feed_line(3, customer_id="B", customer_name="é" * 101), _feed_line(4, customer_id="C", customer_name="é" * 100)]
    schema = ", ".join(f"{c} {'bigint' if c == 'row_pos' else 'string'}" for c in lines[0])
    spark.createDataFrame([tuple(x.values()) for x in lines[:3]], schema).write.parquet(f"{scratch}/order_lines.parquet")
    spark.createDataFrame([tuple(x.values()) for x in lines[3:]], schema).write.parquet(f"{scratch}/partner_lines.parquet")
    for _ in range(2):  # a second load leaves the same tables
        counts = {r.table_name: (r.loaded_rows, r.rejected_rows) for r in warehouse.warehouse_load_job(spark, scratch, "t_dwh").collect()}
        assert len(counts) == 9 and counts["Sales"] == (3, 2) and counts["Customers"] == (2, 1) and counts["Time"] == (1, 0)
    assert {r.OrderID for r in spark.table("t_dwh_transaction.Sales").collect()} == {"O0", "O3", "O4"}
    assert {tuple(r) for r in warehouse.warehouse_load_rejects(spark, scratch).collect()} == {
        ("Sales", "Quantity", "O1", None, 2.7), ("Sales", "Sales", "O2", None, 12.345), ("Sales", "Profit", "O2", None, 123456789.0),
        ("Customers", "CustomerName", "B", "é" * 101, None)}
    assert {tuple(r) for r in warehouse.warehouse_key_audit(spark, scratch, "t_dwh").collect()} == {("Sales", "CustomerID", "orphan", "B", 1)}


def test_ingest_log_has_a_start_and_an_outcome_for_each_file(spark, sf01):
    log = warehouse.incremental_ingest_log(spark, sf01).collect()
    before = spark.read.parquet(f"{sf01}/load_log.parquet").collect()
    start, outcome = ({r.file_name: r for r in log if (r.status == "started") == s} for s in (True, False))
    assert start.keys() == outcome.keys() and len(log) == 2 * len(start) == len({r.log_id for r in log})
    assert all(max(r.log_id for r in before) < start[f].log_id < outcome[f].log_id for f in start)
    assert {r.run_id for r in log}.isdisjoint({r.run_id for r in before}) and len({r.run_id for r in log}) == 1
    assert sum(r.rows_read or 0 for r in log) == warehouse.due_landing_rows(spark, sf01).count()


def test_incremental_ingest_is_idempotent_and_resumable(spark, sf01, scratch):
    expected = canon(rows_of(warehouse.due_landing_rows(spark, sf01)))
    first = canon(rows_of(warehouse.run_incremental_ingest(spark, sf01, f"{scratch}/a")))
    assert first == expected and len(first) > 0
    assert warehouse.run_incremental_ingest(spark, sf01, f"{scratch}/a").count() == 0
    # A run that stops after writing rows, before logging them done, then a rerun.
    warehouse.run_incremental_ingest(spark, sf01, f"{scratch}/b", stop_after_rows=True)
    resumed = warehouse.run_incremental_ingest(spark, sf01, f"{scratch}/b")
    assert canon(rows_of(resumed)) == expected
    final = canon(rows_of(spark.read.parquet(f"{scratch}/b/feed").select(*spark.read.parquet(
        f"{scratch}/a/feed").columns)))
    assert final == canon(rows_of(spark.read.parquet(f"{scratch}/a/feed")))


def test_due_files_skip_files_whose_latest_attempt_is_done(spark, sf01):
    due = {r.file_name for r in warehouse.due_files(
        spark.read.parquet(f"{sf01}/feed_files.parquet"), spark.read.parquet(f"{sf01}/load_log.parquet")).collect()}
    assert "incoming_20241102_0001.csv" not in due
    assert "incoming_20241203_0002.csv" in due
    typed = {r.file_name for r in landing_plans.read_feed_typed(spark, sf01).select("file_name").distinct().collect()}
    assert {r.file_name for r in warehouse.due_landing_rows(spark, sf01)
            .select("file_name").distinct().collect()} == typed & due
