"""Cleaning steps, dimensions, fact and mart statistics against their reference SQL."""

from __future__ import annotations

import pytest

from feedmart.plans import cleaning, marts, marts_sql
from tests.oracle import assert_same

CASES = [
    (cleaning, "dedupe_feed_rows", marts_sql.DEDUPE_FEED_ROWS_SQL),
    (cleaning, "clean_basic", marts_sql.CLEAN_BASIC_SQL),
    (cleaning, "clean_strict", marts_sql.CLEAN_STRICT_SQL),
    (cleaning, "cleaning_drop_reasons", marts_sql.CLEANING_DROP_REASONS_SQL),
    (marts, "dim_customer", marts_sql.DIM_CUSTOMER_SQL),
    (marts, "dim_product", marts_sql.DIM_PRODUCT_SQL),
    (marts, "dim_geography", marts_sql.DIM_GEOGRAPHY_SQL),
    (marts, "dim_time", marts_sql.DIM_TIME_SQL),
    (marts, "dim_segment", marts_sql.DIM_SEGMENT_SQL),
    (marts, "dim_product_category", marts_sql.DIM_PRODUCT_CATEGORY_SQL),
    (marts, "dim_region", marts_sql.DIM_REGION_SQL),
    (marts, "fact_sales", marts_sql.FACT_SALES_SQL),
    (marts, "fact_sales_natural_join", marts_sql.FACT_SALES_NATURAL_JOIN_SQL),
    (marts, "mart_stats", marts_sql.MART_STATS_SQL),
    (marts, "category_hierarchy", marts_sql.CATEGORY_HIERARCHY_SQL),
    (marts, "sub_category_conflicts", marts_sql.SUB_CATEGORY_CONFLICTS_SQL),
    (marts, "fact_fanout_orders", marts_sql.FACT_FANOUT_ORDERS_SQL),
    (marts, "mart_key_audit", marts_sql.MART_KEY_AUDIT_SQL),
    (marts, "mart_foreign_key_audit", marts_sql.MART_FOREIGN_KEY_AUDIT_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_mart_query_matches_reference_sql(spark, sf01, mod, name, sql):
    assert_same(getattr(mod, name)(spark, sf01), sf01, sql)


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_mart_query_on_odd_rows(spark, odd, mod, name, sql):
    assert_same(getattr(mod, name)(spark, odd), odd, sql)


def test_sales_reconciliation_keeps_its_laws(spark, sf001):
    rows = {(r.stage, r.order_month): r for r in marts.sales_reconciliation_job(spark, sf001).collect()}
    count = lambda stage, month: rows[stage, month].lines if (stage, month) in rows else 0
    assert sum(r.lines for (stage, _), r in rows.items() if stage == "delivered") == spark.read.parquet(f"{sf001}/order_lines.parquet").count()
    for month in {month for _, month in rows}:
        assert count("delivered", month) >= count("basic", month) >= count("strict", month) <= count("fact", month)
    assert all(r.loss_lines == 0 for (stage, _), r in rows.items() if stage in ("strict", "fact"))


def test_mart_statistics_are_written_as_csv(spark, sf001, scratch):
    stats = marts.mart_stats(spark, sf001, scratch)
    written = spark.read.schema(stats.schema).option("header", True).csv(f"{scratch}/Data_Marts_Rows")
    assert sorted(written.collect()) == sorted(stats.collect()) and written.count() == 8
