"""Sales analytics against their reference SQL."""

from __future__ import annotations

import pytest

from feedmart.plans import analytics, analytics_sql
from tests.oracle import assert_same

NAMES = ["monthly_sales_by_region", "category_sales_rollup", "top_customers_by_segment", "order_totals",
         "ship_lag_by_mode", "discount_band_profit", "customer_order_history", "monthly_cohort_retention",
         "running_customer_sales", "product_pair_counts", "yoy_subcategory_growth", "customer_rfm_scores"]


@pytest.mark.parametrize("name", NAMES)
def test_analytics_query_matches_reference_sql(spark, sf01, name):
    assert_same(getattr(analytics, name)(spark, sf01), sf01, getattr(analytics_sql, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["category_sales_rollup", "customer_rfm_scores", "product_pair_counts"])
def test_analytics_query_on_odd_rows(spark, odd, name):
    assert_same(getattr(analytics, name)(spark, odd), odd, getattr(analytics_sql, name.upper() + "_SQL"))
