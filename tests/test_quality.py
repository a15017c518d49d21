"""Quality rules and report tables against their reference SQL."""

from __future__ import annotations

import pytest

from feedmart.plans import quality, quality_sql
from tests.oracle import assert_same

CASES = [
    ("missing_required_columns", quality_sql.MISSING_REQUIRED_COLUMNS_SQL),
    ("invalid_order_dates", quality_sql.INVALID_ORDER_DATES_SQL),
    ("zero_sales_and_quantity", quality_sql.ZERO_SALES_AND_QUANTITY_SQL),
    ("negative_sales", quality_sql.NEGATIVE_SALES_SQL),
    ("discount_out_of_range", quality_sql.DISCOUNT_OUT_OF_RANGE_SQL),
    ("invalid_postal_codes", quality_sql.INVALID_POSTAL_CODES_SQL),
    ("inconsistent_country_names", quality_sql.INCONSISTENT_COUNTRY_NAMES_SQL),
    ("ship_before_order", quality_sql.SHIP_BEFORE_ORDER_SQL),
    ("inconsistent_customer_ids", quality_sql.INCONSISTENT_CUSTOMER_IDS_SQL),
    ("negative_profit", quality_sql.NEGATIVE_PROFIT_SQL),
    ("quality_findings", quality_sql.QUALITY_FINDINGS_SQL),
    ("rule_summary", quality_sql.RULE_SUMMARY_SQL),
    ("rule_examples", quality_sql.RULE_EXAMPLES_SQL),
    ("rule_detail", quality_sql.RULE_DETAIL_SQL),
    ("file_quality_counts", quality_sql.FILE_QUALITY_COUNTS_SQL),
    ("customer_id_conflicts", quality_sql.CUSTOMER_ID_CONFLICTS_SQL),
    ("customer_id_conflicts_all_files", quality_sql.CUSTOMER_ID_CONFLICTS_ALL_FILES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_quality_query_matches_reference_sql(spark, sf01, name, sql):
    assert_same(getattr(quality, name)(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name,sql", CASES[:3] + CASES[10:12], ids=[c[0] for c in CASES[:3] + CASES[10:12]])
def test_quality_query_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(quality, name)(spark, odd), odd, sql)
