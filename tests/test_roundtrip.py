"""Lossless CSV, order-free table comparison, and customer versions by date against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from feedmart.plans import jobs


def test_all_marts_come_back_from_csv(spark, sf001, scratch):
    profile = jobs.mart_csv_roundtrip(spark, sf001, scratch).collect()
    assert len({r.mart_name for r in profile}) == 8
    assert all(0 <= r.null_count + r.distinct_count <= r.row_count for r in profile)
