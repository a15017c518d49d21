"""Repair of planted defects in a feed made up for the test, and the log that takes them back."""

from __future__ import annotations

import random

from feedmart.operators import repair
from feedmart.schema import FEED_COLS, FEED_COLUMNS
from feedmart.sources import tables

SCHEMA = "file_name string, row_pos bigint, " + ", ".join(f"{c} string" for c in FEED_COLS)
TOWNS = [("Alder", "Maine", "04418"), ("Birch", "Maine", "04688"), ("Cedar", "Texas", "75001")]


def sound_feed() -> list[dict]:
    r = random.Random(7)
    rows = []
    for order in range(60):
        city, state, code = TOWNS[order % 3]
        customer = r.randrange(8)
        for line in range(4):
            rows.append(dict.fromkeys(FEED_COLS) | {
                "file_name": f"f{order % 2}.csv", "row_pos": len(rows), "order_id": f"SO{order}", "order_date": f"2021-03-{order % 28 + 1:02}",
                "customer_id": f"AB-{customer}", "customer_name": f"Customer {customer}", "country": "United States",
                "city": city, "state": state, "postal_code": code, "sales": "12.5", "quantity": "2", "profit": "-1",
                "discount": ["0", "0.2", "0.15"][line % 3]})
    return rows


PLANTED = [
    (0, "order_date", "TBD"), (5, "order_date", None), (9, "order_date", "2021-02-30"), (13, "order_date", "20210304"),
    (16, "sales", "-12.5"), (21, "discount", "20"), (22, "discount", "1.5"), (25, "discount", "-0.2"),
    (28, "postal_code", "4688"), (32, "postal_code", "75OO1"), (36, "postal_code", None), (40, "postal_code", "0000"),
    (44, "country", "USA"), (48, "country", "united states "), (52, "country", None), (56, "customer_id", "AB-99"),
]


def frames(spark, rows, header=None):
    files = [(f"f{k}.csv", header or [h for _, h in FEED_COLUMNS]) for k in range(2)]
    return (spark.createDataFrame([tuple(r[c] for c in ("file_name", "row_pos", *FEED_COLS)) for r in rows], SCHEMA),
            spark.createDataFrame(files, "file_name string, columns array<string>"))


def test_values_without_evidence_stay(spark):
    rows = sound_feed()[:1]
    rows[0] |= {"order_date": "TBD", "country": "Canada", "state": "Ontario", "discount": "7", "postal_code": "K1A 0B1", "city": None}
    returned = sound_feed()[1] | {"sales": "-5", "quantity": "-1"}
    nothing = sound_feed()[2] | {"sales": "0", "quantity": "0"}
    only_nulls = dict.fromkeys(FEED_COLS) | {"file_name": "f0.csv", "row_pos": 9}
    rows = [*rows, returned, nothing, only_nulls]
    rows[0]["order_id"] = "alone"
    assert repair.repairs(*frames(spark, rows)).count() == 0
    assert repair.repairs(*frames(spark, [])).count() == 0


def test_columns_that_a_file_lacks_are_not_filled(spark):
    rows = [r | {"postal_code": None if r["file_name"] == "f0.csv" else r["postal_code"]} for r in sound_feed()]
    assert repair.repairs(*frames(spark, rows, header=["Order ID", "Order Date"])).count() == 0
