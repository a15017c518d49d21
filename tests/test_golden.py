"""A small two-file feed with results derived by hand, read end to end from raw lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedmart.operators import reports, rules
from feedmart.sources import landing

# Made-up rows for the test: two delivered files, the second without Postal Code.
HEAD_A = ("Row ID|Order ID|Order Date|Ship Date|Ship Mode|Customer ID|Customer Name|Segment|Country|City|State|"
          "Postal Code|Region|Product ID|Category|Sub-Category|Product Name|Sales|Quantity|Discount|Profit")
A = [
    "1|O1|2020-01-05|2020-01-08|Std|C1|Ann|Consumer|United States|Alpha|NY|10001|East|P1|Tech|Phones|Phone|100.00|2|0.1|20.00",
    "1|O1|2020-01-05|2020-01-08|Std|C1|Ann|Consumer|United States|Alpha|NY|10001|East|P1|Tech|Phones|Phone|100.00|2|0.1|20.00",
    "2|O1|2020-01-05|2020-01-08|Std|C1|Ann|Consumer|United States|Beta|NY|10001|East|P2|Tech|Cables|Cable|10.00|1|0|0",
    "3|O2|2020-02-01|2020-02-01|Std|C2|Bo|Corporate|United States|Gamma|CA|90001-1234|West|P3|Office|Paper|Ream|0|0|0|0",
    "4|O3|2020-03-10|2020-03-09|Std|C2|Bo|Corporate|United States|Gamma|CA|90001|West|P3|Office|Paper|Ream|5.00|1|1|1.00",
    "5|O4|2020-04-01|2020-04-03|Std|C3|Bo|Corporate|USA|Gamma|CA|90002|West|P3|Office|Paper|Ream|-5.00|1|1.5|1.00",
    "6|O5|2020-05-01|2020-05-02|Std|C4|Cy|Consumer|United States|Delta|MA|2134|East|P1|Tech|Phones|Phone|50.00|1|0|-3.00",
    "7|O6|bad|2020-06-02|Std|C4|Cy|Consumer|United States|Delta|MA|02134|East|P1|Tech|Phones|Phone|50.00|1|0|3.00",
    "8|O7|2020-07-01|2020-07-02|Std|C5||Consumer|United States|Delta|MA|02134|East|P1|Tech|Phones|Phone|50.00|1|0|3.00",
    "9||2020-07-01|2020-07-02|Std|C4|Cy|Consumer|United States|Delta|MA|02134|East|P1|Tech|Phones|Phone|50.00|1|0|3.00",
]
HEAD_B = HEAD_A.replace("|Postal Code", "")
B = ["10|O8|2020-08-01|2020-08-02|Std|C9|Ann|Consumer|United States|Alpha|NY|East|P1|Tech|Phones|Phone|70.00|1|0|7.00"]


def _lines(spark):
    rows = [("a.csv", 0, HEAD_A)] + [("a.csv", i + 1, x) for i, x in enumerate(A)]
    rows += [("b.csv", 0, HEAD_B)] + [("b.csv", i + 1, x) for i, x in enumerate(B)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def _headers(spark):
    return spark.createDataFrame([("a.csv", HEAD_A.split("|")), ("b.csv", HEAD_B.split("|"))],
                                 "file_name string, columns array<string>")


def test_rules_flag_the_hand_derived_positions(spark):
    rows = landing.read_feed_typed(_lines(spark))
    found = {}
    for r in rules.quality_findings(rows, _headers(spark)).collect():
        found.setdefault(r.inconsistency_type, set()).add((r.file_name, r.row_pos))
    assert found == {
        "Missing Columns": {("b.csv", None)},
        "Invalid Data Formats": {("a.csv", 7)},
        "Zero Sales and Quantity": {("a.csv", 3)},
        "Negative Sales Values": {("a.csv", 5)},
        "Unrealistic Discount Values": {("a.csv", 5)},
        "Invalid Postal Codes": {("a.csv", 6)},
        "Inconsistent Country Names": {("a.csv", 5)},
        "Mismatched Order and Ship Dates": {("a.csv", 4)},
        "Inconsistent Customer IDs": {("a.csv", 3), ("a.csv", 4), ("a.csv", 5)},
        "Negative Profit Values": {("a.csv", 6)},
    }
    summary = {r.inconsistency_type: r.row_count for r in reports.rule_summary(rows, _headers(spark)).collect()}
    assert summary["Missing Columns"] == 1 and summary["Inconsistent Customer IDs"] == 3


def test_row_order_survives_huge_positions_and_ranks(spark):
    from feedmart.operators.sequence import decode_ordinal, file_ranks, with_ordinal
    rows = spark.createDataFrame([("b", 1 << 41), ("a", 5), ("b", 0), ("a", 0)], "file_name string, row_pos long")
    ranks = file_ranks(rows).withColumn("__file_rank", F.col("__file_rank") + 4_000_000)
    ordered, _ = with_ordinal(rows, ranks)
    assert [tuple(r)[:2] for r in ordered.orderBy("__ord").collect()] == [("a", 0), ("a", 5), ("b", 0), ("b", 1 << 41)]
    back = decode_ordinal(ordered.select("__ord"), ranks).select("file_name", "row_pos")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
    with pytest.raises(Exception, match="too many files"):
        with_ordinal(rows, ranks.withColumn("__file_rank", F.col("__file_rank") + (1 << 40)))[0].collect()
