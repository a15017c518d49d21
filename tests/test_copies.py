from pyspark.sql import functions as F
from feedmart.operators.copies import MAYBE_COPIED, with_possible_copies
from feedmart.schema import FEED_COLS


def _feed(spark, rows):
    """Made-up lines: (file, position, order, city); the other columns are NULL."""
    df = spark.createDataFrame(rows, "file_name string, row_pos bigint, order_id string, city string")
    return df.select("file_name", "row_pos", *[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in FEED_COLS])


def test_only_rows_with_a_copy_are_grouped(spark):
    rows = _feed(spark, [("a", k, f"o{k}", None) for k in range(200)] + [("b", 0, "o7", None), ("b", 1, "o8", "x")])
    marked = with_possible_copies(rows, FEED_COLS).filter(MAYBE_COPIED).select("file_name", "row_pos")
    found = {tuple(r) for r in marked.collect()}
    assert {("a", 7), ("b", 0)} <= found and len(found) < 5
