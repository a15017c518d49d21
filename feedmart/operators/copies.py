"""Telling apart rows that have no copy, without moving the rows.

Few rows of a feed are repeated, but finding copies by grouping sends every
whole row through the shuffle. Here only a hash of each row is counted. The
hashes that occur twice are kept as bits in a table of at most `WORDS` numbers,
however large the feed is, which every task gets. A row whose bit isn't set has
no copy. The others have one, or share a bit by chance: they are still to be
compared in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 20
MAYBE_COPIED = "__maybe_copied"


def with_possible_copies(rows: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """Adds `MAYBE_COPIED`: false only if no other row has the same values in `cols` (NULL equals NULL)."""
    row_hash = F.xxhash64(*cols)
    word, bit = F.col("__hash").bitwiseAND(F.lit(WORDS - 1)), F.shiftrightunsigned("__hash", 58).cast("int")
    repeated = (rows.select(row_hash.alias("__hash")).groupBy("__hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
                .groupBy(word.alias("__word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("__bits")))
    return (rows.withColumn("__hash", row_hash).withColumn("__word", word)
            .join(F.broadcast(repeated), "__word", "left")
            .withColumn(MAYBE_COPIED, F.coalesce(F.getbit("__bits", bit) == 1, F.lit(False)))
            .drop("__hash", "__word", "__bits"))
