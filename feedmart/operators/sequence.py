"""Consecutive numbering that scales past one task.

`row_number()` over a window with no (or a very hot) partition key sends all
rows of that group to a single task. `number_rows` produces the same numbers
without that bottleneck: rows are cut into buckets of bounded size along the
ordering, each bucket is numbered independently, and each bucket's offset is
the prefix sum of the sizes of the buckets before it. Only the small table of
bucket sizes is ever processed as one group.

`first_appearance_key` builds on it to give every distinct value a dense id in
order of first appearance, which is how the dimensions number their members.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.session import materialize

DEFAULT_BUCKET_ROWS = 1 << 20


def number_rows(df: DataFrame, order: Sequence[str], bucket_on: str, out: str,
                partition_by: Sequence[str] = (), start: int = 1,
                bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Adds `out`: start, start+1, ... in `order` within each `partition_by` group.

    `bucket_on` is a numeric column of `order`; the columns before it in
    `order` are the coarse ordering (for example the file name before a line
    position). Equal to `row_number() - 1 + start` over
    `Window.partitionBy(partition_by).orderBy(order)`.
    """
    order = list(order)
    idx = order.index(bucket_on)
    prefix = order[:idx]
    parts = list(partition_by)
    bkt = "__bucket"
    b = df.withColumn(bkt, F.floor(F.col(bucket_on) / F.lit(bucket_rows)))
    group = parts + prefix + [bkt]

    sizes = b.groupBy(*group).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*parts).orderBy(*[F.col(c) for c in prefix + [bkt]]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))

    within = Window.partitionBy(*group).orderBy(*[F.col(c) for c in order[idx:]])
    numbered = b.withColumn("__rn", F.row_number().over(within))
    return (numbered.join(offsets, group, "inner")
            .withColumn(out, F.col("__off") + F.col("__rn") + F.lit(start - 1))
            .drop(bkt, "__rn", "__off"))


def file_ranks(rows: DataFrame) -> DataFrame:
    """(file_name, __file_rank, __span): the files of `rows` numbered in name order.

    `__span` is the same for all files: one more than the largest row position
    of any. One row per file; the aggregation combines on every task, so it
    reads two narrow columns and sends one row per file and task.
    """
    files = rows.groupBy("file_name").agg(F.max("row_pos").alias("__last"))
    return files.select("file_name", F.row_number().over(Window.orderBy("file_name")).cast("bigint").alias("__file_rank"),
                        (F.max("__last").over(Window.partitionBy()) + 1).cast("bigint").alias("__span"))


def with_ordinal(rows: DataFrame, ranks: DataFrame | None = None, out: str = "__ord") -> tuple[DataFrame, DataFrame]:
    """Adds `out`, a long that orders rows like (file_name, row_pos); returns (rows, ranks).

    Aggregating a long keeps Spark on hash aggregation; a minimum over a
    string or a struct holding one forces a sort-based aggregation. The rank
    table has one short row per file, so it is broadcast: a join by shuffle would
    move every row of the feed.
    The long is file rank * span + row position, which holds as long as files
    times rows of the longest file stay below 2^63; beyond that it raises an
    error, in every SQL mode, rather than wrap around and lose rows.
    """
    ranks = ranks if ranks is not None else file_ranks(rows)
    return (rows.join(F.broadcast(ranks), "file_name")
            .withColumn(out, _ordinal(F.col("__file_rank"), F.col("__span"), F.col("row_pos")))
            .drop("__file_rank", "__span")), ranks


def _ordinal(rank: Column, span: Column, position: Column) -> Column:
    fits = rank < F.expr(f"{2 ** 63 - 1} div __span")
    return F.when(fits, rank * span + position).otherwise(
        F.raise_error(F.lit("too many files and rows to order in one long")).cast("bigint"))


def decode_ordinal(df: DataFrame, ranks: DataFrame, col: str = "__ord") -> DataFrame:
    """Replaces the ordinal `col` by file_name and row_pos."""
    r = ranks.select(F.col("file_name").alias("__fn"), "__file_rank")
    span = ranks.agg(F.max("__span").alias("__span"))  # one row
    placed = df.crossJoin(F.broadcast(span)).withColumn("__rank", F.expr(f"`{col}` div __span"))
    return (placed.join(F.broadcast(r), F.col("__rank") == F.col("__file_rank"))
            .withColumn("file_name", F.col("__fn"))
            .withColumn("row_pos", F.col(col) % F.col("__span"))
            .drop("__fn", "__file_rank", "__rank", "__span", col))


def first_appearance_key(rows: DataFrame, key_cols: Sequence[str], out: str,
                         nulls_get_zero: bool = True) -> DataFrame:
    """One row per distinct `key_cols` tuple with a dense id from 1 by first appearance.

    First appearance is the smallest (file_name, row_pos) among `rows`
    holding the tuple, read from the rows' `__ord` column when they carry one
    (see `with_ordinal`). With `nulls_get_zero`, tuples holding a NULL get no
    number here (callers turn a missing id into 0); otherwise NULL is an
    ordinary value.
    """
    key_cols = list(key_cols)
    src = rows
    if nulls_get_zero:
        for c in key_cols:
            src = src.filter(F.col(c).isNotNull())
    if "__ord" not in src.columns:
        src, _ = with_ordinal(src.select(*key_cols, "file_name", "row_pos"))
    firsts = src.groupBy(*key_cols).agg(F.min("__ord").alias("__ord"))
    return number_rows(firsts, ["__ord"], bucket_on="__ord", out=out).select(*key_cols, out)


def attach_key(df: DataFrame, keys: DataFrame, key_cols: Sequence[str], out: str,
               missing: int | None = 0) -> DataFrame:
    """Left-joins a key table on `key_cols` (NULL equals NULL); unmatched rows get `missing`."""
    key_cols = list(key_cols)
    renamed = keys.select(*[F.col(c).alias(f"__k_{c}") for c in key_cols], F.col(out).alias("__kid"))
    cond = None
    for c in key_cols:
        e = df[c].eqNullSafe(renamed[f"__k_{c}"])
        cond = e if cond is None else cond & e
    joined = df.join(renamed, cond, "left")
    val = F.col("__kid") if missing is None else F.coalesce(F.col("__kid"), F.lit(missing).cast("bigint"))
    return joined.withColumn(out, val).drop("__kid", *[f"__k_{c}" for c in key_cols])


def dense_ids(df: DataFrame, key_cols: Sequence[str], out: str, start: Column | int = 1,
              buckets: int = 1024) -> DataFrame:
    """Adds distinct consecutive ids start, start+1, ... to rows with distinct `key_cols`.

    Rows are spread over `buckets` hash buckets of the key; each bucket is
    numbered in key order and offset by the sizes of the buckets before it, so
    the numbering is deterministic and no task sees more than its bucket.
    `start` may be a Column holding one value, such as a broadcast maximum.
    """
    key_cols = list(key_cols)
    b = df.withColumn("__bucket", F.pmod(F.xxhash64(*key_cols), F.lit(buckets)))
    sizes = b.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    within = Window.partitionBy("__bucket").orderBy(*[F.col(c) for c in key_cols])
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (b.withColumn("__rn", F.row_number().over(within))
            .join(F.broadcast(offsets), "__bucket")
            .withColumn(out, (start_col + F.col("__off") + F.col("__rn") - 1).cast("bigint"))
            .drop("__bucket", "__rn", "__off"))


def global_rank(df: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """Adds `out`: 1, 2, ... in `order` over the whole DataFrame, with a distributed sort.

    The rows are range-partitioned and sorted by `order`; within a sorted
    partition, `monotonically_increasing_id` holds the partition index in its
    upper bits and the row's place in its lower bits. A row's rank is its place
    plus the sizes of the partitions before it. Only the table of partition
    sizes (one row per partition) is combined in one place, and it is small
    by construction, so it is broadcast.
    """
    # The ids depend on how the sorted rows fall into partitions, so the sorted
    # rows are materialized once and both uses below read the same ids.
    sorted_ = materialize(df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("__mid"), 33)
    sizes = sorted_.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    place = F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (sorted_.withColumn("__part", part)
            .join(F.broadcast(offsets), "__part")
            .withColumn(out, F.col("__off") + place + 1)
            .drop("__part", "__off", "__mid"))


def ntile_from_rank(rank: Column, n_rows: int, tiles: int) -> Column:
    """The `ntile(tiles)` group (1-based) of a 1-based rank among `n_rows` rows.

    Groups differ in size by at most one, larger groups first, as `ntile` does.
    """
    q, r = divmod(n_rows, tiles)
    big = r * (q + 1)
    if q == 0:
        return rank.cast("int")
    return F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1) \
        .otherwise(F.lit(r) + F.floor((rank - big - 1) / q) + 1).cast("int")
