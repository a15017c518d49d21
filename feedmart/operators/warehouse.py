"""Warehouse operators: key audits, segment totals, the customer upsert and the load.

The warehouse declares nine tables in three namespaces (master, transaction,
staging). Spark's session catalog keeps no key constraints, so primary and
foreign keys are checked by audit queries instead, and nothing is dropped
silently: rows that do not fit a declared type or length go to a rejects
table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.operators.marts import Marts, category_hierarchy, fact_sales, key_audit, orphan_audit
from feedmart.operators.sequence import dense_ids, with_ordinal
from feedmart.session import materialize


def primary_key_audit(segments: DataFrame, customers: DataFrame, sales: DataFrame) -> DataFrame:
    """NULL or repeated values of the declared primary keys of the warehouse tables."""
    out = key_audit([("wh_segments", segments, "segment_id"),
                     ("wh_customers", customers, "customer_key"),
                     ("wh_sales", sales, "order_key")])
    return out.withColumn("key_value", F.col("key_value").cast("bigint"))


def foreign_key_audit(segments: DataFrame, customers: DataFrame, sales: DataFrame) -> DataFrame:
    """References that point to no parent row (NULL references pass)."""
    out = orphan_audit([("wh_customers", customers, "segment_id", segments, "segment_id"),
                        ("wh_sales", sales, "customer_key", customers, "customer_key")])
    return out.withColumn("value", F.col("value").cast("bigint"))


def latest_customer_rows(customers: DataFrame) -> DataFrame:
    """One row per customer_key: the latest load (ties: smallest segment_id, NULL last)."""
    w = Window.partitionBy("customer_key").orderBy(
        F.col("loaded_at").desc_nulls_last(), F.col("segment_id").asc_nulls_last())
    return customers.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def sales_by_segment(sales: DataFrame, customers: DataFrame, segments: DataFrame) -> DataFrame:
    """Warehouse totals per customer segment.

    Sales are first summed per customer_key, so a customer holding a large
    share of the lines reaches the join as one row; the join to customers and
    segments then runs on one row per customer.
    """
    per_customer = (sales.groupBy("customer_key")
                    .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"),
                         F.sum("quantity").alias("quantity"), F.sum("profit").alias("profit")))
    cust = latest_customer_rows(customers).select("customer_key", "segment_id")
    seg = segments.groupBy("segment_id").agg(F.min("segment_name").alias("segment_name"))
    joined = per_customer.join(cust, "customer_key", "left").join(seg, "segment_id", "left")
    return (joined.groupBy("segment_name")
            .agg(F.sum("lines").alias("lines"), F.count_distinct("customer_key").alias("customers"),
                 F.sum("sales").cast("decimal(20,2)").alias("sales"),
                 F.sum("quantity").cast("bigint").alias("quantity"),
                 F.sum("profit").cast("decimal(20,2)").alias("profit")))


def customer_upsert(clean: DataFrame, customers: DataFrame, segments: DataFrame) -> DataFrame:
    """Merges the feed's customers into the warehouse customer table.

    Source values per customer_id come from its latest line (NULL dates
    earliest; ties by greater file_name, then row_pos). The latest line is
    found with two partial aggregations of fixed-width values (latest date,
    then largest row ordinal), so a very active customer costs one row per
    map task. Existing keys never change; new customers get fresh keys above
    the current maximum. `loaded_at` is the time of a row's last change. The
    result has all columns of `customers`, so a later feed can be merged into it.
    """
    lines = clean.filter(F.col("customer_id").isNotNull())
    if "__ord" not in lines.columns:
        lines, _ = with_ordinal(lines)
    # Latest order date per customer (NULL dates count as earliest), then the
    # latest line on that date by the row ordinal: fixed-width aggregates only.
    day = F.coalesce(F.col("order_date"), F.lit("0001-01-01").cast("date"))
    lines = lines.withColumn("__day", day)
    last_day = lines.groupBy("customer_id").agg(F.max("__day").alias("__day"))
    on_day = lines.join(last_day, ["customer_id", "__day"])
    last = on_day.groupBy("customer_id").agg(F.max("__ord").alias("__ord"))
    src = (on_day.join(last, ["customer_id", "__ord"])
           .select("customer_id", F.col("customer_name").alias("s_name"), "segment"))
    seg = segments.groupBy("segment_name").agg(F.min("segment_id").alias("s_seg"))
    src = src.join(seg, src["segment"] == seg["segment_name"], "left").select("customer_id", "s_name", "s_seg")

    w = Window.partitionBy("customer_id").orderBy(F.col("loaded_at").desc_nulls_last(),
                                                  F.col("customer_key").asc())
    tgt = (customers.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1)
           .select("customer_id", F.col("customer_key").alias("t_key"),
                   F.col("customer_name").alias("t_name"), F.col("segment_id").alias("t_seg"),
                   F.col("loaded_at").alias("t_loaded")))

    merged = (src.withColumn("__in_src", F.lit(True))
              .join(tgt.withColumn("__in_tgt", F.lit(True)), "customer_id", "full_outer"))
    in_src = F.coalesce(F.col("__in_src"), F.lit(False))
    in_tgt = F.coalesce(F.col("__in_tgt"), F.lit(False))
    same = F.col("s_name").eqNullSafe(F.col("t_name")) & F.col("s_seg").eqNullSafe(F.col("t_seg"))
    action = (F.when(in_src & ~in_tgt, "insert").when(in_src & in_tgt & ~same, "update")
              .when(in_src & in_tgt, "unchanged").otherwise("kept"))
    staged = merged.withColumn("action", action)

    # The largest existing key is one number; new keys continue after it.
    max_key = customers.agg(F.coalesce(F.max("customer_key"), F.lit(0))).first()[0]
    inserts = dense_ids(staged.filter(F.col("action") == "insert"), ["customer_id"], "customer_key",
                        start=int(max_key) + 1)
    rest = staged.filter(F.col("action") != "insert").withColumn("customer_key", F.col("t_key"))
    now = F.current_timestamp().cast(customers.schema["loaded_at"].dataType)
    take_src = F.col("action").isin("insert", "update", "unchanged")
    return (inserts.unionByName(rest)
            .select("customer_key", "customer_id",
                    F.when(take_src, F.col("s_name")).otherwise(F.col("t_name")).alias("customer_name"),
                    F.when(take_src, F.col("s_seg")).otherwise(F.col("t_seg")).cast("int").alias("segment_id"),
                    F.when(F.col("action").isin("insert", "update"), now).otherwise(F.col("t_loaded")).alias("loaded_at"),
                    "action"))


# Declared warehouse tables: (namespace, table, [(column, SQL type)]). Business
# IDs stay text: the feed's IDs are codes like 'AB-12345678', not integers.
WAREHOUSE_TABLES: list[tuple[str, str, list[tuple[str, str]]]] = [
    ("master", "Segments", [("SegmentID", "INT"), ("SegmentName", "VARCHAR(50)")]),
    ("master", "Customers", [("CustomerID", "STRING"), ("CustomerName", "VARCHAR(100)"), ("SegmentID", "INT")]),
    ("master", "ProductCategories", [("CategoryID", "INT"), ("CategoryName", "VARCHAR(50)")]),
    ("master", "ProductSubCategories", [("SubCategoryID", "INT"), ("SubCategoryName", "VARCHAR(50)"),
                                        ("CategoryID", "INT")]),
    ("master", "Products", [("ProductID", "STRING"), ("ProductName", "VARCHAR(100)"), ("SubCategoryID", "INT")]),
    ("master", "Regions", [("RegionID", "INT"), ("RegionName", "VARCHAR(50)")]),
    ("master", "Geographies", [("GeographyID", "INT"), ("Country", "VARCHAR(50)"), ("State", "VARCHAR(50)"),
                               ("City", "VARCHAR(50)"), ("PostalCode", "VARCHAR(20)"), ("RegionID", "INT")]),
    ("master", "Time", [("DateID", "INT"), ("OrderDate", "DATE"), ("ShipDate", "DATE")]),
    ("transaction", "Sales", [("OrderID", "STRING"), ("ProductID", "STRING"), ("CustomerID", "STRING"),
                              ("DateID", "INT"), ("GeographyID", "INT"), ("Sales", "DECIMAL(10,2)"),
                              ("Quantity", "INT"), ("Discount", "DECIMAL(5,2)"), ("Profit", "DECIMAL(10,2)")]),
]
NAMESPACES = ["master", "transaction", "staging"]


def create_warehouse(spark: SparkSession, prefix: str = "retail_dwh", location: str | None = None) -> None:
    """Creates `<prefix>_master`, `<prefix>_transaction`, `<prefix>_staging` and the nine tables.

    With `location`, each table lives at `<location>/<namespace>/<table>`, so a
    catalog that is recreated finds the tables' data where it was loaded.
    """
    for ns in NAMESPACES:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {prefix}_{ns}")
    for ns, table, cols in WAREHOUSE_TABLES:
        body = ", ".join(f"{c} {t}" for c, t in cols)
        where = f" LOCATION '{location.rstrip('/')}/{ns}/{table}'" if location else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {prefix}_{ns}.{table} ({body}) USING parquet{where}")


def _conform(df: DataFrame, columns: list[Column], declared: list[tuple[str, str]], distinct: bool) -> DataFrame:
    """The declared columns in their types, with `__problems`: each value that its column can't hold unchanged.

    A problem is (column_name, text_value, number_value), with the value as it came.
    """
    offered = df.select(*[c.alias(name) for c, (name, _) in zip(columns, declared, strict=True)])
    offered = offered.distinct() if distinct else offered
    values, problems = [], []
    for name, sql_type in declared:
        value = F.col(name)
        if sql_type.startswith("VARCHAR"):
            fits, cast = F.length(value) <= int(sql_type[len("VARCHAR("):-1]), value
        elif sql_type in ("STRING", "DATE"):
            fits, cast = F.lit(True), value
        else:
            cast = value.try_cast(sql_type.lower())
            fits = F.coalesce(cast.cast("double") == value.cast("double"), F.lit(False))
        text = sql_type.startswith("VARCHAR")
        problems.append(F.when(value.isNotNull() & ~fits, F.struct(
            F.lit(name).alias("column_name"), (value if text else F.lit(None)).cast("string").alias("text_value"),
            (F.lit(None) if text or sql_type in ("STRING", "DATE") else value).cast("double").alias("number_value"))))
        values.append(cast.alias(name))
    return offered.select(*values, F.array_compact(F.array(*problems)).alias("__problems"))


def conform_marts(marts: Marts, clean: DataFrame) -> dict[str, DataFrame]:
    """The rows offered to each declared table, with the `__problems` of each.

    Dimensions offer the distinct combinations of their declared columns, Sales every line.
    """
    hierarchy = category_hierarchy(marts.product, marts.product_category)
    fact = fact_sales(clean, marts.time, marts.geography, on="natural")
    sources = {
        "Segments": (marts.segment, [("SegmentID", F.col("segment_id")), ("SegmentName", F.col("segment_name"))]),
        "Customers": (marts.customer, [("CustomerID", F.col("customer_id")),
                                       ("CustomerName", F.col("customer_name")),
                                       ("SegmentID", F.col("segment_id"))]),
        "ProductCategories": (marts.product_category,
                              [("CategoryID", F.col("category_id")), ("CategoryName", F.col("category_name"))]),
        "ProductSubCategories": (hierarchy, [("SubCategoryID", F.col("sub_category_id")),
                                             ("SubCategoryName", F.col("sub_category_name")),
                                             ("CategoryID", F.col("category_id"))]),
        "Products": (marts.product, [("ProductID", F.col("product_id")), ("ProductName", F.col("product_name")),
                                     ("SubCategoryID", F.col("sub_category_id"))]),
        "Regions": (marts.region, [("RegionID", F.col("region_id")), ("RegionName", F.col("region_name"))]),
        "Geographies": (marts.geography, [("GeographyID", F.col("geography_id")), ("Country", F.col("country")),
                                          ("State", F.col("state")), ("City", F.col("city")),
                                          ("PostalCode", F.col("postal_code")), ("RegionID", F.col("region_id"))]),
        "Time": (marts.time, [("DateID", F.col("date_id")), ("OrderDate", F.col("order_date")),
                              ("ShipDate", F.col("ship_date"))]),
        "Sales": (fact, [("OrderID", F.col("order_id")), ("ProductID", F.col("product_id")),
                         ("CustomerID", F.col("customer_id")), ("DateID", F.col("date_id")),
                         ("GeographyID", F.col("geography_id")), ("Sales", F.col("sales")),
                         ("Quantity", F.col("quantity")), ("Discount", F.col("discount")),
                         ("Profit", F.col("profit"))]),
    }
    declared = {t: cols for _, t, cols in WAREHOUSE_TABLES}
    return {t: _conform(df, [c for _, c in m], declared[t], distinct=t != "Sales") for t, (df, m) in sources.items()}


def load_rejects(offered: dict[str, DataFrame]) -> DataFrame:
    """One row per set-aside row and failing column; `problem_no` counts a row's failing columns from 0.

    `key_value` is the row's primary key, which each table declares first.
    """
    parts = [df.select(F.lit(table).alias("table_name"), F.col(df.columns[0]).cast("string").alias("key_value"),
                       F.posexplode("__problems").alias("problem_no", "__p"))
             .select("table_name", "__p.column_name", "key_value", "__p.text_value", "__p.number_value", "problem_no")
             for table, df in offered.items()]
    return reduce(DataFrame.unionByName, parts)


def load_warehouse(spark: SparkSession, marts: Marts, clean: DataFrame,
                   prefix: str = "retail_dwh", location: str | None = None) -> DataFrame:
    """Loads conformed marts into the declared tables, overwriting, and sets misfits aside.

    Returns one row per table: loaded and rejected row counts. A row with a
    value that its column can't hold unchanged goes to
    `<prefix>_staging.load_rejects` instead, once for each such column.
    """
    create_warehouse(spark, prefix, location)
    offered = {table: materialize(df) for table, df in conform_marts(marts, clean).items()}
    for ns, table, _ in WAREHOUSE_TABLES:
        (offered[table].filter(F.size("__problems") == 0).drop("__problems")
         .write.insertInto(f"{prefix}_{ns}.{table}", overwrite=True))
    writer = load_rejects(offered).write.mode("overwrite")
    if location:
        writer = writer.option("path", f"{location.rstrip('/')}/staging/load_rejects")
    writer.saveAsTable(f"{prefix}_staging.load_rejects")
    loaded = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("loaded_rows")).select(F.lit(table).alias("table_name"), "loaded_rows")
        for table, df in warehouse_tables(spark, prefix).items()])
    rejected = (spark.table(f"{prefix}_staging.load_rejects").filter("problem_no = 0")
                .groupBy("table_name").agg(F.count(F.lit(1)).alias("rejected_rows")))
    return (loaded.join(rejected, "table_name", "left")
            .select("table_name", "loaded_rows", F.coalesce("rejected_rows", F.lit(0)).cast("bigint").alias("rejected_rows")))


def warehouse_tables(spark: SparkSession, prefix: str = "retail_dwh") -> dict[str, DataFrame]:
    return {table: spark.table(f"{prefix}_{ns}.{table}") for ns, table, _ in WAREHOUSE_TABLES}


FOREIGN_KEYS = [("Customers", "SegmentID", "Segments"), ("Products", "SubCategoryID", "ProductSubCategories"),
                ("ProductSubCategories", "CategoryID", "ProductCategories"), ("Geographies", "RegionID", "Regions"),
                ("Sales", "ProductID", "Products"), ("Sales", "CustomerID", "Customers"),
                ("Sales", "DateID", "Time"), ("Sales", "GeographyID", "Geographies")]
"""(table, column, parent table): the column refers to the parent's primary key, which has the same name."""


def warehouse_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL and repeated primary keys of the nine tables, and references without a parent row."""
    keys = [key_audit([(table, df, df.columns[0])])
            .select("table_name", F.lit(df.columns[0]).alias("column_name"), "problem", "key_value", "row_count")
            for table, df in tables.items()]
    orphans = orphan_audit([(table, tables[table], column, tables[parent], column) for table, column, parent in FOREIGN_KEYS])
    return reduce(DataFrame.unionByName, keys).unionByName(orphans.select(
        F.col("child_table").alias("table_name"), F.col("child_column").alias("column_name"), F.lit("orphan").alias("problem"),
        F.col("value").alias("key_value"), F.col("orphan_rows").alias("row_count")))
