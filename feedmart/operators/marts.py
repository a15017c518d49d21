"""Dimensional marts built from strictly cleaned feed rows.

Every dimension is a distinct projection of the cleaned rows; its generated
keys number distinct values densely from 1 in order of first appearance,
where first appearance is the smallest (file_name, row_pos) holding the value.
Keys are computed with `first_appearance_key`, which never routes all values
through one task, and attached with null-safe joins. Joins against small
derived tables are left to adaptive execution, which broadcasts a side only
when its measured size is below the broadcast threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.operators.sequence import attach_key, first_appearance_key
from feedmart.schema import MART_NAMES
from feedmart.session import materialize


CUSTOMER_COLS = ["customer_id", "customer_name", "segment"]
PRODUCT_COLS = ["product_id", "product_name", "sub_category", "category"]
GEOGRAPHY_COLS = ["country", "state", "city", "postal_code", "region"]
TIME_COLS = ["order_date", "ship_date"]


def members(clean: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct `cols` of the cleaned rows, each with the `__ord` of its first row.

    A dimension needs no more of the rows, whatever it numbers, so this one
    aggregation is computed once in place of several passes over the feed.
    """
    return materialize(clean.groupBy(*cols).agg(F.min("__ord").alias("__ord")))


def dim_customer(clean: DataFrame) -> DataFrame:
    keys = first_appearance_key(clean, ["segment"], "segment_id")
    return attach_key(clean.select(*CUSTOMER_COLS).distinct(), keys, ["segment"], "segment_id")


def dim_product(clean: DataFrame) -> DataFrame:
    keys = first_appearance_key(clean, ["sub_category"], "sub_category_id")
    return attach_key(clean.select(*PRODUCT_COLS).distinct(), keys, ["sub_category"], "sub_category_id")


def dim_geography(clean: DataFrame) -> DataFrame:
    """Keyed by (country, state, postal_code): two cities sharing a code share the id."""
    triple = ["country", "state", "postal_code"]
    geo_keys = first_appearance_key(clean, triple, "geography_id", nulls_get_zero=False)
    region_keys = first_appearance_key(clean, ["region"], "region_id")
    d = attach_key(clean.select(*GEOGRAPHY_COLS).distinct(), geo_keys, triple, "geography_id", missing=None)
    return attach_key(d, region_keys, ["region"], "region_id")


def dim_time(clean: DataFrame) -> DataFrame:
    """Distinct (order_date, ship_date) pairs; a pair with NULL parts gets an ordinary id."""
    return first_appearance_key(clean, TIME_COLS, "date_id", nulls_get_zero=False)


def dim_segment(customer: DataFrame) -> DataFrame:
    return customer.select("segment_id", F.col("segment").alias("segment_name")).distinct()


def dim_product_category(clean: DataFrame, product: DataFrame) -> DataFrame:
    keys = first_appearance_key(clean, ["category"], "category_id")
    pairs = product.select("sub_category_id", "category").distinct()
    return (attach_key(pairs, keys, ["category"], "category_id")
            .withColumn("category_name", F.col("category")))


def dim_region(geography: DataFrame) -> DataFrame:
    return geography.select(F.col("region").alias("region_name"), "region_id").distinct()


FACT_COLS = ["file_name", "row_pos", "order_id", "product_id", "customer_id", "order_date",
             "ship_date", "sales", "quantity", "discount", "profit", "postal_code"]


def fact_sales(clean: DataFrame, time: DataFrame, geography: DataFrame,
               on: str = "postal") -> DataFrame:
    """Line-grain sales fact with date_id and geography_id.

    With on='postal' the geography key is joined on postal code alone, so a
    line repeats once per geography row sharing its code (totals inflate
    where a code belongs to several towns). With on='natural' it is joined on
    (country, state, postal_code), null-safely, which keeps one row per line.
    """
    f = attach_key(clean.select(*FACT_COLS, "country", "state"), time,
                   ["order_date", "ship_date"], "date_id", missing=None)
    if on == "postal":
        g = geography.select(F.col("postal_code").alias("__pc"), "geography_id")
        out = f.join(g, f["postal_code"] == g["__pc"], "left").drop("__pc")
    elif on == "natural":
        g = geography.select("country", "state", "postal_code", "geography_id").distinct()
        out = attach_key(f, g, ["country", "state", "postal_code"], "geography_id", missing=None)
    else:
        raise ValueError(f"unknown geography join {on!r}")
    return out.select(*FACT_COLS, "date_id", "geography_id")


@dataclass
class Marts:
    customer: DataFrame
    product: DataFrame
    geography: DataFrame
    time: DataFrame
    segment: DataFrame
    product_category: DataFrame
    region: DataFrame
    fact: DataFrame

    def named(self) -> list[tuple[str, DataFrame, str]]:
        """(mart name, table, primary key) in statistics order."""
        tables = [self.customer, self.product, self.geography, self.time, self.segment,
                  self.product_category, self.region, self.fact]
        keys = ["customer_id", "product_id", "geography_id", "date_id", "segment_id",
                "category_id", "region_id", "order_id"]
        return list(zip(MART_NAMES, tables, keys))


def build_marts(clean: DataFrame) -> Marts:
    """All marts of cleaned rows that carry `__ord`; the rows are read once for each dimension and for the fact."""
    products = members(clean, PRODUCT_COLS)
    customer, product = dim_customer(members(clean, CUSTOMER_COLS)), dim_product(products)
    geography, time = dim_geography(members(clean, GEOGRAPHY_COLS)), dim_time(members(clean, TIME_COLS))
    return Marts(
        customer=customer, product=product, geography=geography, time=time,
        segment=dim_segment(customer),
        product_category=dim_product_category(products, product),
        region=dim_region(geography),
        fact=fact_sales(clean, time, geography),
    )


def mart_stats(marts: Marts) -> DataFrame:
    """Row count and distinct primary-key count per mart (NULL counts as a value).

    distinct_date_id_count is filled for the fact only. Each mart contributes
    one partially aggregated row; the eight rows are unioned.
    """
    parts = []
    for name, df, key in marts.named():
        date_ids = (F.count_distinct(F.struct("date_id")) if name == "Sales_Fact"
                    else F.lit(None).cast("bigint"))
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                            F.count_distinct(F.struct(key)).alias("distinct_key_count"),
                            date_ids.alias("distinct_date_id_count"))
                     .select(F.lit(name).alias("mart_name"), "row_count", "distinct_key_count",
                             "distinct_date_id_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def category_hierarchy(product: DataFrame, product_category: DataFrame) -> DataFrame:
    """Sub-category table pointing to category keys, as the warehouse declares it."""
    sub = product.select("sub_category_id", "sub_category", "category").distinct()
    pc = product_category.select(F.col("sub_category_id").alias("__sid"),
                                 F.col("category").alias("__cat"), "category_id")
    cond = (sub["sub_category_id"] == pc["__sid"]) & sub["category"].eqNullSafe(pc["__cat"])
    return (sub.join(pc, cond, "left")
            .select("sub_category_id", F.col("sub_category").alias("sub_category_name"),
                    "category_id"))


def sub_category_conflicts(clean: DataFrame) -> DataFrame:
    """Sub-categories filed under two or more categories, with the categories and product count."""
    base = clean.filter(F.col("sub_category").isNotNull() & F.col("category").isNotNull())
    cats = (base.select("sub_category", "category").distinct()
            .groupBy("sub_category")
            .agg(F.count(F.lit(1)).alias("__n"), F.array_sort(F.collect_list("category")).alias("categories"))
            .filter(F.col("__n") > 1))
    products = (base.filter(F.col("product_id").isNotNull())
                .select("sub_category", "product_id").distinct()
                .groupBy("sub_category").agg(F.count(F.lit(1)).alias("product_count")))
    return (cats.join(products, "sub_category", "left")
            .select("sub_category", "categories",
                    F.coalesce(F.col("product_count"), F.lit(0)).cast("bigint").alias("product_count")))


def fact_fanout_orders(clean: DataFrame, fact: DataFrame) -> DataFrame:
    """Orders whose fact rows outnumber their cleaned lines, with sales before and after."""
    before = clean.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"),
                                          F.sum("sales").alias("sales_before"))
    after = fact.groupBy("order_id").agg(F.count(F.lit(1)).alias("fact_rows"),
                                        F.sum("sales").alias("sales_after"))
    a = after.select(F.col("order_id").alias("__oid"), "fact_rows", "sales_after")
    return (before.join(a, before["order_id"].eqNullSafe(a["__oid"]), "inner")
            .filter(F.col("fact_rows") > F.col("lines"))
            .select("order_id", "lines", "fact_rows", "sales_before", "sales_after"))


def key_audit(tables: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """NULL or repeated primary-key values: (table_name, key_value, problem, row_count).

    key_value is text so that keys of any type share one column.
    """
    parts = []
    for table, df, key in tables:
        counts = df.groupBy(F.col(key).alias("__k")).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counts.filter(F.col("__k").isNull() | (F.col("row_count") > 1))
                     .select(F.lit(table).alias("table_name"),
                             F.col("__k").cast("string").alias("key_value"),
                             F.when(F.col("__k").isNull(), "null").otherwise("repeated").alias("problem"),
                             "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_audit(refs: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Non-NULL references with no parent row: (child_table, child_column, value, orphan_rows).

    Children are pre-aggregated per value before the anti join, so a hot value
    crosses the shuffle as one row.
    """
    parts = []
    for child_name, child, col, parent, pcol in refs:
        counts = (child.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("__v"))
                  .agg(F.count(F.lit(1)).alias("orphan_rows")))
        keys = parent.select(F.col(pcol).alias("__p")).filter(F.col("__p").isNotNull()).distinct()
        orphans = counts.join(keys, counts["__v"] == keys["__p"], "left_anti")
        parts.append(orphans.select(F.lit(child_name).alias("child_table"),
                                    F.lit(col).alias("child_column"),
                                    F.col("__v").cast("string").alias("value"), "orphan_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mart_key_audit(marts: Marts, hierarchy: DataFrame) -> DataFrame:
    return key_audit([
        ("Customers", marts.customer, "customer_id"),
        ("Products", marts.product, "product_id"),
        ("ProductSubCategories", hierarchy, "sub_category_id"),
        ("ProductCategories", marts.product_category, "category_id"),
        ("Geographies", marts.geography, "geography_id"),
        ("Regions", marts.region, "region_id"),
        ("Segments", marts.segment, "segment_id"),
        ("Time", marts.time, "date_id"),
        ("Sales", marts.fact, "order_id"),
    ])


def mart_foreign_key_audit(marts: Marts, hierarchy: DataFrame) -> DataFrame:
    return orphan_audit([
        ("fact_sales", marts.fact, "customer_id", marts.customer, "customer_id"),
        ("fact_sales", marts.fact, "product_id", marts.product, "product_id"),
        ("fact_sales", marts.fact, "date_id", marts.time, "date_id"),
        ("fact_sales", marts.fact, "geography_id", marts.geography, "geography_id"),
        ("dim_customer", marts.customer, "segment_id", marts.segment, "segment_id"),
        ("category_hierarchy", hierarchy, "category_id", marts.product_category, "category_id"),
        ("dim_geography", marts.geography, "region_id", marts.region, "region_id"),
    ])
