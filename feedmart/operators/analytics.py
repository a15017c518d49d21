"""Sales analytics over cleaned feed lines (`clean_basic` output).

Each function is one or two partially aggregated shuffles. Windows are only
used after the data has been reduced to one row per customer-month or per
group, or with a per-group limit that Spark applies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.parse import month_start
from feedmart.operators.sequence import global_rank, ntile_from_rank
from feedmart.session import materialize


def monthly_sales_by_region(lines: DataFrame) -> DataFrame:
    return (lines.filter(F.col("order_date").isNotNull())
            .groupBy("region", month_start("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
                 F.sum("sales").alias("sales"), F.sum("profit").alias("profit"),
                 F.sum("quantity").alias("quantity")))


def category_sales_rollup(lines: DataFrame) -> DataFrame:
    """Per year: (category, sub_category) rows, category subtotals and the year total.

    `rollup` computes all three levels from one partial aggregation; the
    grouping id tells a subtotal from a NULL category.
    """
    r = (lines.filter(F.col("order_date").isNotNull())
         .withColumn("year", F.year("order_date"))
         .rollup("year", "category", "sub_category")
         .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"),
              F.sum("profit").alias("profit"), F.grouping_id().alias("__gid")))
    level = F.when(F.col("__gid") == 0, 2).when(F.col("__gid") == 1, 1).otherwise(0)
    return (r.filter(F.col("__gid") < 7)
            .select(F.col("year").cast("int").alias("year"), level.cast("int").alias("level"),
                    "category", "sub_category", "lines", "sales", "profit"))


def top_customers_by_segment(lines: DataFrame, k: int = 10) -> DataFrame:
    """Top `k` customers by sales per segment (ties by customer_id).

    `row_number() <= k` is planned as a per-group limit before the shuffle, so
    a segment holding most customers still sends only `k` rows per map task.
    """
    per = (lines.filter(F.col("customer_id").isNotNull())
           .groupBy("segment", "customer_id")
           .agg(F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("lines")))
    w = Window.partitionBy("segment").orderBy(F.coalesce(F.col("sales"), F.lit(0.0)).desc(),
                                              F.col("customer_id").asc())
    return (per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("segment", "customer_id", F.col("rank").cast("int"), "sales", "lines"))


def order_totals(lines: DataFrame) -> DataFrame:
    return (lines.filter(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("customer_id").alias("customers"),
                 F.min("order_date").alias("first_order_date"), F.max("ship_date").alias("last_ship_date"),
                 F.sum("sales").alias("sales"), F.sum("profit").alias("profit"),
                 F.sum("quantity").alias("quantity"), F.max("discount").alias("max_discount")))


def ship_lag_by_mode(lines: DataFrame) -> DataFrame:
    lag = F.datediff("ship_date", "order_date")
    return (lines.filter(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
            .withColumn("__lag", lag)
            .groupBy("ship_mode")
            .agg(F.count(F.lit(1)).alias("lines"), F.avg("__lag").alias("avg_lag_days"),
                 F.min("__lag").cast("int").alias("min_lag_days"),
                 F.max("__lag").cast("int").alias("max_lag_days"),
                 F.count_if(F.col("__lag") < 0).alias("early_lines")))


def discount_band(c) -> "F.Column":
    return (F.when(c.isNull(), "missing").when((c < 0) | (c > 1), "out_of_range")
            .when(c == 0, "none").when(c <= 0.2, "low").when(c <= 0.4, "mid").otherwise("high"))


def discount_band_profit(lines: DataFrame) -> DataFrame:
    agg = (lines.groupBy(discount_band(F.col("discount")).alias("band"))
           .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"),
                F.sum("profit").alias("profit"), F.count_if(F.col("profit") < 0).alias("loss_lines")))
    margin = F.when(F.col("sales").isNull() | (F.col("sales") == 0), F.lit(None)) \
        .otherwise(F.col("profit") / F.col("sales"))
    return agg.withColumn("margin", margin.cast("double"))


def customer_order_history(lines: DataFrame) -> DataFrame:
    return (lines.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
                 F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
                 F.sum("sales").alias("sales"), F.count_distinct("customer_name").alias("names")))


def _months_between(later, earlier):
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def monthly_cohort_retention(lines: DataFrame) -> DataFrame:
    """Customers of each first-order-month cohort active in each later month.

    Lines are first reduced to distinct (customer, month) pairs, so every later
    step works on at most one row per customer and month.
    """
    cm = (lines.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
          .select("customer_id", month_start("order_date").alias("month")).distinct())
    cohorts = cm.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (cm.join(cohorts, "customer_id")
              .groupBy("cohort_month", _months_between(F.col("month"), F.col("cohort_month")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return active.join(sizes, "cohort_month").select("cohort_month", "months_since", "active_customers",
                                                     "cohort_size")


def running_customer_sales(lines: DataFrame) -> DataFrame:
    per = (lines.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
           .groupBy("customer_id", month_start("order_date").alias("month"))
           .agg(F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales")))
    w = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("running_sales", F.sum("sales").over(w))


def product_pair_counts(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Pairs of different products bought together in at least `min_orders` orders.

    A pair can only reach the threshold if both products do, so products in
    fewer orders are removed first (an exact pruning); the remaining
    (order, product) sets are then self-joined on order_id with product_a <
    product_b and the pairs counted with a partial aggregation.
    """
    op = (lines.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
          .select("order_id", "product_id").distinct())
    frequent = (op.groupBy("product_id").agg(F.count(F.lit(1)).alias("__n"))
                .filter(F.col("__n") >= min_orders).select("product_id"))
    op = op.join(frequent, "product_id", "left_semi")
    a = op.select("order_id", F.col("product_id").alias("product_a"))
    b = op.select("order_id", F.col("product_id").alias("product_b"))
    return (a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
            .filter(F.col("orders") >= min_orders))


def yoy_subcategory_growth(lines: DataFrame) -> DataFrame:
    per = (lines.filter(F.col("order_date").isNotNull())
           .groupBy("sub_category", F.year("order_date").alias("year"))
           .agg(F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales")))
    prev = per.select(F.col("sub_category").alias("__sc"), (F.col("year") + 1).alias("__y"),
                      F.col("sales").alias("prev_sales"))
    cond = per["sub_category"].eqNullSafe(prev["__sc"]) & (per["year"] == prev["__y"])
    growth = F.when(F.col("prev_sales").isNull() | (F.col("prev_sales") == 0), F.lit(None)) \
        .otherwise((F.col("sales") - F.col("prev_sales")) / F.col("prev_sales"))
    return (per.join(prev, cond, "left")
            .select("sub_category", F.col("year").cast("int"), "sales", "prev_sales",
                    growth.cast("double").alias("growth")))


def customer_rfm_scores(lines: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer.

    Each score ranks all customers with a distributed sort (no single-task
    window) and maps the rank to a quintile exactly as `ntile(5)` would.
    """
    dated = lines.filter(F.col("customer_id").isNotNull())
    per = (dated.groupBy("customer_id")
           .agg(F.max("order_date").alias("__last"), F.count_distinct("order_id").alias("frequency"),
                F.coalesce(F.sum("sales"), F.lit(0.0)).alias("monetary"))
           .filter(F.col("__last").isNotNull()))
    # The latest order date of all lines is one value, the reference point of recency.
    latest = lines.agg(F.max("order_date")).first()[0]
    per = materialize(per.select("customer_id", F.datediff(F.lit(latest), F.col("__last")).cast("int").alias("recency_days"),
                                 "frequency", "monetary"))
    n = per.count()
    out = per
    for score, order in (("r_score", [F.col("recency_days").asc(), F.col("customer_id").asc()]),
                         ("f_score", [F.col("frequency").desc(), F.col("customer_id").asc()]),
                         ("m_score", [F.col("monetary").desc(), F.col("customer_id").asc()])):
        ranked = global_rank(out, order, "__rank")
        out = ranked.withColumn(score, (F.lit(6) - ntile_from_rank(F.col("__rank"), n, 5)).cast("int")).drop("__rank")
    return out.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")
