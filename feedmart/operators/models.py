"""Models over cleaned feed lines: margin trends, loss prediction, anomalies,
segment imputation, sales forecasts, customer clusters and postal-code repair.

Statistics that have closed forms (least squares lines, medians, modes) are
computed as grouped aggregations, which combine partially on every task.
Iterative fits (logistic regression, k-means) use Spark ML, which trains on
the partitioned data with tree aggregation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.parse import month_start
from feedmart.operators.cleansing import keep_valid_postal_code


def _ols(x: Column, y: Column) -> list[Column]:
    """Sums needed for a least-squares line of y on x."""
    return [F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
            F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"), F.sum(y * y).alias("syy")]


def _fit(df: DataFrame) -> DataFrame:
    """Slope, intercept and R² from the sums of `_ols`."""
    vxx = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n")
    vxy = F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")
    vyy = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    eps = F.lit(1e-12)
    slope = F.when(F.abs(vxx) > eps * F.greatest(F.lit(1.0), F.col("sxx")), vxy / vxx)
    intercept = F.when(slope.isNotNull(), (F.col("sy") - slope * F.col("sx")) / F.col("n"))
    r2 = F.when(slope.isNotNull() & (F.abs(vyy) > eps * F.greatest(F.lit(1.0), F.col("syy"))),
                vxy * vxy / (vxx * vyy))
    return df.withColumn("slope", slope).withColumn("intercept", intercept).withColumn("r2", r2)


def profit_margin_model(lines: DataFrame) -> DataFrame:
    """Per category, the least-squares line margin = intercept + slope * discount.

    Training lines have sales above 0, a profit and a discount within 0..1.
    One grouped aggregation per category with Spark's regression aggregates,
    which keep running central moments (numerically stable, mergeable).
    """
    train = lines.filter((F.col("sales") > 0) & F.col("profit").isNotNull()
                         & (F.col("discount") >= 0) & (F.col("discount") <= 1))
    x, y = F.col("discount"), F.col("profit") / F.col("sales")
    fit = train.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.regr_intercept(y, x).alias("__b"), F.regr_slope(y, x).alias("__a"),
        F.regr_r2(y, x).alias("__r2"), F.var_pop(x).alias("__vx"), F.var_pop(y).alias("__vy"))
    flat_x = F.col("__vx") == 0
    return fit.select("category", "n",
                      F.when(~flat_x, F.col("__b")).alias("intercept"),
                      F.when(~flat_x, F.col("__a")).alias("slope"),
                      F.when(~flat_x & (F.col("__vy") > 0), F.col("__r2")).alias("r2"))


LOSS_FEATURES = ["category", "segment", "region", "ship_mode"]


def _split(df: DataFrame, holdout_pct: int = 20) -> Column:
    """A repeatable split by row identity: TRUE for the held-out part."""
    return F.pmod(F.xxhash64("file_name", "row_pos"), F.lit(100)) < holdout_pct


def negative_profit_classifier(lines: DataFrame, holdout_pct: int = 20) -> tuple[DataFrame, float]:
    """Logistic regression predicting a loss (profit < 0) from discount and line attributes.

    Trains on lines with a known profit outside the held-out part and scores
    every line. Returns the scored lines and the held-out area under the ROC
    curve.
    """
    # Losses rise steeply with the discount, so its tenth-step band is a feature besides its value.
    cats = LOSS_FEATURES + ["discount_band"]
    data = (lines.withColumn("label", (F.col("profit") < 0).cast("double"))
            .withColumns({c: F.coalesce(F.col(c), F.lit("(missing)")) for c in LOSS_FEATURES})
            .withColumn("discount_f", F.coalesce(F.col("discount"), F.lit(0.0)))
            .withColumn("discount_sq", F.col("discount_f") * F.col("discount_f"))
            .withColumn("discount_band", F.coalesce(F.round(F.col("discount"), 1).cast("string"), F.lit("(missing)")))
            .withColumn("__holdout", _split(lines, holdout_pct)))
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in cats],
                                outputCols=[f"{c}_oh" for c in cats], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=["discount_f", "discount_sq"] + [f"{c}_oh" for c in cats],
                                  outputCol="features"))
    stages.append(LogisticRegression(maxIter=50, regParam=0.001))
    known = data.filter(F.col("profit").isNotNull())
    model = Pipeline(stages=stages).fit(known.filter(~F.col("__holdout")))
    held = model.transform(known.filter(F.col("__holdout")))
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(held)
    scored = model.transform(data).select(
        "file_name", "row_pos", F.col("profit"),
        vector_to_array("probability")[1].alias("loss_probability"),
        F.col("prediction").cast("int").alias("predicted_loss"), "__holdout")
    return scored.withColumnRenamed("__holdout", "held_out"), auc


ANOMALY_MEASURES = ["sales", "quantity", "discount", "profit"]


PRIOR_LINES = 10


def line_anomaly_scores(lines: DataFrame) -> DataFrame:
    """Robust z-scores of each line's measures against its product's and customer's lines.

    For every measure, the median and the median absolute deviation (MAD)
    are taken per product and per customer with `percentile_approx`, a
    mergeable sketch. A line's score is its largest |x - median| / (1.4826 *
    spread) over measures and both groupings; lines are ranked by score. The
    spread is the group's MAD, averaged with the mean deviation of all lines
    as if that came from `PRIOR_LINES` more of its lines. So a small or uniform
    group gives moderate scores, and none is infinite.
    """
    parts = []
    for key in ("product_id", "customer_id"):
        med = lines.groupBy(key).agg(*[F.percentile_approx(m, 0.5, 1000).alias(f"__med_{m}") for m in ANOMALY_MEASURES])
        dev = lines.join(med, key, "left").select("file_name", "row_pos", key, *[
            F.abs(F.col(m) - F.col(f"__med_{m}")).alias(f"__dev_{m}") for m in ANOMALY_MEASURES])
        overall = dev.agg(*[F.avg(f"__dev_{m}").alias(f"__all_{m}") for m in ANOMALY_MEASURES])  # one row
        mad = dev.groupBy(key).agg(F.count(F.lit(1)).alias("__n"), *[
            F.percentile_approx(f"__dev_{m}", 0.5, 1000).alias(f"__mad_{m}") for m in ANOMALY_MEASURES])
        spread = {m: (F.col("__n") * F.col(f"__mad_{m}") + PRIOR_LINES * F.col(f"__all_{m}")) / (F.col("__n") + PRIOR_LINES)
                  for m in ANOMALY_MEASURES}
        parts.append(dev.join(mad, key, "left").crossJoin(F.broadcast(overall)).select("file_name", "row_pos", F.greatest(*[
            F.when(F.col(f"__dev_{m}") > 0, F.col(f"__dev_{m}") / (1.4826 * spread[m])).otherwise(F.lit(0.0))
            for m in ANOMALY_MEASURES]).alias(f"score_{key.split('_')[0]}")))
    both = parts[0].join(parts[1], ["file_name", "row_pos"])
    score = F.greatest(F.coalesce("score_product", F.lit(0.0)), F.coalesce("score_customer", F.lit(0.0)))
    return both.select("file_name", "row_pos", "score_product", "score_customer", score.alias("score"))


CATEGORY_BUCKETS = 16


def customer_features(lines: DataFrame) -> tuple[DataFrame, list[str]]:
    """Per customer: orders, lines, sales, average discount and share of sales per category.

    Categories are dealt to a fixed number of features by a hash, so every
    sale counts, however many categories there are, and none are collected.
    """
    bucket = F.pmod(F.xxhash64("category"), F.lit(CATEGORY_BUCKETS))
    sales = F.coalesce(F.col("sales"), F.lit(0.0))
    names = [f"__cat{i}" for i in range(CATEGORY_BUCKETS)]
    share = [F.sum(F.when(F.col("category").isNotNull() & (bucket == i), sales).otherwise(0.0)).alias(name)
             for i, name in enumerate(names)]
    per = (lines.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
                F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"),
                F.coalesce(F.avg("discount"), F.lit(0.0)).alias("avg_discount"), *share))
    total = F.greatest(F.col("sales"), F.lit(1e-9))
    return (per.withColumns({name: F.col(name) / total for name in names}),
            ["orders", "lines", "sales", "avg_discount", *names])


def customer_kmeans_segments(lines: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Behavioural clusters of customers: k-means on standardised features."""
    feats, cols = customer_features(lines)
    vec = VectorAssembler(inputCols=cols, outputCol="__raw").transform(feats)
    scaled = StandardScaler(inputCol="__raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select("customer_id", F.col("cluster").cast("int"), "orders", "lines",
                                          "sales", "avg_discount")


def missing_segment_imputation(lines: DataFrame) -> DataFrame:
    """Fills lines with a missing segment.

    A customer's own most frequent known segment is used when there is one
    (method 'customer_mode'); otherwise a multinomial logistic regression on
    the customer's buying behaviour, trained on customers with a known
    segment, predicts it (method 'behaviour_model').
    """
    known = lines.filter(F.col("segment").isNotNull() & F.col("customer_id").isNotNull())
    counts = known.groupBy("customer_id", "segment").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy("customer_id").orderBy(F.col("__n").desc(), F.col("segment"))
    mode = (counts.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") == 1)
            .select("customer_id", F.col("segment").alias("__mode")))
    feats, cols = customer_features(lines)
    labelled = feats.join(mode, "customer_id")
    stages = [StringIndexer(inputCol="__mode", outputCol="label"),
              VectorAssembler(inputCols=cols, outputCol="__raw"),
              StandardScaler(inputCol="__raw", outputCol="features", withMean=True, withStd=True),
              LogisticRegression(maxIter=50, regParam=0.01, family="multinomial")]
    model = Pipeline(stages=stages).fit(labelled)
    labels = model.stages[0].labels
    predicted = model.transform(feats).select(
        "customer_id", F.element_at(F.array(*[F.lit(x) for x in labels]),
                                    (F.col("prediction") + 1).cast("int")).alias("__pred"))
    missing = lines.filter(F.col("segment").isNull())
    return (missing.join(mode, "customer_id", "left").join(predicted, "customer_id", "left")
            .select("file_name", "row_pos", "customer_id",
                    F.coalesce(F.col("__mode"), F.col("__pred")).alias("imputed_segment"),
                    F.when(F.col("__mode").isNotNull(), "customer_mode")
                    .when(F.col("__pred").isNotNull(), "behaviour_model").alias("method")))


def monthly_sales_forecast(lines: DataFrame, horizon: int = 3) -> DataFrame:
    """Next `horizon` months of sales per region: a least-squares trend times a month-of-year index.

    History is aggregated to one row per (region, month) first; the trend and
    seasonal index are then grouped aggregations over those few rows.
    """
    monthly = (lines.filter(F.col("order_date").isNotNull())
               .groupBy("region", month_start("order_date").alias("month"))
               .agg(F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales")))
    t = (F.year("month") * 12 + F.month("month")).cast("double")
    monthly = monthly.withColumn("t", t)
    trend = _fit(monthly.groupBy("region").agg(*_ols(F.col("t"), F.col("sales")),
                                               F.max("month").alias("last_month")))
    fitted = monthly.join(trend.select("region", "slope", "intercept"), "region").withColumn(
        "__fit", F.coalesce(F.col("intercept") + F.col("slope") * F.col("t"), F.col("sales")))
    season = (fitted.filter(F.col("__fit") > 0).groupBy("region", F.month("month").alias("moy"))
              .agg(F.avg(F.col("sales") / F.col("__fit")).alias("season")))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    future = trend.select("region", "slope", "intercept", "sy", "n", "last_month", steps) \
        .withColumn("month", F.add_months("last_month", F.col("step")))
    ft = (F.year("month") * 12 + F.month("month")).cast("double")
    base = F.coalesce(F.col("intercept") + F.col("slope") * ft, F.col("sy") / F.col("n"))
    return (future.join(season, (future["region"].eqNullSafe(season["region"]))
                        & (F.month(future["month"]) == season["moy"]), "left")
            .select(future["region"], "month",
                    F.greatest(F.lit(0.0), base * F.coalesce(F.col("season"), F.lit(1.0))).alias("forecast_sales")))


def postal_code_repair(lines: DataFrame) -> DataFrame:
    """Repairs postal codes that lost a leading zero or hold junk.

    Valid codes seen per (city, state) are counted; a four-digit code is
    zero-padded when the padded code is seen there ('zero_pad'); other
    invalid codes take the most frequent valid code of the city and state
    ('city_state'). Codes that cannot be inferred stay unrepaired.
    """
    valid = keep_valid_postal_code(lines)
    seen = valid.groupBy("city", "state", "postal_code").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy("city", "state").orderBy(F.col("__n").desc(), F.col("postal_code"))
    best = (seen.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") == 1)
            .select("city", "state", F.col("postal_code").alias("__best")))
    bad = lines.filter(~F.coalesce(F.col("postal_code").rlike(r"^[0-9]{5}(-[0-9]{4})?\z"), F.lit(False)))
    padded = F.when(F.col("postal_code").rlike(r"^[0-9]{4}\z"), F.concat(F.lit("0"), F.col("postal_code")))
    pad_seen = seen.select("city", "state", F.col("postal_code").alias("__padded"), F.lit(True).alias("__pad_ok"))
    out = (bad.withColumn("__padded", padded)
           .join(pad_seen, ["city", "state", "__padded"], "left")
           .join(best, ["city", "state"], "left"))
    repaired = F.when(F.col("__pad_ok"), F.col("__padded")).otherwise(F.col("__best"))
    method = F.when(F.col("__pad_ok"), "zero_pad").when(F.col("__best").isNotNull(), "city_state")
    return out.select("file_name", "row_pos", "city", "state", "postal_code",
                      repaired.alias("repaired_postal_code"), method.alias("method"))
