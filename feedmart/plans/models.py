"""Model queries over the cleaned archived feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators import cleansing, models
from feedmart.session import materialize
from feedmart.sources import tables


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(cleansing.clean_basic(tables.order_lines(spark, data_dir)))


def profit_margin_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the least-squares line of profit margin against discount."""
    return models.profit_margin_model(cleansing.clean_basic(tables.order_lines(spark, data_dir)))


def negative_profit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss probability of every line from a logistic regression, with the held-out AUC."""
    scored, auc = models.negative_profit_classifier(_lines(spark, data_dir))
    return scored.withColumn("holdout_auc", F.lit(float(auc)))


def line_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust z-score of every line against its product's and customer's lines."""
    return models.line_anomaly_scores(_lines(spark, data_dir))


def missing_segment_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed segment for every line whose segment is missing."""
    return models.missing_segment_imputation(_lines(spark, data_dir))


def monthly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next quarter's monthly sales per region from trend and seasonality."""
    return models.monthly_sales_forecast(_lines(spark, data_dir))


def customer_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behavioural customer clusters from k-means."""
    return models.customer_kmeans_segments(_lines(spark, data_dir))


def postal_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired postal codes for lines whose code lost a leading zero or is junk."""
    return models.postal_code_repair(_lines(spark, data_dir))
