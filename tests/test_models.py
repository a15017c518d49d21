"""Model queries: exact fit against SQL, held-out accuracy and laws for the others."""

from __future__ import annotations

import duckdb

from feedmart.operators.models import line_anomaly_scores
from feedmart.plans import models, models_sql
from tests.oracle import assert_same


def test_profit_margin_model_matches_reference_sql(spark, sf01):
    assert_same(models.profit_margin_model(spark, sf01), sf01, models_sql.PROFIT_MARGIN_MODEL_SQL)


def test_loss_classifier_beats_chance_on_held_out_lines(spark, sf01):
    scored = models.negative_profit_classifier(spark, sf01)
    row = scored.select("holdout_auc").first()
    print("held-out AUC", row.holdout_auc)
    assert row.holdout_auc > 0.7
    assert scored.count() == models._lines(spark, sf01).count()


def test_anomaly_scores_cover_every_line_and_flag_extremes(spark, sf01):
    scores = models.line_anomaly_scores(spark, sf01)
    n_lines = models._lines(spark, sf01).count()
    assert scores.count() == n_lines
    top = scores.orderBy("score", ascending=False).first()
    assert top.score > 3


def test_anomaly_scores_rank_the_odd_line_first_and_stay_finite(spark):
    rows = [("f", i, "P", f"C{i % 3}", 10.0 + i % 5, 1.0, 0.0, 2.0) for i in range(60)] + [("f", 60, "P", "C0", 900.0, 1.0, 0.0, 2.0), ("f", 61, "Q", "D", 5.0, 3.0, 0.5, 1.0)]
    lines = spark.createDataFrame(rows, "file_name string, row_pos bigint, product_id string, customer_id string, "
                                        "sales double, quantity double, discount double, profit double")
    scores = {r.row_pos: r.score for r in line_anomaly_scores(lines).collect()}
    assert len(scores) == 62 and max(scores, key=scores.get) == 60 and scores[60] < float("inf") and scores[61] == 0


def test_segment_imputation_fills_every_missing_segment(spark, sf01):
    out = models.missing_segment_imputation(spark, sf01)
    missing = models._lines(spark, sf01).filter("segment IS NULL").count()
    assert out.count() == missing > 0
    assert out.filter("imputed_segment IS NULL").count() == 0


def test_forecast_has_three_future_months_per_region(spark, sf01):
    f = models.monthly_sales_forecast(spark, sf01).collect()
    regions = {r.region for r in f}
    assert len(f) == 3 * len(regions) and all(r.forecast_sales >= 0 for r in f)


def test_kmeans_assigns_every_customer(spark, sf01):
    k = models.customer_kmeans_segments(spark, sf01)
    n = models._lines(spark, sf01).filter("customer_id IS NOT NULL").select("customer_id").distinct().count()
    assert k.count() == n and {r.cluster for r in k.select("cluster").distinct().collect()} <= set(range(4))


def test_postal_repair_pads_lost_zeros_only_to_seen_codes(spark, sf01):
    out = models.postal_code_repair(spark, sf01)
    pads = out.filter("method = 'zero_pad'").collect()
    assert pads and all(r.repaired_postal_code == "0" + r.postal_code for r in pads)
    seen = {(r[0], r[1], r[2]) for r in duckdb.connect().execute(
        f"SELECT city, state, postal_code FROM '{sf01}/order_lines.parquet' "
        "WHERE regexp_full_match(postal_code, '[0-9]{{5}}(-[0-9]{{4}})?')".replace("{{", "{").replace("}}", "}")
    ).fetchall()}
    for r in out.filter("repaired_postal_code IS NOT NULL").collect():
        assert (r.city, r.state, r.repaired_postal_code) in seen
