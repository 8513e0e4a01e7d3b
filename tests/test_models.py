"""Review-trained label models: coverage, valid labels, holdout quality and determinism."""

from pyspark.sql import functions as F

from hirescope import rules
from hirescope.operators import models as M
from hirescope.plans import reports
from hirescope.sources import tables


def test_models_beat_or_match_rules(spark, sf001):
    jobs = reports.jobs(spark, sf001).cache()
    reviews = tables.listing_reviews(spark, sf001)
    for fit, col, labels in ((M.job_type_model, "job_type_pred", rules.JOB_TYPES),
                             (M.seniority_model, "seniority_pred", rules.SENIORITIES)):
        preds, quality = fit(jobs, reviews)
        preds = preds.cache()
        assert preds.count() == jobs.count()
        assert preds.select("run_id", "seq").distinct().count() == jobs.count()
        assert preds.filter(~F.col(col).isin(*labels) | F.col(col).isNull()).count() == 0
        q = quality.first()
        assert q.holdout_reviews > 0
        assert q.model_accuracy >= q.rules_accuracy
    jobs.unpersist()


def test_holdout_is_a_third_and_label_blind(spark, sf001, sf0001):
    for folder in (sf001, sf0001):
        keyed = tables.listing_reviews(spark, folder).select("run_id", "seq").distinct()
        keyed = keyed.withColumn("h", M.holdout_flag(keyed))
        assert 0.2 <= keyed.filter("h").count() / keyed.count() <= 0.45


def test_predictions_are_deterministic(spark, sf0001):
    jobs = reports.jobs(spark, sf0001)
    reviews = tables.listing_reviews(spark, sf0001)
    a, _ = M.seniority_model(jobs, reviews)
    b, _ = M.seniority_model(jobs, reviews)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
