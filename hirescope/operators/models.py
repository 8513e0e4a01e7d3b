"""Learned job-type and seniority labels from human reviews (Spark ML).

The keyword rules label titles by substrings; reviewers judge the role.
A multinomial logistic regression learns from reviewed listings with
three kinds of features: hashed title words, hashed word pairs, and the
keyword rule's own label (so the model starts from the rules and learns
where reviewers systematically disagree, e.g. machine-learning engineers
judged as data scientists).

Predictions stay with the keyword rule unless the model gives its own
label a clear probability lead, the same at every size, which keeps the
rules from being overridden on weak evidence.

A holdout of about a third of the reviewed listings is chosen by a hash
of ``(run_id, seq)``, i.e. without looking at labels; the model never sees
it.  Training and prediction are distributed Spark ML stages, and
prediction is a narrow map over the whole history.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, OneHotEncoder, RegexTokenizer, StringIndexer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One reviewed listing in HOLDOUT_BUCKETS goes to the holdout.
HOLDOUT_BUCKETS = 3
HASH_FEATURES = 1 << 12
# Probability lead the model needs over the keyword rule's label to override it.
OVERRIDE_MARGIN = 0.5


def holdout_flag(keys: DataFrame) -> F.Column:
    """True for the listings of ``keys`` kept out of training: the share with the lowest hashes.

    The limit is a quantile of the hashes of all distinct ``keys`` (run_id, seq), so the holdout has its
    share also among few reviews.
    """
    draw = F.xxhash64("run_id", "seq")
    share = keys.select("run_id", "seq").distinct().agg(F.percentile(draw, F.lit(1 / HOLDOUT_BUCKETS))).first()[0]
    return draw <= F.lit(share if share is not None else 0.0)


def reviewed(jobs: DataFrame, reviews: DataFrame, label_col: str) -> DataFrame:
    """Reviews (each counted) joined to their cleaned listing; null labels and removed rows dropped."""
    r = reviews.filter(F.col(label_col).isNotNull()).select("run_id", "seq", F.col(label_col).alias("label"))
    return r.join(jobs, ["run_id", "seq"]).withColumn("holdout", holdout_flag(r))


def _pipeline(rule_col: str, reg: float) -> Pipeline:
    stages = [
        RegexTokenizer(inputCol="title", outputCol="_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        HashingTF(inputCol="_words", outputCol="_tf_words", numFeatures=HASH_FEATURES),
        HashingTF(inputCol="_pairs", outputCol="_tf_pairs", numFeatures=HASH_FEATURES),
        StringIndexer(inputCol=rule_col, outputCol="_rule_ix", stringOrderType="alphabetAsc", handleInvalid="keep"),
        OneHotEncoder(inputCol="_rule_ix", outputCol="_rule_vec", dropLast=False, handleInvalid="keep"),
        VectorAssembler(inputCols=["_tf_words", "_tf_pairs", "_rule_vec"], outputCol="_features"),
        LogisticRegression(
            featuresCol="_features",
            labelCol="_label_ix",
            predictionCol="_pred_ix",
            family="multinomial",
            regParam=reg,
            elasticNetParam=0.0,
            maxIter=40,
            standardization=False,
        ),
    ]
    return Pipeline(stages=stages)


class LabelModel:
    """A fitted feature pipeline and classifier, its class labels, rule column and override margin."""

    def __init__(self, pipeline: PipelineModel, labels: list[str], rule_col: str, margin: float = OVERRIDE_MARGIN):
        self.pipeline = pipeline
        self.labels = labels
        self.rule_col = rule_col
        self.margin = margin


def _fit(data: DataFrame, rule_col: str, reg: float) -> LabelModel:
    indexer = StringIndexer(inputCol="label", outputCol="_label_ix", stringOrderType="alphabetAsc").fit(data)
    pipeline = _pipeline(rule_col, reg).fit(indexer.transform(data))
    return LabelModel(pipeline, list(indexer.labels), rule_col)


def _choice(model: LabelModel, margin: float) -> F.Column:
    """The model's label where it leads the rule's label by ``margin`` in probability, else the rule's."""
    probs = vector_to_array("probability")
    labels = F.array(*[F.lit(x) for x in model.labels])
    best = F.element_at(labels, F.col("_pred_ix").cast("int") + 1)
    rule_ix = F.array_position(labels, F.col(model.rule_col)).cast("int")
    rule_p = F.when(rule_ix > 0, F.element_at(probs, F.greatest(rule_ix, F.lit(1)))).otherwise(F.lit(0.0))
    return F.when(F.array_max(probs) - rule_p >= F.lit(margin), best).otherwise(F.col(model.rule_col))


def train(jobs: DataFrame, reviews: DataFrame, label_col: str, rule_col: str, reg: float = 0.01) -> LabelModel:
    """Fit the title model on the non-holdout reviews."""
    data = reviewed(jobs, reviews, label_col).filter(~F.col("holdout")).cache()
    model = _fit(data, rule_col, reg)
    model.margin = OVERRIDE_MARGIN
    data.unpersist()
    return model


def predict(model: LabelModel, jobs: DataFrame, out_col: str, margin: float | None = None) -> DataFrame:
    """``run_id, seq, <out_col>`` for every row.

    The model's label replaces the keyword rule's only when the model gives
    it at least ``margin`` (default: the model's margin) more
    probability than the rule's label, so the rules stand wherever the
    reviews taught the model nothing confident.
    """
    margin = model.margin if margin is None else margin
    return model.pipeline.transform(jobs).select("run_id", "seq", _choice(model, margin).alias(out_col))


def holdout_accuracy(
    model: LabelModel,
    jobs: DataFrame,
    reviews: DataFrame,
    label_col: str,
    rule_col: str,
    out_col: str,
    margin: float | None = None,
) -> DataFrame:
    """One row: holdout reviews, and the share the model and the rules label as reviewed."""
    hold = reviewed(jobs, reviews, label_col).filter(F.col("holdout"))
    preds = predict(model, hold.drop("label"), out_col, margin)
    scored = hold.select("run_id", "seq", "label", rule_col).join(preds, ["run_id", "seq"])
    n = F.count(F.lit(1))
    return scored.agg(
        n.alias("holdout_reviews"),
        F.try_divide(F.count_if(F.col(out_col) == F.col("label")), n).alias("model_accuracy"),
        F.try_divide(F.count_if(F.col(rule_col) == F.col("label")), n).alias("rules_accuracy"),
    )


def job_type_model(jobs: DataFrame, reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Predicted job type for every row, and the holdout accuracy report."""
    model = train(jobs, reviews, "job_type_label", "job_type")
    return (
        predict(model, jobs, "job_type_pred"),
        holdout_accuracy(model, jobs, reviews, "job_type_label", "job_type", "job_type_pred"),
    )


def seniority_model(jobs: DataFrame, reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Predicted seniority for every row, and the holdout accuracy report."""
    model = train(jobs, reviews, "seniority_label", "seniority")
    return (
        predict(model, jobs, "seniority_pred"),
        holdout_accuracy(model, jobs, reviews, "seniority_label", "seniority", "seniority_pred"),
    )
