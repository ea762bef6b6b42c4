"""How likely a request is to be approved, learned from decided requests.

Features come only from the request's own text fields and filing time (the
pet's columns would leak approvals through its status).  A logistic
regression from Spark ML trains on a random 80% of labelled requests, is
scored on the other 20% (ROC AUC), and scores the pending requests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawspark.functions import nz
from pawspark.operators.quality import EMAIL_SHAPE

NUMERIC = ["msg_len", "msg_words", "msg_empty", "has_phone", "has_address", "email_ok",
           "name_len", "name_words", "phone_len", "hour", "weekday"]


def request_features(adoptions: DataFrame) -> DataFrame:
    """Numeric features and a text column from a request's own fields."""
    msg = F.coalesce(F.col("message"), F.lit(""))
    email = F.regexp_replace("adopter_email", r"^\s+|\s+$", "")
    return adoptions.select(
        "id", "status",
        F.log1p(F.char_length(msg)).alias("msg_len"),
        F.size(F.split(F.trim(msg), r"\s+")).cast("double").alias("msg_words"),
        (msg == "").cast("double").alias("msg_empty"),
        nz("adopter_phone").isNotNull().cast("double").alias("has_phone"),
        nz("adopter_address").isNotNull().cast("double").alias("has_address"),
        F.coalesce(email.rlike(EMAIL_SHAPE), F.lit(False)).cast("double").alias("email_ok"),
        F.coalesce(F.char_length("adopter_name"), F.lit(0)).cast("double").alias("name_len"),
        F.size(F.split(F.trim(F.coalesce("adopter_name", F.lit(""))), r"\s+"))
        .cast("double").alias("name_words"),
        F.coalesce(F.char_length(F.regexp_replace("adopter_phone", "[^0-9]", "")), F.lit(0))
        .cast("double").alias("phone_len"),
        F.coalesce(F.hour("created_at"), F.lit(-1)).cast("double").alias("hour"),
        F.coalesce(F.dayofweek("created_at"), F.lit(0)).cast("double").alias("weekday"),
        F.lower(msg).alias("text"))


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+"),
        HashingTF(inputCol="tokens", outputCol="words", numFeatures=1 << 12),
        VectorAssembler(inputCols=NUMERIC + ["words"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                           regParam=0.01, elasticNetParam=0.0),
    ])


@dataclass
class ApprovalModel:
    model: PipelineModel
    auc: float
    scores: DataFrame


def train_and_score(adoptions: DataFrame, seed: int = 42) -> ApprovalModel:
    feats = request_features(adoptions)
    labelled = (feats.where(F.col("status").isin("approved", "rejected"))
                .withColumn("label", (F.col("status") == "approved").cast("double")))
    train, held_out = labelled.randomSplit([0.8, 0.2], seed=seed)
    model = _pipeline().fit(train)
    evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    auc = evaluator.evaluate(model.transform(held_out))
    pending = feats.where(F.col("status") == "pending")
    scores = model.transform(pending).select(
        "id", vector_to_array("probability")[1].alias("p_approved"))
    return ApprovalModel(model, auc, scores)
