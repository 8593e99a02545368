"""Outreach outcome model: which contacts confirm, scored out of fold.

Features come from the contact row (channel, role, contact date) and the
contacted firm's feed rows (its size and how many rows it has). A logistic
regression (Spark MLlib, distributed) is fitted K times; each fold of
outreach ids is scored by the model fitted on the other folds, so no
labelled contact is scored by a model that saw it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealstar.functions.dates import parse_deal_date, trim_text
from dealstar.operators.joins import keyed_join
from dealstar.session import cut_lineage

FOLDS = 5
CATEGORICAL = ("channel_f", "role_f", "weekday_f")
NUMERIC = ("log_aum", "aum_missing", "firm_known", "log_firm_rows", "date_missing")


def outreach_features(outreach: DataFrame, firms: DataFrame) -> DataFrame:
    """One feature row per outreach row with a non-null id, plus label and fold."""
    firm_stats = firms.where(F.col("firm_id").isNotNull()).groupBy(F.col("firm_id").alias("_fid")).agg(
        F.max("aum_estimate_usd").alias("_aum"), F.count(F.lit(1)).alias("_rows"))
    rows = outreach.where(F.col("outreach_id").isNotNull()).select(
        "outreach_id", "firm_id", "channel", "contact_role", "date", "outcome")
    joined = keyed_join(rows, firm_stats, [("firm_id", "_fid")], how="left")
    outcome = F.lower(trim_text(F.col("outcome")))
    contact_date = parse_deal_date("date")
    return joined.select(
        "outreach_id",
        F.col("outcome").isNotNull().alias("labelled"),
        F.when(outcome == "confirmed", 1.0).otherwise(0.0).alias("label"),
        F.pmod(F.xxhash64("outreach_id"), F.lit(FOLDS)).cast("int").alias("fold"),
        F.coalesce(F.lower(trim_text(F.col("channel"))), F.lit("?")).alias("channel_f"),
        F.coalesce(F.lower(trim_text(F.col("contact_role"))), F.lit("?")).alias("role_f"),
        F.coalesce(F.dayofweek(contact_date).cast("string"), F.lit("?")).alias("weekday_f"),
        F.coalesce(F.log10(F.greatest(F.col("_aum").cast("double"), F.lit(1.0))), F.lit(0.0)).alias("log_aum"),
        F.col("_aum").isNull().cast("double").alias("aum_missing"),
        F.col("_fid").isNotNull().cast("double").alias("firm_known"),
        F.log1p(F.coalesce(F.col("_rows"), F.lit(0)).cast("double")).alias("log_firm_rows"),
        contact_date.isNull().cast("double").alias("date_missing"),
    )


def _pipeline() -> Pipeline:
    indexed = [f"{c}_i" for c in CATEGORICAL]
    encoded = [f"{c}_v" for c in CATEGORICAL]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORICAL), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + list(NUMERIC), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ])


def outreach_outcome_model(outreach: DataFrame, firms: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``outreach_id``, ``labelled`` and an out-of-fold ``p_confirmed`` per distinct id."""
    features = cut_lineage(outreach_features(outreach, firms))
    scored = None
    for k in range(folds):
        train = features.where(F.col("labelled") & (F.col("fold") != k))
        model = _pipeline().fit(train)
        part = model.transform(features.where(F.col("fold") == k)).select(
            "outreach_id", "labelled", vector_to_array("probability")[1].alias("p"))
        scored = part if scored is None else scored.unionByName(part)
    return scored.groupBy("outreach_id").agg(
        F.max("labelled").alias("labelled"), F.avg("p").alias("p_confirmed"))
