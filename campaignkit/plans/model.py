"""Estimated median note clicks for creators whose responses lack them.

A linear model on the log scale, fitted with Spark ML on the creators that do report clicks
(solved from the normal equations: one distributed pass builds the small Gram matrix):
log followers, log prices (with flags for missing prices) and the trade type, one-hot
encoded. The fitted pipeline then scores every known creator.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.plans.creators import creator_registry
from campaignkit.session import checkpoint_root

FEATURES = ["log_fans", "log_picture_price", "log_video_price", "no_picture_price", "no_video_price"]


def click_features(creators: DataFrame) -> DataFrame:
    def log_or_zero(c: str):
        return F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))

    return creators.select(
        "userId", "clickMidNum", "fansNum",
        F.coalesce(F.nullif(F.col("tradeType"), F.lit("")), F.lit("(none)")).alias("trade_type"),
        log_or_zero("fansNum").alias("log_fans"),
        log_or_zero("picturePrice").alias("log_picture_price"),
        log_or_zero("videoPrice").alias("log_video_price"),
        F.col("picturePrice").isNull().cast("double").alias("no_picture_price"),
        F.col("videoPrice").isNull().cast("double").alias("no_video_price"),
        F.log1p(F.col("clickMidNum").cast("double")).alias("label"),
    )


def click_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="trade_type", outputCol="trade_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["trade_index"], outputCols=["trade_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=FEATURES + ["trade_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0, solver="normal"),
    ])


def fit_click_model(creators: DataFrame):
    """Fit on creators with both clicks and followers known."""
    train = click_features(creators).where(F.col("clickMidNum").isNotNull() & F.col("fansNum").isNotNull())
    return click_pipeline().fit(train)


def estimate_clicks(model, creators: DataFrame) -> DataFrame:
    """Every creator with reported clicks, the model's estimate, and the value to use."""
    scored = model.transform(click_features(creators))
    estimate = F.round(F.expm1(F.col("prediction"))).cast("bigint")
    return scored.select(
        "userId", "clickMidNum", F.greatest(estimate, F.lit(0)).alias("estimated_clicks"),
        F.coalesce(F.col("clickMidNum"), F.greatest(estimate, F.lit(0))).alias("clicks"),
        F.col("clickMidNum").isNull().alias("is_estimate"),
    )


def click_estimate_model(spark: SparkSession, root: str) -> DataFrame:
    """Known creators with reported or estimated median note clicks.

    The registry is checkpointed once: fitting reads it for the trade-type index and for the
    regression, and scoring reads it again.
    """
    checkpoint_root(spark)
    creators = creator_registry(spark, root).checkpoint(eager=True)
    return estimate_clicks(fit_click_model(creators), creators)
