"""The bot classifier is evaluated on labelled addresses it never trained on."""

from __future__ import annotations

from pyspark.sql import functions as F

from stratus.plans.models import bot_classifier, held_out_auc


def test_bot_classifier_held_out_auc(spark, sf_small):
    scores = bot_classifier(spark, sf_small).cache()
    clients = spark.read.parquet(f"{sf_small}/access_log.parquet").select("client_ip").distinct().count()
    assert scores.count() == clients
    assert scores.where((F.col("p_bot") < 0) | (F.col("p_bot") > 1) | F.col("p_bot").isNull()).count() == 0
    assert held_out_auc(spark, sf_small, scores) >= 0.85
