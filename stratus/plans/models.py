"""Learned jobs: a bot-client classifier trained on analyst labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions import web
from stratus.plans.base import requests, table
from stratus.plans.traffic import with_country


def is_held_out(ip: F.Column) -> F.Column:
    """Labelled addresses kept for evaluation: last hex digit of MD5(ip) is 0 or 1."""
    return F.substring(F.md5(ip), 32, 1).isin("0", "1")


def client_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per client address with behaviour features from its requests."""
    r = requests(spark, base_dir, "client_ip", "ts", "url", "method", "status", "user_agent", "target_time",
                 "sent_bytes", "target_group")
    r = r.withColumn("family", web.ua_family("user_agent")).withColumn("path", web.url_path("url"))
    fam = ["bot", "health", "loadgen", "app", "firefox", "chrome", "safari", "empty", "other"]
    g = r.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("path").alias("paths"),
        F.count_distinct("user_agent").alias("agents"),
        F.avg((F.col("status") >= 400).cast("double")).alias("err4"),
        F.avg((F.col("status") == 404).cast("double")).alias("nf"),
        F.avg((F.col("status") >= 500).cast("double")).alias("err5"),
        F.avg(F.col("path").isNull().cast("double")).alias("malformed"),
        F.avg(F.col("target_group").isNull().cast("double")).alias("no_target"),
        F.avg((F.col("method") != "GET").cast("double")).alias("non_get"),
        F.avg(F.col("url").contains("?").cast("double")).alias("with_query"),
        F.avg(F.log1p(F.greatest(F.col("sent_bytes"), F.lit(0)))).alias("log_bytes"),
        (F.max(F.unix_seconds("ts")) - F.min(F.unix_seconds("ts"))).cast("double").alias("span_s"),
        F.count_distinct(F.date_trunc("hour", "ts")).alias("hours"),
        *[F.avg((F.col("family") == f).cast("double")).alias(f"ua_{f}") for f in fam])
    g = g.withColumn("rate", F.col("n") / (F.col("span_s") + 60.0))
    g = g.withColumn("ipv6", F.col("client_ip").contains(":").cast("double"))
    ranges = table(spark, base_dir, "ip_ranges").select("ip_from", "ip_to", "is_hosting", "country")
    g = range_features(g, ranges)
    return g


def range_features(df: DataFrame, ranges: DataFrame) -> DataFrame:
    from stratus.operators.joins import range_lookup
    j = range_lookup(df, web.ipv4_number("client_ip"), ranges, "ip_from", "ip_to")
    return (j.withColumn("hosting", F.coalesce(F.col("is_hosting").cast("double"), F.lit(0.0)))
             .withColumn("unranged", F.col("ip_from").isNull().cast("double"))
             .drop("ip_from", "ip_to", "is_hosting", "country"))


FEATURES = ["n", "paths", "agents", "err4", "nf", "err5", "malformed", "no_target", "non_get", "with_query",
            "log_bytes", "span_s", "hours", "rate", "ipv6", "hosting", "unranged",
            "ua_bot", "ua_health", "ua_loadgen", "ua_app", "ua_firefox", "ua_chrome", "ua_safari", "ua_empty",
            "ua_other"]


def bot_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """p_bot for every client address, from gradient-boosted trees trained on labels not held out."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = client_features(spark, base_dir).fillna(0.0, FEATURES)
    labels = table(spark, base_dir, "bot_labels").select("client_ip", "is_bot").distinct()
    train = (feats.join(labels, "client_ip").where(~is_held_out(F.col("client_ip")))
                  .withColumn("label", F.col("is_bot").cast("double")))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTClassifier(maxDepth=4, maxIter=40, seed=7, stepSize=0.1),
    ]).fit(train)
    scored = model.transform(feats)
    return scored.select("client_ip", vector_to_array("probability")[1].alias("p_bot"))


def held_out_auc(spark: SparkSession, base_dir: str, scores: DataFrame) -> float:
    """Area under the ROC curve of p_bot on held-out labelled addresses seen in the log."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    labels = table(spark, base_dir, "bot_labels").select("client_ip", "is_bot").distinct()
    ev = scores.join(labels, "client_ip").where(is_held_out(F.col("client_ip"))).select(
        F.col("p_bot").alias("rawPrediction"), F.col("is_bot").cast("double").alias("label"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(ev)


ANOMALY_Z = 5.0
MAD_SCALE = 1.4826


def metric_anomaly_model(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every current metric point against its service's normal level at that hour of day.

    The model is, per (service, metric, hour of day), the exact median and median
    absolute deviation of the current points of the service's tasks; it is written
    as a table and read back for scoring.  score = (value - median) / (1.4826 * MAD),
    a robust z-score (null when the MAD is 0); anomaly when |score| > 5.
    Columns: resource_id, service, metric, ts, value, expected, spread, score, anomaly.
    """
    from stratus.operators.quantiles import median_absolute_deviation
    from stratus.plans.metrics import current_points
    from stratus.sources.sinks import job_folder

    tasks = table(spark, base_dir, "tasks").select(F.col("task_id").alias("resource_id"), "service")
    pts = (current_points(spark, base_dir).join(tasks, "resource_id")
           .withColumn("hour_of_day", F.hour("ts")))
    model = median_absolute_deviation(pts.select("service", "metric", "hour_of_day", "value"),
                                      ["service", "metric", "hour_of_day"], "value")
    path = f"{out_dir or job_folder(spark, 'metric_anomaly_model')}/model"
    model.write.parquet(path)
    model = spark.read.parquet(path)
    spread = F.col("mad") * F.lit(MAD_SCALE)
    scored = pts.join(model, ["service", "metric", "hour_of_day"], "left")
    score = F.when(spread > 0, (F.col("value") - F.col("median")) / spread)
    return scored.select("resource_id", "service", "metric", "ts", "value", F.col("median").alias("expected"),
                         spread.alias("spread"), score.alias("score"),
                         F.coalesce(F.abs(score) > ANOMALY_Z, F.lit(False)).alias("anomaly"))
