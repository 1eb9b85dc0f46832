"""Reports without a fixed answer, checked against brute-force rules on the same data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stratus.plans.incidents import CAUSE_LOOKBACK_MIN, incident_root_cause_ranking, incident_timeline
from stratus.plans.models import metric_anomaly_model
from stratus.plans.traffic import deployments


def test_root_causes_lie_in_lookback_and_ranks_are_dense(spark, sf_small):
    rows = incident_root_cause_ranking(spark, sf_small).collect()
    by_burst = {}
    for r in rows:
        by_burst.setdefault((r.service, r.burst_start), []).append(r)
    assert by_burst
    for items in by_burst.values():
        ranks = sorted(r.rank for r in items)
        if ranks == [0]:
            assert items[0].cause_kind is None
            continue
        assert ranks == list(range(1, len(ranks) + 1))
        scores = [r.score for r in sorted(items, key=lambda r: r.rank)]
        assert scores == sorted(scores, reverse=True)
        for r in items:
            assert r.burst_start - dt.timedelta(minutes=CAUSE_LOOKBACK_MIN) <= r.cause_ts <= r.burst_end


def test_timeline_holds_every_deployment(spark, sf_small):
    tl = incident_timeline(spark, sf_small).where(F.col("kind") == "deployment")
    dep = deployments(spark, sf_small)
    assert tl.count() == dep.count()


def test_anomaly_scores_every_current_point(spark, sf_small):
    from stratus.plans.metrics import current_points
    scored = metric_anomaly_model(spark, sf_small)
    tasks = spark.read.parquet(f"{sf_small}/tasks.parquet").select(F.col("task_id").alias("resource_id"))
    expected = current_points(spark, sf_small).join(tasks, "resource_id").count()
    assert scored.count() == expected
    bad = scored.where(F.col("anomaly") & (F.abs("score") <= 5)).count()
    assert bad == 0
