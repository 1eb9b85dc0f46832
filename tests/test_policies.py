"""Access policies allow what succeeded and nothing that could be left out."""

from __future__ import annotations

from pyspark.sql import functions as F

from stratus.plans.audit import POLICY_SCHEMA, forbidden_uses, least_privilege_policies, successful_uses
from stratus.sources.files import read_jsonl


def test_each_grant_is_needed(spark, tmp_path, odd_dir):
    grants = least_privilege_policies(spark, odd_dir, str(tmp_path))
    policies = read_jsonl(spark, f"{tmp_path}/policies", POLICY_SCHEMA)
    uses = successful_uses(spark, odd_dir)
    assert policies.count() == policies.select("principal").distinct().count() == grants.select("principal").distinct().count()
    assert forbidden_uses(uses, policies).count() == 0
    # Without the first resource of every statement, each statement forbids something.
    weaker = policies.withColumn("policy", F.struct(F.transform("policy.Statement", lambda s: s.withField(
        "Resource", F.slice(s["Resource"], 2, F.size(s["Resource"])))).alias("Statement")))
    assert forbidden_uses(uses, weaker).select("principal", "action").distinct().count() == grants.count()
