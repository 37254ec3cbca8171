"""Test physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from staymark.operators.digests import digest_logs
from staymark.operators.running import running_totals
from staymark.plans import cohorts, diagnostics, estimates, features, sweeps
from staymark.sources.tables import read_training_bundle
from tests.support import session_settings


def log_digest(spark, data_dir):
    return digest_logs(read_training_bundle(spark, data_dir))


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(job):
        job(spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        log_digest,
        features.model_matrix,
        features.web_features,
        cohorts.engagement_trend,
        cohorts.signup_cohort_retention,
        cohorts.post_diagnosis_engagement,
        diagnostics.bundle_quality_audit,
        estimates.approx_budget_thresholds,
        sweeps.roc_curve,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(plan_of, job):
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan_of(job))


def test_feature_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of(log_digest) + plan_of(features.model_matrix)
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert "url" in read_schemas
    assert not re.search("description|event_type", read_schemas)
    assert "EqualTo(outreach,0)" in plan


def test_vocabulary_features_and_window_end_share_one_scan_per_log(plan_of):
    digest_plan = plan_of(log_digest)
    assert digest_plan.count("ReadSchema") == 3
    assert digest_plan.count("Arguments: hashpartitioning") == 2
    assert "Expand" not in digest_plan
    [labels_schema, cohort_schema] = re.findall(
        "ReadSchema: (.*)", plan_of(features.model_matrix)
    )
    assert "churn" in labels_schema
    assert cohort_schema == "struct<member_id:bigint,outreach:int>"


@pytest.mark.parametrize(
    ("broadcast_limit", "is_dropped_first"), [("10m", True), ("-1", False)]
)
def test_cohort_filter_precedes_term_aggregation(
    spark, plan_of, broadcast_limit, is_dropped_first
):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        plan = plan_of(features.model_matrix)
    [shuffle] = re.finditer(r"\) Exchange\nInput .*mentions", plan)
    assert plan.index("Join type: LeftSemi") < plan.index("partial_collect_list")
    assert (plan.index("Join type: LeftSemi") < shuffle.start()) == is_dropped_first


def test_running_totals_shuffles_rows_once(spark, capsys):
    df = spark.range(1_000).selectExpr(
        "id", "id % 7 AS amount", "string(id) AS payload"
    )
    running_totals(df, ["id"], {"so_far": F.col("amount")}).explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"Exchange\nInput .*payload", plan)) == 1
    assert not re.search("Arguments: rangepartitioning|from_json", plan)


def test_approx_heavy_members_does_not_shuffle_by_member(plan_of):
    assert "hashpartitioning(member_id" not in plan_of(estimates.approx_heavy_members)
