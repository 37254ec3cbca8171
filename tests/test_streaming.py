"""Test streaming/batch parity regardless of batching, arrival order, failures and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest

from staymark.models.settings import TreeSettings
from staymark.models.training import TrainingSet
from staymark.plans import ingest_sql
from staymark.sources.tables import read_table, read_training_bundle
from staymark.streaming import deliveries, engagement, members, rescoring
from tests.awkward import make_edge_case_tables
from tests.support import (
    add_rows,
    assert_matches_sql,
    read_stored,
    get_job_sql,
    stopped_at_commit,
    write_tables,
)

TABLES = make_edge_case_tables()
LOOKUP_TABLES = ("churn_labels", "test_churn_labels")
NUM_BATCHES = 3
NOON = datetime(2025, 1, 1, 12)


def run_batches_with_restart(spark, tmp_path, job, fail_at, **options):
    """Run the job on shuffled batches of edge-case data, injecting a failure in the second."""
    data_dir = tmp_path / "in"
    for name in LOOKUP_TABLES:
        add_rows(data_dir, name, TABLES[name])
    for batch_index in range(NUM_BATCHES):
        for name in TABLES.keys() - LOOKUP_TABLES:
            shuffled = random.Random(1).sample(TABLES[name], len(TABLES[name]))
            add_rows(data_dir, name, shuffled[batch_index::NUM_BATCHES])
        if batch_index == 1:
            with stopped_at_commit(fail_at):
                job(spark, data_dir, tmp_path, **options)
        else:
            result = job(spark, data_dir, tmp_path, **options)
    return result


@pytest.mark.parametrize(
    "job",
    [
        members.stream_member_activity,
        members.stream_main_interest,
        members.stream_outreach_queue,
        engagement.stream_daily_engagement,
        engagement.stream_claim_followup,
        engagement.stream_browsing_sessions,
        engagement.stream_lapse_alerts,
    ],
)
def test_stream_matches_batch_result_after_restart(spark, awkward_dir, tmp_path, job):
    assert_matches_sql(
        run_batches_with_restart(spark, tmp_path, job, "current"),
        awkward_dir,
        get_job_sql(job),
    )
    assert_matches_sql(
        read_stored(spark, tmp_path / "*/current"), awkward_dir, get_job_sql(job)
    )


@pytest.mark.parametrize(
    "job", [engagement.stream_daily_engagement, engagement.stream_browsing_sessions]
)
def test_late_event_reads_only_its_own_date_partition(spark, tmp_path, job):
    def ingest_events(events):
        visits = [
            (member, "page", None, None, NOON + timedelta(days))
            for member, days in events
        ]
        add_rows(data_dir, "web_visits", visits)
        return job(spark, data_dir, tmp_path / "out")

    data_dir = write_tables(tmp_path / "in")
    ingest_events([(member, 20 * visit) for member in range(40) for visit in range(8)])
    _, *later_partition_files = sorted(tmp_path.glob("out/*/tallies/step=1/*/part-*"))
    assert len(later_partition_files) == 7
    for file in later_partition_files:
        file.write_text("spoiled on purpose, so that reading it would fail")
    assert_matches_sql(ingest_events([(1, 0)]), data_dir, get_job_sql(job))


def test_each_line_is_loaded_or_quarantined_exactly_once(spark, awkward_dir, tmp_path):
    job = deliveries.stream_csv_ingest
    assert_matches_sql(
        run_batches_with_restart(spark, tmp_path, job, "receipts"),
        awkward_dir,
        get_job_sql(job),
    )

    quarantine_df = read_stored(spark, tmp_path / "csv_ingest/quarantine").drop("step")
    assert_matches_sql(quarantine_df, awkward_dir, ingest_sql.CSV_QUARANTINE)
    claims_sql = f"""
        SELECT drop_id, file_name, line_no, member_id, icd_code, diagnosis_date
        FROM ({ingest_sql.LOAD_SCORING_BUNDLE}) WHERE file_name = 'test/test_claims.csv'
    """
    loaded_df = read_stored(spark, tmp_path / "csv_ingest/test_claims").drop("step")
    assert_matches_sql(loaded_df, awkward_dir, claims_sql)
    assert (
        read_table(spark, tmp_path / "csv_ingest", "test_claims").count()
        == loaded_df.count()
    )


def test_streaming_scores_match_batch_scores(spark, awkward_dir, tmp_path):
    train_set = TrainingSet.of(
        read_training_bundle(spark, awkward_dir), label_inputs=["outreach"]
    )
    model = train_set.fit(
        TreeSettings(trees=20, colsample_bytree=0.1, min_child_weight=0.1)
    )
    model.save(spark, tmp_path / "model")
    job = rescoring.stream_member_rescoring
    options = {"model_dir": tmp_path / "model"}

    fixed_end_scores = run_batches_with_restart(
        spark, tmp_path, job, "current", window_end="2025-09-01", **options
    )
    fixed_end_scores = fixed_end_scores.toPandas().set_index("member_id").sort_index()
    inferred_end_scores = job(spark, tmp_path / "in", tmp_path, **options).toPandas()
    inferred_end_scores = inferred_end_scores.set_index("member_id").sort_index()

    logs = [
        *TABLES["test_app_usage"],
        *TABLES["test_web_visits"],
        *TABLES["test_claims"],
    ]
    row_counts = {
        label[0]: sum(row[0] == label[0] for row in logs)
        for label in TABLES[LOOKUP_TABLES[1]]
    }
    for scores in (fixed_end_scores, inferred_end_scores):
        assert scores.activity_rows.to_dict() == row_counts
        assert scores.churn_probability.equals(scores.batch_probability)
    assert not fixed_end_scores.churn_probability.equals(
        inferred_end_scores.churn_probability
    )

    add_rows(tmp_path / "in", "test_churn_labels", [(42, None, None, 0)])
    [new_member] = (
        job(spark, tmp_path / "in", tmp_path, **options)
        .where("member_id = 42")
        .collect()
    )
    assert new_member.activity_rows == sum(row[0] == 42 for row in logs) > 0
    assert new_member.churn_probability == new_member.batch_probability


def test_late_visit_merges_two_sessions(spark, tmp_path):
    def make_visit(minutes):
        return 1, "page", None, None, NOON + timedelta(minutes=minutes)

    data_dir = write_tables(tmp_path / "in", web_visits=[make_visit(0), make_visit(60)])
    assert engagement.stream_browsing_sessions(spark, data_dir, tmp_path).count() == 2
    add_rows(data_dir, "web_visits", [make_visit(30)])
    sessions = engagement.stream_browsing_sessions(spark, data_dir, tmp_path).collect()
    assert sessions == [(1, NOON, NOON + timedelta(hours=1), 3, 1)]


def test_lapse_alert_fires_as_event_time_advances_and_is_retracted_by_late_event(
    spark, tmp_path
):
    def ingest_and_get_alerts(member, days):
        add_rows(
            tmp_path / "in", "app_usage", [(member, "session", NOON + timedelta(days))]
        )
        return engagement.stream_lapse_alerts(
            spark, tmp_path / "in", tmp_path
        ).collect()

    assert ingest_and_get_alerts(member=1, days=0) == []
    assert ingest_and_get_alerts(member=2, days=14) == [
        (1, NOON, NOON + timedelta(14), None)
    ]
    assert ingest_and_get_alerts(member=1, days=1) == []


def test_higher_score_evicts_lowest_ranked_member_from_queue(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", member_scores=[(1, 0.6), (2, 0.7), (3, 0.6)]
    )
    members.stream_outreach_queue(spark, data_dir, tmp_path, capacity=2)
    add_rows(data_dir, "member_scores", [(4, 0.9)])
    queue = members.stream_outreach_queue(spark, data_dir, tmp_path, capacity=2)
    assert queue.collect() == [(4, 1, 0.9), (2, 2, 0.7)]
    with pytest.raises(ValueError, match="has only kept"):
        members.stream_outreach_queue(spark, data_dir, tmp_path, capacity=3)


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "in/web_visits.parquet").mkdir(parents=True)
    assert members.stream_main_interest(spark, tmp_path / "in", tmp_path).isEmpty()
    add_rows(
        tmp_path / "in", "web_visits", [(1, "https://a.test/sleep", None, None, None)]
    )
    interests = members.stream_main_interest(spark, tmp_path / "in", tmp_path)
    assert interests.collect() == [(1, 1, 1, "sleep", 1.0)]


def test_polling_job_ingests_files_until_stopped(spark, tmp_path):
    def add_visit(member):
        add_rows(
            tmp_path, "web_visits", [(member, "https://a.test/diet", None, None, None)]
        )

    add_visit(1)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            members.stream_main_interest, spark, tmp_path, tmp_path, "1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            add_visit(2)
            query.processAllAvailable()
        finally:
            query.stop()
        assert {row.member_id for row in future.result().collect()} == {1, 2}
