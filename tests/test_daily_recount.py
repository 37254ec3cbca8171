"""Test that daily re-aggregation scales its task count with the number of aggregate rows."""

from datetime import datetime

from staymark.streaming import engagement, tallies
from tests.support import assert_matches_sql, get_job_sql, write_tables


def test_merge_partition_count_scales_with_aggregate_rows(spark, tmp_path, monkeypatch):
    sessions = [
        (i, None, datetime(2025, 3, day)) for i in range(100) for day in (1, 2, 3)
    ]
    labels = [(i, None, 0, i % 2) for i in range(90)]
    data_dir = write_tables(tmp_path / "in", app_usage=sessions, churn_labels=labels)
    partition_counts = []

    def merge_spy(df):
        partition_counts.append(df.rdd.getNumPartitions())
        return tallies.merge_tallies(df)

    monkeypatch.setattr(tallies, "TALLIES_PER_TASK", 10)
    monkeypatch.setattr(engagement, "merge_tallies", merge_spy)
    job = engagement.stream_daily_engagement
    assert_matches_sql(job(spark, data_dir, tmp_path), data_dir, get_job_sql(job))
    assert partition_counts == [30]
