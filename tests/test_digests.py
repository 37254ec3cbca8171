"""Test that log aggregation partitions by member and spreads hot keys across many tasks."""

import pytest
from pyspark.sql import functions as F

from staymark.operators import digests
from tests.support import assert_same_rows

HOT_MEMBER = -7


@pytest.fixture
def rows(spark, monkeypatch):
    monkeypatch.setattr(digests, "BUSY_ROWS", 500)
    monkeypatch.setattr(digests, "LOG_ROWS_PER_TASK", 1_000)
    # Synthetic log data.
    log_df = (
        spark.range(6_000)
        .selectExpr(
            f"CASE WHEN id % 3 = 0 THEN {HOT_MEMBER} WHEN id % 50 > 0 THEN id % 199 END AS member_id",
            "timestamp_ntz '1969-12-20' + make_dt_interval(0, nullif(id % 701, 0)) AS event_ts",
            "'https://a.test/' || id % 5 || '/' || nullif(id % 83, 0) AS url",
            "string(nullif(id % 97, 0)) AS title",
            "'E' || nullif(id % 11, 0) AS icd_code",
        )
        .withColumn("diagnosis_date", F.to_date("event_ts"))
    )
    return digests.log_rows(log_df, log_df, log_df)


def test_only_hot_keys_are_aggregated_in_multiple_tasks(rows, cluster_like):
    counts_df = digests.tally_logs(rows)
    assert_same_rows(
        counts_df.collect(), digests.tally(digests.log_events(rows)).collect()
    )
    with_task_df = counts_df.withColumn("task", F.spark_partition_id())
    task_counts = dict(
        with_task_df.groupBy("member_id").agg(F.count_distinct("task")).collect()
    )
    assert min(task_counts.pop(HOT_MEMBER), task_counts.pop(None)) >= 16
    assert set(task_counts.values()) == {1}


@pytest.mark.parametrize("bound", ["MAX_BUSY_ACCOUNTS", "MAX_EQUAL_ROWS"])
def test_extreme_skew_falls_back_to_map_side_aggregation(rows, monkeypatch, bound):
    monkeypatch.setattr(digests, bound, 1)
    assert digests.tally_logs(rows).sameSemantics(
        digests.tally(digests.log_events(rows))
    )


def test_hot_key_detection_does_not_read_text_column(rows):
    failing_text_df = rows.withColumn(
        "text", F.raise_error(F.lit("read")).cast("string")
    )
    assert set(digests._estimate_volume(failing_text_df).busy) == {HOT_MEMBER, None}
