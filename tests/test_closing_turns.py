"""Test that deliveries are ingested in few batches, with results matching sequential ingestion."""

from staymark.sources.stored import AppendOnlyTable
from staymark.streaming.closing import stream_day_closing
from staymark.streaming.closing_sql import STREAM_DAY_CLOSING
from tests.support import add_rows, assert_matches_sql, stopped_at_commit
from tests.test_event_time import make_delivery, march


def test_backlog_is_batched_and_resumes_after_failure(spark, tmp_path):
    data_dir = tmp_path / "in"
    event_days = {i: (i + 8, i + 5, i + 4, i + 3, 1) for i in range(1, 17)}
    lines = [
        line
        for i, days in event_days.items()
        for line in make_delivery(i, *map(march, days))
    ]
    add_rows(data_dir, "csv_lines", lines)
    with stopped_at_commit("inbox", skip=1):
        stream_day_closing(spark, data_dir, tmp_path)
    assert_matches_sql(
        stream_day_closing(spark, data_dir, tmp_path), data_dir, STREAM_DAY_CLOSING
    )
    assert AppendOnlyTable(spark, tmp_path / "day_closing/inbox").steps == 2
