"""Tests for event-time streams: daily window finalization and care journey timeouts."""

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from staymark.functions.terms import PRIORITY_CONDITIONS
from staymark.streaming import runner
from staymark.streaming.closing import stream_day_closing
from staymark.streaming.closing_sql import STREAM_DAY_CLOSING
from staymark.streaming.journeys import stream_care_journeys
from tests.support import (
    Stopped,
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    read_stored,
    session_settings,
    stopped_at_commit,
    write_tables,
)
from tests.test_streaming import run_batches_with_restart


def march(day, *time):
    return datetime(2025, 3, day, *time)


def make_delivery(drop_id, *timestamps):
    return [
        (drop_id, "train/app_usage.csv", i, f",x,{ts}")
        for i, ts in enumerate(timestamps, 2)
    ]


@pytest.mark.usefixtures("cluster_like")
def test_days_close_on_state_eviction_and_late_records_are_stored(spark, tmp_path):
    data_dir = tmp_path / "in"
    stream_dir = tmp_path / "day_closing"

    def count_open_windows():
        return (
            spark.read.format("statestore")
            .load(str(stream_dir / "windows/checkpoint"))
            .count()
        )

    first = make_delivery(1, march(6), march(7), march(8), march(9, 23, 59, 59))
    add_rows(
        data_dir, "csv_lines", [*first, (1, "train/claims.csv", 2, "5,I10,0001-01-01")]
    )
    stream_day_closing(spark, data_dir, tmp_path)
    published = {
        file: file.read_bytes() for file in stream_dir.glob("closed_days/*/part-*")
    }
    assert count_open_windows() == 4

    later = [
        *make_delivery(5, march(6), march(10)),
        *make_delivery(9, *map(march, (2, 6, 7, 20))),
    ]
    add_rows(data_dir, "csv_lines", [*later[::-1], *first])
    for table, commits_to_skip in (("inbox", 1), ("closed_days", 0)):
        with stopped_at_commit(table, commits_to_skip):
            stream_day_closing(spark, data_dir, tmp_path)
    assert_matches_sql(
        stream_day_closing(spark, data_dir, tmp_path), data_dir, STREAM_DAY_CLOSING
    )

    assert count_open_windows() == 1
    assert all(file.read_bytes() == content for file, content in published.items())
    closed_days = read_stored(spark, stream_dir / "closed_days").collect()
    days = [
        (row.event_date.day, row.on_time_rows, row.closed_drop_id)
        for row in closed_days
    ]
    assert sorted(days) == [
        (1, 1, 1),
        (6, 2, 5),
        (7, 2, 9),
        (8, 1, 9),
        (9, 1, 9),
        (10, 1, 9),
    ]
    late_df = read_stored(spark, stream_dir / "late_records").select(
        "drop_id", "event_ts"
    )
    assert_same_rows(late_df.collect(), [(9, march(2)), (9, march(6))])
    with pytest.raises(ValueError, match="lateness"):
        stream_day_closing(spark, data_dir, tmp_path, lateness_hours=1)


def test_recovers_from_failure_before_watermark_is_applied(
    spark, tmp_path, monkeypatch
):
    run_stream = runner.run_stream

    def run_then_fail(*args, **kwargs):
        run_stream(*args, **kwargs)
        raise Stopped("stopped on purpose")

    add_rows(
        tmp_path / "in",
        "csv_lines",
        make_delivery(1, march(1), march(2)) + make_delivery(2, march(1)),
    )
    no_empty_batches_conf = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    with session_settings(spark, no_empty_batches_conf), monkeypatch.context() as patch:
        patch.setattr(runner, "run_stream", run_then_fail)
        with pytest.raises(Exception, match="stopped on purpose"):
            stream_day_closing(spark, tmp_path / "in", tmp_path, lateness_hours=0)
    df = stream_day_closing(spark, tmp_path / "in", tmp_path, lateness_hours=0).drop(
        "log_name"
    )
    assert_same_rows(
        df.collect(), [(date(2025, 3, 1), 1, 1, 1), (date(2025, 3, 2), 1, 0, None)]
    )


def reference_journeys(data_dir):
    """Compute the expected journeys by replaying each member's events in event-time order."""
    events = defaultdict(list)
    for member_id, code, day in read_rows(data_dir, "claims"):
        kind = "diagnosis" if code in PRIORITY_CONDITIONS.values() else "other"
        events[member_id].append((day and datetime(*day.timetuple()[:3]), 0, kind))
    for order, (log, kind) in enumerate(
        {"web_visits": "visit", "app_usage": "session"}.items(), 1
    ):
        for member_id, *_, ts in read_rows(data_dir, log):
            events[member_id].append((ts, order, kind))
    events = {
        k: sorted(e for e in rows if e[0])
        for k, rows in events.items()
        if k is not None
    }
    max_event_ts = max(rows[-1][0] for rows in events.values() if rows)
    journeys = []
    for member_id, member_events in events.items():
        state = {"status": None}
        for ts, _, kind in [*member_events, (max_event_ts, 0, "other")]:
            if state["status"] == "open" and ts.date() >= state["start"] + timedelta(
                14
            ):
                state["status"] = "expired"
            if kind == "diagnosis" and state["status"] != "open":
                state = dict(
                    member=member_id,
                    start=ts.date(),
                    diagnoses=0,
                    visit=None,
                    session=None,
                )
                state["status"] = "open"
                journeys.append(state)
            if state["status"] == "open":
                state["diagnoses"] += kind == "diagnosis"
                state["visit"] = state["visit"] or (ts if kind == "visit" else None)
                if kind == "session" and state["visit"]:
                    state.update(session=ts, status="completed")
    return [tuple(journey.values()) for journey in journeys]


def test_sample_journeys_match_reference_implementation(spark, sample_dir):
    expected = reference_journeys(sample_dir)
    assert_same_rows(stream_care_journeys(spark, sample_dir).collect(), expected)
    assert {journey[-1] for journey in expected} == {"completed", "expired", "open"}


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize("stop_at", ["changed_days", "current"])
def test_journeys_match_reference_across_batches_and_restart(
    spark, awkward_dir, tmp_path, stop_at
):
    journeys_df = run_batches_with_restart(
        spark, tmp_path, stream_care_journeys, stop_at
    )
    assert_same_rows(journeys_df.collect(), reference_journeys(awkward_dir))


def test_inactive_journey_expires_and_late_events_complete_it(spark, tmp_path):
    def append_and_run(log_name, event):
        add_rows(data_dir, log_name, [event])
        return [
            row[3:] for row in stream_care_journeys(spark, data_dir, tmp_path).collect()
        ]

    data_dir = write_tables(tmp_path / "in", claims=[(1, "I10", date(2025, 3, 1))])
    add_rows(data_dir, "app_usage", [(1, None, march(2, hour)) for hour in (8, 9, 10)])
    assert append_and_run("app_usage", (2, None, march(14, 23, 59))) == [
        (None, None, "open")
    ]
    assert append_and_run("claims", (2, None, date(2025, 3, 15))) == [
        (None, None, "expired")
    ]
    visit = (1, None, None, None, march(2, 9))
    assert append_and_run("web_visits", visit) == [
        (march(2, 9), march(2, 9), "completed")
    ]


def test_empty_input_returns_no_journeys(spark, empty_dir):
    journeys_df = stream_care_journeys(spark, empty_dir)
    assert journeys_df.isEmpty()
    expected_dtypes = [
        "bigint",
        "date",
        "bigint",
        "timestamp_ntz",
        "timestamp_ntz",
        "string",
    ]
    assert [dtype for _, dtype in journeys_df.dtypes] == expected_dtypes
