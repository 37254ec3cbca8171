"""Test that the follow-up stream stores one state row per member and seven-day bucket."""

from datetime import datetime, timedelta

from staymark.streaming.engagement import stream_claim_followup
from tests.support import assert_matches_sql, get_job_sql, write_tables


def test_four_weeks_of_daily_visits_create_five_state_rows(spark, tmp_path):
    # Synthetic diagnoses and visits.
    times = [datetime(1970, 1, 1, 12) + timedelta(days) for days in range(-14, 14)]
    visits = [(1, None, None, None, ts) for ts in times]
    interval_days = {"I10": 1, "E11.9": 2, "Z71.3": 3}
    claims = [
        (1, code, ts.date())
        for code, days in interval_days.items()
        for ts in times[::days]
    ]
    data_dir = write_tables(tmp_path / "in", claims=claims, web_visits=visits)
    followups_df = stream_claim_followup(spark, data_dir, tmp_path)
    assert_matches_sql(followups_df, data_dir, get_job_sql(stream_claim_followup))
    state_df = spark.read.format("statestore").load(
        str(tmp_path / "claim_followup/checkpoint")
    )
    assert state_df.count() == 5
