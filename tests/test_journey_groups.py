"""Test that members sharing a state key have independent journeys and timeouts."""

from datetime import date, datetime, timedelta

import pytest

from staymark.functions.times import epoch_micros
from staymark.operators.frames import small_table
from staymark.streaming.journeys import stream_care_journeys
from tests.support import add_rows, assert_same_rows, write_tables
from tests.test_event_time import march, reference_journeys


def test_journeys_sharing_state_key_expire_independently(spark, tmp_path):
    # Synthetic diagnoses and visits.
    claims = [
        (member_id, "I10", date(2025, 3, 1 + member_id % 5))
        for member_id in range(1, 40, 2)
    ]
    visits = [
        (member_id, None, None, None, march(4, 9)) for member_id in range(0, 40, 3)
    ]
    data_dir = write_tables(tmp_path / "in", claims=claims, web_visits=visits)
    for day in (6, 17):
        add_rows(data_dir, "app_usage", [(3, None, march(day))])
        journeys_df = stream_care_journeys(spark, data_dir, tmp_path, member_groups=3)
        assert_same_rows(journeys_df.collect(), reference_journeys(data_dir))

    state_df = spark.read.format("statestore").load(
        str(tmp_path / "care_journeys/state/checkpoint")
    )
    assert state_df.count() == 3
    with pytest.raises(ValueError, match="cannot change"):
        stream_care_journeys(spark, data_dir, tmp_path, member_groups=4)


@pytest.mark.usefixtures("cluster_like")
def test_state_timestamps_preserve_microsecond_precision(spark):
    epoch = datetime(1970, 1, 1)
    micro = timedelta(microseconds=1)
    timestamps = [
        datetime.min + micro,
        epoch - micro,
        epoch,
        march(9, 2, 30, 0, 7),
        datetime.max,
    ]
    df = small_table(spark, [(ts,) for ts in timestamps], "at timestamp_ntz")
    actual = [micros for (micros,) in df.select(epoch_micros("at")).collect()]
    assert actual == [(ts - epoch) // micro for ts in timestamps]
