"""Stateful processing that rebuilds members' care journeys from daily activity summaries.

Journeys start and expire at midnight, so a summary needs only the day's diagnosis count, first
visit, first session and first session at or after that visit. Even the busiest account therefore
has one state entry per day. Late rows can only increase the count or move the timestamps earlier.

Spark calls Python once per key, which costs far more than rebuilding one member's journeys. Members
are therefore bucketed into groups, and each key's state holds the summaries of a whole group.
"""

import sys
import zlib
from collections.abc import Iterable, Iterator
from datetime import date
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

# Serialize this module with the task closure, so executors need only NumPy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel timestamp, in microseconds, for an event that did not occur.
NO_TIMESTAMP = np.iinfo(np.int64).max
# Spark event time starts in 1970 and pandas timestamps end in 2262. To fit every date in that
# range, the ``clock`` column encodes each day since year 1 as one second.
CLOCK_OFFSET = date(1970, 1, 1).toordinal()

STATE_SCHEMA = "days binary"
JOURNEY_SCHEMA = """
    member_id long, start long, diagnoses long, visit long, session long, status string
"""


class DaySummary(NamedTuple):
    """An epoch day, its priority diagnosis count, and three event timestamps in microseconds."""

    day: int
    diagnoses: int
    first_visit: int
    first_session: int
    session_from_visit: int


_COLUMNS = ["member_id", *DaySummary._fields]


class Journey(NamedTuple):
    """A member's progress from a diagnosis on day ``start`` to a web visit, then an app session."""

    start: int
    diagnoses: int = 0
    visit: int = NO_TIMESTAMP
    session: int = NO_TIMESTAMP
    status: str = "open"


def build_journeys(
    summaries: Iterable[DaySummary], today: int, timeout_days: int
) -> Iterator[Journey]:
    """Yield a member's journeys as of ``today`` from summaries sorted by day."""
    open_journey = None
    for summary in summaries:
        if open_journey and summary.day >= open_journey.start + timeout_days:
            yield open_journey._replace(status="expired")
            open_journey = None
        if not (open_journey or summary.diagnoses):
            continue
        start, diagnoses, visit, *_ = open_journey or Journey(summary.day)
        session = (
            summary.session_from_visit
            if visit == NO_TIMESTAMP
            else summary.first_session
        )
        open_journey = Journey(
            start,
            diagnoses + summary.diagnoses,
            min(visit, summary.first_visit),
            session,
        )
        if session != NO_TIMESTAMP:
            yield open_journey._replace(status="completed")
            open_journey = None
    if open_journey:
        has_expired = today >= open_journey.start + timeout_days
        yield open_journey._replace(status="expired") if has_expired else open_journey


def follow_members(
    key: tuple[int],
    batches: Iterable[pd.DataFrame],
    state: GroupState,
    timeout_days: int,
) -> Iterator[pd.DataFrame]:
    """Process a group's updated summaries or timeout, and re-emit all its members' journeys."""
    stored_summaries = np.frombuffer(
        zlib.decompress(state.get[0]) if state.exists else b"", np.int64
    )
    chunks = [stored_summaries.reshape(len(_COLUMNS), -1)]
    today = round(state.getCurrentWatermarkMs() / 1000) - CLOCK_OFFSET
    for batch in () if state.hasTimedOut else batches:
        today = max(today, int(batch["today"].max()))
        chunks.append(np.stack([batch[name].to_numpy(np.int64) for name in _COLUMNS]))

    summaries = _merge_day_summaries(np.hstack(chunks))
    state.update((zlib.compress(summaries.tobytes(), 1),))
    journey_rows = [
        (member_id, *journey)
        for member_id, member_rows in groupby(
            _filter_to_journey_windows(summaries, timeout_days).T.tolist(),
            itemgetter(0),
        )
        for journey in build_journeys(
            (DaySummary._make(row[1:]) for row in member_rows), today, timeout_days
        )
    ]
    if open_start_days := [
        start for _, start, *_, status in journey_rows if status == "open"
    ]:
        # Set the timeout 500 ms early, as it fires only once the watermark is strictly past it.
        deadline = min(open_start_days) + timeout_days + CLOCK_OFFSET
        state.setTimeoutTimestamp(deadline * 1000 - 500)
    if journey_rows:
        yield pd.DataFrame(journey_rows, columns=["member_id", *Journey._fields])


def _merge_day_summaries(summaries: np.ndarray) -> np.ndarray:
    """Sort and merge by member and day, keeping the max diagnosis count and earliest timestamps."""
    summaries = summaries[:, np.lexsort((summaries[1], summaries[0]))]
    group_starts = np.flatnonzero(
        np.append(True, (summaries[:2, 1:] != summaries[:2, :-1]).any(axis=0))
    )
    keys_and_counts = np.maximum.reduceat(summaries[:3], group_starts, axis=1)
    return np.vstack(
        [keys_and_counts, np.minimum.reduceat(summaries[3:], group_starts, axis=1)]
    )


def _filter_to_journey_windows(summaries: np.ndarray, timeout_days: int) -> np.ndarray:
    """Keep only the summaries of days on which a journey could be open."""
    member_ids, days, diagnoses = summaries[:3]
    last_diagnosis_idx = np.maximum.accumulate(np.arange(len(days)) * (diagnoses > 0))
    is_diagnosed = (diagnoses[last_diagnosis_idx] > 0) & (
        member_ids[last_diagnosis_idx] == member_ids
    )
    return summaries[:, is_diagnosed & (days - days[last_diagnosis_idx] < timeout_days)]
