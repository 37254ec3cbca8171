"""Group app sessions into usage spells, and detect the lapses between and after them."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymark.functions.times import event_date
from staymark.operators.digests import tally
from staymark.operators.intervals import merge_intervals

LAPSE_THRESHOLD = timedelta(hours=336)


def build_usage_spells(
    sessions: DataFrame, previous_spells: DataFrame | None = None
) -> DataFrame:
    """Merge sessions and ``previous_spells`` into lapse-free ``(member_id, first_ts, last_ts)``.

    A lapse is longer than a day, so sessions are pre-aggregated to daily first and last timestamps.
    """
    valid_sessions = sessions.select("member_id", "event_ts").dropna()
    intervals = tally(valid_sessions.withColumn("day", event_date())).drop(
        "day", "events"
    )
    if previous_spells is not None:
        intervals = intervals.unionByName(previous_spells)
    return merge_intervals(
        intervals, ["member_id"], "first_ts", "last_ts", min_gap=LAPSE_THRESHOLD
    )


def between(spells: DataFrame) -> DataFrame:
    """Return ``(member_id, last_session_ts, alert_ts, returned_ts, lapse_end)`` for every lapse.

    A lapse ends when the member returns or, if they have not, at the latest session of any member.
    ``spells`` is read twice, so it should be materialized.
    """
    next_session_ts = F.lead("first_ts").over(
        Window.partitionBy("member_id").orderBy("first_ts")
    )
    gaps = spells.select(
        "member_id",
        F.col("last_ts").alias("last_session_ts"),
        (F.col("last_ts") + LAPSE_THRESHOLD).alias("alert_ts"),
        next_session_ts.alias("returned_ts"),
    )
    lapse_end = F.coalesce("returned_ts", spells.agg(F.max("last_ts")).scalar())
    return gaps.withColumn("lapse_end", lapse_end).filter(
        F.col("lapse_end") >= F.col("alert_ts")
    )
