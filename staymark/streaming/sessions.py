"""Exact sessionization of web visits, including late events that extend or merge sessions.

Visits in the same fixed 30-minute slot always share a session, so sessions are built from slots
rather than individual visits. Even the most active account has at most 48 slots per day.

Page counts per slot are partitioned by day, and each micro-batch reads only the partitions
covered by changed sessions.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymark.functions.numbers import floor_div
from staymark.functions.times import epoch_micros, period_index
from staymark.operators.frames import prefilter_by_keys, filter_by_values, union_all
from staymark.sources.stored import AppendOnlyTable, StoredTable
from staymark.sources.workspace import materialize
from staymark.streaming.runner import batch_commit_metadata, is_batch_pending
from staymark.streaming.tallies import append_batch_counts

IDLE_MINUTES = 30
_IDLE_MICROS = IDLE_MINUTES * 60 * 10**6
_SESSION_KEY = ["member_id", "session_start"]


class BrowsingSessionizer:
    """Batch handler for ``(member_id, url, event_ts)`` that recomputes only changed sessions."""

    def __init__(self, spark: SparkSession, folder: str):
        self.current = StoredTable(spark, f"{folder}/current")
        self._pages = AppendOnlyTable(spark, f"{folder}/tallies", partition_by="day")

    def __call__(self, visits: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(self.current, batch_id):
            return
        batch_counts = append_batch_counts(
            self._pages, _add_slot_and_day(visits, _time_slot("event_ts")), batch_id
        )
        fragments = batch_counts.groupBy("member_id", "slot").agg(
            F.min("first_ts").alias("session_start"),
            F.max("last_ts").alias("session_end"),
            F.lit(True).alias("is_new"),
        )
        if self.current.exists:
            existing = prefilter_by_keys(
                self.current.read(), batch_counts.select("member_id").distinct()
            )
            fragments = union_all(
                [fragments, existing.withColumn("is_new", F.lit(False))]
            )
        changed = materialize(_find_changed_session_fragments(fragments))
        sessions = _compute_session_metrics(changed, self._pages)
        superseded = changed.filter(~F.col("is_new"))
        self.current.upsert(
            sessions,
            _SESSION_KEY,
            batch_commit_metadata(batch_id),
            withdrawn=superseded,
        )


def _find_changed_session_fragments(fragments: DataFrame) -> DataFrame:
    """Assign session numbers and return the fragments of sessions that contain new data."""
    member_window = Window.partitionBy("member_id").orderBy(
        "session_start", "session_end", "is_new"
    )
    preceding_rows = member_window.rowsBetween(Window.unboundedPreceding, -1)
    gap_micros = epoch_micros("session_start") - epoch_micros(
        F.max("session_end").over(preceding_rows)
    )
    flagged = fragments.withColumn("opens_session", gap_micros > _IDLE_MICROS)
    numbered = flagged.withColumn(
        "session_no", F.count_if("opens_session").over(member_window)
    )
    has_new = F.bool_or("is_new").over(Window.partitionBy("member_id", "session_no"))
    return (
        numbered.withColumn("has_new", has_new)
        .filter("has_new")
        .select(*_SESSION_KEY, "session_end", "session_no", "is_new")
    )


def _compute_session_metrics(
    fragments: DataFrame, page_counts: AppendOnlyTable
) -> DataFrame:
    """Count each session's visits and distinct URLs from the page counts of the slots it spans."""
    session_bounds = fragments.groupBy("member_id", "session_no").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
    )
    slots = _add_slot_and_day(
        session_bounds,
        F.explode(F.sequence(_time_slot("session_start"), _time_slot("session_end"))),
    )
    session_pages = slots.join(
        filter_by_values(page_counts.read(), "day", slots), ["member_id", "slot"]
    )
    return session_pages.groupBy(*_SESSION_KEY, "session_end").agg(
        F.sum("events").alias("visits"), F.count_distinct("url").alias("unique_urls")
    )


def _add_slot_and_day(df: DataFrame, slot: Column) -> DataFrame:
    day = floor_div(F.col("slot"), 24 * 60 // IDLE_MINUTES)
    return df.withColumn("slot", slot).withColumn("day", day)


def _time_slot(timestamp_col: str) -> Column:
    return period_index(epoch_micros(timestamp_col), timedelta(minutes=IDLE_MINUTES))
