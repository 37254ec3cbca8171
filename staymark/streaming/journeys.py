"""Streaming job that tracks members from a diagnosis through a web visit to an app session.

Keyed state gets no map-side combine, so the raw events of a shared account would skew a single
task. A first stream therefore pre-aggregates each member's changed days into daily summaries.
A second stream stores those summaries as keyed state per member group, with a timeout set by the
group's earliest open journey.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from staymark.functions.numbers import sum_where
from staymark.functions.terms import is_priority_code
from staymark.functions.times import (
    as_timestamp,
    epoch_micros,
    event_date,
    from_epoch_micros,
)
from staymark.operators.frames import (
    alias_columns,
    prefilter_by_keys,
    filter_by_values,
    union_all,
)
from staymark.sources.schemas import LOG_TIME_COLUMNS
from staymark.sources.stored import AppendOnlyTable, StoredTable
from staymark.sources.workspace import materialize, resolve_output_folder
from staymark.streaming import journey_state
from staymark.streaming.journey_state import CLOCK_OFFSET, NO_TIMESTAMP
from staymark.streaming.runner import (
    batch_commit_metadata,
    run_until_caught_up,
    is_batch_pending,
    read_stream,
    run_stream,
    make_upsert_handler,
)
from staymark.streaming.tallies import append_batch_counts

_MEMBER_DAY = ["member_id", "day"]

# By default, the number of groups is derived from the first micro-batch's aggregated row count.
MIN_GROUPS = 1024
TALLIES_PER_GROUP = 5_000


def stream_care_journeys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_interval: str | None = None,
    timeout_days: int = 14,
    member_groups: int | None = None,
) -> DataFrame:
    """Track members from a priority diagnosis through a web visit to an app session, or a timeout.

    A diagnosis starts a journey unless one is open. The first session at or after its first visit
    completes it. Otherwise it expires ``timeout_days`` after its start, based on the latest event
    time across all members. Late rows are never dropped and can change any earlier journey.

    A task loads the summaries of one member group at a time. ``member_groups`` is fixed on the
    first run and by default sized for that run's input; set it higher if the data will grow 1000x.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/care_journeys"
    event_kinds = {
        "app_usage": F.lit("session"),
        "web_visits": F.lit("visit"),
        "claims": F.when(is_priority_code(), "diagnosis"),
    }
    events = union_all(
        read_stream(spark, data_dir, log_name).select(
            "member_id",
            *alias_columns(kind=event_kinds[log_name], event_ts=as_timestamp(time_col)),
        )
        for log_name, time_col in LOG_TIME_COLUMNS.items()
    )
    tracker = JourneyTracker(spark, folder, timeout_days, member_groups)
    run_stream(
        events.dropna(subset=["member_id", "event_ts"]), tracker, folder, poll_interval
    )
    return tracker.current.read()


class JourneyTracker:
    """Micro-batch handler for ``(member_id, kind, event_ts)`` that drives the stateful stream."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timeout_days: int,
        groups: int | None = None,
    ):
        self.current = StoredTable(spark, f"{folder}/current")
        self._folder = folder
        self._timeout_days = timeout_days
        self._tallies = AppendOnlyTable(spark, f"{folder}/tallies", partition_by="day")
        self._days = AppendOnlyTable(spark, f"{folder}/changed_days")
        if (
            timeout_days < 1
            or self._days.notes.get("timeout_days", timeout_days) != timeout_days
        ):
            raise ValueError(
                "the timeout has to be at least a day, and cannot change between runs"
            )
        self._groups = self._days.notes.get("groups") if self._days.exists else groups
        if groups is not None and not 1 <= groups == self._groups:
            raise ValueError(
                "there has to be a group, and their number cannot change between runs"
            )
        if self._days.exists:
            if self._groups is None:
                raise ValueError(
                    f"{folder} keeps its state by member; start in a new folder"
                )
            self._follow()

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(self._days, batch_id):
            return
        # Keep all session timestamps: a late visit can change which session completes the journey.
        session_ts = F.when(F.col("kind") == "session", F.col("event_ts"))
        dated_events = events.withColumns(
            {"day": F.unix_date(event_date()), "session_ts": session_ts}
        )
        counts = batch_counts = append_batch_counts(
            self._tallies, dated_events, batch_id
        )
        if self._days.exists:
            affected_keys = materialize(batch_counts.select(*_MEMBER_DAY).distinct())
            candidates = prefilter_by_keys(
                filter_by_values(self._tallies.read(), "day", affected_keys),
                affected_keys,
            )
            counts = materialize(
                candidates.join(affected_keys, _MEMBER_DAY, "left_semi")
            )

        previous_max_day = F.lit(self._days.notes.get("today"))
        today, row_count = batch_counts.agg(
            F.greatest(F.max("day"), previous_max_day), F.count("*")
        ).first()
        self._groups = self._groups or max(MIN_GROUPS, row_count // TALLIES_PER_GROUP)
        fixed_settings = {"timeout_days": self._timeout_days, "groups": self._groups}
        metadata = {**batch_commit_metadata(batch_id), "today": today, **fixed_settings}
        self._days.append(
            _build_day_summaries(counts).withColumn("today", F.lit(today).cast("int")),
            metadata,
        )
        self._follow()

    def _follow(self) -> None:
        journeys = _track_journeys(
            self._days.read_stream(), self._timeout_days, self._groups
        )
        upsert_batch = make_upsert_handler(self.current, ["member_id"])
        run_until_caught_up(journeys, upsert_batch, f"{self._folder}/state", "update")


def _build_day_summaries(counts: DataFrame) -> DataFrame:
    """Return ``member_id`` and the ``DaySummary`` fields, given all counts for each member-day."""
    kind = F.col("kind")
    session_ts = F.col("session_ts")
    first_visit = F.min(F.when(kind == "visit", F.col("first_ts"))).alias("visit_ts")
    visits = counts.groupBy(*_MEMBER_DAY).agg(first_visit)
    timestamps = {
        "first_visit": F.min("visit_ts"),
        "first_session": F.min(session_ts),
        "session_from_visit": F.min(
            F.when(session_ts >= F.col("visit_ts"), session_ts)
        ),
    }
    return (
        counts.join(visits, _MEMBER_DAY)
        .groupBy(*_MEMBER_DAY)
        .agg(
            sum_where(kind == "diagnosis", "events").alias("diagnoses"),
            *[
                F.coalesce(epoch_micros(ts), F.lit(NO_TIMESTAMP)).alias(name)
                for name, ts in timestamps.items()
            ],
        )
    )


def _track_journeys(days: DataFrame, timeout_days: int, groups: int) -> DataFrame:
    """Build the stateful stream of journeys from daily summaries.

    Rows carry the latest day seen on arrival, so the watermark fires timeouts but drops no rows.
    """
    timestamped = days.withColumn(
        "clock", F.timestamp_seconds(F.col("today") + CLOCK_OFFSET)
    )
    bucketed = timestamped.withColumn(
        "group", F.pmod(F.xxhash64("member_id"), F.lit(groups))
    )
    grouped = bucketed.withWatermark("clock", "1 millisecond").groupBy("group")
    journeys = grouped.applyInPandasWithState(
        partial(journey_state.follow_members, timeout_days=timeout_days),
        journey_state.JOURNEY_SCHEMA,
        journey_state.STATE_SCHEMA,
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )

    def decode_timestamp(step: str) -> Column:
        return from_epoch_micros(F.nullif(F.col(step), F.lit(NO_TIMESTAMP))).alias(
            f"{step}_ts"
        )

    start_date = F.date_from_unix_date(F.col("start").cast("int")).alias("start_date")
    return journeys.select(
        "member_id",
        start_date,
        "diagnoses",
        decode_timestamp("visit"),
        decode_timestamp("session"),
        "status",
    )
