"""Streaming job that publishes each day's final activity counts exactly once.

Deliveries are appended in order to an inbox table. A second stream reads the inbox and counts
records in watermarked one-day windows: Spark emits a day and evicts its state when the watermark
passes its end. On ingestion, each record is checked against the watermark before its own delivery
and late records are stored separately, so many deliveries can share one run of the second stream.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymark.functions.times import (
    DAY,
    as_timestamp,
    epoch_micros,
    event_date,
    timedelta_to_micros,
)
from staymark.operators import deliveries
from staymark.operators.deliveries import LINE_KEY, MAX_DELIVERIES
from staymark.operators.frames import (
    collect_bounded,
    alias_columns,
    filter_by_values,
    union_all,
)
from staymark.sources.schemas import LOG_TIME_COLUMNS
from staymark.sources.stored import AppendOnlyTable
from staymark.sources.workspace import materialize, resolve_output_folder
from staymark.streaming.runner import (
    batch_commit_metadata,
    run_until_caught_up,
    is_batch_pending,
    read_stream,
    run_stream,
)

# Spark's watermark starts at 1970, so shift event times forward to support pre-epoch dates.
_SHIFT = date(1970, 1, 1) - date.min
_DAY_KEY = ["log_name", "event_date"]
# Each sub-batch starts the second stream, which takes seconds even for a few records.
MAX_TURNS = 2


def stream_day_closing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_interval: str | None = None,
    lateness_hours: int = 72,
) -> DataFrame:
    """Publish final daily activity counts as deliveries arrive, and store late records separately.

    A date closes once the latest event time is ``lateness_hours`` past its end. Its counts are then
    appended to ``closed_days``, and its later arrivals to ``late_records``. Returns counts of both,
    plus running counts for open dates. All files of a delivery must arrive together.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/day_closing"
    finalizer = DailyCountFinalizer(spark, folder, timedelta(hours=lateness_hours))
    run_stream(
        read_stream(spark, data_dir, "csv_lines", whole=True),
        finalizer,
        folder,
        poll_interval,
    )
    return finalizer.report()


class DailyCountFinalizer:
    """Micro-batch handler that finalizes daily counts from delivered lines.

    Lines are deduplicated against the inbox, so a replayed batch appends only the missing ones.
    The inbox metadata lists each delivery that closed any dates, with the last epoch day it closed.
    Late records have a null ``time`` in the inbox.
    """

    def __init__(self, spark: SparkSession, folder: str, lateness: timedelta):
        self._folder = folder
        self._lateness = timedelta_to_micros(lateness)
        self._inbox = AppendOnlyTable(spark, f"{folder}/inbox")
        self._late = AppendOnlyTable(spark, f"{folder}/late_records")
        self._closed = AppendOnlyTable(spark, f"{folder}/closed_days")
        if not 0 <= self._lateness == self._inbox.notes.get("lateness", self._lateness):
            raise ValueError(
                "the allowed lateness cannot be negative, nor change between runs"
            )
        if self._inbox.exists:
            self._close_due_days()

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        records = _parse_timestamped_records(lines)
        if self._inbox.exists:
            existing = filter_by_values(self._inbox.read(), "drop_id", lines)
            records = records.join(existing, list(LINE_KEY), "left_anti")
        # A sub-batch interrupted after committing its late records must rerun on the same input.
        pending_drop_id = (
            self._late.notes.get("through")
            if self._late.steps > self._inbox.steps
            else None
        )
        if pending_drop_id is not None:
            records = materialize(records)
            self._admit(
                records.filter(F.col("drop_id") <= pending_drop_id), pending_drop_id
            )
            records = records.filter(F.col("drop_id") > pending_drop_id)
        for drop_id, sub_batch in deliveries.one_by_one(records, MAX_TURNS):
            self._admit(sub_batch, drop_id)
        if not self._inbox.exists:
            self._admit(records, None)

    def report(self) -> DataFrame:
        """Return ``(log_name, event_date, on_time_rows, late_rows, closed_drop_id)``."""
        open_records = self._inbox.read().filter(~self._is_closed())
        counts = union_all(
            [
                self._closed.read(),
                open_records.select(*_DAY_KEY, F.lit(1).alias("on_time_rows")),
                self._late.read().select(*_DAY_KEY, F.lit(1).alias("late_rows")),
            ]
        )
        sums = [
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("on_time_rows", "late_rows")
        ]
        return (
            counts.groupBy(*_DAY_KEY)
            .agg(*sums)
            .withColumn("closed_drop_id", self._closed_by())
        )

    @property
    def _closings(self) -> list[list[int]]:
        return self._inbox.notes.get("closings", [])

    def _admit(self, records: DataFrame, through: int | None) -> None:
        max_times = records.groupBy("drop_id").agg(epoch_micros(F.max("time")))
        closings = list(self._closings)
        for drop_id, max_micros in sorted(
            collect_bounded(max_times, MAX_DELIVERIES, "deliveries")
        ):
            last_closed_day = (max_micros - self._lateness) // timedelta_to_micros(
                DAY
            ) - 1
            if not closings or last_closed_day > closings[-1][0]:
                closings.append([last_closed_day, drop_id])
        new_closing_id = _closing_drop_id(closings[len(self._closings) :])
        is_late = self._is_closed() | F.coalesce(
            new_closing_id < F.col("drop_id"), F.lit(False)
        )
        if self._late.steps == self._inbox.steps:
            self._late.append(
                records.filter(is_late).drop("time"), {"through": through}
            )
        metadata = {"lateness": self._lateness, "closings": closings}
        event_time = F.when(~is_late, F.col("time")).alias("time")
        self._inbox.append(records.select(*LINE_KEY, *_DAY_KEY, event_time), metadata)
        self._close_due_days()

    def _close_due_days(self) -> None:
        def append_closed_days(batch: DataFrame, batch_id: int) -> None:
            batch = materialize(batch.withColumn("closed_drop_id", self._closed_by()))
            if is_batch_pending(self._closed, batch_id) and not (
                self._closed.exists and batch.isEmpty()
            ):
                self._closed.append(batch, batch_commit_metadata(batch_id))

        daily_counts = _compute_daily_counts(self._inbox.read_stream(), self._lateness)
        run_until_caught_up(
            daily_counts, append_closed_days, f"{self._folder}/windows", "append"
        )

    def _is_closed(self) -> Column:
        if not self._closings:
            return F.lit(False)
        return F.col("event_date") <= F.date_from_unix_date(
            F.lit(self._closings[-1][0])
        )

    def _closed_by(self) -> Column:
        return _closing_drop_id(self._closings)


def _closing_drop_id(closings: list[list[int]]) -> Column:
    """Return the first ``drop_id`` in ``closings`` that closed ``event_date``, or null."""
    pairs = F.from_json(F.lit(str(closings)), "array<array<long>>")
    return F.get(F.filter(pairs, lambda pair: pair[0] >= F.unix_date("event_date")), 0)[
        1
    ]


def _parse_timestamped_records(lines: DataFrame) -> DataFrame:
    """Deduplicate and parse training log lines, keeping valid records with a non-null ``time``."""
    parsed = deliveries.parse_lines(lines.distinct(), list(LOG_TIME_COLUMNS))
    event_time = F.coalesce("event_ts", as_timestamp("diagnosis_date"))
    log_name = F.regexp_extract("file_name", r"(\w+)\.csv", 1)
    valid = parsed.filter(F.isnull("reason") & event_time.isNotNull()).drop(
        "reason", "bad_column"
    )
    return valid.select(
        "*",
        *alias_columns(
            log_name=log_name, event_date=event_date(event_time), time=event_time
        ),
    )


def _compute_daily_counts(records: DataFrame, lateness_micros: int) -> DataFrame:
    shifted_time = F.timestamp_micros(
        epoch_micros("time") + timedelta_to_micros(_SHIFT)
    )
    events = records.filter(F.isnotnull("time")).select(
        "log_name", shifted_time.alias("time")
    )
    watermarked = events.withWatermark("time", f"{lateness_micros} microseconds")
    windows = watermarked.groupBy("log_name", F.window("time", "1 day")).count()
    epoch_day = F.unix_micros("window.start") / timedelta_to_micros(DAY) - _SHIFT.days
    day = F.date_from_unix_date(epoch_day.cast("int"))
    return windows.select(
        "log_name", *alias_columns(event_date=day, on_time_rows=F.col("count"))
    )
