"""Streaming jobs for daily engagement, browsing sessions, diagnosis follow-up and lapse alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymark.functions.numbers import sum_where
from staymark.functions.terms import PRIORITY_CONDITIONS, is_priority_code
from staymark.functions.times import event_date
from staymark.operators import lapses
from staymark.operators.activity import drop_null_members
from staymark.operators.engagement import engagement_events
from staymark.operators.frames import (
    matching_names,
    alias_columns,
    filter_by_values,
    explode_rows,
    union_all,
)
from staymark.sources.stored import AppendOnlyTable, StoredTable
from staymark.sources.tables import read_table
from staymark.sources.workspace import resolve_output_folder
from staymark.streaming.runner import (
    batch_commit_metadata,
    upsert_running_totals,
    is_batch_pending,
    read_stream,
    run_stream,
)
from staymark.streaming.sessions import BrowsingSessionizer
from staymark.streaming.tallies import (
    append_batch_counts,
    repartition_by_member,
    merge_tallies,
)

FOLLOW_UP_DAYS = 7


def stream_daily_engagement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Maintain daily engagement per treatment group, updating past days when late data arrives."""
    folder = f"{resolve_output_folder(spark, output_dir)}/daily_engagement"
    labels = read_table(spark, data_dir, "churn_labels")
    events = engagement_events(
        read_stream(spark, data_dir, "app_usage"),
        read_stream(spark, data_dir, "web_visits"),
    )

    def aggregate_by_group(counts: DataFrame) -> DataFrame:
        outreach = F.col("outreach")
        group = F.when(outreach == 1, "treated").when(outreach == 0, "untreated")
        group = group.otherwise("unlabelled").alias("member_group")
        return (
            counts.join(labels, "member_id", "left")
            .groupBy("event_date", group)
            .agg(
                sum_where(F.col("is_app"), "events").alias("app_sessions"),
                sum_where(~F.col("is_app"), "events").alias("web_visit_count"),
                F.count_distinct("member_id").alias("active_members"),
            )
        )

    counts_table = AppendOnlyTable(
        spark, f"{folder}/tallies", partition_by="event_date"
    )
    output_table = StoredTable(spark, f"{folder}/current")

    def recompute_affected_days(batch: DataFrame, batch_id: int) -> None:
        if is_batch_pending(output_table, batch_id):
            batch_counts = append_batch_counts(counts_table, batch, batch_id)
            merged_counts = merge_tallies(
                repartition_by_member(
                    filter_by_values(counts_table.read(), "event_date", batch_counts)
                )
            )
            output_table.upsert(
                aggregate_by_group(merged_counts),
                ["event_date"],
                batch_commit_metadata(batch_id),
            )

    dated_events = drop_null_members(events).withColumn("event_date", event_date())
    run_stream(dated_events, recompute_affected_days, folder, poll_interval)
    return output_table.read()


def stream_claim_followup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Match priority diagnoses to the member's visits in the following week, in any arrival order.

    The state store has one entry per member and seven-day period. For each day, it holds the
    diagnoses and the visits in the week starting that day. A visit updates one or two entries.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/claim_followup"
    diagnoses = (
        read_stream(spark, data_dir, "claims").dropna().filter(is_priority_code())
    )
    visits = _drop_incomplete_events(read_stream(spark, data_dir, "web_visits"))
    visit_day = F.unix_date(event_date())
    diagnosis_day = F.unix_date("diagnosis_date")
    period_starts = F.array(
        _period_start(visit_day - FOLLOW_UP_DAYS + 1), _period_start(visit_day)
    )
    visits = visits.select("member_id", "event_ts", visit_day.alias("day"))
    period_events = [
        diagnoses.withColumns(
            {"day": diagnosis_day, "start": _period_start(diagnosis_day)}
        ),
        visits.withColumn("start", F.explode(F.array_distinct(period_starts))),
    ]
    days = range(FOLLOW_UP_DAYS)
    offset = F.col("day") - F.col("start")
    ts_in_window = [
        F.when(offset.between(n, n + FOLLOW_UP_DAYS - 1), F.col("event_ts"))
        for n in days
    ]
    # The bitmask has one bit per condition and day of the period.
    base_bits = {
        code: i * len(days) for i, code in enumerate(PRIORITY_CONDITIONS.values())
    }
    base_bit = F.coalesce(
        *[F.when(F.col("icd_code") == c, bit) for c, bit in base_bits.items()]
    )
    periods = (
        union_all(period_events)
        .groupBy("member_id", "start")
        .agg(
            *[F.count(ts_in_window[n]).alias(f"visits_{n}") for n in days],
            *[F.min(ts_in_window[n]).alias(f"first_{n}") for n in days],
            F.bit_or(F.pow(F.lit(2), base_bit + offset).cast("long")).alias(
                "diagnosed"
            ),
        )
    )
    columns_by_day = [
        alias_columns(
            n=F.lit(n), visits=F.col(f"visits_{n}"), first_visit_ts=F.col(f"first_{n}")
        )
        for n in days
    ]
    windows = periods.filter(F.isnotnull("diagnosed")).select(
        "*", explode_rows(columns_by_day)
    )
    windows = windows.withColumn(
        "diagnosis_date", F.date_from_unix_date(F.col("start") + F.col("n"))
    )
    codes = matching_names(
        {
            code: F.getbit("diagnosed", F.col("n") + bit) == 1
            for code, bit in base_bits.items()
        }
    )
    key = ["member_id", "icd_code", "diagnosis_date"]
    follow_ups = windows.withColumn("icd_code", codes).select(
        *key, "visits", "first_visit_ts"
    )
    return upsert_running_totals(follow_ups, key, folder, poll_interval)


def stream_browsing_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Sessionize incoming page views with a 30-minute inactivity timeout."""
    folder = f"{resolve_output_folder(spark, output_dir)}/browsing_sessions"
    visits = _drop_incomplete_events(read_stream(spark, data_dir, "web_visits"))
    sessionizer = BrowsingSessionizer(spark, folder)
    run_stream(
        visits.select("member_id", "url", "event_ts"),
        sessionizer,
        folder,
        poll_interval,
    )
    return sessionizer.current.read()


def stream_lapse_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Alert when a member has not used the app for two weeks, and record when they return.

    The state holds each member's usage spells; lapses are the gaps between them. Inactive members
    lapse without producing any rows, so every micro-batch recomputes all alerts from the spells.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/lapse_alerts"
    sessions = _drop_incomplete_events(read_stream(spark, data_dir, "app_usage"))
    spells, alerts = (
        StoredTable(spark, f"{folder}/{name}") for name in ("spells", "current")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if is_batch_pending(spells, batch_id):
            existing_spells = spells.read() if spells.exists else None
            spells.replace(
                lapses.build_usage_spells(batch, existing_spells),
                batch_commit_metadata(batch_id),
            )
        if is_batch_pending(alerts, batch_id):
            alerts.replace(
                lapses.between(spells.read()).drop("lapse_end"),
                batch_commit_metadata(batch_id),
            )

    run_stream(
        sessions.select("member_id", "event_ts"), process_batch, folder, poll_interval
    )
    return alerts.read()


def _drop_incomplete_events(log: DataFrame) -> DataFrame:
    return log.dropna(subset=["member_id", "event_ts"])


def _period_start(day: Column) -> Column:
    return day - F.pmod(day, F.lit(FOLLOW_UP_DAYS))
