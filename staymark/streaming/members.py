"""Streaming jobs that maintain one row per member: activity, interest, score and outreach queue."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymark.functions.times import event_date
from staymark.operators import activity, terms
from staymark.operators.frames import lookup_join, alias_columns, union_all
from staymark.operators.metrics import DEFAULT_THRESHOLD, is_flagged
from staymark.operators.ranking import risk_order
from staymark.sources.stored import StoredTable
from staymark.sources.tables import read_table
from staymark.sources.workspace import materialize, resolve_output_folder
from staymark.streaming.runner import (
    batch_commit_metadata,
    upsert_running_totals,
    is_batch_pending,
    read_stream,
    run_stream,
)


def stream_member_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Incrementally update the per-member activity table from the three log streams.

    Running totals are held in Spark's state store, with at most one entry per calendar day and
    diagnosis code for each member. Only changed members are written.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/member_activity"
    app, web, claims = (
        read_stream(spark, data_dir, name).withColumn("log", F.lit(name))
        for name in activity.ROW_COUNTS
    )
    events = union_all(
        [
            app.select("member_id", "log", F.col("event_ts").alias("session_ts")),
            web.select("member_id", "log", F.col("event_ts").alias("visit_ts")),
            claims,
        ]
    )
    totals = (
        activity.drop_null_members(events)
        .groupBy("member_id")
        .agg(
            *[
                F.count_if(F.col("log") == log).alias(name)
                for log, name in activity.ROW_COUNTS.items()
            ],
            *alias_columns(
                active_session_days=_exact_count_distinct(event_date("session_ts")),
                web_active_days=_exact_count_distinct(event_date("visit_ts")),
                unique_icd_codes=_exact_count_distinct(F.col("icd_code")),
                last_session_ts=F.max("session_ts"),
                last_web_visit=F.max("visit_ts"),
                last_claim_date=F.max("diagnosis_date"),
            ),
        )
    )
    return upsert_running_totals(totals, ["member_id"], folder, poll_interval)


def stream_main_interest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Incrementally update each member's main interest from the web visit stream.

    State is keyed by member and topic, which spreads a shared account across all tasks. Visit
    counts are written to ``topic_counts``, from which changed members are re-aggregated.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/main_interest"
    totals = terms.count_terms(
        terms.topic_mentions(read_stream(spark, data_dir, "web_visits"))
    )
    counts, interests = (
        StoredTable(spark, f"{folder}/{name}") for name in ("topic_counts", "current")
    )

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        member_counts = updates = materialize(updates.drop("kind"))
        if is_batch_pending(counts, batch_id):
            counts.upsert(
                updates, ["member_id", "term"], batch_commit_metadata(batch_id)
            )
        if is_batch_pending(interests, batch_id):
            if interests.exists:
                members = updates.select("member_id").distinct()
                member_counts = lookup_join(
                    counts.read(), members, ["member_id"], "term", "left_semi"
                )
            interests.upsert(
                terms.main_interests(member_counts),
                ["member_id"],
                batch_commit_metadata(batch_id),
            )

    run_stream(totals, write_batch, folder, poll_interval, output_mode="update")
    return interests.read()


def stream_outreach_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_interval: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    capacity: int = 200,
) -> DataFrame:
    """Maintain a fixed-size queue of the highest-risk uncontacted members as scores arrive.

    Each member is scored once, so the queue is the only state required.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/outreach_queue"
    contacted = read_table(spark, data_dir, "test_churn_labels").filter(
        F.col("outreach") == 1
    )
    high_risk = read_stream(spark, data_dir, "member_scores").filter(
        is_flagged(threshold)
    )
    high_risk = high_risk.withColumnRenamed("score", "churn_probability")
    queue = StoredTable(spark, f"{folder}/current")
    rules = {"threshold": threshold, "capacity": capacity}
    if queue.notes.get("rules", rules) != rules:
        raise ValueError(
            f"the queue in {folder} has only kept members by {queue.notes['rules']}"
        )
    sort_order = risk_order("churn_probability")

    def write_batch(scores: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(queue, batch_id):
            return
        candidates = scores.join(contacted, "member_id", "left_anti")
        if queue.exists:
            candidates = candidates.unionByName(queue.read().drop("rank"))
        rank = (
            F.row_number().over(Window.orderBy(*sort_order)).cast("long").alias("rank")
        )
        top_members = candidates.orderBy(*sort_order).limit(capacity)
        metadata = {**batch_commit_metadata(batch_id), "rules": rules}
        queue.replace(
            top_members.select("member_id", rank, "churn_probability"), metadata
        )

    run_stream(high_risk, write_batch, folder, poll_interval)
    return queue.read()


def _exact_count_distinct(value: Column) -> Column:
    """Return an exact distinct count that is supported in streaming aggregations."""
    return F.size(F.collect_set(value)).cast("long")
