"""Aggregate the three logs into a digest of all feature inputs, scanning each log once.

Log rows are expanded into *events*, which are counted per member and day, page, title or code.
Topics are derived from pages and chapters from codes, so they are computed after this aggregation.
The *digest* has one row per member and topic, chapter or code, and one row summarizing all of a
member's days or titles.

Most members have a few rows scattered across a log, so map-side aggregation does not help. Rows are
therefore repartitioned by member into partitions of bounded size, where both aggregations reduce
them. Hot keys (busy accounts) are detected by sampling and salted by term, which spreads their rows
over all tasks.

Models do not need one row per member and term, so their digest packs all members except hot keys.
"""

import math
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymark.functions.numbers import sum_where
from staymark.functions.terms import claim_chapter, extract_visit_topic
from staymark.functions.times import as_timestamp, event_date
from staymark.operators.frames import concurrently, alias_columns, union_all
from staymark.operators.packs import (
    CLAIMS,
    LOG_ROWS_SCHEMA,
    PACK_SCHEMA,
    SESSIONS,
    VISITS,
    deal_members,
    pack_members,
)
from staymark.operators.parcels import materialize_narrow, parcel_schema
from staymark.operators.terms import CHAPTER, CODE, TOPIC
from staymark.sources.tables import Bundle
from staymark.sources.workspace import materialize

APP_DAY = "app_day"
WEB_DAY = "web_day"
PAGE = "url"
TITLE = "title"
# A web visit that has not yet been exploded into its day, page and title events.
VISIT = "visit"

LOG_ROWS_PER_TASK = 300_000
# An account with more rows than this is a hot key. About 20 rows are sampled at this threshold.
BUSY_ROWS = 40_000
SAMPLES_PER_BUSY_ACCOUNT = 20
MAX_BUSY_ACCOUNTS = 10_000
# Maximum rows per account and term to shuffle to one task without map-side aggregation.
MAX_EQUAL_ROWS = 2_000_000


class Digest(NamedTuple):
    """Materialized aggregates of a bundle's logs, reusable for any cohort and vocabulary.

    Attributes:
        rows: The output of ``digest_logs`` for the accounts that are not packed.
        terms: One row per ``kind`` and ``term``, with a non-null ``member_id`` if any member has
            the term. The maximum ``last_ts`` is the latest timestamp in the logs.
        packs: The remaining members, if any, as ``PACK_SCHEMA`` rows with a ``pack`` ID.
    """

    rows: DataFrame
    terms: DataFrame
    packs: DataFrame | None = None

    @classmethod
    def of(cls, bundle: Bundle) -> Self:
        """Aggregate the bundle's logs and materialize the result."""
        rows = materialize(digest_logs(bundle))
        return cls(rows, _materialize_terms(rows))

    @classmethod
    def packed(cls, bundle: Bundle) -> Self:
        """Build a digest with hot keys in ``rows`` and all other members in ``packs``."""
        all_rows = log_rows(**bundle.logs)
        volume = _estimate_volume(all_rows)
        if len(volume.busy) > MAX_BUSY_ACCOUNTS:
            return cls.of(bundle)
        hot_key_digest = digest_tallies(
            tally(log_events(all_rows.filter(volume.is_busy)))
        )
        # This filter prunes no row groups, so use ``coalesce`` to skip Parquet dictionary filtering.
        is_regular = ~F.coalesce(volume.is_busy, F.lit(True))
        regular_packs = _build_packs(all_rows.filter(is_regular), volume.tasks)
        jobs = [
            partial(materialize, hot_key_digest),
            partial(materialize_narrow, regular_packs),
        ]
        rows, packs = concurrently(all_rows.sparkSession, jobs)
        pack_terms = packs.select("member_id", "last_ts", F.inline_outer("terms"))
        return cls(rows, _materialize_terms(union_all([rows, pack_terms])), packs)


class _VolumeEstimate(NamedTuple):
    """Sample-based estimates of the task count, hot keys and maximum rows per account."""

    tasks: int
    busy: list[int | None]
    most_rows: float

    @property
    def is_busy(self) -> Column:
        """Whether a row's ``member_id`` is a hot key or null."""
        member_id = F.col("member_id")
        return member_id.isNull() | member_id.isin(
            [key for key in self.busy if key is not None]
        )


def log_rows(
    app_usage: DataFrame, web_visits: DataFrame, claims: DataFrame
) -> DataFrame:
    """Union the three logs as ``(member_id, kind, event_ts, text, title)``.

    ``text`` holds a URL or an ICD code.
    """

    def normalize_log(
        log: DataFrame, kind: str, time_col: str, **text_cols: Column
    ) -> DataFrame:
        columns = alias_columns(
            kind=F.lit(kind), event_ts=as_timestamp(time_col), **text_cols
        )
        return log.select("member_id", *columns)

    return union_all(
        [
            normalize_log(app_usage, APP_DAY, "event_ts"),
            normalize_log(
                web_visits, VISIT, "event_ts", text=F.col("url"), title=F.col("title")
            ),
            normalize_log(claims, CODE, "diagnosis_date", text=F.col("icd_code")),
        ]
    )


def log_events(rows: DataFrame, *keep: str) -> DataFrame:
    """Expand ``log_rows`` output into ``(member_id, *keep, kind, term, event_ts)`` events.

    Only one event per log row keeps the timestamp.
    """
    ts = F.when(~F.col("kind").isin(PAGE, TITLE), F.col("event_ts"))
    events = _split_visits_by_kind(rows, F.lit(True))
    return events.select(
        "member_id", *keep, "kind", *alias_columns(term=_term(), event_ts=ts)
    )


def tally(events: DataFrame) -> DataFrame:
    """Compute ``events``, ``first_ts`` and ``last_ts``, grouped by all columns but ``event_ts``."""
    return events.groupBy(*events.drop("event_ts").columns).agg(
        F.count("*").alias("events"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )


def tally_logs(rows: DataFrame) -> DataFrame:
    """Count the events in ``log_rows`` output, partitioning by member and salting hot keys.

    Sampling affects only the partitioning. If it finds too many hot keys, or a member and term with
    too many rows for one task, all events are aggregated map-side instead.
    """
    volume = _estimate_volume(rows)
    if len(volume.busy) > MAX_BUSY_ACCOUNTS or (
        volume.most_rows > MAX_EQUAL_ROWS
        and _estimate_max_group_size(rows) > MAX_EQUAL_ROWS
    ):
        return tally(log_events(rows))
    salt = F.when(volume.is_busy, F.hash(_term())).otherwise(0)
    salted = _split_visits_by_kind(rows, volume.is_busy).withColumn("spread", salt)
    events = log_events(
        salted.repartition(volume.tasks, "member_id", "spread"), "spread"
    )
    return tally(events).drop("spread")


def digest_logs(bundle: Bundle) -> DataFrame:
    """Build the digest of the full logs. Null member IDs are kept as they affect the window end."""
    return digest_tallies(tally_logs(log_rows(**bundle.logs)))


def digest_tallies(tallies: DataFrame) -> DataFrame:
    """Roll up counts to ``(member_id, kind, term, mentions, known, different, first_ts, last_ts)``.

    ``tallies`` has one row per member, kind and term, with ``events``, ``first_ts`` and
    ``last_ts``. In the output, ``mentions`` counts all events, ``known`` counts those with a
    non-null day, page, title or code, and ``different`` is the distinct count of those values.
    ``term`` is set only for topics, chapters and codes.
    """
    kind = F.col("kind")

    def build_key(name: Column | str, term: Column | None) -> Column:
        return F.struct(
            *alias_columns(kind=F.lit(name), term=F.lit(term).cast("string"))
        )

    diagnosis_keys = [
        build_key(CODE, F.col("term")),
        build_key(CHAPTER, claim_chapter("term")),
    ]
    group_keys = (
        F.when(kind == PAGE, F.array(build_key(TOPIC, extract_visit_topic("term"))))
        .when(kind == CODE, F.array(*diagnosis_keys))
        .otherwise(F.array(build_key(kind, None)))
    )
    is_known = F.isnotnull("term").alias("is_known")
    exploded = tallies.select(
        "member_id", F.inline(group_keys), is_known, "events", "first_ts", "last_ts"
    )
    return exploded.groupBy("member_id", "kind", "term").agg(
        *alias_columns(
            mentions=F.sum("events"),
            known=sum_where(F.col("is_known"), "events"),
            different=F.count_if("is_known"),
            first_ts=F.min("first_ts"),
            last_ts=F.max("last_ts"),
        )
    )


def latest_time(digest: DataFrame) -> Column:
    """Return the digest's latest timestamp (the window end) as a scalar subquery."""
    return digest.agg(F.max("last_ts")).scalar()


def activity_summary() -> list[Column]:
    """Return aggregates over a member's digest rows, for ``activity.features_from_summaries``."""

    def when_kind(kind: str, column: str) -> Column:
        return F.when(F.col("kind") == kind, F.col(column))

    return alias_columns(
        num_app_sessions=F.sum(when_kind(APP_DAY, "mentions")),
        timed_sessions=F.sum(when_kind(APP_DAY, "known")),
        active_session_days=F.sum(when_kind(APP_DAY, "different")),
        first_session_ts=F.min(when_kind(APP_DAY, "first_ts")),
        last_session_ts=F.max(when_kind(APP_DAY, "last_ts")),
        web_visit_count=F.sum(when_kind(WEB_DAY, "mentions")),
        unique_urls=F.sum(when_kind(TOPIC, "different")),
        unique_titles=F.sum(when_kind(TITLE, "different")),
        web_active_days=F.sum(when_kind(WEB_DAY, "different")),
        last_web_visit=F.max(when_kind(WEB_DAY, "last_ts")),
        claim_count=F.sum(when_kind(CODE, "mentions")),
        unique_icd_codes=F.sum(when_kind(CODE, "different")),
        last_claim_date=F.max(when_kind(CODE, "last_ts")),
    )


def _split_visits_by_kind(rows: DataFrame, condition: Column) -> DataFrame:
    """Explode visits matching ``condition`` into day, page and title rows; keep other rows as is."""
    kinds = F.when((F.col("kind") == VISIT) & condition, F.lit([WEB_DAY, PAGE, TITLE]))
    exploded = rows.withColumn("part", F.explode_outer(kinds))
    return exploded.withColumn("kind", F.coalesce("part", "kind")).drop("part")


def _term() -> Column:
    kind = F.col("kind")
    day = F.unix_date(event_date()).cast("string")
    text = F.when(kind == TITLE, F.col("title")).when(
        kind.isin(PAGE, CODE), F.col("text")
    )
    return text.otherwise(day)


def _build_packs(rows: DataFrame, tasks: int) -> DataFrame:
    kind = F.col("kind")
    log_id = (
        F.when(kind == VISIT, VISITS).when(kind == CODE, CLAIMS).otherwise(SESSIONS)
    )
    encoded = rows.withColumn("log", log_id.cast("byte")).select(LOG_ROWS_SCHEMA.names)
    batches = encoded.mapInArrow(
        partial(deal_members, tasks=tasks), parcel_schema(len(LOG_ROWS_SCHEMA))
    )
    packs = batches.repartitionById(tasks, "destination").mapInArrow(
        pack_members, PACK_SCHEMA
    )
    return packs.withColumn("pack", F.spark_partition_id())


def _materialize_terms(rows: DataFrame) -> DataFrame:
    max_exprs = [F.max(name).alias(name) for name in ("member_id", "last_ts")]
    return materialize(rows.groupBy("kind", "term").agg(*max_exprs))


def _sample_fraction() -> float:
    return min(SAMPLES_PER_BUSY_ACCOUNT / BUSY_ROWS, 1.0)


def _estimate_volume(rows: DataFrame) -> _VolumeEstimate:
    fraction = _sample_fraction()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    sample = rows.select("member_id").sample(fraction, seed=0)
    account_counts = sample.groupBy("member_id").agg(
        (F.count("*") / fraction).alias("rows")
    )
    # Accounts that are not hot keys are grouped together under a null key.
    hot_key = F.when(F.col("rows") > BUSY_ROWS, F.col("member_id")).alias("account")
    volumes = account_counts.groupBy(hot_key).agg(F.sum("rows"), F.max("rows"))
    estimates = volumes.limit(MAX_BUSY_ACCOUNTS + 1).collect()
    hot_keys, row_counts, max_row_counts = zip(
        *estimates or [(None, 0, 0)], strict=True
    )
    tasks_per_core = max(math.ceil(sum(row_counts) / LOG_ROWS_PER_TASK / cores), 1)
    return _VolumeEstimate(cores * tasks_per_core, list(hot_keys), max(max_row_counts))


def _estimate_max_group_size(rows: DataFrame) -> float:
    """Estimate the event count of the largest (member, kind, term) group."""
    tallies = tally(log_events(rows.sample(_sample_fraction(), seed=0)))
    return (tallies.agg(F.max("events")).first()[0] or 0) / _sample_fraction()
