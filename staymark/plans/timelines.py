"""Jobs that analyze the timing of each member's claims, web visits and app sessions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymark.functions.terms import is_priority_code, extract_visit_topic
from staymark.functions.times import event_date, whole_days_between
from staymark.operators import lapses, survival
from staymark.operators.activity import window_end
from staymark.operators.asof import asof_join
from staymark.operators.engagement import (
    days_since_previous,
    engagement_events,
    trailing_sum,
)
from staymark.operators.frames import alias_columns, union_all
from staymark.operators.intervals import interval_join, merge_intervals
from staymark.sources.schemas import LOG_TIME_COLUMNS, TRAIN
from staymark.sources.tables import read_bundle, read_table, read_training_bundle
from staymark.sources.workspace import materialize

_COUNTED_AS = {"app_usage": "sessions", "web_visits": "visits", "claims": "claims"}


def claim_prior_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each claim to the member's latest web visit and app session before the diagnosis date.

    Ties on visit time are broken by the lowest URL. Returns exactly one row per claim.
    """
    claims = read_table(spark, data_dir, "claims")
    visits = read_table(spark, data_dir, "web_visits").withColumnRenamed(
        "event_ts", "visit_ts"
    )
    sessions = read_table(spark, data_dir, "app_usage").withColumnRenamed(
        "event_ts", "session_ts"
    )

    def join_latest(
        df: DataFrame, events: DataFrame, ts_col: str, *extra_cols: str
    ) -> DataFrame:
        events = events.select("member_id", ts_col, *extra_cols)
        return asof_join(
            df, events, ["member_id"], "diagnosis_date", ts_col, strict=True
        )

    joined = join_latest(
        join_latest(claims, sessions, "session_ts"), visits, "visit_ts", "url"
    )
    visit_cols = alias_columns(
        topic=F.when(F.isnotnull("visit_ts"), extract_visit_topic()),
        days_since_visit=whole_days_between("visit_ts", "diagnosis_date"),
    )
    return joined.select(*claims.columns, "visit_ts", "url", *visit_cols, "session_ts")


def diagnosis_response_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time to engagement after a priority diagnosis, to schedule follow-up calls.

    For each untreated member, the duration runs from the date of their first claim with a code to
    their next app session or web visit. Members with neither are ``censored`` at the end of the
    observation window. ``silent_share`` is the survival estimate per code, churn outcome and day.
    A code's ``log_rank_z`` is below about -2 if churners take significantly longer to engage.
    """
    bundle = read_training_bundle(spark, data_dir)
    diagnoses = (
        bundle.claims.dropna()
        .filter(is_priority_code())
        .groupBy("member_id", "icd_code")
    )
    first_diagnoses = diagnoses.agg(F.min("diagnosis_date").alias("first_date"))
    cases = first_diagnoses.join(
        bundle.churn_labels.select("member_id", "churn"), "member_id"
    )
    events = engagement_events(bundle.app_usage, bundle.web_visits).drop("is_app")
    joined = asof_join(
        cases, events, ["member_id"], "first_date", "event_ts", direction="forward"
    )

    end_date = event_date(F.coalesce("event_ts", window_end(bundle)))
    durations = joined.withColumn(
        "days", F.datediff(end_date, "first_date").cast("long")
    )
    group_cols = ["icd_code", "churn"]
    table = materialize(
        survival.life_table(durations, group_cols, "days", F.isnotnull("event_ts"))
    )
    log_rank_stats = survival.log_rank(table, ["icd_code"], "days", F.col("churn") == 1)
    curve = survival.survival_curve(table, group_cols, "days").join(
        log_rank_stats, "icd_code"
    )
    renames = {"at_risk": "waiting", "events": "responded", "survival": "silent_share"}
    metric_cols = [
        "at_risk",
        "events",
        "censored",
        "survival",
        "std_error",
        "log_rank_z",
    ]
    return curve.select(*group_cols, "days", *metric_cols).withColumnsRenamed(renames)


def care_episode_lapses(
    spark: SparkSession, data_dir: str, cover_days: int = 30
) -> DataFrame:
    """Compute the overlap in hours between care episodes and lapses in app usage.

    Each claim spans ``cover_days``. Overlapping or adjacent intervals for a member and code merge
    into an episode. Returns one row per episode and overlapping lapse of at least two weeks.
    """
    intervals = (
        read_table(spark, data_dir, "claims")
        .dropna()
        .distinct()
        .withColumns(
            {
                "episode_start": F.col("diagnosis_date"),
                "episode_end": F.date_add("diagnosis_date", cover_days),
            }
        )
    )
    episode_cols = ("episode_start", "episode_end")
    lapse_cols = ("lapse_start", "lapse_end")
    episodes = merge_intervals(intervals, ["member_id", "icd_code"], *episode_cols)
    spells = materialize(
        lapses.build_usage_spells(read_table(spark, data_dir, "app_usage"))
    )
    usage_lapses = lapses.between(spells).withColumnRenamed(
        "last_session_ts", "lapse_start"
    )
    usage_lapses = usage_lapses.select("member_id", *lapse_cols)

    overlaps = interval_join(
        episodes, usage_lapses, ["member_id"], episode_cols, lapse_cols
    )
    hours = F.expr("(overlap_end - overlap_start) div INTERVAL 1 HOUR").alias(
        "overlap_hours"
    )
    return overlaps.select(*episodes.columns, *lapse_cols, hours)


def rolling_activity(
    spark: SparkSession, data_dir: str, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute rolling activity counts per member and active day, over 7 and 28 days by default.

    Active days are counted over the longest window in ``window_days``.
    """
    events = union_all(
        df.select(
            "member_id",
            *alias_columns(day=event_date(LOG_TIME_COLUMNS[name]), log=F.lit(name)),
        )
        for name, df in read_bundle(spark, data_dir, TRAIN).logs.items()
    )
    daily_counts = (
        events.dropna()
        .groupBy("member_id", F.unix_date("day").alias("day_no"))
        .agg(
            *[
                F.count_if(F.col("log") == table).alias(name)
                for table, name in _COUNTED_AS.items()
            ]
        )
    )
    rolling_sums = [
        trailing_sum(F.col(name), days).alias(f"{name}_{days}d")
        for days in window_days
        for name in _COUNTED_AS.values()
    ]
    return daily_counts.select(
        "member_id",
        F.date_from_unix_date("day_no").alias("activity_date"),
        *rolling_sums,
        trailing_sum(F.lit(1), max(window_days)).alias(
            f"active_days_{max(window_days)}d"
        ),
        days_since_previous().alias("days_since_previous"),
    )
