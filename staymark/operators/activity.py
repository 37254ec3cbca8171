"""Per-member activity features: frequency, diversity and recency.

All aggregates are combined map-side, and distinct counts shuffle on (member, value) first, so the
raw rows of a hot key, such as a shared account, never all land in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymark.functions.numbers import zero_if_null
from staymark.functions.terms import PRIORITY_CONDITIONS, is_priority_code
from staymark.functions.times import as_timestamp, event_date, whole_days_between
from staymark.operators.frames import quoted_columns, union_all
from staymark.sources.tables import Bundle

APP_FEATURES = (
    "session_count",
    "active_session_days",
    "session_span_days",
    "sessions_per_active_day",
    "days_since_last_session",
    "num_app_sessions",
    "avg_daily_app_sessions",
)
WEB_FEATURES = (
    "web_visit_count",
    "unique_urls",
    "unique_titles",
    "web_active_days",
    "days_since_last_web_visit",
    "visits_per_web_day",
)
CLAIMS_FEATURES = ("claim_count", "unique_icd_codes", "days_since_last_claim")
TENURE_FEATURES = ("member_tenure_days",)
ACTIVITY_FEATURES = APP_FEATURES + WEB_FEATURES + CLAIMS_FEATURES + TENURE_FEATURES

ROW_COUNTS = {
    "app_usage": "num_app_sessions",
    "web_visits": "web_visit_count",
    "claims": "claim_count",
}

# Struct column that holds the full label row, to avoid name collisions with derived columns.
LABEL_ROW = "_label_row"


def drop_null_members(log: DataFrame) -> DataFrame:
    """Drop log rows with a null ``member_id``."""
    return log.filter(F.col("member_id").isNotNull())


def latest_log_times(bundle: Bundle) -> DataFrame:
    """Return one row with each log's latest timestamp and the overall maximum as ``window_end``."""
    timestamps = union_all(
        [
            bundle.app_usage.select(F.col("event_ts").alias("app_end")),
            bundle.web_visits.select(F.col("event_ts").alias("web_end")),
            bundle.claims.select(as_timestamp("diagnosis_date").alias("claims_end")),
        ]
    )
    max_timestamps = timestamps.agg(
        *[F.max(name).alias(name) for name in timestamps.columns]
    )
    return max_timestamps.withColumn("window_end", F.greatest(*max_timestamps.columns))


def window_end(bundle: Bundle) -> Column:
    """Return the bundle's reference timestamp for recency and tenure, as a scalar subquery."""
    return latest_log_times(bundle).select("window_end").scalar()


def app_activity(app_usage: DataFrame) -> DataFrame:
    """Aggregate total and timestamped sessions, active days and first/last session per member."""
    return (
        drop_null_members(app_usage)
        .groupBy("member_id")
        .agg(
            F.count("*").alias("num_app_sessions"),
            F.count("event_ts").alias("timed_sessions"),
            F.count_distinct(event_date()).alias("active_session_days"),
            F.min("event_ts").alias("first_session_ts"),
            F.max("event_ts").alias("last_session_ts"),
        )
    )


def web_activity(web_visits: DataFrame) -> DataFrame:
    """Aggregate visits, distinct URLs, titles and days, and first/last visit per member."""
    return (
        drop_null_members(web_visits)
        .groupBy("member_id")
        .agg(
            F.count("*").alias("web_visit_count"),
            F.count_distinct("url").alias("unique_urls"),
            F.count_distinct("title").alias("unique_titles"),
            F.count_distinct(event_date()).alias("web_active_days"),
            F.min("event_ts").alias("first_web_visit"),
            F.max("event_ts").alias("last_web_visit"),
        )
    )


def claims_activity(claims: DataFrame) -> DataFrame:
    """Aggregate claim count, distinct ICD codes and latest diagnosis date per member."""
    return (
        drop_null_members(claims)
        .groupBy("member_id")
        .agg(
            F.count("*").alias("claim_count"),
            F.count_distinct("icd_code").alias("unique_icd_codes"),
            F.max("diagnosis_date").alias("last_claim_date"),
        )
    )


def session_frequency_measures() -> dict[str, Column]:
    """Return the expressions over ``app_activity`` that do not depend on the window end."""
    return {
        "session_span_days": whole_days_between("first_session_ts", "last_session_ts")
        + 1,
        "sessions_per_active_day": F.try_divide(
            "num_app_sessions", "active_session_days"
        ),
    }


def app_measures() -> dict[str, Column]:
    """Return rate and recency expressions over ``app_activity`` and a ``window_end`` column."""
    return {
        **session_frequency_measures(),
        "days_since_last_session": whole_days_between("last_session_ts", "window_end"),
        "avg_daily_app_sessions": zero_if_null(
            F.try_divide("timed_sessions", "active_session_days")
        ),
    }


def web_measures() -> dict[str, Column]:
    """Return rate and recency expressions over ``web_activity`` and a ``window_end`` column."""
    return {
        "days_since_last_web_visit": whole_days_between("last_web_visit", "window_end"),
        "visits_per_web_day": F.try_divide("web_visit_count", "web_active_days"),
    }


def claims_measures() -> dict[str, Column]:
    """Return the recency expression over ``claims_activity`` and a ``window_end`` column."""
    return {
        "days_since_last_claim": whole_days_between("last_claim_date", "window_end")
    }


def activity_features(bundle: Bundle, end: Column | None = None) -> DataFrame:
    """Add ``ACTIVITY_FEATURES`` to each label row, as of ``end`` or the bundle's window end."""
    summaries = [
        app_activity(bundle.app_usage),
        web_activity(bundle.web_visits),
        claims_activity(bundle.claims),
    ]
    end = window_end(bundle) if end is None else end
    return with_label_columns(
        features_from_summaries(bundle.churn_labels, summaries, end)
    )


def features_from_summaries(
    labels: DataFrame,
    summaries: Sequence[DataFrame],
    end: Column,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Derive ``ACTIVITY_FEATURES`` from per-member summaries of the three logs.

    Inactive members are kept and unlabelled members are dropped. Null features are filled with 0,
    except ``session_count``, which stays null for members who never used the app. ``keep`` lists
    extra summary columns to pass through. A label column whose name collides with a feature or a
    ``keep`` column is available only in ``LABEL_ROW``.
    """
    joined = labels.select("member_id", F.struct("*").alias(LABEL_ROW))
    for summary in summaries:
        joined = joined.join(summary, "member_id", "left")
    measures = {
        "session_count": F.col("timed_sessions"),
        **app_measures(),
        **web_measures(),
        **claims_measures(),
        "member_tenure_days": whole_days_between(
            f"{LABEL_ROW}.signup_date", "window_end"
        ),
    }
    with_measures = joined.withColumn("window_end", end).withColumns(measures)
    derived = [*ACTIVITY_FEATURES, *keep, LABEL_ROW]
    label_cols = [
        f"{LABEL_ROW}.{c}" for c in quoted_columns(labels.drop("member_id", *derived))
    ]
    features = with_measures.select("member_id", *label_cols, *derived)
    return features.fillna(
        0, [name for name in ACTIVITY_FEATURES if name != "session_count"]
    )


def label_column_names(members: DataFrame) -> list[str]:
    """Return the field names of the ``LABEL_ROW`` struct, or an empty list if it is absent."""
    return (
        members.schema[LABEL_ROW].dataType.names if LABEL_ROW in members.columns else []
    )


def with_label_columns(members: DataFrame) -> DataFrame:
    """Select the original label columns, then the features whose names do not collide with them."""
    features = members.drop(LABEL_ROW, *label_column_names(members))
    return members.select(f"{LABEL_ROW}.*", *quoted_columns(features))


def unpivot_activity_features(
    features: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``ACTIVITY_FEATURES`` to ``(*keep, feature, value)``, filling null values with 0."""
    values = [
        zero_if_null(name).cast("double").alias(name) for name in ACTIVITY_FEATURES
    ]
    return features.unpivot(list(keep), values, "feature", "value")


def with_row_counts(members: DataFrame, logs: dict[str, DataFrame]) -> DataFrame:
    """Add a per-member row count column for each of ``logs``, named as in ``ROW_COUNTS``."""
    for log_name, log in logs.items():
        counts = log.groupBy("member_id").agg(F.count("*").alias(ROW_COUNTS[log_name]))
        members = members.join(counts, "member_id", "left")
    return members.fillna(0, [ROW_COUNTS[log_name] for log_name in logs])


def with_priority_conditions(members: DataFrame, claims: DataFrame) -> DataFrame:
    """Add a non-null flag per priority condition, true if the member has a claim for it."""
    flags = [
        F.bool_or(F.col("icd_code") == code).alias(flag)
        for flag, code in PRIORITY_CONDITIONS.items()
    ]
    conditions = claims.filter(is_priority_code()).groupBy("member_id").agg(*flags)
    return members.join(conditions, "member_id", "left").fillna(
        False, list(PRIORITY_CONDITIONS)
    )
