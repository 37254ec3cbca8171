"""Compute weekly point-in-time features without rescanning the logs for each week.

Logs are aggregated into weekly deltas per member, with each distinct URL or code counted in the week
it first occurs. Cumulative aggregates over these few rows per member produce every snapshot.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymark.functions.numbers import zero_if_null
from staymark.functions.times import event_date, week_start, whole_days_between
from staymark.operators.frames import small_table, union_all
from staymark.sources.schemas import LOG_TIME_COLUMNS
from staymark.sources.tables import Bundle

_COUNT_COLUMNS = (
    "num_app_sessions",
    "web_visit_count",
    "claim_count",
    "active_session_days",
    "unique_urls",
    "unique_icd_codes",
)
_LATEST_TIME_COLUMNS = ("last_session", "last_web_visit", "last_claim")


def infer_snapshot_dates(bundle: Bundle) -> DataFrame:
    """Return a ``snapshot_date`` for the Monday after each week with a timestamped log row."""
    snapshot_dates = union_all(
        log.select(_next_monday(LOG_TIME_COLUMNS[name]).alias("snapshot_date"))
        for name, log in bundle.logs.items()
    )
    return snapshot_dates.distinct().dropna()


def build_snapshot_dates(spark: SparkSession, dates: Sequence[date]) -> DataFrame:
    """Build a ``snapshot_date`` DataFrame from ``dates``, which must all be Mondays."""
    if invalid_dates := [str(day) for day in dates if day.weekday() != 0]:
        raise ValueError(
            f"snapshots are taken on Mondays, not on {', '.join(invalid_dates)}"
        )
    return small_table(spark, [(day,) for day in set(dates)], "snapshot_date date")


def weekly_features(bundle: Bundle, snapshot_dates: DataFrame) -> DataFrame:
    """Compute features from events strictly before each snapshot, for members signed up by then."""
    labels = bundle.churn_labels.select("member_id", "signup_date")
    # A row with a null ``since`` gives each member an all-zero state before their first activity.
    deltas = union_all([*_weekly_changes(bundle), labels.select("member_id")])
    member_window = Window.partitionBy("member_id").orderBy(F.asc_nulls_first("since"))
    running_window = member_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    states = deltas.select(
        "member_id",
        "since",
        F.lead("since").over(member_window).alias("until"),
        *[
            zero_if_null(F.sum(name).over(running_window)).alias(name)
            for name in _COUNT_COLUMNS
        ],
        *[
            F.max(name).over(running_window).alias(name)
            for name in _LATEST_TIME_COLUMNS
        ],
    )

    def is_valid_at(as_of: Column) -> Column:
        conditions = [
            F.col("since") <= as_of,
            F.col("until") > as_of,
            F.col("signup_date") < as_of,
        ]
        return F.least(*conditions, F.lit(True))

    calendar = snapshot_dates.agg(F.collect_list("snapshot_date")).scalar()
    joined = states.join(labels, "member_id").withColumn("calendar", calendar)
    return joined.withColumn(
        "snapshot_date", F.explode(F.filter("calendar", is_valid_at))
    ).select(
        "snapshot_date",
        "member_id",
        *_COUNT_COLUMNS,
        *[
            zero_if_null(whole_days_between(name, "snapshot_date")).alias(
                f"days_since_{name}"
            )
            for name in _LATEST_TIME_COLUMNS
        ],
    )


def _weekly_changes(bundle: Bundle) -> list[DataFrame]:
    """Return weekly deltas keyed by member and ``since``, the Monday each delta takes effect."""
    app, web, claims = (
        log.withColumn("since", _next_monday(LOG_TIME_COLUMNS[name])).dropna(
            subset=["member_id", LOG_TIME_COLUMNS[name]]
        )
        for name, log in bundle.logs.items()
    )
    return [
        app.groupBy("member_id", "since").agg(
            F.count("*").alias("num_app_sessions"),
            F.count_distinct(event_date()).alias("active_session_days"),
            F.max("event_ts").alias("last_session"),
        ),
        web.groupBy("member_id", "since").agg(
            F.count("*").alias("web_visit_count"),
            F.max("event_ts").alias("last_web_visit"),
        ),
        claims.groupBy("member_id", "since").agg(
            F.count("*").alias("claim_count"),
            F.max("diagnosis_date").alias("last_claim"),
        ),
        _count_first_occurrences(web, "url", "unique_urls"),
        _count_first_occurrences(claims, "icd_code", "unique_icd_codes"),
    ]


def _count_first_occurrences(
    log: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    first_seen = log.groupBy("member_id", value_col).agg(F.min("since").alias("since"))
    return first_seen.groupBy("member_id", "since").agg(
        F.count(value_col).alias(output_col)
    )


def _next_monday(time_col: str) -> Column:
    return F.date_add(week_start(time_col), 7)
