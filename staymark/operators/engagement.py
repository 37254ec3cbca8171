"""App and web engagement over time.

Logs are first aggregated to one row per member and day. Windows and joins by member then process at
most one row per calendar day, even for hot keys.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staymark.functions.numbers import sum_where
from staymark.functions.times import event_date


def engagement_events(app_usage: DataFrame, web_visits: DataFrame) -> DataFrame:
    """Union the app and web logs as ``(member_id, event_ts, is_app)``, dropping null timestamps."""
    app = app_usage.select("member_id", "event_ts", F.lit(True).alias("is_app"))
    web = web_visits.select("member_id", "event_ts", F.lit(False).alias("is_app"))
    return app.union(web).filter(F.col("event_ts").isNotNull())


def daily_activity(events: DataFrame) -> DataFrame:
    """Return ``(member_id, day, sessions, visits, events)`` for each member and active day."""
    return events.groupBy("member_id", event_date().alias("day")).agg(
        F.count_if("is_app").alias("sessions"),
        F.count_if(~F.col("is_app")).alias("visits"),
        F.count("*").alias("events"),
    )


def activity_trends(daily: DataFrame, last_day: Column, period_days: int) -> DataFrame:
    """Compute each member's events in the last two periods and longest streak and break in days."""
    window = Window.partitionBy("member_id").orderBy("day")
    idle_days = F.datediff("day", F.lag("day").over(window)) - 1
    days = daily.withColumns(
        {"idle_days": idle_days, "age": F.datediff(last_day, "day")}
    )
    starts_streak = ~F.col("idle_days").eqNullSafe(0)
    days = days.withColumn(
        "streak_start", F.max(F.when(starts_streak, F.col("day"))).over(window)
    )
    age = F.col("age")
    return days.groupBy("member_id").agg(
        sum_where(age < period_days, "events").alias("recent_events"),
        sum_where(age.between(period_days, 2 * period_days - 1), "events").alias(
            "earlier_events"
        ),
        F.max(F.datediff("day", "streak_start") + 1)
        .cast("long")
        .alias("longest_streak_days"),
        F.max("idle_days").cast("long").alias("longest_break_days"),
    )


def activity_around(
    anchors: DataFrame, anchor_date: str, daily: DataFrame, days: int
) -> DataFrame:
    """Add the member's session and visit counts for the ``days`` before and after each anchor date.

    The anchor date itself is the first day of the "after" period.
    """
    offset = F.datediff("day", anchor_date)
    periods = {
        "before": offset.between(-days, -1),
        "after": offset.between(0, days - 1),
    }
    counts = [
        sum_where(in_period, measure).alias(f"{measure}_{period}")
        for measure in ("sessions", "visits")
        for period, in_period in periods.items()
    ]
    return (
        anchors.join(daily, "member_id", "left").groupBy(*anchors.columns).agg(*counts)
    )


def trailing_sum(value: Column, days: int) -> Column:
    """Return a per-member rolling sum over the ``days`` calendar days ending at each ``day_no``.

    The window uses a range frame, so days without a row still count towards its length. All such
    columns in a single ``select`` share one shuffle and one sort.
    """
    if days < 1:
        raise ValueError("a trailing window has at least one day")
    return F.sum(value).over(
        _member_day_window().rangeBetween(1 - days, Window.currentRow)
    )


def days_since_previous() -> Column:
    """Return the days since the member's previous ``day_no``, or null for their first row."""
    return (F.col("day_no") - F.lag("day_no").over(_member_day_window())).cast("long")


def _member_day_window() -> WindowSpec:
    return Window.partitionBy("member_id").orderBy("day_no")
