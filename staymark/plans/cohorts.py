"""Jobs that report engagement and churn by condition, signup cohort and time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymark.functions.numbers import zero_if_null
from staymark.functions.terms import (
    PRIORITY_CONDITIONS,
    is_priority_code,
    extract_visit_topic,
)
from staymark.functions.text import THEME_WORDS, page_text, extract_themes
from staymark.functions.times import event_date, week_start
from staymark.operators import activity, engagement
from staymark.operators.frames import (
    matching_names,
    alias_columns,
    small_table,
    union_all,
)
from staymark.operators.itemsets import frequent_code_sets
from staymark.operators.subtotals import Grouping, audience_subtotals
from staymark.sources.schemas import LOG_TIME_COLUMNS, TRAIN
from staymark.sources.tables import read_bundle, read_table, untreated


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report visits, readers and churn by topic, month, signup year and outreach, with subtotals.

    ``rolled_up`` is a bitmask of the aggregated dimensions, with values 8, 4, 2 and 1 respectively.
    """
    visits = read_table(spark, data_dir, "web_visits").select(
        "member_id",
        *alias_columns(
            topic=extract_visit_topic(), visit_month=F.trunc(event_date(), "month")
        )
    )
    labels = read_table(spark, data_dir, "churn_labels")
    churn = F.col("churn")
    subtotals = audience_subtotals(
        visits,
        labels.withColumn("signup_year", F.year("signup_date")),
        Grouping.cube("topic", "visit_month"),
        Grouping.cube("signup_year", "outreach"),
        {
            "readers": F.lit(True),
            "labelled_readers": churn.isNotNull(),
            "churners": churn == 1,
        },
    )
    churn_rate = F.try_divide("churners", "labelled_readers")
    return subtotals.withColumnRenamed("events", "visits").withColumn(
        "churn_rate", churn_rate
    )


def priority_cohort_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report churn and engagement per combination of priority conditions and outreach."""
    bundle = read_bundle(spark, data_dir, TRAIN)
    members = activity.with_row_counts(
        activity.with_priority_conditions(bundle.churn_labels, bundle.claims),
        {"app_usage": bundle.app_usage, "web_visits": bundle.web_visits},
    )
    return members.groupBy(*PRIORITY_CONDITIONS, "outreach").agg(
        F.count("*").alias("members"),
        F.sum("churn").alias("churners"),
        F.avg("churn").alias("churn_rate"),
        F.avg("num_app_sessions").alias("mean_app_sessions"),
        F.avg("web_visit_count").alias("mean_web_visits"),
    )


def cohort_content_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether members with priority conditions read the content themes targeted at them."""
    visits = activity.drop_null_members(read_table(spark, data_dir, "web_visits"))
    theme_counts = (
        visits.select(
            "member_id", F.explode(extract_themes(page_text())).alias("theme")
        )
        .groupBy("member_id")
        .agg(
            *[F.count_if(F.col("theme") == theme).alias(theme) for theme in THEME_WORDS]
        )
    )
    members = activity.with_priority_conditions(
        read_table(spark, data_dir, "churn_labels"),
        read_table(spark, data_dir, "claims"),
    ).join(theme_counts, "member_id", "left")

    cohorts = {"all": F.lit(True)} | {
        code: F.col(flag) for flag, code in PRIORITY_CONDITIONS.items()
    }
    # Placeholder rows with a null member_id keep empty cohorts in the report.
    placeholders = small_table(spark, [(name,) for name in cohorts], "cohort string")
    cohort_members = union_all(
        [members.withColumn("cohort", matching_names(cohorts)), placeholders]
    )
    exposure_metrics = [
        F.struct(
            F.lit(theme).alias("theme"),
            F.count("member_id").alias("members"),
            F.count_if(F.col(theme) > 0).alias("readers"),
            zero_if_null(F.sum(theme)).alias("visits"),
            F.try_divide(F.count_if(F.col(theme) > 0), F.count("member_id")).alias(
                "reader_share"
            ),
            F.avg(F.when(F.col(theme) > 0, F.col("churn"))).alias("reader_churn_rate"),
        )
        for theme in THEME_WORDS
    ]
    totals = cohort_members.groupBy("cohort").agg(
        F.array(*exposure_metrics).alias("themes")
    )
    return totals.select("cohort", F.inline("themes"))


def post_diagnosis_engagement(
    spark: SparkSession, data_dir: str, days: int = 14
) -> DataFrame:
    """Compare each member's app and web use before and after their first priority diagnosis."""
    bundle = read_bundle(spark, data_dir, TRAIN)
    first_diagnoses = (
        bundle.claims.dropna()
        .filter(is_priority_code())
        .groupBy("member_id", "icd_code")
        .agg(F.min("diagnosis_date").alias("first_date"))
    )
    daily_counts = engagement.daily_activity(_read_events(spark, data_dir))
    dates = union_all(
        log.select(event_date(LOG_TIME_COLUMNS[name]).alias("day"))
        for name, log in bundle.logs.items()
    )
    observed_range = dates.agg(
        F.struct(F.min("day").alias("start"), F.max("day").alias("end"))
    )
    has_full_window = (F.datediff("first_date", "observed.start") >= days) & (
        F.datediff("observed.end", "first_date") >= days - 1
    )
    return (
        engagement.activity_around(first_diagnoses, "first_date", daily_counts, days)
        .withColumn("observed", observed_range.scalar())
        .withColumn("full_window", has_full_window)
        .drop("observed")
    )


def engagement_trend(
    spark: SparkSession, data_dir: str, period_days: int = 28
) -> DataFrame:
    """Report each member's activity trend, longest active streak and longest inactivity gap."""
    events = _read_events(spark, data_dir)
    last_day = events.agg(event_date(F.max("event_ts"))).scalar()
    trends = engagement.activity_trends(
        engagement.daily_activity(events), last_day, period_days
    )
    members = read_table(spark, data_dir, "churn_labels").join(
        trends, "member_id", "left"
    )
    return members.fillna(
        0, ["recent_events", "earlier_events", "longest_streak_days"]
    ).select(
        "member_id",
        "churn",
        "recent_events",
        "earlier_events",
        F.try_divide("recent_events", "earlier_events").alias("trend"),
        "longest_streak_days",
        "longest_break_days",
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly active members by signup month to show how engagement varies with tenure."""
    members = (
        read_table(spark, data_dir, "churn_labels")
        .dropna(subset="signup_date")
        .withColumn("signup_month", F.trunc("signup_date", "month"))
    )
    events = _read_events(spark, data_dir).withColumn(
        "week_start", week_start("event_ts")
    )
    active_counts = (
        events.select("member_id", "week_start")
        .distinct()
        .join(members, "member_id")
        .groupBy("signup_month", "week_start")
        .agg(F.count("*").alias("active_members"))
    )
    weeks = events.select("week_start").distinct().agg(F.collect_list("week_start"))
    cohort_weeks = (
        members.groupBy("signup_month")
        .agg(F.count("*").alias("members"), F.avg("churn").alias("churn_rate"))
        .withColumn("weeks", weeks.scalar())
        .select(
            "signup_month",
            F.explode("weeks").alias("week_start"),
            "members",
            "churn_rate",
        )
    )
    retention = cohort_weeks.join(
        active_counts, ["signup_month", "week_start"], "left"
    ).fillna(0, "active_members")
    return retention.withColumn(
        "active_share", F.col("active_members") / F.col("members")
    )


def frequent_diagnosis_sets(
    spark: SparkSession, data_dir: str, min_pct: int = 1
) -> DataFrame:
    """Mine frequent diagnosis itemsets among untreated members and report their churn rates."""
    labels = untreated(read_table(spark, data_dir, "churn_labels"))
    min_members = max(2, -(-labels.count() * min_pct // 100))
    return frequent_code_sets(
        read_table(spark, data_dir, "claims"), labels, min_members
    ).select(
        "codes",
        F.size("codes").alias("set_size"),
        "members",
        "churners",
        (F.col("churners") / F.col("members")).alias("churn_rate"),
    )


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.engagement_events(
        read_table(spark, data_dir, "app_usage"),
        read_table(spark, data_dir, "web_visits"),
    )
