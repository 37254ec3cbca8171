"""Data quality checks for activity log defects that would silently distort features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymark.functions.numbers import zero_if_null, sum_where
from staymark.functions.times import event_date


def count_log_defects(log: DataFrame, time_column: str, labels: DataFrame) -> DataFrame:
    """Return one row of defect counts, computed in a single scan of the log.

    The log is aggregated to one row per member and day before joining to the labels, so neither
    shared accounts nor null member IDs skew the join.
    """
    row_counts = log.groupBy(*log.columns).count()
    daily_counts = row_counts.groupBy(
        "member_id", event_date(time_column).alias("day")
    ).agg(F.sum("count").alias("rows"), F.count("*").alias("distinct_rows"))
    members = labels.select(
        "member_id", "signup_date", F.lit(True).alias("is_labelled")
    )
    is_null_member = F.col("member_id").isNull()
    return daily_counts.join(members, "member_id", "full").agg(
        zero_if_null(F.sum("rows")).alias("total_rows"),
        sum_where(is_null_member, "rows").alias("null_member_rows"),
        sum_where(F.col("day").isNull(), "rows").alias("null_time_rows"),
        zero_if_null(F.sum("rows") - F.sum("distinct_rows")).alias("repeated_rows"),
        sum_where(~is_null_member & F.col("is_labelled").isNull(), "rows").alias(
            "unlabelled_rows"
        ),
        sum_where(F.col("day") < F.col("signup_date"), "rows").alias(
            "before_signup_rows"
        ),
        F.count_if(F.col("rows").isNull()).alias("silent_members"),
    )
