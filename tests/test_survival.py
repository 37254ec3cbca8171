"""Test survival curves and the log-rank test against published results and edge cases."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from staymark.operators.frames import small_table
from staymark.operators.survival import life_table, log_rank, survival_curve
from staymark.plans import timelines
from tests.support import assert_same_rows, write_tables

SCHEMA = "site string, treated boolean, weeks int, relapsed boolean"

# Weeks in remission in the trial of Freireich et al. (1963), the textbook case for both methods.
REMISSIONS = {
    (True, True): [6, 6, 6, 7, 10, 13, 16, 22, 23],
    (True, False): [6, 9, 10, 11, 17, 19, 20, 25, 32, 32, 34, 35],
    (False, True): [
        1,
        1,
        2,
        2,
        3,
        4,
        4,
        5,
        5,
        8,
        8,
        8,
        8,
        11,
        11,
        12,
        12,
        15,
        17,
        22,
        23,
    ],
}


def build_life_table(spark, rows):
    durations_df = small_table(spark, rows, SCHEMA)
    return life_table(durations_df, ["site", "treated"], "weeks", F.col("relapsed"))


def test_remission_trial_matches_published_results(spark):
    rows = [
        ("a", arm, t, event)
        for (arm, event), durations in REMISSIONS.items()
        for t in durations
    ]
    table = build_life_table(spark, rows)
    curve = survival_curve(table, ["site", "treated"], "weeks").where(
        "treated AND events > 0"
    )
    steps = curve.orderBy("weeks").toPandas().round(3)
    assert steps.at_risk.tolist() == [21, 17, 15, 12, 11, 7, 6]
    assert steps.survival.tolist() == [0.857, 0.807, 0.753, 0.690, 0.627, 0.538, 0.448]
    assert steps.std_error.tolist() == [0.076, 0.087, 0.096, 0.107, 0.114, 0.128, 0.135]

    [(_, observed, expected, z)] = log_rank(
        table, ["site"], "weeks", F.col("treated")
    ).collect()
    assert (observed, round(expected, 2), round(z * abs(z), 2)) == (9, 19.25, -16.79)


def test_null_groups_are_included_and_single_arm_statistic_is_null(spark):
    rows = [(None, True, 0, True)] * 2 + [("b", True, 3, False), ("b", False, 4, False)]
    table = build_life_table(
        spark, [*rows, ("b", True, None, True), ("b", True, 1, None)]
    )
    assert_same_rows(
        survival_curve(table, ["site", "treated"], "weeks").collect(),
        [
            (None, True, 0, 2, 0, 2, 0.0, None),
            ("b", True, 3, 0, 1, 1, 1.0, 0.0),
            ("b", False, 4, 0, 1, 1, 1.0, 0.0),
        ],
    )
    log_rank_df = log_rank(table, ["site"], "weeks", F.col("treated"))
    assert_same_rows(log_rank_df.collect(), [(None, 2, 2.0, None), ("b", 0, 0.0, None)])


def test_non_responders_are_censored_at_end_of_logs(spark, tmp_path):
    diagnosis_days = {1: 10, 2: 10, 3: 14, 4: 10, 5: 10}
    claims = [
        (member, "I10", date(2025, 1, day)) for member, day in diagnosis_days.items()
    ]
    data_dir = write_tables(
        tmp_path,
        claims=[*claims, (2, "I10", date(2025, 1, 12)), (9, "A00", date(2025, 1, 15))],
        churn_labels=[(member, None, 0, int(member == 5)) for member in diagnosis_days],
        app_usage=[
            (1, None, datetime(2025, 1, 10)),
            (4, None, datetime(2025, 1, 9, 23)),
        ],
        web_visits=[(2, None, None, None, datetime(2025, 1, 13, 23))],
    )
    curve = timelines.diagnosis_response_curve(spark, data_dir)
    assert_same_rows(
        curve.select(
            "days", "waiting", "responded", "censored", "silent_share"
        ).collect(),
        [
            (0, 4, 1, 0, 0.75),
            (1, 3, 0, 1, 0.75),
            (3, 2, 1, 0, 0.375),
            (5, 1, 0, 1, 0.375),
        ],
    )
