"""Test jobs against hand-computed values on a dataset with four members per bundle."""

from datetime import date, datetime
from math import log, sqrt

import pytest

from staymark.cli import discover_jobs
from staymark.operators.frames import small_table
from staymark.operators.policies import policy_effects


def march(day):
    return date(2025, 3, day)


def noon(day):
    return day and datetime(2025, 3, day, 12)


def sessions(*events):
    return [(member_id, "session", noon(day)) for member_id, day in events]


def visits(*events):
    return [
        (member_id, f"https://a.test/{topic}", title, None, noon(day))
        for member_id, topic, title, day in events
    ]


# In the sweep, members 1 and 3 churn. Configs 1 to 3 tie on precision; 2 and 3 also tie on AUC.
SWEEP = {
    1: (0.9, 0.8, 0.8, 0.1),
    2: (0.8, 0.2, 0.7, 0.1),
    3: (0.8, 0.2, 0.7, 0.1),
    4: (0.5, 0.9, 0.4, 0.1),
}
TABLES = {
    "churn_labels": [
        (1, date(2025, 1, 10), 1, 0),
        (2, date(2025, 1, 20), 0, 0),
        (3, march(5), 0, 0),
        (4, None, 1, 1),
    ],
    "app_usage": sessions(
        (1, 3), (1, 3), (1, 4), (1, 10), (2, 4), (4, None), (9, 5), (None, 5)
    ),
    "web_visits": visits(
        (1, "sleep", "Better SLEEP", 5),
        (3, "diet", "Diet, sleepless", 4),
        (3, "diet", "Diet", 11),
    ),
    "claims": [
        (1, "E11.9", march(4)),
        (1, "I10", march(6)),
        (2, "E11.9", march(1)),
        (2, "I10", None),
    ],
    "test_churn_labels": [
        (1, date(2025, 1, 1), 1, 1),
        (2, date(2025, 2, 1), 0, 0),
        (3, None, 1, 0),
        (4, date(2024, 12, 1), 0, 0),
    ],
    "test_app_usage": sessions((1, 3), (1, 10), (2, 4), (4, None)),
    "test_web_visits": visits(
        (1, "sleep", "", 3), (1, "sleep", "", 4), (2, "yoga", "", 6)
    ),
    "test_claims": [(1, "E11.9", None), (3, "E11.9", None), (3, "I10", None)],
    "member_scores": [(1, 0.9), (2, 0.8), (3, 0.8), (4, 0.3)],
    "sweep_scores": [
        (member_id, config_id, (member_id + 1) // 2, member_id % 2, score)
        for config_id, scores in SWEEP.items()
        for member_id, score in enumerate(scores, start=1)
    ],
}


def test_policy_effects_match_hand_computed_values(spark):
    rows = [
        ("p", 1, 0, 1, 3.0),
        ("p", 2, 1, 0, 2.0),
        ("p", 3, 0, 0, 1.0),
        ("p", 4, 1, 1, 2.0),
    ]
    schema = "policy string, rank long, outreach int, churn int, weight double"
    rankings_df = small_table(spark, rows, schema)
    effects = {
        row.list_pct: row[2:]
        for row in policy_effects(rankings_df, 4, 200, 50).collect()
    }
    assert sorted(effects) == list(range(1, 101))
    assert effects[1] == effects[25] == (1, 0, None, 1.0, None, None)
    assert effects[26] == (2, 1, 0.0, 1.0, 2.0, 4.0)
    assert effects[100] == (4, 2, 0.5, 0.75, 1.0, 1.0)
