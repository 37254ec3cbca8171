"""Small test tables covering the edge cases that the schemas allow.

All data, including the malformed CSV lines, is synthetic. It covers skew (one member has a third
of each log), nulls in every log column, name collisions and boundary timestamps.
"""

import random
from datetime import date, datetime, timedelta

from staymark.models.settings import sample_configs
from staymark.sources.schemas import CSV_NAMES

HOT_MEMBER = 2**40
URLS = (
    *[
        f"https://a.test/{topic}/1"
        for topic in ("sleep", "Sleep", "a-b", "a_b", "旅行", "😀", "ｚ")
    ],
    *[
        f"https://a.test/{topic}"
        for topic in ("", "churn", "sleep_ratio", "x`y", "it's", "q?a=1 ")
    ],
    "https://a.test/sleep.html",
    "https://www.a.test/sleep/1",
    "https://a.test",
    "localhost/a",
    "",
    None,
)
TEXTS = (
    "Sleep, DIET",
    "sleepless",
    "heart2stress",
    "dietéheart",
    "ſleep",
    " ",
    "",
    None,
)
CODES = (
    "E11.9",
    "I10",
    "I10",
    "Z71.3",
    "e11.9",
    "E11_9",
    " I10",
    "I10 ",
    "😀1",
    "'",
    "",
    None,
)
SCORES = (0.0, 1.0, 0.5, 0.5, 0.5, 0.49999999999999994, 0.3, 0.7, 1e-9)

# Daylight saving time starts in New York on this date, skipping 02:00 to 03:00.
_START = datetime(2025, 3, 9)
_DAYS = (-430, -56, -28, -27, -14, -7, -1, 0, 0, 0, 1, 6, 7, 13, 14, 28)
_MINUTES = (0, 30, 60, 135, 165, 180, 780, 1380, 1410)

CSV_FIELDS = {
    "id": (
        "5",
        "6",
        "1",
        "77",
        "007",
        '"4"',
        "9" * 18,
        "9" * 19,
        "-1",
        " 5",
        "1.0",
        "١",
        "NA",
        "",
    ),
    "text": (
        "a",
        '"b,c"',
        '"say ""hi"""',
        " x ",
        "\\",
        '""',
        '"NULL"',
        "nan",
        "é",
        'a"b',
        '"a"b',
    ),
    "date": ("", "2024-02-29", '"2025-01-31"', "2025-02-29", "2025-3-1", "0000-01-01"),
    "time": (
        "2025-03-09 02:30:00",
        "2025-03-10 00:00:00",
        "2025-06-01 23:59:59",
        "2025-03-01 24:00:00",
        "2025-03-01T10:00:00",
        "2025-03-01 10:00:60",
        "2025-03-01",
        "N/A",
    ),
    "flag": ("0", "1", '"1"', "2", "01", "null"),
}
CSV_LAYOUTS = {
    "app_usage": ("id", "text", "time"),
    "web_visits": ("id", "text", "text", "text", "time"),
    "claims": ("id", "text", "date"),
    "churn_labels": ("id", "date", "flag", "flag"),
}


def make_edge_case_tables(seed=7):
    """Return all twelve input tables as lists of tuples, keyed by table name."""
    rng = random.Random(seed)
    configs = [tuple(config.values()) for config in sample_configs(4, seed)]
    return {
        **_make_bundle(rng, "", URLS[1:], CODES[:-4] + CODES[-3:]),
        **_make_bundle(rng, "test_", URLS[:3] + URLS[4:], CODES[:4] + CODES[5:]),
        "csv_lines": _make_csv_lines(rng),
        "member_scores": [
            (member_id, rng.choice([*SCORES, None])) for member_id in range(3, 48)
        ],
        "sweep_scores": _make_sweep_scores(rng),
        "sweep_configs": configs,
    }


def _make_bundle(rng, prefix, urls, codes):
    def random_member_id():
        return rng.choice([HOT_MEMBER] * 20 + [None] * 2 + list(range(5, 44)))

    def random_timestamp():
        offset = timedelta(
            days=rng.choice(_DAYS),
            minutes=rng.choice(_MINUTES),
            microseconds=rng.choice([0, 0, 0, 1]),
        )
        return _START + offset if rng.random() > 0.1 else None

    def random_date():
        timestamp = random_timestamp()
        return timestamp and timestamp.date()

    def make_log(make_row, num_rows, id_only_row):
        rows = [make_row() for _ in range(num_rows)]
        return [*rows, *rows[:10], id_only_row, (None,) * len(id_only_row)]

    def make_visit():
        return (
            random_member_id(),
            rng.choice(urls),
            rng.choice(TEXTS),
            rng.choice(TEXTS),
            random_timestamp(),
        )

    labels = [
        (member_id, random_date(), int(rng.random() < 0.35), int(rng.random() < 0.3))
        for member_id in range(5, 40)
    ]
    labels += [
        (HOT_MEMBER, None, 1, 0),
        (-1, date(2026, 1, 1), 0, 0),
        (4, date(1969, 1, 1), 1, 0),
    ]
    tables = {
        "app_usage": make_log(
            lambda: (random_member_id(), "session", random_timestamp()),
            240,
            (4, None, None),
        ),
        "web_visits": make_log(make_visit, 360, (4, None, None, None, None)),
        "claims": make_log(
            lambda: (random_member_id(), rng.choice(codes), random_date()),
            200,
            (4, None, None),
        ),
        "churn_labels": labels,
    }
    return {prefix + name: rows for name, rows in tables.items()}


def _make_csv_lines(rng):
    def make_field(field_type):
        choices = CSV_FIELDS[field_type]
        return rng.choice(choices if rng.random() < 0.35 else choices[:3])

    def make_line(layout):
        text = ",".join(make_field(field_type) for field_type in layout)
        return rng.choice([text] * 20 + [text + ",", text[:3], '"' + text, "", " "])

    rows = [(1, "manifest.txt", 2, "1,a,"), (1, "train/Claims.csv", 2, "1,a,")]
    for drop_id in (1, 2, 10):
        for table, file_name in CSV_NAMES.items():
            layout = CSV_LAYOUTS[table.removeprefix("test_")]
            rows += [
                (drop_id, file_name, line_no, make_line(layout))
                for line_no in range(1, 30)
            ]
    rows += rng.sample(rows, 60) * 2
    rng.shuffle(rows)
    return rows


def _make_sweep_scores(rng):
    churn = {member_id: int(rng.random() < 0.3) for member_id in range(60)}
    tied_scores = {member_id: rng.choice(SCORES) for member_id in churn}
    predictive_scores = {
        member_id: round(rng.random() * 0.7 + 0.2 * churn[member_id], 1)
        for member_id in churn
    }
    # Configs 2 and 3 tie on every metric; 5 and 6 have a single class and no sweep_configs row.
    scores = {
        1: tied_scores,
        2: predictive_scores,
        3: predictive_scores,
        4: dict.fromkeys(churn, 0.5),
    }
    rows = [
        (
            member_id,
            config_id,
            member_id % 3 + 1,
            churn[member_id],
            member_scores[member_id],
        )
        for config_id, member_scores in scores.items()
        for member_id in churn
    ]
    return [*rows, (100, 5, 1, 0, 0.9), (101, 5, 2, 0, 0.9), (102, 6, 1, 1, 0.2)]
