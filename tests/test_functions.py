"""Test column expressions against pure-Python reference results."""

import csv
import io
from datetime import date, datetime, timedelta

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staymark.functions.csv_fields import split_fields, unquote
from staymark.functions.terms import claim_chapter, extract_visit_topic
from staymark.functions.text import extract_themes, extract_words
from staymark.functions.times import epoch_micros, week_start, whole_days_between
from staymark.operators.frames import small_table

few_examples = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def evaluate(spark, expression, values, schema="value string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0] for row in small_table(spark, rows, schema).select(expression).collect()
    ]


def test_extract_visit_topic(spark):
    topics = {
        "https://care.test/sleep/1": "sleep",
        "https://www.care.test/heart/1": "unknown",
        "https://care.test": "unknown",
        "https://care.test/": "",
        "https://care.test/a.html": "a",
        "https://care.test/a?x=1": "a?x=1",
        "localhost/a": "unknown",
        None: "unknown",
    }
    assert evaluate(spark, extract_visit_topic("value"), topics) == list(
        topics.values()
    )


def test_claim_chapter(spark):
    chapters = {
        "E11.9": "E",
        "e11": "e",
        " I10": " ",
        "😀1": "😀",
        "": None,
        None: None,
    }
    assert evaluate(spark, claim_chapter("value"), chapters) == list(chapters.values())


@pytest.mark.usefixtures("cluster_like")
@few_examples
@given(st.lists(st.tuples(st.datetimes(), st.datetimes()), min_size=20))
@example(
    [
        (datetime(2024, 3, 1, 23), datetime(2024, 3, 2, 1)),
        (datetime(2024, 3, 2, 1), datetime(2024, 3, 1, 23)),
        (datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 10, 2, 30)),
        (datetime(2025, 1, 1, microsecond=1), datetime(2025, 1, 2)),
    ]
)
def test_timestamp_arithmetic_ignores_session_timezone(spark, pairs):
    expression = F.struct(whole_days_between("a", "b"), epoch_micros("a"))
    epoch = datetime(1970, 1, 1)
    microsecond = timedelta(microseconds=1)
    expected = [
        ((end - start).days, (start - epoch) // microsecond) for start, end in pairs
    ]
    assert (
        evaluate(spark, expression, pairs, "a timestamp_ntz, b timestamp_ntz")
        == expected
    )


def test_weeks_start_on_monday(spark):
    days = [date(2025, 1, 5), date(2025, 1, 6), date(2025, 1, 12)]
    mondays = [date(2024, 12, 30), date(2025, 1, 6), date(2025, 1, 6)]
    assert evaluate(spark, week_start("value"), days, "value date") == mondays


@few_examples
@given(st.lists(st.lists(st.text('ab ,"\\é'), min_size=2), min_size=20))
@example([['"' * 200_000, "," * 200_000]])
def test_quoted_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    fields = F.transform(split_fields(F.col("value")), unquote)
    assert evaluate(spark, fields, buffer.getvalue().splitlines()) == records


def test_split_fields_returns_null_for_malformed_quoting(spark):
    # Synthetic lines, intentionally malformed.
    lines = ['"open', 'a"b', '"a"b', ' "a"', '"a" ', '"""']
    assert evaluate(spark, split_fields(F.col("value")), lines) == [None] * len(lines)


def test_themes_match_whole_ascii_words(spark):
    themes = {
        "SLEEP, diet and Nutrition": ["sleep", "nutrition"],
        "sleepless": [],
        "ſleep": [],
    }
    assert evaluate(spark, extract_themes(F.col("value")), themes) == list(
        themes.values()
    )


def test_extract_words_does_not_truncate_long_text(spark):
    text = "Same same " * 50_000 + "旅行 last"
    assert evaluate(spark, extract_words("value"), [text]) == [["same", "旅行", "last"]]
