"""Test as-of joins, interval joins and trailing windows against brute-force results."""

import random
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from staymark.operators.asof import asof_join
from staymark.operators.frames import small_table
from staymark.operators.intervals import interval_join, merge_intervals
from staymark.plans import timelines
from tests.support import assert_same_rows, write_tables

pytestmark = pytest.mark.usefixtures("cluster_like")

# Timestamps span the Unix epoch to cover negative slice and bin indices.
ORIGIN = datetime(1969, 12, 20)
TICK = timedelta.resolution


def random_timestamp(rng):
    offset = timedelta(rng.randrange(25), hours=rng.choice([0, 0, 12]))
    return rng.choice(
        [None, *[ORIGIN + offset + ticks * TICK for ticks in (-1, 0, 0, 0, 0, 1)]]
    )


def to_datetime(value):
    return datetime(*value.timetuple()[:3]) if type(value) is date else value


@pytest.mark.parametrize(
    ("kind", "strict", "tolerance", "slice_length", "way"),
    [
        ("timestamp_ntz", False, None, timedelta(hours=5), "backward"),
        ("timestamp_ntz", True, timedelta(hours=12), timedelta(days=7), "backward"),
        ("date", False, timedelta(0), timedelta(days=1), "backward"),
        ("date", True, None, timedelta(days=3), "backward"),
        ("timestamp_ntz", True, timedelta(hours=12), timedelta(hours=5), "forward"),
        ("date", False, None, timedelta(days=3), "forward"),
        ("timestamp_ntz", False, timedelta(hours=12), timedelta(days=1), "nearest"),
        ("date", True, None, timedelta(days=2), "nearest"),
    ],
)
def test_asof_join_matches_brute_force(
    spark, kind, strict, tolerance, slice_length, way
):
    rng = random.Random(3)

    def random_key():
        return rng.choice([1, 1, 1, 2, None]), rng.choice(["a", "a", "b", None])

    left = [(*random_key(), random_timestamp(rng), i % 100) for i in range(150)] * 2
    if kind == "date":
        left = [(*row[:2], row[2] and row[2].date(), row[3]) for row in left]
    right = [
        (*random_key(), rng.choice(["x", "Y", "é", "", None]), random_timestamp(rng))
        for _ in range(500)
    ]

    def is_match(left_row, right_row):
        if None in (*left_row[:3], right_row[3]) or left_row[:2] != right_row[:2]:
            return False
        delta = to_datetime(left_row[2]) - right_row[3]
        delta = {"backward": delta, "forward": -delta, "nearest": abs(delta)}[way]
        return delta >= strict * TICK and (tolerance is None or delta <= tolerance)

    def find_closest_match(left_row):
        matches = [
            right_row[2:] for right_row in right if is_match(left_row, right_row)
        ]
        matches.sort(
            key=lambda m: (
                abs(to_datetime(left_row[2]) - m[1]),
                m[1],
                m[0] is None,
                m[0],
            )
        )
        return matches[0] if matches else (None, None)

    left_df = small_table(spark, left, f"member long, key string, time {kind}, row int")
    right_df = small_table(
        spark, right, "member int, key string, `a.b` string, match timestamp_ntz"
    )
    join_keys = ["member", "key"]
    joined_df = asof_join(
        left_df,
        right_df,
        join_keys,
        "time",
        "match",
        strict,
        tolerance,
        slice_length,
        way,
    )
    assert joined_df.columns == [*left_df.columns, "a.b", "match"]
    assert_same_rows(
        joined_df.collect(), [(*row, *find_closest_match(row)) for row in left]
    )


def test_asof_join_distributes_skewed_key_across_partitions(spark):
    hourly_df = spark.range(24 * 200).selectExpr(
        "1 AS member",
        "id",
        "TIMESTAMP_NTZ '2025-01-01 00:00:00' + id * INTERVAL 1 HOUR AS at",
    )
    sparse_df = hourly_df.filter("id % 1000 = 0").toDF("member", "found", "found_at")
    joined_df = asof_join(hourly_df, sparse_df, ["member"], "at", "found_at")
    valid_df = joined_df.filter("found = id - id % 1000").withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = dict(valid_df.groupBy("task").count().collect())
    assert sum(partition_sizes.values()) == 24 * 200
    assert len(partition_sizes) == 5 and max(partition_sizes.values()) < 24 * 60


def test_joins_reject_duplicate_column_names(spark):
    df = small_table(spark, [], "key int, start date, end date")
    with pytest.raises(ValueError, match="twice"):
        asof_join(df, df, ["key"], "start", "start")
    with pytest.raises(ValueError, match="twice"):
        interval_join(df, df, ["key"], ("start", "end"), ("start", "end"))


def test_interval_join_returns_each_overlap_once_without_nested_loop_join(
    spark, capsys
):
    rng = random.Random(4)
    lengths = [-TICK, 0 * TICK, TICK, *map(timedelta, (0.5, 1, 1, 3, 40, 2_000_000))]

    def random_interval(row_id):
        start = random_timestamp(rng)
        return (
            rng.choice([1, 1, 2, None]),
            start,
            start and start + rng.choice(lengths),
            row_id,
        )

    left, right = ([random_interval(row_id) for row_id in range(120)] for _ in range(2))
    left += [*left[:10], (1, datetime.min + timedelta(2), datetime(9999, 1, 1), 0)]
    left_df = small_table(
        spark, left, "key int, start timestamp_ntz, end timestamp_ntz, bin int"
    )
    right_df = small_table(
        spark, right, "key int, a timestamp_ntz, b timestamp_ntz, level int"
    )
    joined_df = interval_join(left_df, right_df, ["key"], ("start", "end"), ("a", "b"))

    pairs = [(x, y) for x in left for y in right if None not in x + y and x[0] == y[0]]
    overlaps = [(*x, *y[1:], max(x[1], y[1]), min(x[2], y[2])) for x, y in pairs]
    assert_same_rows(
        joined_df.collect(), [row for row in overlaps if row[-2] < row[-1]]
    )
    joined_df.explain()
    plan = capsys.readouterr().out
    assert re.search(r"Join \[key.*bin", plan) and not re.search(
        "NestedLoop|Cartesian", plan
    )


def test_merges_adjacent_and_nested_intervals(spark):
    days = [(1, 20), (2, 3), (5, 6), (20, 22), (23, 24), (23, 24)]
    rows = [(7, date(2025, 1, start), date(2025, 1, end)) for start, end in days]
    merged = merge_intervals(
        small_table(spark, rows, "key int, a date, b date"), ["key"], "a", "b"
    )
    assert sorted((row.a.day, row.b.day) for row in merged.collect()) == [
        (1, 22),
        (23, 24),
    ]


@pytest.mark.parametrize("slice_length", [None, timedelta(hours=7), timedelta(days=9)])
def test_time_sliced_merge_matches_sequential_merge(spark, slice_length):
    rng = random.Random(5)
    min_gap = timedelta(hours=2)
    expected = []

    def random_interval():
        start = ORIGIN + timedelta(hours=rng.randrange(2_000))
        hours = rng.choices([0, 1, 5, 300], [30, 30, 30, 1])[0]
        return rng.choice([1, 1, 1, None]), start, start + timedelta(hours=hours)

    rows = [random_interval() for _ in range(400)] * 2
    for key, start, end in sorted(rows, key=lambda row: (row[0] or 0, row[1])):
        if expected and expected[-1][0] == key and start - expected[-1][2] < min_gap:
            expected[-1][2] = max(expected[-1][2], end)
        else:
            expected.append([key, start, end])

    rows += [(1, None, ORIGIN), (2, ORIGIN, None), (3, ORIGIN, ORIGIN - TICK)]
    intervals_df = small_table(spark, rows, "key int, a timestamp_ntz, b timestamp_ntz")
    merged = merge_intervals(intervals_df, ["key"], "a", "b", min_gap, slice_length)
    assert_same_rows(merged.collect(), expected)


def test_care_episode_lapses_match_hand_computed_values(spark, tmp_path):
    claims = [
        *[(1, "I10", date(2025, 1, day)) for day in (1, 31)],
        (1, "", date(2025, 3, 1)),
    ]
    times = [datetime(2025, 1, 10), datetime(2025, 1, 24), datetime(2025, 2, 6, 23, 30)]
    sessions = [
        *[(1, None, ts) for ts in times],
        (2, None, end := datetime(2025, 3, 1, 0, 20)),
    ]
    data_dir = write_tables(tmp_path, claims=claims, app_usage=sessions)
    assert_same_rows(
        timelines.care_episode_lapses(spark, data_dir).collect(),
        [
            (1, "I10", date(2025, 1, 1), date(2025, 3, 2), times[0], times[1], 336),
            (1, "I10", date(2025, 1, 1), date(2025, 3, 2), times[2], end, 528),
            (1, "", date(2025, 3, 1), date(2025, 3, 31), times[2], end, 0),
        ],
    )


def test_trailing_windows_count_calendar_days_with_single_sort(spark, tmp_path, capsys):
    days = [0, 0, 2, 3, 12, 13]
    visits = [(1, None, None, None, ORIGIN + timedelta(day)) for day in days]
    rolling = timelines.rolling_activity(
        spark, write_tables(tmp_path, web_visits=visits), [3, 10]
    )
    actual_df = rolling.select(
        "visits_3d", "visits_10d", "active_days_10d", "days_since_previous"
    )
    expected = [(2, 2, 1, None), (3, 3, 2, 2), (2, 4, 3, 1), (1, 2, 2, 9), (2, 2, 2, 1)]
    assert_same_rows(actual_df.collect(), expected)
    rolling.explain()
    plan = capsys.readouterr().out
    assert (plan.count("Sort "), plan.count("Exchange"), plan.count("Join")) == (
        1,
        2,
        0,
    )
