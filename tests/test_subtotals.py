"""Test subtotals against a separate aggregation for each grouping set."""

import random
from collections import defaultdict
from itertools import product

from pyspark.sql import functions as F

from staymark.operators.frames import small_table
from staymark.operators.subtotals import Grouping, audience_subtotals
from staymark.plans import cohorts
from tests.support import assert_same_rows


def test_rollup_with_grouping_sets_matches_separate_aggregations(spark):
    rng = random.Random(1)
    members = {
        member_id: (rng.choice("xy"), rng.choice([0, 1, None]))
        for member_id in range(8)
    }
    events = [
        (
            rng.choice([None, *range(10)]),
            rng.choice([1, 2, None]),
            rng.choice([1, None]),
        )
        for _ in range(200)
    ]
    event_dims = Grouping.rollup("a", "b")
    member_dims = Grouping(["c", "d"], [["c"], ["d"]])
    member_rows = [
        (member_id, *attributes) for member_id, attributes in members.items()
    ]
    actual_df = audience_subtotals(
        small_table(spark, events, "member_id long, a int, b int"),
        small_table(spark, member_rows, "member_id long, c string, d int"),
        event_dims,
        member_dims,
        {"everyone": F.lit(True), "flagged": F.col("d") == 1},
    )

    groups = defaultdict(list)
    for event_cols, member_cols, (member, *values) in product(
        event_dims.sets, member_dims.sets, events
    ):
        row = dict(
            zip("abcd", [*values, *members.get(member, (None, None))], strict=True)
        )
        rolled_up = [name not in (*event_cols, *member_cols) for name in row]
        key_values = [
            row[name] if name in (*event_cols, *member_cols) else None for name in row
        ]
        groups[
            sum(8 >> i for i, bit in enumerate(rolled_up) if bit), *key_values
        ].append(member)
    flagged = {member_id for member_id, (_, flag) in members.items() if flag}
    expected = [
        (*key, len(ids), len({*ids} - {None}), len(flagged & {*ids}))
        for key, ids in groups.items()
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_cube_scans_each_table_once_and_aggregates_before_expand(
    spark, tiny_dir, capsys
):
    cohorts.engagement_cube(spark, tiny_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 2
    assert "partial_count" in plan.rpartition("Expand")[2]
