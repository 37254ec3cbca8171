"""Test that ranking configurations on a subset of curve points matches the full-curve ranking."""

import pyarrow as pa
import pytest

from staymark.operators import ranking

RECALL_FLOORS = [0.0, 0.1, 0.5, 1.0, 1.5]


@pytest.fixture(scope="module")
def scores(spark):
    members_df = spark.range(7 * 400, numPartitions=3).selectExpr(
        "id div 7 - 200 AS member_id",
        "nullif(id % 7, 6) AS config_id",
        "pmod(xxhash64(id), 1000) / 1000D AS draw",
    )
    return members_df.selectExpr(
        "member_id",
        "config_id",
        """CASE config_id WHEN 4 THEN 0 WHEN 5 THEN 1
            ELSE int(pmod(hash(member_id), 100) < 10 + 50 * draw) END AS churn""",
        """CASE config_id WHEN 1 THEN 0.5D WHEN 2 THEN round(draw, 1) - 0.5
            WHEN 3 THEN array(null, double('nan'), -1, -0D, 0D, double('inf'))[int(draw * 6)]
            ELSE draw END AS score""",
    )


def collect_sorted_reprs(cutoffs_df):
    return sorted(map(repr, cutoffs_df.collect()))


@pytest.fixture(scope="module")
def expected(scores):
    curve_df = ranking.precision_curve(scores, ["config_id"])
    return collect_sorted_reprs(
        ranking.best_cutoffs(curve_df, RECALL_FLOORS, ["config_id"])
    )


@pytest.mark.parametrize("name", ["'setting ' || config_id", "config_id = 0"])
def test_ranking_supports_non_numeric_configuration_keys(scores, name):
    df = scores.filter("config_id < 2").selectExpr("*", f"{name} AS name")
    by_name, by_id = (
        ranking.rank_configurations(df, by=key) for key in ("name", "config_id")
    )
    assert collect_sorted_reprs(by_name.drop("name")) == collect_sorted_reprs(
        by_id.drop("config_id")
    )
