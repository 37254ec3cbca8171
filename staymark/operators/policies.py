"""Estimate the effect of outreach on top-ranked members from historical outcomes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymark.functions.numbers import floor_div
from staymark.operators.frames import alias_columns

# Sum weights as decimals so that different rankings of the same members give identical totals.
_EXACT_DECIMAL = "decimal(28, 14)"


def policy_effects(
    rankings: DataFrame, num_members: int, gain: int, cost: int
) -> DataFrame:
    """Compute treated and untreated churn, members saved and ROI per ``policy`` and top 1% to 100%.

    Each policy must have a row for all ``num_members`` members, with ``rank``, ``outreach``,
    ``churn`` and a ``weight`` that corrects for outreach propensity. Rows are aggregated by
    percentile before the cumulative sums, so each window partition has at most 100 rows.
    """
    groups = {"treated": F.col("outreach") == 1, "untreated": F.col("outreach") == 0}
    weight, sums = F.col("weight").cast(_EXACT_DECIMAL), {}
    for name, in_group in groups.items():
        sums[f"{name}_weight"] = F.when(in_group, weight)
        sums[f"{name}_churn"] = F.when(
            in_group & (F.col("churn") == 1), weight
        ).otherwise(0)
    sums |= {"list_size": F.lit(1), "treated": F.col("outreach")}

    first_pct = (
        (floor_div((F.col("rank") - 1) * 100, num_members) + 1)
        .cast("int")
        .alias("first_pct")
    )
    bins = rankings.groupBy("policy", first_pct).agg(
        *[F.sum(v).alias(n) for n, v in sums.items()]
    )
    policy_window = Window.partitionBy("policy").orderBy("first_pct")
    pcts = F.sequence(
        "first_pct", F.lead("first_pct", default=101).over(policy_window) - 1
    )
    cumulative_sums = [F.sum(name).over(policy_window).alias(name) for name in sums]
    cumulative = bins.select("policy", pcts.alias("pcts"), *cumulative_sums)

    def churn_rate(group: str) -> Column:
        return F.col(f"{group}_churn").cast("double") / F.col(f"{group}_weight").cast(
            "double"
        )

    saved = F.col("list_size") * (churn_rate("untreated") - churn_rate("treated"))
    return cumulative.select(
        "policy",
        F.explode("pcts").alias("list_pct"),
        "list_size",
        "treated",
        *[churn_rate(group).alias(f"{group}_churn_rate") for group in groups],
        *alias_columns(saved=saved, roi=saved * gain / (F.col("list_size") * cost)),
    )
