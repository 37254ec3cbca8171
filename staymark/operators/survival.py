"""Survival analysis for right-censored time-to-event data.

A *spell* lasts a whole number of periods, such as days, and ends in either the event or censoring.
Dropping censored spells, or counting them as events, would underestimate the time to event, so they
remain in the risk set for as long as they were observed.

Spells are first aggregated map-side into a life table with one row per group and duration. All
windows run over that table, so they scale with the number of periods rather than of spells.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymark.functions.numbers import sum_where
from staymark.operators.frames import alias_columns


def life_table(
    spells: DataFrame, by: Sequence[str], duration_col: str, has_event: Column
) -> DataFrame:
    """Count events and censored spells per group and duration.

    Returns ``(*by, duration_col, events, censored)``. Null keys form their own group. Spells with a
    null duration or outcome are dropped.
    """
    valid_spells = spells.filter(F.isnotnull(duration_col) & has_event.isNotNull())
    outcome_counts = alias_columns(
        events=F.count_if(has_event), censored=F.count_if(~has_event)
    )
    return valid_spells.groupBy(*by, duration_col).agg(*outcome_counts)


def survival_curve(table: DataFrame, by: Sequence[str], duration_col: str) -> DataFrame:
    """Add ``at_risk``, ``survival`` and ``std_error`` to a ``life_table``.

    ``survival`` is the product-limit estimate (Kaplan and Meier, 1958) of the probability of being
    event-free after that duration. A censored spell is at risk through its last period. The
    standard error uses Greenwood's formula and is null once survival reaches 0.
    """
    events = F.col("events").cast("double")
    at_risk = F.col("at_risk")
    cumulative_window = Window.partitionBy(*by).orderBy(duration_col)
    survival = F.product(1 - events / at_risk).over(cumulative_window)
    greenwood_sum = F.sum(F.try_divide(events, at_risk * (at_risk - events))).over(
        cumulative_window
    )
    risk_table = table.withColumn(
        "at_risk", _reverse_cumulative_sum(_exit_count(), by, duration_col)
    )
    return risk_table.withColumns(
        {
            "survival": survival,
            "std_error": F.when(events < at_risk, survival * F.sqrt(greenwood_sum)),
        }
    )


def log_rank(
    table: DataFrame, by: Sequence[str], duration_col: str, in_arm: Column
) -> DataFrame:
    """Run a log-rank test comparing one arm of each group with the rest of the group.

    Returns ``(*by, observed, expected, log_rank_z)``. ``table`` is a ``life_table`` grouped by
    ``by`` and the columns in ``in_arm``. ``expected`` is the arm's event count under the null
    hypothesis of identical survival curves, where z is approximately standard normal. The z-score
    is positive if the arm's events occur earlier, and null if there is nothing to compare.
    """
    pooled = table.groupBy(*by, duration_col).agg(
        *alias_columns(events=F.sum("events"), arm_events=sum_where(in_arm, "events")),
        *alias_columns(
            ended=F.sum(_exit_count()),
            arm_ended=F.sum(F.when(in_arm, _exit_count()).otherwise(0)),
        ),
    )
    total_at_risk, arm_at_risk = (
        _reverse_cumulative_sum(F.col(name), by, duration_col)
        for name in ("ended", "arm_ended")
    )
    risk_table = pooled.withColumns(
        {"at_risk": total_at_risk, "share": arm_at_risk / total_at_risk}
    )

    events, at_risk, share = map(F.col, ("events", "at_risk", "share"))
    variance = F.try_divide(
        events * share * (1 - share) * (at_risk - events), at_risk - 1
    )
    observed = F.sum("arm_events")
    expected = F.sum(events * share)
    z = F.try_divide(observed - expected, F.sqrt(F.sum(variance)))
    return risk_table.groupBy(*by).agg(
        *alias_columns(observed=observed, expected=expected, log_rank_z=z)
    )


def _exit_count() -> Column:
    return F.col("events") + F.col("censored")


def _reverse_cumulative_sum(
    count: Column, by: Sequence[str], duration_col: str
) -> Column:
    return F.sum(count).over(Window.partitionBy(*by).orderBy(F.desc(duration_col)))
