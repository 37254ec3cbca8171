"""DuckDB reference queries for the jobs in ``diagnostics``."""

from staymark.operators.activity import ACTIVITY_FEATURES
from staymark.plans.evaluation_sql import rank_sum_auc
from staymark.plans.features_sql import (
    MODEL_MATRIX,
    SCORING_FEATURE_TABLE,
    TRAINING_FEATURE_TABLE,
    feature_table,
    feature_values,
)
from staymark.sources.schemas import LOG_TIME_COLUMNS

_FEATURES = f"SELECT unnest({list(ACTIVITY_FEATURES)}) AS feature"


def _audit_sql(prefix: str, name: str, time_col: str) -> str:
    log = prefix + name
    labels = prefix + "churn_labels"
    return f"""
    SELECT '{log}' AS log_name, count(*) AS total_rows,
           count(*) FILTER (member_id IS NULL) AS null_member_rows,
           count(*) FILTER ({time_col} IS NULL) AS null_time_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {log})) AS repeated_rows,
           count(member_id) FILTER (outreach IS NULL) AS unlabelled_rows,
           count(*) FILTER ({time_col}::DATE < signup_date) AS before_signup_rows,
           (SELECT count(*) FROM {labels} ANTI JOIN {log} USING (member_id)) AS silent_members
    FROM {log} LEFT JOIN {labels} USING (member_id)
    """


BUNDLE_QUALITY_AUDIT = " UNION ALL ".join(
    _audit_sql(prefix, name, time_col)
    for prefix in ("", "test_")
    for name, time_col in LOG_TIME_COLUMNS.items()
)

FEATURE_CHURN_AUC = f"""
WITH matrix AS ({MODEL_MATRIX}),
dense AS (
    SELECT feature, cells.churn, coalesce(feature_value, 0) AS score
    FROM (SELECT member_id, churn, unnest((SELECT list(DISTINCT feature) FROM matrix)) AS feature
          FROM churn_labels WHERE outreach = 0) cells
    LEFT JOIN matrix USING (member_id, feature)
)
SELECT feature, count(*) FILTER (score <> 0) AS nonzero_members,
       avg(score) FILTER (churn = 1) AS churner_mean,
       avg(score) FILTER (churn = 0) AS non_churner_mean, roc_auc
FROM dense JOIN ({rank_sum_auc("FROM dense", "feature")}) USING (feature) GROUP BY ALL
"""

FEATURE_CORRELATIONS = f"""
WITH ranked AS (
    SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank
    FROM ({_FEATURES}) LEFT JOIN ({feature_values(TRAINING_FEATURE_TABLE)}) USING (feature)
    WINDOW upwards AS (PARTITION BY feature ORDER BY value)
)
SELECT feature_a, feature_b, if(varies, pearson, NULL) AS pearson,
       if(varies, spearman, NULL) AS spearman
FROM (SELECT a.feature AS feature_a, b.feature AS feature_b,
             corr(a.value, b.value) AS pearson, corr(a.mid_rank, b.mid_rank) AS spearman,
             min(a.value) < max(a.value) AND min(b.value) < max(b.value) AS varies
      FROM ranked a JOIN ranked b
          ON a.member_id IS NOT DISTINCT FROM b.member_id AND a.feature < b.feature
      GROUP BY ALL)
"""

FEATURE_DRIFT = f"""
WITH train AS ({feature_values(TRAINING_FEATURE_TABLE)}),
both_sides AS (
    SELECT feature, value, 1 AS is_train FROM train
    UNION ALL SELECT feature, value, 0 FROM ({feature_values(SCORING_FEATURE_TABLE)})
), deciles AS (
    SELECT feature,
           list_distinct([sorted[(i * len(sorted) + 9) // 10] FOR i IN range(1, 10)]) AS cuts
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM train GROUP BY feature)
), placed AS (
    SELECT *, len([cut FOR cut IN cuts IF cut < value]) AS bin,
           nullif(sum(is_train) OVER whole, 0) AS n, nullif(sum(1 - is_train) OVER whole, 0) AS m,
           abs(sum(is_train) OVER upwards / n - sum(1 - is_train) OVER upwards / m) AS gap
    FROM both_sides LEFT JOIN deciles USING (feature)
    WINDOW whole AS (PARTITION BY feature), upwards AS (PARTITION BY feature ORDER BY value)
), stability AS (
    SELECT feature, sum((q - p) * ln(q / p)) AS psi
    FROM (SELECT feature, greatest(sum(is_train) / n, 0.0001) AS p,
                 greatest(sum(1 - is_train) / m, 0.0001) AS q
          FROM placed WHERE gap IS NOT NULL GROUP BY feature, bin, n, m)
    GROUP BY feature
)
SELECT feature, avg(value) FILTER (is_train = 1) AS train_mean,
       avg(value) FILTER (is_train = 0) AS test_mean, max(gap) AS ks, psi
FROM ({_FEATURES}) LEFT JOIN placed USING (feature) LEFT JOIN stability USING (feature) GROUP BY ALL
"""

OUTREACH_BALANCE = f"""
SELECT feature, avg(value) FILTER (outreach = 1) AS treated_mean,
       stddev_pop(value) FILTER (outreach = 1) AS treated_sd,
       avg(value) FILTER (outreach = 0) AS untreated_mean,
       stddev_pop(value) FILTER (outreach = 0) AS untreated_sd,
       (treated_mean - untreated_mean) / nullif(sqrt((treated_sd ** 2 + untreated_sd ** 2) / 2), 0)
           AS standardized_difference
FROM ({_FEATURES}) LEFT JOIN ({feature_values(feature_table())}) USING (feature) GROUP BY feature
"""
