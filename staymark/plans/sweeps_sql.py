"""DuckDB reference queries for the jobs in ``sweeps``."""

from staymark.plans.evaluation_sql import best_cutoff, rank_sum_auc

_SCORES = "FROM sweep_scores"


def build_leaderboard_sql(min_recall_pct: int) -> str:
    """Build the SQL for each configuration's best cutoff and rank at the given minimum recall."""
    return f"""
    SELECT *, row_number() OVER (
               ORDER BY best_precision DESC, roc_auc DESC NULLS LAST, config_id) AS rank
    FROM ({best_cutoff(_SCORES, "config_id", min_recall_pct)})
    JOIN ({rank_sum_auc(_SCORES, "config_id")}) USING (config_id)
    """


SWEEP_LEADERBOARD = f"""
FROM (SELECT config_id, rank, best_precision, best_top_n, threshold, roc_auc FROM ({build_leaderboard_sql(10)}))
LEFT JOIN sweep_configs USING (config_id)
"""

BEST_CUTOFF_BY_RECALL_FLOOR = " UNION ALL ".join(
    f"FROM ({best_cutoff(_SCORES, 'config_id', pct)})" for pct in (5, 10, 20, 50, 100)
)

FOLD_AUC = f"""
SELECT folds.*, pooled.roc_auc AS pooled_auc
FROM ({rank_sum_auc(_SCORES, "config_id, fold")}) folds
JOIN ({rank_sum_auc(_SCORES, "config_id")}) pooled USING (config_id)
"""

_CURVE_POINTS = """
SELECT DISTINCT config_id, dense_rank() OVER downwards AS point_no, score AS threshold,
       (sum(churn) OVER downwards)::BIGINT AS true_positives,
       (sum(1 - churn) OVER downwards)::BIGINT AS false_positives
FROM sweep_scores WINDOW downwards AS (PARTITION BY config_id ORDER BY score DESC)
UNION ALL SELECT DISTINCT config_id, 0, NULL, 0, 0 FROM sweep_scores
"""

ROC_CURVE = f"""
SELECT *, true_positives / nullif(max(true_positives) OVER (PARTITION BY config_id), 0) AS tpr,
       false_positives / nullif(max(false_positives) OVER (PARTITION BY config_id), 0) AS fpr
FROM ({_CURVE_POINTS})
"""

PR_CURVE = f"""
SELECT config_id, point_no, threshold,
       if(point_no = 0, 1, true_positives / (true_positives + false_positives)) AS precision,
       if(point_no = 0, 0, coalesce(tpr, 1)) AS recall
FROM ({ROC_CURVE})
"""

SCORE_CALIBRATION_BINS = """
SELECT *, sum(abs(mean_score - churn_rate) * members) OVER (PARTITION BY config_id)
          / sum(members) OVER (PARTITION BY config_id) AS calibration_error
FROM (SELECT config_id, least(floor(score * 10), 9)::INT AS band, count(*) AS members,
             sum(churn)::BIGINT AS churners, avg(score) AS mean_score, avg(churn) AS churn_rate,
             avg((score - churn) ** 2) AS brier
      FROM sweep_scores GROUP BY config_id, band)
"""

SWEEP_LIST_OVERLAP = f"""
WITH lists AS (
    SELECT config_id, list(member_id) AS listed
    FROM sweep_scores JOIN ({best_cutoff(_SCORES, "config_id", 10)}) USING (config_id)
    WHERE score >= threshold GROUP BY config_id
)
SELECT a.config_id AS config_a, b.config_id AS config_b, len(a.listed) AS size_a,
       len(b.listed) AS size_b, len(list_intersect(a.listed, b.listed)) AS shared,
       shared / (size_a + size_b - shared) AS jaccard
FROM lists a JOIN lists b ON a.config_id < b.config_id
"""
