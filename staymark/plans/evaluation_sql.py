"""DuckDB reference queries for the jobs in ``evaluation``."""

LABELLED_SCORES = """
SELECT 'all' AS population, *
FROM member_scores JOIN test_churn_labels USING (member_id) WHERE score IS NOT NULL
"""


def ranked(scores_sql: str, by: str) -> str:
    """Build SQL that ranks each group by score, with precision and recall at every rank."""
    return f"""
    SELECT *, row_number() OVER list AS top_n,
           (sum(churn) OVER list)::BIGINT AS cumulative_positives,
           count(*) OVER (PARTITION BY {by}) AS members,
           (sum(churn) OVER (PARTITION BY {by}))::BIGINT AS churners,
           count(*) OVER (PARTITION BY {by} ORDER BY score DESC) AS flagged,
           cumulative_positives / top_n AS precision_at_n,
           cumulative_positives / greatest(churners, 1) AS recall_at_n
    FROM ({scores_sql}) WINDOW list AS (PARTITION BY {by} ORDER BY score DESC, member_id)
    """


def best_cutoff(scores_sql: str, by: str, min_recall_pct: int) -> str:
    """Build SQL for each group's highest-precision cutoff subject to a minimum recall."""
    return f"""
    SELECT DISTINCT ON ({by}) {by}, {min_recall_pct} AS min_recall_pct, top_n AS best_top_n,
           precision_at_n AS best_precision, recall_at_n AS best_recall, score AS threshold, flagged
    FROM ({ranked(scores_sql, by)})
    ORDER BY {by}, 100 * cumulative_positives >= {min_recall_pct} * greatest(churners, 1) DESC,
             precision_at_n DESC, top_n
    """


def rank_sum_auc(scores_sql: str, by: str) -> str:
    """Build SQL for each group's size and ROC AUC, using the Mann-Whitney rank sum."""
    return f"""
    SELECT {by}, count(*) AS members, sum(churn)::BIGINT AS churners,
           (sum(churn * mid_rank) - churners * (churners + 1) / 2)
               / nullif(churners * (members - churners), 0) AS roc_auc
    FROM (SELECT {by}, churn, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank
          FROM ({scores_sql}) WINDOW upwards AS (PARTITION BY {by} ORDER BY score))
    GROUP BY {by}
    """


_CURVE = ranked(LABELLED_SCORES, "population")

PRECISION_AT_N = f"""
SELECT member_id, score, churn, top_n, cumulative_positives, precision_at_n, recall_at_n
FROM ({_CURVE})
"""

EVALUATE_SCORES = f"""
SELECT members, churners, best_top_n, best_precision, best_recall, threshold, flagged,
       avg(((score >= threshold) = (churn = 1))::INT) AS accuracy, roc_auc
FROM ({LABELLED_SCORES})
JOIN ({best_cutoff(LABELLED_SCORES, "population", 10)}) USING (population)
JOIN ({rank_sum_auc(LABELLED_SCORES, "population")}) USING (population)
GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT row_name,
           coalesce(avg((churn = class)::INT) FILTER ((score >= 0.5)::INT = class), 0) AS precision,
           coalesce(avg(((score >= 0.5)::INT = class)::INT) FILTER (churn = class), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
           count(*) FILTER (churn = class) AS support,
           count(*) FILTER (churn = class AND (score >= 0.5)::INT = class) AS hits
    FROM (VALUES ('all', 'no_churn', 0), ('all', 'churn', 1)) t(population, row_name, class)
    LEFT JOIN ({LABELLED_SCORES}) USING (population) GROUP BY row_name
)
SELECT * EXCLUDE (hits) FROM classes
UNION ALL
SELECT 'accuracy', NULL, NULL, sum(hits) / greatest(sum(support), 1), sum(support)::BIGINT
FROM classes
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', sum(precision * support) / greatest(sum(support), 1),
       sum(recall * support) / greatest(sum(support), 1),
       sum(f1 * support) / greatest(sum(support), 1), sum(support)::BIGINT
FROM classes
"""

OUTREACH_ROI = f"""
SELECT pct::INT AS list_pct, top_n AS contacted, cumulative_positives AS saved,
       precision_at_n AS precision, precision_at_n * 200 / 50 AS roi,
       saved * 200 - contacted * 50 AS net_gain
FROM ({_CURVE}) JOIN range(1, 101) t(pct) ON top_n = (members * pct + 99) // 100
"""

SCORE_DECILE_LIFT = f"""
SELECT *, churn_rate / nullif(sum(churners) OVER () / sum(members) OVER (), 0) AS lift,
       sum(churners) OVER (ORDER BY decile) / nullif(sum(churners) OVER (), 0) AS cumulative_recall
FROM (SELECT ((10 * top_n + c.members - 1) // c.members)::INT AS decile, count(*) AS members,
             sum(churn)::BIGINT AS churners, min(score) AS min_score, max(score) AS max_score,
             avg(churn) AS churn_rate
      FROM ({_CURVE}) c GROUP BY decile)
"""

SEGMENT_EVALUATION = f"""
WITH segments AS (
    SELECT member_id, 'all' AS segment FROM test_churn_labels
    UNION SELECT member_id, if(outreach = 1, 'treated', 'untreated') FROM test_churn_labels
    UNION SELECT member_id, 'no_app_use'
          FROM test_churn_labels ANTI JOIN test_app_usage USING (member_id)
    UNION SELECT member_id, icd_code FROM test_claims WHERE icd_code IN ('E11.9', 'I10', 'Z71.3')
), scored AS (SELECT * FROM ({LABELLED_SCORES}) JOIN segments USING (member_id))
SELECT segment, members, churners, count(*) FILTER (score >= 0.5) AS flagged,
       avg(churn) FILTER (score >= 0.5) AS precision,
       avg((score >= 0.5)::INT) FILTER (churn = 1) AS recall, roc_auc
FROM scored JOIN ({rank_sum_auc("FROM scored", "segment")}) USING (segment) GROUP BY ALL
"""

BASELINE_RULE_COMPARISON = f"""
WITH places AS (
    SELECT member_id, churn, -rank() OVER (ORDER BY score DESC) AS model,
           -rank() OVER (ORDER BY coalesce(sessions, 0)) AS fewest_sessions,
           -rank() OVER (ORDER BY last_ts NULLS FIRST) AS longest_silence,
           -rank() OVER (ORDER BY signup_date DESC NULLS LAST) AS newest_signup
    FROM ({LABELLED_SCORES})
    LEFT JOIN (SELECT member_id, count(*) AS sessions, max(event_ts) AS last_ts
               FROM test_app_usage GROUP BY member_id) USING (member_id)
), scored AS (
    FROM places
    UNPIVOT (score FOR ranking IN (model, fewest_sessions, longest_silence, newest_signup))
), lists AS (FROM ({ranked("FROM scored", "ranking")}) WHERE top_n = (members + 9) // 10)
SELECT ranking, roc_auc, top_n AS list_size, precision_at_n AS precision
FROM lists JOIN ({rank_sum_auc("FROM scored", "ranking")}) USING (ranking)
UNION ALL SELECT 'random', 0.5, top_n, churners / members FROM lists WHERE ranking = 'model'
"""
