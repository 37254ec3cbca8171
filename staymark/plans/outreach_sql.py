"""DuckDB reference queries for the jobs in ``outreach``."""

from staymark.plans.evaluation_sql import LABELLED_SCORES
from staymark.plans.features_sql import main_interests
from staymark.plans.sweeps_sql import build_leaderboard_sql

OUTREACH_LIST_EXPORT = f"""
SELECT member_id, row_number() OVER (ORDER BY score DESC, member_id) AS rank,
       score AS churn_probability
FROM member_scores WHERE score >= (SELECT threshold FROM ({build_leaderboard_sql(10)}) WHERE rank = 1)
"""

OUTREACH_CALL_SHEET = f"""
SELECT member_id, rank, churn_probability, outreach = 1 AS already_contacted,
       coalesce(list_contains(codes, 'E11.9'), false) AS has_diabetes,
       coalesce(list_contains(codes, 'I10'), false) AS has_hypertension,
       coalesce(list_contains(codes, 'Z71.3'), false) AS has_diet_counselling,
       main_interest, greatest(last_session, last_visit) AS last_active_ts
FROM ({OUTREACH_LIST_EXPORT})
LEFT JOIN test_churn_labels USING (member_id)
LEFT JOIN (SELECT member_id, list(icd_code) AS codes FROM test_claims GROUP BY 1) USING (member_id)
LEFT JOIN ({main_interests("test_")}) USING (member_id)
LEFT JOIN (SELECT member_id, max(event_ts) AS last_session FROM test_app_usage GROUP BY 1)
    USING (member_id)
LEFT JOIN (SELECT member_id, max(event_ts) AS last_visit FROM test_web_visits GROUP BY 1)
    USING (member_id)
"""

THRESHOLD_CLASSIFY = (
    "SELECT *, (score >= 0.5)::INT AS predicted_churn FROM member_scores"
)

_BEST_CONFIGS = " UNION ALL ".join(
    f"FROM ({build_leaderboard_sql(pct)}) WHERE rank = 1" for pct in (5, 10, 20, 50)
)

THRESHOLD_TRANSFER = f"""
SELECT min_recall_pct, config_id, threshold, best_precision AS expected_precision,
       count(member_id) AS outreach_size, avg(churn) AS observed_precision
FROM ({_BEST_CONFIGS}) LEFT JOIN ({LABELLED_SCORES}) ON score >= threshold GROUP BY ALL
"""
