"""DuckDB reference queries for the final output of the streaming jobs in ``members``."""

from staymark.plans.features_sql import main_interests

STREAM_MAIN_INTEREST = main_interests()

STREAM_MEMBER_ACTIVITY = """
SELECT member_id, count(app) AS num_app_sessions, count(web) AS web_visit_count,
       count(claim) AS claim_count,
       count(DISTINCT event_ts::DATE) FILTER (app) AS active_session_days,
       count(DISTINCT event_ts::DATE) FILTER (web) AS web_active_days,
       count(DISTINCT icd_code) AS unique_icd_codes,
       max(event_ts) FILTER (app) AS last_session_ts, max(event_ts) FILTER (web) AS last_web_visit,
       max(diagnosis_date) AS last_claim_date
FROM (SELECT *, true AS app FROM app_usage
      UNION ALL BY NAME SELECT *, true AS web FROM web_visits
      UNION ALL BY NAME SELECT *, true AS claim FROM claims)
WHERE member_id IS NOT NULL GROUP BY member_id
"""

STREAM_OUTREACH_QUEUE = """
SELECT member_id, row_number() OVER (ORDER BY score DESC, member_id) AS rank,
       score AS churn_probability
FROM member_scores ANTI JOIN (FROM test_churn_labels WHERE outreach = 1) USING (member_id)
WHERE score >= 0.5 QUALIFY rank <= 200
"""
