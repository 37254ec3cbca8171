"""DuckDB reference queries for the final outputs of the jobs in ``engagement``."""

from staymark.plans.cohorts_sql import EVENT_DAYS, PRIORITY_CLAIMS

STREAM_DAILY_ENGAGEMENT = f"""
SELECT day AS event_date,
       CASE outreach WHEN 1 THEN 'treated' WHEN 0 THEN 'untreated' ELSE 'unlabelled' END
           AS member_group,
       count(*) FILTER (is_app) AS app_sessions, count(*) FILTER (NOT is_app) AS web_visit_count,
       count(DISTINCT member_id) AS active_members
FROM ({EVENT_DAYS}) LEFT JOIN churn_labels USING (member_id)
WHERE member_id IS NOT NULL GROUP BY ALL
"""

STREAM_CLAIM_FOLLOWUP = f"""
SELECT c.*, count(event_ts) AS visits, min(event_ts) AS first_visit_ts
FROM (SELECT DISTINCT * {PRIORITY_CLAIMS}) c
LEFT JOIN web_visits w
    ON w.member_id = c.member_id AND event_ts::DATE - diagnosis_date BETWEEN 0 AND 6
WHERE c.member_id IS NOT NULL AND diagnosis_date IS NOT NULL GROUP BY ALL
"""

STREAM_BROWSING_SESSIONS = """
WITH marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY member_id ORDER BY event_ts)
                         + INTERVAL 30 MINUTES AS opens
    FROM web_visits WHERE member_id IS NOT NULL AND event_ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY member_id ORDER BY event_ts) AS session_no
    FROM marked
)
SELECT member_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS visits,
       count(DISTINCT url) AS unique_urls
FROM numbered GROUP BY member_id, session_no
"""

STREAM_LAPSE_ALERTS = """
SELECT member_id, event_ts AS last_session_ts, event_ts + INTERVAL 336 HOURS AS alert_ts,
       lead(event_ts) OVER (PARTITION BY member_id ORDER BY event_ts) AS returned_ts
FROM (SELECT DISTINCT member_id, event_ts FROM app_usage)
WHERE member_id IS NOT NULL AND event_ts IS NOT NULL
QUALIFY coalesce(returned_ts, max(event_ts) OVER ()) >= alert_ts
"""
