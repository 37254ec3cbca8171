"""DuckDB reference queries for the jobs in ``timelines``."""

from staymark.functions.terms import PRIORITY_CONDITIONS
from staymark.plans.features_sql import TOPIC, whole_days

CLAIM_PRIOR_ACTIVITY = f"""
SELECT claim.*, visit_ts, url, if(visit_ts IS NULL, NULL, {TOPIC}) AS topic,
       {whole_days("visit_ts", "diagnosis_date")} AS days_since_visit,
       (SELECT max(event_ts) FROM app_usage
        WHERE member_id = claim.member_id AND event_ts < diagnosis_date) AS session_ts
FROM claims claim LEFT JOIN LATERAL (
    SELECT event_ts AS visit_ts, url FROM web_visits
    WHERE member_id = claim.member_id AND event_ts < diagnosis_date
    ORDER BY event_ts DESC, url NULLS LAST LIMIT 1
) ON true
"""

DIAGNOSIS_RESPONSE_CURVE = f"""
WITH uses AS (
    SELECT member_id, event_ts FROM app_usage UNION ALL SELECT member_id, event_ts FROM web_visits
), cases AS (
    SELECT member_id, icd_code, churn, min(diagnosis_date) AS first_date
    FROM claims JOIN churn_labels USING (member_id)
    WHERE outreach = 0 AND diagnosis_date IS NOT NULL
      AND icd_code IN {tuple(PRIORITY_CONDITIONS.values())}
    GROUP BY ALL
), waits AS (
    SELECT icd_code, churn, count(event_ts) > 0 AS has_responded,
           coalesce(min(event_ts), greatest((SELECT max(event_ts) FROM uses),
                                            (SELECT max(diagnosis_date) FROM claims)))::DATE
               - first_date AS days
    FROM cases LEFT JOIN uses ON cases.member_id = uses.member_id AND event_ts >= first_date
    GROUP BY cases.member_id, icd_code, churn, first_date
), steps AS (
    SELECT icd_code, churn, step.days, count(*) AS waiting,
           count(*) FILTER (waits.days = step.days AND has_responded) AS responded,
           count(*) FILTER (waits.days = step.days AND NOT has_responded) AS censored
    FROM (SELECT DISTINCT icd_code, days FROM waits) step JOIN waits USING (icd_code)
    WHERE waits.days >= step.days
    GROUP BY icd_code, churn, step.days
), pooled AS (
    SELECT icd_code, sum(waiting) AS n, sum(responded) AS d, sum(responded * churn) AS observed,
           sum(waiting * churn) / sum(waiting) AS p
    FROM steps GROUP BY icd_code, days
), comparison AS (
    SELECT icd_code, sum(observed - d * p)
               / sqrt(nullif(sum(d * p * (1 - p) * (n - d) / nullif(n - 1, 0)), 0)) AS log_rank_z
    FROM pooled GROUP BY icd_code
)
SELECT steps.*, product(1 - responded / waiting) OVER so_far AS silent_share,
       nullif(silent_share, 0)
           * sqrt(sum(responded / nullif(waiting * (waiting - responded), 0)) OVER so_far)
           AS std_error,
       log_rank_z
FROM steps JOIN comparison USING (icd_code)
WHERE responded + censored > 0
WINDOW so_far AS (PARTITION BY icd_code, churn ORDER BY days)
"""

CARE_EPISODE_LAPSES = """
WITH covered AS (
    SELECT DISTINCT member_id, icd_code, diagnosis_date + unnest(range(30))::INT AS day
    FROM claims WHERE COLUMNS(*) IS NOT NULL
), episodes AS (
    SELECT member_id, icd_code, min(day) AS episode_start, max(day) + 1 AS episode_end
    FROM (SELECT *, day - (row_number() OVER in_order)::INT AS run
          FROM covered WINDOW in_order AS (PARTITION BY member_id, icd_code ORDER BY day))
    GROUP BY member_id, icd_code, run
), lapses AS (
    SELECT member_id, event_ts AS lapse_start,
           coalesce(lead(event_ts) OVER (PARTITION BY member_id ORDER BY event_ts),
                    max(event_ts) OVER ()) AS lapse_end
    FROM app_usage WHERE member_id IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY lapse_end >= lapse_start + INTERVAL 336 HOURS
)
SELECT member_id, icd_code, episode_start, episode_end, lapse_start, lapse_end,
       (epoch_us(least(lapse_end, episode_end)) - epoch_us(greatest(lapse_start, episode_start)))
           // 3600000000 AS overlap_hours
FROM episodes JOIN lapses USING (member_id)
WHERE episode_start < lapse_end AND lapse_start < episode_end
"""

_WINDOW_COUNTS = ", ".join(
    f"count(*) FILTER (log = '{log}' AND activity_date - day < {days}) AS {log}_{days}d"
    for days in (7, 28)
    for log in ("sessions", "visits", "claims")
)

ROLLING_ACTIVITY = f"""
WITH log_rows AS (
    SELECT member_id, event_ts::DATE AS day, 'sessions' AS log FROM app_usage
    UNION ALL SELECT member_id, event_ts::DATE, 'visits' FROM web_visits
    UNION ALL SELECT member_id, diagnosis_date, 'claims' FROM claims
)
SELECT member_id, activity_date, {_WINDOW_COUNTS},
       count(DISTINCT day) FILTER (activity_date - day < 28) AS active_days_28d,
       activity_date - max(day) FILTER (day < activity_date) AS days_since_previous
FROM (SELECT DISTINCT member_id, day AS activity_date FROM log_rows) JOIN log_rows USING (member_id)
WHERE day <= activity_date
GROUP BY member_id, activity_date
"""
