"""DuckDB reference queries for the jobs in ``cohorts``."""

from staymark.functions.text import THEME_WORDS
from staymark.plans.features_sql import TOPIC

PRIORITY_CLAIMS = "FROM claims WHERE icd_code IN ('E11.9', 'I10', 'Z71.3')"

EVENT_DAYS = """
SELECT member_id, event_ts::DATE AS day, is_app
FROM (SELECT member_id, event_ts, true AS is_app FROM app_usage
      UNION ALL SELECT member_id, event_ts, false FROM web_visits)
WHERE event_ts IS NOT NULL
"""

PRIORITY_COHORT_CHURN = """
SELECT coalesce(list_contains(codes, 'E11.9'), false) AS has_diabetes,
       coalesce(list_contains(codes, 'I10'), false) AS has_hypertension,
       coalesce(list_contains(codes, 'Z71.3'), false) AS has_diet_counselling,
       outreach, count(*) AS members, sum(churn)::BIGINT AS churners, avg(churn) AS churn_rate,
       avg(coalesce(sessions, 0)) AS mean_app_sessions, avg(coalesce(visits, 0)) AS mean_web_visits
FROM churn_labels
LEFT JOIN (SELECT member_id, list(icd_code) AS codes FROM claims GROUP BY 1) USING (member_id)
LEFT JOIN (SELECT member_id, count(*) AS sessions FROM app_usage GROUP BY 1) USING (member_id)
LEFT JOIN (SELECT member_id, count(*) AS visits FROM web_visits GROUP BY 1) USING (member_id)
GROUP BY ALL
"""

_THEME_WORDS = ", ".join(
    f"('{theme}', '{word}')" for theme, words in THEME_WORDS.items() for word in words
)

COHORT_CONTENT_EXPOSURE = f"""
WITH words AS (
    SELECT member_id, visit, lower(unnest(regexp_extract_all(text, '[A-Za-z]+'))) AS word
    FROM (SELECT member_id, row_number() OVER () AS visit,
                 concat_ws(' ', title, description) AS text
          FROM web_visits)
), reading AS (
    SELECT member_id, theme, count(DISTINCT visit) AS n
    FROM words JOIN (VALUES {_THEME_WORDS}) t(theme, word) USING (word) GROUP BY ALL
), enrolled AS (
    SELECT 'all' AS cohort, member_id, churn FROM churn_labels
    UNION SELECT icd_code, member_id, churn
          FROM ({PRIORITY_CLAIMS}) JOIN churn_labels USING (member_id)
), cells AS (
    SELECT cohort, unnest({list(THEME_WORDS)}) AS theme
    FROM (VALUES ('all'), ('E11.9'), ('I10'), ('Z71.3')) t(cohort)
)
SELECT cohort, theme, count(member_id) AS members, count(n) AS readers,
       coalesce(sum(n), 0)::BIGINT AS visits, readers / nullif(members, 0) AS reader_share,
       avg(churn) FILTER (n > 0) AS reader_churn_rate
FROM cells LEFT JOIN enrolled USING (cohort) LEFT JOIN reading USING (member_id, theme)
GROUP BY cohort, theme
"""

POST_DIAGNOSIS_ENGAGEMENT = f"""
WITH dates AS (SELECT day FROM ({EVENT_DAYS}) UNION SELECT diagnosis_date FROM claims)
SELECT member_id, icd_code, first_date,
       count(*) FILTER (is_app AND day - first_date BETWEEN -14 AND -1) AS sessions_before,
       count(*) FILTER (is_app AND day - first_date BETWEEN 0 AND 13) AS sessions_after,
       count(*) FILTER (NOT is_app AND day - first_date BETWEEN -14 AND -1) AS visits_before,
       count(*) FILTER (NOT is_app AND day - first_date BETWEEN 0 AND 13) AS visits_after,
       first_date - 14 >= (SELECT min(day) FROM dates)
           AND first_date + 13 <= (SELECT max(day) FROM dates) AS full_window
FROM (SELECT member_id, icd_code, min(diagnosis_date) AS first_date FROM ({PRIORITY_CLAIMS})
      WHERE member_id IS NOT NULL AND diagnosis_date IS NOT NULL GROUP BY ALL)
LEFT JOIN ({EVENT_DAYS}) USING (member_id) GROUP BY member_id, icd_code, first_date
"""

ENGAGEMENT_TREND = f"""
WITH days AS (
    SELECT member_id, day, count(*) AS n, max(day) OVER () - day AS age,
           day - lag(day) OVER in_order - 1 AS idle,
           day - (row_number() OVER in_order)::INT AS streak
    FROM ({EVENT_DAYS}) GROUP BY member_id, day
    WINDOW in_order AS (PARTITION BY member_id ORDER BY day)
), streaks AS (SELECT *, count(*) OVER (PARTITION BY member_id, streak) AS length FROM days)
SELECT member_id, churn, coalesce(sum(n) FILTER (age < 28), 0)::BIGINT AS recent_events,
       coalesce(sum(n) FILTER (age BETWEEN 28 AND 55), 0)::BIGINT AS earlier_events,
       recent_events / nullif(earlier_events, 0) AS trend,
       coalesce(max(length), 0) AS longest_streak_days, max(idle) AS longest_break_days
FROM churn_labels LEFT JOIN streaks USING (member_id) GROUP BY member_id, churn
"""

SIGNUP_COHORT_RETENTION = f"""
WITH weekly AS (
    SELECT DISTINCT member_id, date_trunc('week', day)::DATE AS week_start, true AS is_active
    FROM ({EVENT_DAYS})
), member_weeks AS (
    SELECT member_id, churn, date_trunc('month', signup_date)::DATE AS signup_month,
           unnest((SELECT list(DISTINCT week_start) FROM weekly)) AS week_start
    FROM churn_labels WHERE signup_date IS NOT NULL
)
SELECT signup_month, week_start, count(*) AS members, avg(churn) AS churn_rate,
       count(is_active) AS active_members, active_members / members AS active_share
FROM member_weeks LEFT JOIN weekly USING (member_id, week_start) GROUP BY signup_month, week_start
"""

FREQUENT_DIAGNOSIS_SETS = """
WITH RECURSIVE members AS (FROM churn_labels WHERE outreach = 0),
held AS (SELECT DISTINCT member_id, icd_code FROM claims WHERE icd_code IS NOT NULL),
holders(member_id, churn, codes) AS (
    SELECT member_id, churn, []::VARCHAR[] FROM members
    UNION ALL
    SELECT member_id, churn, list_append(codes, icd_code)
    FROM holders JOIN held USING (member_id) WHERE len(codes) = 0 OR icd_code > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY codes, icd_code)
            >= (SELECT greatest(2, count(*) / 100) FROM members)
)
SELECT codes, len(codes)::INT AS set_size, count(*) AS members, sum(churn)::BIGINT AS churners,
       avg(churn) AS churn_rate
FROM holders WHERE len(codes) > 0 GROUP BY codes
"""

ENGAGEMENT_CUBE = f"""
SELECT grouping(topic, visit_month, signup_year, outreach)::INT AS rolled_up,
       topic, visit_month, signup_year, outreach, count(*) AS visits,
       count(DISTINCT member_id) AS readers,
       count(DISTINCT member_id) FILTER (churn IS NOT NULL) AS labelled_readers,
       count(DISTINCT member_id) FILTER (churn = 1) AS churners,
       churners / nullif(labelled_readers, 0) AS churn_rate
FROM (SELECT *, {TOPIC} AS topic, date_trunc('month', event_ts)::DATE AS visit_month,
             year(signup_date)::INT AS signup_year
      FROM web_visits LEFT JOIN churn_labels USING (member_id))
GROUP BY CUBE (topic, visit_month, signup_year, outreach) HAVING visits > 0
"""
