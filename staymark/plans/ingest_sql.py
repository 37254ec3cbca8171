"""DuckDB reference queries for the jobs in ``ingest``."""

from staymark.plans.features_sql import whole_days

KNOWN_FILE = (
    "regexp_full_match(file_name, "
    "'(train/|test/test_)(app_usage|web_visits|claims|churn_labels)[.]csv')"
)

_FIELD = '("(?:[^"]|"")*"|[^",]*)'


def _strict_datetime(column: str, sql_type: str, fmt: str) -> str:
    """Build SQL that parses a date or timestamp, or is NULL unless it round-trips via ``fmt``."""
    parsed = f"try_cast({column} AS {sql_type})"
    is_valid = (
        f"strftime({parsed}, '{fmt}') = {column} AND year({parsed}) BETWEEN 1 AND 9999"
    )
    return f"CASE WHEN {is_valid} THEN {parsed} END"


PARSED_LINES = f"""
WITH split AS (
    SELECT DISTINCT *, regexp_extract(file_name, 'app|web|claims|labels') AS kind,
           regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*') AS is_well_quoted,
           [if(text IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null'), NULL, text)
            FOR text IN [if(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw)
                         FOR raw IN regexp_extract_all(line_text || ',', '{_FIELD},', 1)]] AS f
    FROM csv_lines WHERE {KNOWN_FILE} AND line_no <> 1 AND line_text <> ''
), texts AS (
    SELECT *, CASE kind WHEN 'app' THEN f[3] WHEN 'web' THEN f[5] END AS time_text,
           if(kind = 'claims', f[3], NULL) AS diagnosis_text,
           if(kind = 'labels', f[2], NULL) AS signup_text
    FROM split
), typed AS (
    SELECT *, if(regexp_full_match(f[1], '[0-9]{{1,18}}'), f[1], NULL)::BIGINT AS member_id,
           if(kind = 'app', f[2], NULL) AS event_type, if(kind = 'web', f[2], NULL) AS url,
           if(kind = 'web', f[3], NULL) AS title, if(kind = 'web', f[4], NULL) AS description,
           {_strict_datetime("time_text", "TIMESTAMP", "%Y-%m-%d %H:%M:%S")} AS event_ts,
           if(kind = 'claims', f[2], NULL) AS icd_code,
           {_strict_datetime("diagnosis_text", "DATE", "%Y-%m-%d")} AS diagnosis_date,
           {_strict_datetime("signup_text", "DATE", "%Y-%m-%d")} AS signup_date,
           if(kind = 'labels' AND f[3] IN ('0', '1'), f[3], NULL)::INT AS churn,
           if(kind = 'labels' AND f[4] IN ('0', '1'), f[4], NULL)::INT AS outreach
    FROM texts
), faults AS (
    SELECT *,
           CASE WHEN f[1] IS NOT NULL AND member_id IS NULL THEN 'member_id'
                WHEN time_text IS NOT NULL AND event_ts IS NULL THEN 'event_ts'
                WHEN diagnosis_text IS NOT NULL AND diagnosis_date IS NULL THEN 'diagnosis_date'
                WHEN signup_text IS NOT NULL AND signup_date IS NULL THEN 'signup_date'
                WHEN kind = 'labels' AND f[3] IS NOT NULL AND churn IS NULL THEN 'churn'
                WHEN kind = 'labels' AND f[4] IS NOT NULL AND outreach IS NULL THEN 'outreach'
           END AS malformed,
           CASE WHEN kind <> 'labels' THEN NULL WHEN member_id IS NULL THEN 'member_id'
                WHEN churn IS NULL THEN 'churn' WHEN outreach IS NULL THEN 'outreach'
           END AS missing
    FROM typed
)
SELECT *,
       CASE WHEN NOT is_well_quoted THEN 'quoting'
            WHEN len(f) <> CASE kind WHEN 'web' THEN 5 WHEN 'labels' THEN 4 ELSE 3 END
                THEN 'field_count'
            WHEN malformed IS NOT NULL THEN 'bad_value'
            WHEN missing IS NOT NULL THEN 'missing_value'
       END AS reason,
       if(reason LIKE '%value', coalesce(malformed, missing), NULL) AS bad_column
FROM faults
"""

_LOADED = f"""
SELECT drop_id, file_name, line_no, member_id, event_type, url, title, description, event_ts,
       icd_code, diagnosis_date, signup_date, churn, outreach
FROM ({PARSED_LINES}) WHERE reason IS NULL
"""

LOAD_TRAINING_BUNDLE = (
    f"{_LOADED} AND file_name LIKE 'train/%' AND outreach IS DISTINCT FROM 1"
)
LOAD_SCORING_BUNDLE = f"{_LOADED} AND file_name LIKE 'test/%'"

CSV_QUARANTINE = f"""
SELECT drop_id, file_name, line_no, line_text, reason, bad_column
FROM ({PARSED_LINES}) WHERE reason IS NOT NULL
"""

LABEL_UPSERT = f"""
WITH merged AS (
    SELECT DISTINCT ON (member_id) member_id, signup_date, churn, outreach, drop_id
    FROM (FROM churn_labels UNION ALL BY NAME {_LOADED} AND file_name = 'train/churn_labels.csv')
    ORDER BY member_id, drop_id DESC NULLS LAST, line_no DESC
)
SELECT merged.*,
       CASE WHEN base.member_id IS NULL THEN 'inserted'
            WHEN merged.signup_date IS DISTINCT FROM base.signup_date
                 OR merged.churn <> base.churn OR merged.outreach <> base.outreach THEN 'updated'
            ELSE 'unchanged'
       END AS status
FROM merged LEFT JOIN churn_labels base ON base.member_id = merged.member_id
"""

APP_FEATURE_REFRESH = f"""
SELECT member_id, count(*) AS num_app_sessions, count(drop_id) AS delivered_sessions,
       count(DISTINCT event_ts::DATE) AS active_session_days,
       min(event_ts) AS first_session_ts, max(event_ts) AS last_session_ts,
       {whole_days("min(event_ts)", "max(event_ts)")} + 1 AS session_span_days,
       count(*) / nullif(active_session_days, 0) AS sessions_per_active_day
FROM (FROM app_usage UNION ALL BY NAME {_LOADED} AND file_name = 'train/app_usage.csv')
WHERE member_id IS NOT NULL GROUP BY member_id
"""
