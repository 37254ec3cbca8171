"""DuckDB reference queries for the jobs in ``features``."""

TOPIC = "coalesce(string_split(string_split(url, '.')[2], '/')[2], 'unknown')"


def whole_days(start: str, end: str) -> str:
    """Build SQL for the number of 24-hour periods between two timestamps, rounded down."""
    return f"floor((epoch_us({end}::TIMESTAMP) - epoch_us({start}::TIMESTAMP)) / 864e8)::BIGINT"


def _log_end_times(prefix: str) -> str:
    return f"""
    SELECT *, greatest(app_end, web_end, claims_end) AS window_end
    FROM (SELECT (SELECT max(event_ts) FROM {prefix}app_usage) AS app_end,
                 (SELECT max(event_ts) FROM {prefix}web_visits) AS web_end,
                 (SELECT max(diagnosis_date)::TIMESTAMP FROM {prefix}claims) AS claims_end)
    """


def _days_to_end(start: str, prefix: str) -> str:
    return whole_days(start, f"(SELECT window_end FROM ({_log_end_times(prefix)}))")


def _app_features(prefix: str) -> str:
    return f"""
    SELECT member_id, count(*) AS session_count,
           count(DISTINCT event_ts::DATE) AS active_session_days,
           min(event_ts) AS first_session_ts, max(event_ts) AS last_session_ts,
           {whole_days("min(event_ts)", "max(event_ts)")} + 1 AS session_span_days,
           count(*) / nullif(active_session_days, 0) AS sessions_per_active_day,
           {_days_to_end("max(event_ts)", prefix)} AS days_since_last_session,
           count(*) AS num_app_sessions,
           coalesce(count(event_ts) / nullif(active_session_days, 0), 0) AS avg_daily_app_sessions
    FROM {prefix}app_usage WHERE member_id IS NOT NULL GROUP BY member_id
    """


def topic_counts(prefix: str = "") -> str:
    """Build SQL for each member's visit count and ratio per topic in one bundle."""
    return f"""
    SELECT member_id, topic, count(*) AS visits,
           count(*) / sum(count(*)) OVER (PARTITION BY member_id) AS ratio
    FROM (SELECT member_id, {TOPIC} AS topic FROM {prefix}web_visits WHERE member_id IS NOT NULL)
    GROUP BY member_id, topic
    """


def main_interests(prefix: str = "") -> str:
    """Build SQL for each member's most visited topic in one bundle."""
    return f"""
    SELECT member_id, sum(visits)::BIGINT AS visits, count(*) AS topics,
           first(topic ORDER BY t.visits DESC, topic) AS main_interest,
           max(ratio) AS interest_ratio
    FROM ({topic_counts(prefix)}) t GROUP BY member_id
    """


def _web_features(prefix: str) -> str:
    return f"""
    SELECT member_id, count(*) AS web_visit_count, count(DISTINCT url) AS unique_urls,
           count(DISTINCT title) AS unique_titles,
           count(DISTINCT event_ts::DATE) AS web_active_days,
           min(event_ts) AS first_web_visit, max(event_ts) AS last_web_visit, main_interest,
           {_days_to_end("max(event_ts)", prefix)} AS days_since_last_web_visit,
           count(*) / nullif(web_active_days, 0) AS visits_per_web_day
    FROM {prefix}web_visits JOIN ({main_interests(prefix)}) USING (member_id)
    GROUP BY member_id, main_interest
    """


def _claims_features(prefix: str) -> str:
    return f"""
    SELECT member_id, count(*) AS claim_count, count(DISTINCT icd_code) AS unique_icd_codes,
           max(diagnosis_date) AS last_claim_date,
           {_days_to_end("max(diagnosis_date)", prefix)} AS days_since_last_claim
    FROM {prefix}claims WHERE member_id IS NOT NULL GROUP BY member_id
    """


def feature_table(prefix: str = "") -> str:
    """Build SQL for the activity features of every labelled member in one bundle."""
    zero_fill_columns = """
        active_session_days session_span_days sessions_per_active_day days_since_last_session
        num_app_sessions avg_daily_app_sessions web_visit_count unique_urls unique_titles
        web_active_days days_since_last_web_visit visits_per_web_day claim_count unique_icd_codes
        days_since_last_claim
    """.split()
    return f"""
    SELECT member_id, signup_date, churn, outreach, timed AS session_count,
           {", ".join(f"coalesce({name}, 0) AS {name}" for name in zero_fill_columns)},
           coalesce({_days_to_end("signup_date", prefix)}, 0) AS member_tenure_days
    FROM {prefix}churn_labels
    LEFT JOIN (SELECT member_id, count(event_ts) AS timed FROM {prefix}app_usage GROUP BY 1)
        USING (member_id)
    LEFT JOIN ({_app_features(prefix)}) USING (member_id)
    LEFT JOIN ({_web_features(prefix)}) USING (member_id)
    LEFT JOIN ({_claims_features(prefix)}) USING (member_id)
    """


def feature_values(features_sql: str) -> str:
    """Build SQL that unpivots a feature table, filling null session counts with 0."""
    return f"""
    SELECT member_id, churn, outreach, feature, value
    FROM (SELECT member_id, churn, outreach,
                 coalesce(COLUMNS(* EXCLUDE (member_id, signup_date, churn, outreach)), 0)::DOUBLE
          FROM ({features_sql}))
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (member_id, churn, outreach))))
    """


def _mentions(prefix: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT member_id, 'topic' AS kind, {TOPIC} AS term FROM {prefix}web_visits
        UNION ALL SELECT member_id, 'chapter', nullif(icd_code[1], '') FROM {prefix}claims
        UNION ALL SELECT member_id, 'code', icd_code FROM {prefix}claims
    ) WHERE member_id IS NOT NULL
    """


def _term_cells(prefix: str) -> str:
    return f"""
    WITH counts AS (
        SELECT member_id, kind, term, count(*) AS n,
               sum(count(*)) OVER (PARTITION BY member_id, kind) AS total
        FROM ({_mentions(prefix)}) GROUP BY member_id, kind, term
    ), known AS (SELECT * FROM counts SEMI JOIN ({_mentions("")}) USING (kind, term))
    SELECT member_id, kind || ':' || term AS feature, n::DOUBLE AS feature_value FROM known
    UNION ALL
    SELECT member_id, kind || '_ratio:' || term, n / total FROM known WHERE kind <> 'chapter'
    """


OBSERVATION_WINDOW_END = f"""
SELECT 'train' AS bundle, * FROM ({_log_end_times("")}) UNION ALL SELECT 'test', * FROM ({_log_end_times("test_")})
"""

UNTREATED_COHORT = "SELECT * FROM churn_labels WHERE outreach = 0"

TAGGED_VISITS = f"""
SELECT member_id, url, event_ts, event_ts::DATE AS visit_date, {TOPIC} AS topic FROM web_visits
"""

TAGGED_CLAIMS = "SELECT *, nullif(icd_code[1], '') AS chapter FROM claims"

APP_FEATURES = _app_features("")
WEB_FEATURES = _web_features("")
CLAIMS_FEATURES = _claims_features("")
TOPIC_MATRIX = topic_counts()
TRAINING_FEATURE_TABLE = f"{feature_table()} WHERE outreach = 0"
SCORING_FEATURE_TABLE = feature_table("test_")

ICD_CODE_MATRIX = """
SELECT member_id, icd_code, count(*) AS code_count,
       (sum(count(*)) OVER (PARTITION BY member_id))::BIGINT AS total_claims,
       code_count / total_claims AS ratio
FROM claims WHERE member_id IS NOT NULL GROUP BY member_id, icd_code
QUALIFY icd_code IS NOT NULL
"""

CLAIM_CHAPTER_MATRIX = """
WITH used AS (
    SELECT member_id, icd_code[1] AS chapter, count(*) AS n
    FROM claims WHERE member_id IS NOT NULL AND icd_code <> '' GROUP BY ALL
), cells AS (
    SELECT member_id, unnest((SELECT list(DISTINCT chapter) FROM used)) AS chapter
    FROM (SELECT DISTINCT member_id FROM used)
)
SELECT member_id, chapter, coalesce(n, 0) AS claim_count
FROM cells LEFT JOIN used USING (member_id, chapter)
"""

MODEL_MATRIX = f"""
SELECT member_id, feature, value AS feature_value, churn
FROM ({feature_values(TRAINING_FEATURE_TABLE)}) WHERE value <> 0
UNION ALL
SELECT member_id, feature, feature_value, churn
FROM ({_term_cells("")}) JOIN churn_labels USING (member_id) WHERE outreach = 0
"""

ALIGNED_SCORING_MATRIX = f"""
SELECT * FROM ({_term_cells("test_")}) SEMI JOIN test_churn_labels USING (member_id)
"""

FEATURE_VOCABULARY = f"""
WITH usage AS (
    SELECT kind, term, count(*) FILTER (is_train) AS train_rows,
           count(*) FILTER (NOT is_train) AS test_rows
    FROM (SELECT *, true AS is_train FROM ({_mentions("")})
          UNION ALL SELECT *, false FROM ({_mentions("test_")}))
    WHERE term IS NOT NULL GROUP BY kind, term
)
SELECT *,
       CASE WHEN train_rows > 0
            THEN row_number() OVER (PARTITION BY kind, train_rows > 0 ORDER BY term) END AS term_no,
       CASE kind WHEN 'code' THEN 'icd' WHEN 'chapter' THEN 'claim_chapter' ELSE kind END
           || '_' || term_no || '_' || regexp_replace(term, '[^A-Za-z0-9]', '_', 'g')[:40]
           || '_count' AS column_name
FROM usage
"""

WEEKLY_FEATURE_SNAPSHOTS = f"""
WITH logs AS (
    SELECT member_id, 'app' AS log, event_ts AS ts, event_ts::DATE::VARCHAR AS item FROM app_usage
    UNION ALL SELECT member_id, 'web', event_ts, url FROM web_visits
    UNION ALL SELECT member_id, 'claims', diagnosis_date::TIMESTAMP, icd_code FROM claims
), due AS (
    SELECT snapshot_date, member_id
    FROM (SELECT DISTINCT date_trunc('week', ts)::DATE + 7 AS snapshot_date
          FROM logs WHERE ts IS NOT NULL)
    JOIN churn_labels ON signup_date IS NULL OR signup_date < snapshot_date
    WHERE outreach = 0
)
SELECT snapshot_date, due.member_id,
       count(*) FILTER (log = 'app') AS num_app_sessions,
       count(*) FILTER (log = 'web') AS web_visit_count,
       count(*) FILTER (log = 'claims') AS claim_count,
       count(DISTINCT item) FILTER (log = 'app') AS active_session_days,
       count(DISTINCT item) FILTER (log = 'web') AS unique_urls,
       count(DISTINCT item) FILTER (log = 'claims') AS unique_icd_codes,
       coalesce({whole_days("(max(ts) FILTER (log = 'app'))", "snapshot_date")}, 0)
           AS days_since_last_session,
       coalesce({whole_days("(max(ts) FILTER (log = 'web'))", "snapshot_date")}, 0)
           AS days_since_last_web_visit,
       coalesce({whole_days("(max(ts) FILTER (log = 'claims'))", "snapshot_date")}, 0)
           AS days_since_last_claim
FROM due LEFT JOIN logs ON logs.member_id = due.member_id AND ts < snapshot_date
GROUP BY snapshot_date, due.member_id
"""
