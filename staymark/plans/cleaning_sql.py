"""DuckDB reference queries for two of the jobs in ``cleaning``."""

from staymark.plans.ingest_sql import PARSED_LINES

_STORED_LOGS = " UNION ALL BY NAME ".join(
    f"SELECT '{prefix}{log}' AS log_name, * FROM {prefix}{log}"
    for prefix in ("", "test_")
    for log in ("app_usage", "web_visits", "claims")
)
_AS_EXPORTED = ", ".join(
    f"if({column} IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null'), NULL, {column})"
    for column in ("event_type", "url", "title", "description", "icd_code")
)

DELIVERY_RECONCILIATION = f"""
WITH copies AS (
    SELECT log_name, coalesce(event_ts::DATE, diagnosis_date) AS record_date,
           count(*) - count(drop_id) AS s, count(drop_id) AS d
    FROM ({_STORED_LOGS} UNION ALL BY NAME
          SELECT parse_filename(file_name, true) AS log_name, * FROM ({PARSED_LINES})
          WHERE reason IS NULL AND kind <> 'labels')
    GROUP BY log_name, member_id, event_ts, diagnosis_date, {_AS_EXPORTED}
)
SELECT log_name, record_date, sum(s)::BIGINT AS stored_rows, sum(d)::BIGINT AS delivered_rows,
       sum(least(s, d))::BIGINT AS matched_rows, sum(greatest(d - s, 0))::BIGINT AS new_rows,
       sum(greatest(s - d, 0))::BIGINT AS stored_only_rows
FROM copies GROUP BY ALL
"""

DIAGNOSIS_CODE_REPAIR = """
WITH coded AS (
    SELECT *, upper(regexp_replace(icd_code, '[^A-Za-z0-9]', '', 'g')) AS form
    FROM (SELECT 'claims' AS log_name, * FROM claims
          UNION ALL SELECT 'test_claims', * FROM test_claims)
    WHERE icd_code IS NOT NULL
), standards AS (
    SELECT DISTINCT ON (form) form, icd_code AS standard FROM coded WHERE log_name = 'claims'
    GROUP BY form, icd_code ORDER BY count(*) DESC, icd_code
), repaired AS (
    SELECT *, if(form = '', NULL, coalesce(standard, icd_code)) AS repaired_code
    FROM coded LEFT JOIN standards USING (form)
)
SELECT log_name, icd_code, repaired_code, count(*) AS claim_count,
       count(DISTINCT member_id) FILTER (repaired_code IS NOT NULL AND NOT EXISTS (
           FROM coded other WHERE other.log_name = claim.log_name
               AND other.member_id = claim.member_id AND other.icd_code = claim.repaired_code
       )) AS members_gained
FROM repaired claim GROUP BY log_name, icd_code, repaired_code
"""
