"""DuckDB reference query for the final output of the job in ``closing``."""

from staymark.plans.ingest_sql import LOAD_TRAINING_BUNDLE

STREAM_DAY_CLOSING = f"""
WITH records AS (
    SELECT drop_id, parse_filename(file_name, true) AS log_name,
           coalesce(event_ts, diagnosis_date) AS moment, moment::DATE AS event_date
    FROM ({LOAD_TRAINING_BUNDLE}) WHERE moment IS NOT NULL
), judged AS (
    SELECT *, (SELECT min(other.drop_id) FROM records other
               WHERE other.moment >= own.event_date + 1 + INTERVAL 72 HOURS) AS closed_drop_id
    FROM records own
)
SELECT log_name, event_date, count(*) - count(*) FILTER (drop_id > closed_drop_id) AS on_time_rows,
       count(*) FILTER (drop_id > closed_drop_id) AS late_rows, closed_drop_id
FROM judged GROUP BY log_name, event_date, closed_drop_id
"""
