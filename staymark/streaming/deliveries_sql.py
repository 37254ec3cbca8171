"""DuckDB reference query for the final ledger of the job in ``deliveries``."""

from staymark.plans.ingest_sql import KNOWN_FILE, PARSED_LINES

STREAM_CSV_INGEST = f"""
SELECT drop_id, file_name, sum(copies)::BIGINT AS received_rows,
       sum(copies - 1)::BIGINT AS repeated_rows, count(*) FILTER (kind IS NULL) AS skipped_lines,
       count(reason) AS rejected_lines, count(kind) FILTER (reason IS NULL) AS loaded_lines,
       count(DISTINCT member_id) FILTER (reason IS NULL) AS members
FROM (SELECT drop_id, file_name, line_no, count(*) AS copies
      FROM csv_lines WHERE {KNOWN_FILE} GROUP BY ALL)
LEFT JOIN ({PARSED_LINES}) USING (drop_id, file_name, line_no)
GROUP BY drop_id, file_name
"""
