"""DuckDB SQL reference implementation of the delivery check, used in tests to verify the Spark job."""

DELIVERY_STATUS = """
WITH attempts AS (
    SELECT source_id, run_time::DATE AS run_date, file_id, length(hex(content)) // 2 AS n_bytes,
           received_at > run_time + INTERVAL 3600 SECONDS AS late,
           count(*) OVER (PARTITION BY source_id, run_time::DATE) AS n
    FROM feed_files
    QUALIFY row_number() OVER (PARTITION BY source_id, run_time::DATE ORDER BY run_time DESC, file_id DESC) = 1
), expected AS (
    SELECT source_id, dataset, unnest((SELECT list(DISTINCT run_date) FROM attempts)) AS run_date FROM feed_sources
)
SELECT source_id, run_date, dataset, coalesce(n, 0) AS n_attempts, file_id, n_bytes,
       CASE WHEN file_id IS NULL THEN 'missing' WHEN n_bytes IS NULL THEN 'transport_error'
            WHEN n_bytes = 0 THEN 'empty' WHEN late THEN 'late' ELSE 'ok' END AS status
FROM expected LEFT JOIN attempts USING (source_id, run_date)
"""
