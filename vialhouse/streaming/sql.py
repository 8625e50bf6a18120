"""DuckDB reference queries for the streams' expected final output. Tests compare the Spark jobs against these."""

from vialhouse.plans.marts.sql import CENTER_WEEKS

CONSUMED_FILES = """
SELECT source_id, file_name, run_time, run_time::DATE AS execution_date,
       count(*) AS n_records, sum(length(record))::BIGINT AS n_chars, max(record_pos) AS last_pos
FROM staged_records WHERE ends_with(file_name, '.csv') AND record <> ''
GROUP BY source_id, file_name, run_time
"""

DEPARTMENT_TOTALS = """
SELECT departement, date_trunc('week', date_debut_semaine)::DATE AS week, count(*) AS n_rows,
       sum(nb)::BIGINT AS booked, count(*) FILTER (execution_date - date_debut_semaine > 14) AS n_late,
       max(execution_date) AS last_run
FROM appointments GROUP BY 1, 2
"""

OVERLOAD_STATUS = f"""
SELECT *, CASE WHEN demand IS NULL THEN 'no_demand' WHEN doses IS NULL THEN 'no_allocation'
               WHEN demand > doses THEN 'overloaded' ELSE 'ok' END AS status
FROM ({CENTER_WEEKS})
"""

CURRENT_STOCK = """
SELECT finess, type_de_vaccin, code_departement, date, nb_ucd, nb_doses, execution_date, nb_doses <= 0 AS out_of_stock
FROM stock_levels
WHERE finess IS NOT NULL AND type_de_vaccin IS NOT NULL AND date IS NOT NULL AND nb_doses IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY finess, type_de_vaccin ORDER BY date DESC, execution_date DESC, id DESC) = 1
"""
