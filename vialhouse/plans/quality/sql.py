"""DuckDB reference queries for the data quality reports, used in tests to verify the Spark jobs."""

from vialhouse.plans.marts.sql import OVERLOAD_MONITORING, integer

MART_RECONCILIATION = f"""
WITH amounts AS (
    SELECT departement, nb AS b, 0 AS bm, 0 AS d, 0 AS dm FROM appointments
    UNION ALL SELECT code_departement, 0, 0, {integer("doses_allouees")}, 0 FROM allocations
    UNION ALL SELECT departement, 0, nb_rdv_pris, 0, doses_allouees FROM ({OVERLOAD_MONITORING})
)
SELECT departement,
       coalesce(sum(b), 0)::BIGINT AS booked, coalesce(sum(bm), 0)::BIGINT AS booked_in_mart,
       booked_in_mart - booked AS overcount,
       coalesce(sum(d), 0)::BIGINT AS doses, coalesce(sum(dm), 0)::BIGINT AS doses_in_mart,
       doses - doses_in_mart AS doses_lost
FROM amounts GROUP BY departement
"""

ORPHAN_CENTER_IDS = r"""
WITH facts AS (
    SELECT 'appointments' AS table_name, id_centre, date_debut_semaine AS week FROM appointments
    UNION ALL SELECT 'allocations', id_centre, date_debut_semaine FROM allocations
), orphans AS (
    SELECT table_name, id_centre, count(*) AS n_rows, min(week) AS first_week, max(week) AS last_week,
           regexp_replace(regexp_replace(trim(id_centre, ' '), '\.0$', ''), '^0+([0-9])', '\1') AS cleaned
    FROM facts ANTI JOIN centers ON id_centre = gid::VARCHAR
    GROUP BY table_name, id_centre
)
SELECT table_name, id_centre,
       CASE WHEN id_centre IS NULL THEN 'null_id' WHEN listed.gid IS NOT NULL THEN 'misspelt'
            WHEN archived.gid IS NOT NULL THEN 'retired' ELSE 'unknown' END AS reason,
       coalesce(listed.gid, archived.gid) AS gid, n_rows, first_week, last_week
FROM orphans
LEFT JOIN (SELECT DISTINCT gid FROM centers) AS listed ON cleaned = listed.gid::VARCHAR
LEFT JOIN (SELECT DISTINCT gid FROM center_archive) AS archived ON cleaned = archived.gid::VARCHAR
"""


def _repair_postcode_sql(postcode_expr: str) -> str:
    digits = f"regexp_extract(replace({postcode_expr}, ' ', ''), '^[0-9]*')"
    return f"CASE length({digits}) WHEN 5 THEN {digits} WHEN 4 THEN '0' || {digits} END"


POSTCODE_REPAIR = f"""
WITH repaired AS (
    SELECT DISTINCT gid, com_cp, {_repair_postcode_sql("com_cp")} AS postcode FROM centers
), candidates AS (
    SELECT {_repair_postcode_sql("code_postal")} AS postcode, code_departement, count(DISTINCT code_commune_insee) AS n
    FROM gazetteer WHERE code_departement IS NOT NULL GROUP BY 1, 2
)
SELECT gid, com_cp, postcode, first(code_departement ORDER BY n DESC, code_departement) AS code_departement,
       count(code_departement) AS n_departments
FROM repaired LEFT JOIN candidates USING (postcode)
GROUP BY gid, com_cp, postcode
"""

LATE_ARRIVAL_REPORT = """
WITH loaded AS (
    SELECT 'appointments' AS table_name, execution_date, id, date_debut_semaine AS own FROM appointments
    UNION ALL SELECT 'allocations', execution_date, id, date_debut_semaine FROM allocations
    UNION ALL SELECT 'stock_levels', execution_date, id, date FROM stock_levels
    UNION ALL SELECT 'coverage', execution_date, id, date FROM coverage
)
SELECT table_name, execution_date, count(*) AS n_rows, count(*) - count(DISTINCT id) AS n_repeated,
       count(*) - count(own) AS n_undated, count(*) FILTER (execution_date - own > 14) AS n_late,
       quantile_disc(execution_date - own, 0.5)::INTEGER AS median_lag,
       max(execution_date - own)::INTEGER AS max_lag, max(own) AS newest_date
FROM loaded GROUP BY table_name, execution_date
"""
