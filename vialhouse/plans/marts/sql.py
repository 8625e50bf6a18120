"""DuckDB reference queries for the dimensions and marts, used in tests to verify the Spark jobs."""


def integer(column: str) -> str:
    """Return a SQL expression that parses a string column as an integer, yielding null for invalid values."""
    return f"CASE WHEN regexp_full_match({column}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({column}, ' ') AS INTEGER) END"


def _within_calendar_sql(expression: str) -> str:
    return f"CASE WHEN year(date_debut_semaine) BETWEEN 2018 AND 2025 THEN {expression} END"


_MONTH = _within_calendar_sql("strftime(date_debut_semaine, '%m')")
_YEAR = _within_calendar_sql("strftime(date_debut_semaine, '%Y')")
_WEEK = _within_calendar_sql("weekofyear(date_debut_semaine)::VARCHAR")
_PERIODS = f"{_MONTH} AS mois, {_YEAR} AS annee, {_WEEK} AS week_num"
_LABELS = f"concat({_MONTH}, ' ', {_YEAR}) AS mois_anee, concat({_WEEK}, ' ', {_YEAR}) AS semaine_annee"

PROVIDER_FLAG = "CASE WHEN contains(rdv_site_web, 'piquagenda') THEN 1 ELSE 0 END"

CURRENT_CENTERS = """
SELECT * FROM centers WHERE gid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY gid ORDER BY execution_date DESC, id DESC) = 1
"""

WEEKLY_DEMAND = """
SELECT id_centre, departement, date_debut_semaine, sum(nb)::BIGINT AS demand
FROM appointments GROUP BY ALL
"""

_WEEKLY_SUPPLY = f"""
SELECT id_centre, code_departement AS departement, date_debut_semaine,
       sum({integer("doses_allouees")})::BIGINT AS doses, sum({integer("rdv_pris")})::BIGINT AS planned
FROM allocations GROUP BY id_centre, code_departement, date_debut_semaine
"""

ALLOCATION_LOTS = f"{_WEEKLY_SUPPLY}, doses_allouees, rdv_pris"

CENTER_WEEKS = f"""
SELECT id_centre, departement, date_debut_semaine, demand, doses
FROM ({WEEKLY_DEMAND}) FULL JOIN ({_WEEKLY_SUPPLY}) USING (id_centre, departement, date_debut_semaine)
WHERE id_centre IS NOT NULL AND departement IS NOT NULL AND date_debut_semaine IS NOT NULL
"""

DIM_DATE = """
SELECT d::DATE AS jour, strftime(d, '%m') AS mois, strftime(d, '%Y') AS annee,
       rpad(dayname(d), 9, ' ') AS jour_de_la_semaine, (dayofweek(d) + 1)::VARCHAR AS numero_jour_semaine,
       weekofyear(d)::INTEGER AS week_num, CASE WHEN isodow(d) < 6 THEN 1 ELSE 0 END AS is_week_day
FROM range(DATE '2018-01-01', DATE '2026-01-01', INTERVAL 1 DAY) AS days(d)
"""

DIM_CENTER = "SELECT DISTINCT gid, nom AS nom_centre FROM centers"


def _dim_geo_sql(postcode_expr: str) -> str:
    return f"""
SELECT DISTINCT com_cp, substr(com_cp, 1, 2) AS short_cp, com_nom AS nom_commune, nom_departement, nom_region
FROM centers LEFT JOIN gazetteer ON code_postal = {postcode_expr}
WHERE NOT starts_with(com_cp, '99')
"""


DIM_GEO = _dim_geo_sql("com_cp")
DIM_GEO_NORMALIZED = _dim_geo_sql("split_part(com_cp, '.', 1)")

OVERLOAD_MONITORING = f"""
SELECT {_PERIODS}, id_centre, departement,
       demand AS nb_rdv_pris, doses AS doses_allouees, planned AS rdv_planifies, {_LABELS}
FROM ({WEEKLY_DEMAND}) LEFT JOIN ({ALLOCATION_LOTS}) USING (id_centre, departement, date_debut_semaine)
"""

CALENDAR_DEMAND = f"""
SELECT id_centre, departement, date_debut_semaine, demand AS nb_rdv_pris, days.* EXCLUDE (jour)
FROM ({WEEKLY_DEMAND}) LEFT JOIN ({DIM_DATE}) AS days ON jour = date_debut_semaine
"""

CALENDAR_SUPPLY = f"""
SELECT id_centre, departement, date_debut_semaine, doses AS doses_allouees, planned AS rdv_planifies,
       days.* EXCLUDE (jour)
FROM ({ALLOCATION_LOTS}) LEFT JOIN ({DIM_DATE}) AS days ON jour = date_debut_semaine
"""

OVERLOAD_MONITORING_BY_KEY = f"""
SELECT id_centre, departement, date_debut_semaine, {_PERIODS},
       demand AS nb_rdv_pris, doses AS doses_allouees, planned AS rdv_planifies, {_LABELS}
FROM ({WEEKLY_DEMAND}) LEFT JOIN ({_WEEKLY_SUPPLY}) USING (id_centre, departement, date_debut_semaine)
"""

OVERLOAD_INCREMENTAL_REFRESH = f"""
WITH touched AS (
    SELECT date_debut_semaine AS week, true AS found FROM appointments WHERE execution_date >= DATE '2022-07-01'
    UNION
    SELECT date_debut_semaine, true FROM allocations WHERE execution_date >= DATE '2022-07-01'
)
SELECT id_centre, departement, date_debut_semaine, nb_rdv_pris, doses_allouees, rdv_planifies,
       found IS NOT NULL AS rebuilt
FROM ({OVERLOAD_MONITORING_BY_KEY}) LEFT JOIN touched ON week IS NOT DISTINCT FROM date_debut_semaine
"""

SORT_PLANNED_DESC = f"""
SELECT rank() OVER (ORDER BY rdv_planifies DESC NULLS FIRST) AS sort_rank, *
FROM ({OVERLOAD_MONITORING}) ORDER BY sort_rank
"""

ALLOCATIONS_BY_MONTH = f"""
WITH parsed AS (
    SELECT *, {integer("nombre_ucd")} AS v, {integer("doses_allouees")} AS d, {integer("rdv_pris")} AS p
    FROM allocations
)
SELECT {_YEAR} AS annee, {_MONTH} AS mois, code_departement,
       count(*) AS n_rows, count(DISTINCT id_centre) AS n_centers,
       sum(v)::BIGINT AS vials, sum(d)::BIGINT AS doses, sum(p)::BIGINT AS planned,
       count(*) FILTER (nombre_ucd IS NOT NULL AND v IS NULL OR doses_allouees IS NOT NULL AND d IS NULL
                        OR rdv_pris IS NOT NULL AND p IS NULL) AS n_unreadable
FROM parsed GROUP BY 1, 2, 3
"""

_COUNT_GROUPS = f"""
SELECT gid::VARCHAR AS gid, nom AS nom_centre, sum(nb)::BIGINT AS nb_of_appointments,
       {PROVIDER_FLAG} AS is_with_provider, com_cp AS cp_commune, nb
FROM centers LEFT JOIN appointments ON id_centre = gid::VARCHAR
GROUP BY centers.gid, nom, com_cp, is_with_provider, appointments.nom_centre, nb
"""

CENTER_APPOINTMENTS = f"SELECT * EXCLUDE (nb) FROM ({_COUNT_GROUPS})"

SORT_HIDDEN_KEY = f"""
SELECT rank() OVER (ORDER BY nb DESC NULLS FIRST) AS sort_rank, * EXCLUDE (nb)
FROM ({_COUNT_GROUPS}) ORDER BY sort_rank
"""

CENTER_APPOINTMENTS_BY_KEY = f"""
WITH entries AS (SELECT DISTINCT gid::VARCHAR AS gid, nom, {PROVIDER_FLAG} AS flag, com_cp FROM centers)
SELECT gid, nom AS nom_centre, sum(nb)::BIGINT AS nb_of_appointments, flag AS is_with_provider, com_cp AS cp_commune
FROM entries LEFT JOIN appointments ON id_centre = gid
GROUP BY gid, nom, flag, com_cp
"""

DATAMART_SUMMARY = f"""
SELECT 'dim_date' AS table_name, count(*) AS n_rows, count(DISTINCT jour) AS n_keys, sum(is_week_day)::BIGINT AS total
FROM ({DIM_DATE})
UNION ALL SELECT 'dim_center', count(*), count(DISTINCT gid), NULL FROM ({DIM_CENTER})
UNION ALL SELECT 'dim_geo', count(*), count(DISTINCT com_cp), NULL FROM ({DIM_GEO})
UNION ALL SELECT 'overload_monitoring', count(*), count(DISTINCT id_centre), sum(nb_rdv_pris)::BIGINT
FROM ({OVERLOAD_MONITORING})
UNION ALL SELECT 'center_appointments', count(*), count(DISTINCT gid), sum(nb_of_appointments)::BIGINT
FROM ({CENTER_APPOINTMENTS})
"""

UNREADABLE_MEASURES = """
WITH measures AS (
    SELECT *, regexp_full_match(value, ' *[+-]?[0-9]+ *') AS is_whole
    FROM allocations UNPIVOT (value FOR column_name IN (doses_allouees, rdv_pris))
)
SELECT execution_date, id, column_name, value, CASE WHEN is_whole THEN 'out_of_range' ELSE 'not_integer' END AS reason,
       id_centre, code_departement, date_debut_semaine, count(*) AS n_copies
FROM measures WHERE NOT is_whole OR try_cast(value AS INTEGER) IS NULL GROUP BY ALL"""
