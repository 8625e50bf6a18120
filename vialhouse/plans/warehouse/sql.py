"""DuckDB reference queries for the archive, merge and export jobs. Tests compare the Spark results against these."""

from vialhouse.plans.marts.sql import CURRENT_CENTERS

EXPORTED_CENTERS = "SELECT * FROM centers"

ARCHIVED_FILES = """
SELECT source_id, file_name[:-5] || '_' || strftime(run_time, '%Y-%m-%d') || '.csv' AS archive_name,
       run_time::DATE AS execution_date, run_time, count(*) AS n_records, sum(length(record))::BIGINT AS n_chars
FROM transformed_records WHERE ends_with(file_name, '.csv')
GROUP BY source_id, file_name, run_time
QUALIFY run_time = max(run_time) OVER (PARTITION BY source_id, file_name, run_time::DATE)
"""

FEED_SNAPSHOT_DIFF = """
WITH records AS (
    SELECT *, dense_rank() OVER (PARTITION BY source_id, file_name ORDER BY run_time) AS edition,
           record_pos = min(record_pos) OVER (PARTITION BY source_id, file_name, run_time) AS is_header,
           string_split(record, ',') AS parts
    FROM transformed_records WHERE ends_with(file_name, '.csv')
), bodies AS (
    SELECT source_id, file_name, edition, count(*) AS n,
           CASE WHEN len(parts) < 3 THEN record ELSE array_to_string(parts[2:-2], ',') END AS body
    FROM records WHERE NOT is_header GROUP BY ALL
), compared AS (
    SELECT source_id, file_name, edition, body, coalesce(earlier.n, 0) AS n_before, coalesce(later.n, 0) AS n_after
    FROM (SELECT * REPLACE (edition + 1 AS edition) FROM bodies) AS earlier
    FULL JOIN bodies AS later USING (source_id, file_name, edition, body)
)
SELECT source_id, file_name, run_time, body, n_before, n_after
FROM compared
JOIN (SELECT DISTINCT source_id, file_name, edition, run_time FROM records) USING (source_id, file_name, edition)
WHERE edition > 1 AND n_before <> n_after
"""

MERGED_APPOINTMENTS = """
SELECT id_centre, nom_centre, departement, date_debut_semaine, rang_vaccinal,
       nb, nb_rdv_cnam, nb_rdv_rappel, execution_date,
       CASE WHEN bool_and(execution_date < DATE '2022-01-01') OVER same_key THEN 'kept'
            WHEN bool_and(execution_date >= DATE '2022-01-01') OVER same_key THEN 'inserted'
            ELSE 'updated' END AS action
FROM appointments
WINDOW same_key AS (PARTITION BY id_centre, nom_centre, departement, date_debut_semaine, rang_vaccinal)
QUALIFY row_number() OVER (same_key ORDER BY execution_date DESC, id DESC) = 1
"""

MERGED_DIRECTORY = f"""
WITH archived AS (
    SELECT * FROM center_archive
    WHERE gid IS NOT NULL AND execution_date = (SELECT max(execution_date) FROM center_archive)
    QUALIFY row_number() OVER (PARTITION BY gid ORDER BY id DESC) = 1
), listed AS ({CURRENT_CENTERS}), compared AS (
    SELECT n.*, o.gid IS NULL AS is_new,
           nullif(concat_ws(',',
               CASE WHEN o.nom IS DISTINCT FROM n.nom THEN 'nom' END,
               CASE WHEN o.com_cp IS DISTINCT FROM n.com_cp THEN 'com_cp' END,
               CASE WHEN o.rdv_site_web IS DISTINCT FROM n.rdv_site_web THEN 'rdv_site_web' END,
               CASE WHEN o.date_ouverture IS DISTINCT FROM n.date_ouverture THEN 'date_ouverture' END,
               CASE WHEN o.date_fermeture IS DISTINCT FROM n.date_fermeture THEN 'date_fermeture' END
           ), '') AS differing
    FROM listed AS n LEFT JOIN archived AS o ON o.gid = n.gid
)
SELECT gid, CASE WHEN is_new THEN 'inserted' WHEN differing IS NULL THEN 'unchanged' ELSE 'updated' END AS action,
       CASE WHEN NOT is_new THEN differing END AS changed, nom, com_cp, rdv_site_web, date_ouverture, date_fermeture
FROM compared
UNION ALL
SELECT gid, 'deleted', NULL, nom, com_cp, rdv_site_web, date_ouverture, date_fermeture
FROM archived ANTI JOIN listed USING (gid)
"""

CENTER_ROW_COUNTS = """
WITH stored AS (
    SELECT 'appointments' AS table_name, id_centre, date_debut_semaine AS week, departement FROM appointments
    UNION ALL SELECT 'allocations', id_centre, date_debut_semaine, code_departement FROM allocations
), keys AS (
    SELECT *, count(*) AS n FROM stored GROUP BY ALL
)
SELECT table_name, id_centre, sum(n)::BIGINT AS n_rows, count(*) AS n_keys,
       min(week) AS first_week, max(week) AS last_week
FROM keys GROUP BY table_name, id_centre
"""
