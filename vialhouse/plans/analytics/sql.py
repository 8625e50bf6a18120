"""Reference implementations of the reports in DuckDB SQL, used by the tests to validate the Spark jobs."""

from vialhouse.plans.marts.sql import (
    CENTER_WEEKS,
    CURRENT_CENTERS,
    DIM_DATE,
    PROVIDER_FLAG,
    integer,
)


def _parse_count_sql(column: str) -> str:
    return rf"CASE WHEN regexp_full_match({column}, '[0-9]{{1,9}}(\.0)?') THEN try_cast({column} AS DOUBLE)::BIGINT END"


_MONTH = "date_trunc('month', date_debut_semaine)::DATE"

_SNAPSHOTS = """
SELECT execution_date, row_number() OVER in_time AS n, lead(execution_date) OVER in_time AS next_date
FROM (SELECT DISTINCT execution_date FROM center_archive) WINDOW in_time AS (ORDER BY execution_date)
"""

_SNAPSHOT_ENTRIES = """
SELECT * FROM center_archive WHERE gid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY gid, execution_date ORDER BY id DESC) = 1
"""

_STOCK_READINGS = """
SELECT * FROM stock_levels
WHERE finess IS NOT NULL AND type_de_vaccin IS NOT NULL AND date IS NOT NULL AND nb_doses IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY finess, type_de_vaccin, date ORDER BY execution_date DESC, id DESC) = 1
"""

_PUBLISHED_COVERAGE = """
SELECT * FROM coverage
WHERE departement_residence IS NOT NULL AND classe_age IS NOT NULL AND type_vaccin IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY departement_residence, classe_age, type_vaccin, date ORDER BY execution_date DESC, id DESC
) = 1
"""

OVERLOADED_CENTER_WEEKS = f"""
SELECT *, demand - doses AS shortfall, CASE WHEN doses > 0 THEN demand / doses END AS load_ratio
FROM ({CENTER_WEEKS}) WHERE demand > doses
"""

OVERLOAD_STREAKS = f"""
WITH RECURSIVE overloads AS ({OVERLOADED_CENTER_WEEKS}), chained AS (
    SELECT o.*, o.date_debut_semaine AS first_week FROM overloads AS o ANTI JOIN overloads AS p
    ON p.id_centre = o.id_centre AND p.departement = o.departement AND p.date_debut_semaine + 7 = o.date_debut_semaine
    UNION ALL
    SELECT o.*, p.first_week FROM overloads AS o JOIN chained AS p
    ON p.id_centre = o.id_centre AND p.departement = o.departement AND p.date_debut_semaine + 7 = o.date_debut_semaine
)
SELECT id_centre, departement, first_week, max(date_debut_semaine) AS last_week, count(*) AS n_weeks,
       sum(chained.shortfall)::BIGINT AS shortfall,
       first(date_debut_semaine ORDER BY chained.shortfall DESC, date_debut_semaine) AS worst_week
FROM chained GROUP BY id_centre, departement, first_week HAVING count(*) > 1
"""

TOP_OVERLOADED_CENTERS = f"""
WITH monthly AS (
    SELECT departement, {_MONTH} AS month, id_centre, sum(shortfall)::BIGINT AS shortfall, count(*) AS n_weeks
    FROM ({OVERLOADED_CENTER_WEEKS}) GROUP BY 1, 2, 3
)
SELECT departement, month,
       (row_number() OVER (PARTITION BY departement, month ORDER BY shortfall DESC, id_centre))::INTEGER AS place,
       id_centre, nom, CASE WHEN gid IS NOT NULL THEN {PROVIDER_FLAG} END AS is_with_provider, shortfall, n_weeks
FROM monthly LEFT JOIN ({CURRENT_CENTERS}) ON gid::VARCHAR = id_centre
QUALIFY place <= 5
"""

DOSE_TRANSFERS = f"""
WITH queued AS (
    SELECT *, abs(doses - demand) AS size, sum(abs(doses - demand)) OVER (
        PARTITION BY departement, date_debut_semaine, doses > demand ORDER BY abs(doses - demand) DESC, id_centre
    ) AS through
    FROM ({CENTER_WEEKS}) WHERE doses <> demand
), offers AS (
    SELECT departement, date_debut_semaine, g.id_centre AS from_centre, t.id_centre AS to_centre,
           (least(g.through, t.through) - greatest(g.through - g.size, t.through - t.size))::BIGINT AS doses
    FROM queued AS g JOIN queued AS t USING (departement, date_debut_semaine)
    WHERE g.doses > g.demand AND t.doses < t.demand
)
SELECT * FROM offers WHERE doses > 0
"""

DOSE_CARRYOVER = f"""
WITH RECURSIVE weeks AS (
    SELECT * REPLACE (greatest(coalesce(demand, 0), 0) AS demand, greatest(coalesce(doses, 0), 0) AS doses)
    FROM ({CENTER_WEEKS})
), carried AS (
    SELECT w.*, 0::BIGINT AS carried_in FROM weeks AS w ANTI JOIN weeks AS p
    ON p.id_centre = w.id_centre AND p.departement = w.departement AND p.date_debut_semaine + 7 = w.date_debut_semaine
    UNION ALL
    SELECT w.*, p.carried_in + p.doses - least(p.demand, p.carried_in + p.doses) - greatest(p.carried_in - p.demand, 0)
    FROM weeks AS w JOIN carried AS p
    ON p.id_centre = w.id_centre AND p.departement = w.departement AND p.date_debut_semaine + 7 = w.date_debut_semaine
)
SELECT *, least(demand, carried_in + doses) AS served, demand - served AS unmet,
       greatest(carried_in - demand, 0) AS expired, carried_in + doses - served - expired AS carried_out
FROM carried
"""

DEMAND_ROLLUP = f"""
SELECT ['department', 'region', 'nation'][grouping(departement) + grouping(code_region) + 1] AS area,
       ['month', 'all'][grouping(month) + 1] AS period, code_region, departement, month,
       coalesce(sum(nb), 0)::BIGINT AS booked,
       coalesce(sum(nb) FILTER (rang_vaccinal = 1), 0)::BIGINT AS first_doses,
       coalesce(sum(nb) FILTER (rang_vaccinal = 2), 0)::BIGINT AS second_doses,
       coalesce(sum(nb) FILTER (rang_vaccinal > 2), 0)::BIGINT AS later_doses,
       booked - first_doses - second_doses - later_doses AS other_doses,
       coalesce(sum(nb_rdv_cnam), 0)::BIGINT AS by_insurer, count(DISTINCT id_centre) AS n_centers
FROM (SELECT *, {_MONTH} AS month FROM appointments)
GROUP BY ROLLUP (code_region, departement), ROLLUP (month) HAVING count(*) > 0
"""

WEEKLY_DEMAND_TREND = """
WITH weeks AS (
    SELECT id_centre, date_debut_semaine AS week, sum(nb)::BIGINT AS demand
    FROM appointments WHERE nb IS NOT NULL GROUP BY 1, 2
)
SELECT w.id_centre, w.week AS date_debut_semaine, w.demand,
       w.demand - max(p.demand) FILTER (p.week = w.week - 7) AS change,
       avg(p.demand) FILTER (p.week >= w.week - 27) AS mean_4w, sum(p.demand)::BIGINT AS running_total
FROM weeks AS w JOIN weeks AS p ON p.id_centre = w.id_centre AND p.week <= w.week
GROUP BY w.id_centre, w.week, w.demand
"""

HEAVY_CENTERS = """
SELECT code_region, id_centre, sum(nb)::BIGINT AS booked,
       (sum(sum(nb)) OVER (PARTITION BY code_region))::BIGINT AS region_total
FROM appointments WHERE nb > 0 AND code_region IS NOT NULL AND id_centre IS NOT NULL
GROUP BY code_region, id_centre QUALIFY booked * 100 >= region_total
"""

CENTER_HISTORY = f"""
WITH runs AS (
    SELECT gid, nom, com_cp, rdv_site_web, date_ouverture, date_fermeture, execution_date, next_date,
           n - row_number() OVER (
               PARTITION BY gid, nom, com_cp, rdv_site_web, date_ouverture, date_fermeture ORDER BY n
           ) AS run
    FROM ({_SNAPSHOT_ENTRIES}) JOIN ({_SNAPSHOTS}) USING (execution_date)
)
SELECT gid, (row_number() OVER (PARTITION BY gid ORDER BY min(execution_date)))::INTEGER AS version,
       min(execution_date) AS valid_from, last(next_date ORDER BY execution_date) AS valid_to,
       nom, com_cp, rdv_site_web, date_ouverture, date_fermeture
FROM runs GROUP BY gid, nom, com_cp, rdv_site_web, date_ouverture, date_fermeture, run
"""

PROVIDER_SWITCHES = f"""
WITH snapshots AS ({_SNAPSHOTS}), hosts AS (
    SELECT gid, n, coalesce(nullif(translate(
               regexp_extract(rdv_site_web, '^[hH][tT][tT][pP][sS]?://([^/?#:]*)', 1),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''), '(none)') AS host
    FROM ({_SNAPSHOT_ENTRIES}) JOIN snapshots USING (execution_date)
), steps AS (
    SELECT n, coalesce(earlier.host, '(absent)') AS from_host, coalesce(later.host, '(absent)') AS to_host
    FROM (SELECT gid, n + 1 AS n, host FROM hosts) AS earlier FULL JOIN hosts AS later USING (gid, n)
)
SELECT execution_date, from_host, to_host, count(*) AS n_centers
FROM steps JOIN snapshots USING (n) WHERE n > 1 GROUP BY ALL
"""

PROVIDER_SHARE_BY_REGION = f"""
WITH listed AS (SELECT gid::VARCHAR AS id_centre, max({PROVIDER_FLAG}) AS flag FROM centers GROUP BY gid)
SELECT code_region, {_MONTH} AS month, coalesce(sum(nb), 0)::BIGINT AS booked,
       coalesce(sum(nb) FILTER (flag >= 0), 0)::BIGINT AS booked_listed,
       coalesce(sum(nb) FILTER (flag = 1), 0)::BIGINT AS booked_provider,
       count(DISTINCT id_centre) FILTER (flag >= 0) AS n_listed,
       count(DISTINCT id_centre) FILTER (flag = 1) AS n_provider,
       CASE WHEN booked_listed > 0 THEN booked_provider / booked_listed END AS share
FROM appointments LEFT JOIN listed USING (id_centre) GROUP BY 1, 2
"""

APPOINTMENTS_BY_CHANNEL = f"""
WITH entries AS (SELECT gid::VARCHAR AS gid, execution_date AS since, rdv_site_web FROM ({_SNAPSHOT_ENTRIES}))
SELECT {_MONTH} AS month, departement,
       CASE WHEN gid IS NULL THEN 'unlisted' WHEN rdv_site_web IS NULL THEN 'none'
            WHEN {PROVIDER_FLAG} = 1 THEN 'provider' ELSE 'other' END AS channel,
       count(*) AS n_rows, sum(nb)::BIGINT AS booked, count(DISTINCT id_centre) AS n_centers
FROM appointments ASOF LEFT JOIN entries ON id_centre = gid AND date_debut_semaine >= since
GROUP BY 1, 2, 3
"""

OPEN_CENTERS_DAILY = f"""
SELECT CASE WHEN starts_with(com_insee, '97') THEN com_insee[:3] ELSE com_insee[:2] END AS departement, jour,
       count(*) AS n_open, count(*) FILTER (reserve_professionels_sante IS NOT TRUE) AS n_public,
       count(*) FILTER (date_ouverture = jour) AS n_opening
FROM ({CURRENT_CENTERS})
JOIN ({DIM_DATE}) ON jour BETWEEN date_ouverture AND coalesce(date_fermeture, DATE '9999-12-31')
GROUP BY 1, 2
"""

STOCK_DAILY_BY_DEPARTMENT = f"""
WITH holding AS (
    SELECT * FROM (SELECT *, date + unnest([0, 1, 2, 3, 4, 5, 6]) AS jour FROM ({_STOCK_READINGS}))
    QUALIFY date = max(date) OVER (PARTITION BY finess, type_de_vaccin, jour)
)
SELECT code_departement, type_de_vaccin, jour, sum(nb_doses)::BIGINT AS doses, count(*) AS n_sites,
       count(*) FILTER (date < jour) AS n_carried
FROM holding GROUP BY ALL
"""

STOCK_MOVEMENTS = f"""
WITH moves AS (
    SELECT *, lag(nb_doses::BIGINT) OVER (PARTITION BY finess, type_de_vaccin ORDER BY date) AS previous
    FROM ({_STOCK_READINGS})
)
SELECT finess, type_de_vaccin, date_trunc('month', date)::DATE AS month, count(*) AS n_readings,
       sum(greatest(nb_doses - previous, 0))::BIGINT AS received, sum(greatest(previous - nb_doses, 0))::BIGINT AS used,
       count(*) FILTER (nb_doses <= 0 AND previous > 0) AS n_stockouts, last(nb_doses ORDER BY date) AS closing_doses,
       closing_doses::BIGINT * day(last_day(max(date))) / nullif(used, 0) AS days_of_cover
FROM moves GROUP BY 1, 2, 3
"""

COVERAGE_BY_REGION_AGE = f"""
WITH zones AS (
    SELECT region_residence, classe_age, date, {_parse_count_sql("population_insee")} AS p,
           {_parse_count_sql("effectif_cumu_1_inj")} AS f, {_parse_count_sql("effectif_cumu_termine")} AS c,
           p + f + c IS NOT NULL AS readable
    FROM ({_PUBLISHED_COVERAGE}) WHERE type_vaccin = 'Tout vaccin'
)
SELECT region_residence, classe_age, date,
       count(*) FILTER (readable) AS n_zones, count(*) FILTER (NOT readable) AS n_masked,
       coalesce(sum(p) FILTER (readable), 0)::BIGINT AS population,
       coalesce(sum(f) FILTER (readable), 0)::BIGINT AS first_dose,
       coalesce(sum(c) FILTER (readable), 0)::BIGINT AS completed,
       first_dose / nullif(population, 0) AS first_dose_rate, completed / nullif(population, 0) AS completed_rate
FROM zones GROUP BY region_residence, classe_age, date
"""

COVERAGE_TOTAL_FAULTS = f"""
WITH written AS (
    SELECT departement_residence, classe_age, type_vaccin, date, unnest(['1_inj', 'termine', 'rappel']) AS measure,
           unnest([effectif_1_inj, effectif_termine, effectif_rappel]) AS w,
           unnest([effectif_cumu_1_inj, effectif_cumu_termine, effectif_cumu_rappel]) AS t
    FROM ({_PUBLISHED_COVERAGE})
), counts AS (
    SELECT * EXCLUDE (w, t), {_parse_count_sql("w")} AS weekly, {_parse_count_sql("t")} AS total FROM written
)
SELECT departement_residence, classe_age, type_vaccin, date, measure, p.total AS previous_total, c.weekly, c.total,
       CASE WHEN c.total < p.total THEN 'decrease' ELSE 'mismatch' END AS fault
FROM counts AS c
JOIN (SELECT * REPLACE (date + 7 AS date) FROM counts) AS p
USING (departement_residence, classe_age, type_vaccin, date, measure)
WHERE c.total < p.total OR c.total <> p.total + c.weekly
"""

DEPARTMENT_WEEK_SCORECARD = f"""
WITH stock AS (
    SELECT *, code_departement AS d, date_trunc('week', date)::DATE AS week FROM stock_levels
), zones AS (
    SELECT *, string_split(departement_residence, '-')[1] AS d, date_trunc('week', date)::DATE AS week FROM coverage
), amounts AS (
    SELECT departement AS d, date_trunc('week', date_debut_semaine)::DATE AS week, 'booked' AS kind, nb::BIGINT AS n
    FROM appointments
    UNION ALL SELECT code_departement, date_trunc('week', date_debut_semaine)::DATE, 'allocated',
                     {integer("doses_allouees")} FROM allocations
    UNION ALL SELECT d, week, NULL, NULL FROM stock
    UNION ALL SELECT d, week, NULL, NULL FROM zones
    UNION ALL (
        SELECT d, week, 'stock', nb_doses FROM stock WHERE nb_doses IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY d, week, finess, type_de_vaccin ORDER BY date DESC, execution_date DESC, id DESC) = 1)
    UNION ALL (
        SELECT d, week, 'injected', {_parse_count_sql("effectif_1_inj")} FROM zones
        WHERE classe_age = 'TOUT_AGE' AND type_vaccin = 'Tout vaccin'
        QUALIFY row_number() OVER (
            PARTITION BY week, departement_residence ORDER BY date DESC, execution_date DESC, id DESC) = 1)
)
SELECT d AS departement, week, (sum(n) FILTER (kind = 'booked'))::BIGINT AS booked,
       (sum(n) FILTER (kind = 'allocated'))::BIGINT AS allocated,
       (sum(n) FILTER (kind = 'stock'))::BIGINT AS closing_stock,
       (sum(n) FILTER (kind = 'injected'))::BIGINT AS first_injections,
       CASE WHEN booked > 0 THEN closing_stock / booked END AS weeks_of_stock
FROM amounts WHERE d IS NOT NULL AND week IS NOT NULL GROUP BY d, week
"""
