"""Schema definitions for the feeds, base tables and marts."""

import re
from dataclasses import dataclass


def parse_ddl_columns(ddl: str) -> dict[str, str]:
    """Parse a flat DDL string into an ordered mapping of column name to type."""
    return dict(column.split() for column in re.split(r",\s+", ddl.strip()))


@dataclass(frozen=True)
class Dataset:
    """A published dataset and the base table that its fields map to by position."""

    name: str
    table: str
    ddl: str
    max_text_length: int | None = None

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def columns(self) -> dict[str, str]:
        return parse_ddl_columns(self.ddl)


# The six datasets, with the publishers' column names in file order. Source files omit the
# first and last columns: the warehouse adds the row number and the run date.
APPOINTMENTS = Dataset(
    "appointments_by_center_ds",
    "appointments",
    """id bigint, code_region string, region string, departement string, id_centre string,
    nom_centre string, rang_vaccinal int, date_debut_semaine date, nb int, nb_rdv_cnam int,
    nb_rdv_rappel int, execution_date date""",
)
CENTERS = Dataset(
    "vaccination_centers_ds",
    "centers",
    """id bigint, gid bigint, nom string, arrete_pref_numero string, xy_precis string,
    id_adr string, adr_num string, adr_voie string, com_cp string, com_insee string,
    com_nom string, lat_coor1 decimal(38,18), long_coor1 decimal(38,18), structure_siren string,
    structure_type string, structure_rais string, structure_num string, structure_voie string,
    structure_cp string, structure_insee string, structure_com string, _userid_creation string,
    _userid_modification string, _edit_datemaj timestamp_ntz, lieu_accessibilite string,
    rdv_lundi string, rdv_mardi string, rdv_mercredi string, rdv_jeudi string,
    rdv_vendredi string, rdv_samedi string, rdv_dimanche string, rdv string, date_fermeture date,
    date_ouverture date, rdv_site_web string, rdv_tel string, rdv_tel2 string,
    rdv_modalites string, rdv_consultation_prevaccination string, centre_svi_repondeur string,
    centre_fermeture string, reserve_professionels_sante boolean, centre_type string,
    execution_date date""",
)
ALLOCATIONS = Dataset(
    "vaccination_vs_appointment_ds",
    "allocations",
    """id bigint, id_centre string, date_debut_semaine date, code_region string,
    nom_region string, code_departement string, nom_departement string, commune_insee string,
    nom_centre string, nombre_ucd string, doses_allouees string, rdv_pris string,
    execution_date date""",
)
STOCK = Dataset(
    "vaccination_stock_ds",
    "stock_levels",
    """id bigint, code_departement string, departement string, raison_sociale string,
    libelle_pui string, finess string, type_de_vaccin string, nb_ucd int, nb_doses int,
    date date, execution_date date""",
)
GAZETTEER = Dataset(
    "geo_etendue_ds",
    "gazetteer",
    """id bigint, code_commune_insee string, nom_commune_postal string, code_postal string,
    libelle_acheminement string, ligne_5 string, latitude double, longitude double,
    code_commune string, article string, nom_commune string, nom_commune_complet string,
    code_departement string, nom_departement string, code_region string, nom_region string,
    execution_date date""",
)
COVERAGE = Dataset(
    "type_de_vaccin_tranche_dage_et_departement_ds",
    "coverage",
    """id bigint, date_reference date, semaine_injection string, region_residence string,
    libelle_region string, departement_residence string, libelle_departement string,
    population_insee string, classe_age string, libelle_classe_age string, type_vaccin string,
    effectif_1_inj string, effectif_termine string, effectif_cumu_1_inj string,
    effectif_cumu_termine string, taux_1_inj string, taux_termine string, taux_cumu_1_inj string,
    taux_cumu_termine string, date date, effectif_rappel string, effectif_cumu_rappel string,
    effectif_rappel_parmi_eligible string, effectif_eligible_au_rappel string,
    taux_rappel string, taux_cumu_rappel string, taux_cumu_rappeleli string,
    execution_date date""",
    max_text_length=255,
)
DATASETS = (APPOINTMENTS, CENTERS, ALLOCATIONS, STOCK, GAZETTEER, COVERAGE)

# A folder of CSV files is stored as a table with one row per record. This avoids listing millions
# of small files and lets multiple tasks read a single large file in parallel.
FILE_KEY = ("source_id", "file_name", "run_time")
RECORDS = "source_id bigint, file_name string, run_time timestamp_ntz, record_pos bigint, record string"

INPUTS = {
    "feed_sources": "source_id bigint, dataset string, uri string, previous_hash string",
    "feed_files": """file_id bigint, source_id bigint, run_time timestamp_ntz,
        received_at timestamp_ntz, content binary""",
    "staged_records": RECORDS,
    "transformed_records": RECORDS,
    "center_archive": CENTERS.ddl,
    **{dataset.table: dataset.ddl for dataset in DATASETS},
}

# Dashboards depend on these column names, including the misspelled ``mois_anee``.
OVERLOAD_MONITORING = """mois string, annee string, week_num string, id_centre string,
    departement string, nb_rdv_pris bigint, doses_allouees bigint, rdv_planifies bigint,
    mois_anee string, semaine_annee string"""
CENTER_APPOINTMENTS = """gid string, nom_centre string, nb_of_appointments bigint,
    is_with_provider int, cp_commune string"""
