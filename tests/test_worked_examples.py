"""Tests for the data marts using small datasets and hand-calculated expected results."""

from datetime import date

import pytest

from tests.support import assert_rows, make_input_df
from vialhouse.plans.analytics.supply import compute_dose_carryover, plan_transfers
from vialhouse.plans.marts.centers import (
    aggregate_appointments_by_count,
    aggregate_appointments_by_key,
)
from vialhouse.plans.marts.dimensions import build_calendar, build_geo_dimension
from vialhouse.plans.marts.overload import build_overload_by_key, build_overload_by_lot

MARCH_1 = date(2021, 3, 1)
MARCH_8 = date(2021, 3, 8)
NEW_YEARS_EVE = date(2018, 12, 31)
BEYOND = date(2026, 1, 5)
WEEKLY_SCHEMA = "id_centre string, departement string, date_debut_semaine date, demand bigint, doses bigint"


def make_df_from_tuples(spark, table_name, columns, rows):
    return make_input_df(
        spark,
        table_name,
        (dict(zip(columns.split(), row, strict=True)) for row in rows),
    )


@pytest.fixture
def appointments(spark):
    rows = [
        ("1", "75", MARCH_1, 10),
        ("1", "75", MARCH_1, 10),
        ("1", "75", MARCH_8, 5),
        ("2", "01", NEW_YEARS_EVE, 7),
    ]
    rows += [
        ("2", "01", BEYOND, 3),
        ("9", "2A", MARCH_1, None),
        (None, "75", MARCH_1, 4),
    ]
    return make_df_from_tuples(
        spark, "appointments", "id_centre departement date_debut_semaine nb", rows
    )


@pytest.fixture
def allocations(spark):
    rows = [
        ("1", "75", MARCH_1, "100", "20"),
        ("1", "75", MARCH_1, "100", "20"),
        ("1", "75", MARCH_1, "50", "5"),
    ]
    rows += [
        ("2", "1", NEW_YEARS_EVE, "30", "6"),
        ("2", "01", BEYOND, "12", None),
        (None, "75", MARCH_1, "9", "9"),
    ]
    return make_df_from_tuples(
        spark,
        "allocations",
        "id_centre code_departement date_debut_semaine doses_allouees rdv_pris",
        rows,
    )


@pytest.fixture
def centers(spark):
    rows = [
        (1, "Alpha", "75001.0", "Paris", "https://booker.example/a"),
        (2, "Beta", "1000", "Bourg", "https://BOOKER.example/b"),
        (3, "Gamma", "99999", "Ailleurs", None),
        *[(4, "Delta", None, None, "https://other.example/d")] * 2,
    ]
    return make_df_from_tuples(
        spark, "centers", "gid nom com_cp com_nom rdv_site_web", rows
    )


def test_distinct_allocations_fan_out_weekly_appointments(
    spark, appointments, allocations
):
    expected = [
        ("03", "2021", "9", "1", "75", 20, 200, 40, "03 2021", "9 2021"),
        ("03", "2021", "9", "1", "75", 20, 50, 5, "03 2021", "9 2021"),
        ("03", "2021", "10", "1", "75", 5, None, None, "03 2021", "10 2021"),
        ("12", "2018", "1", "2", "01", 7, None, None, "12 2018", "1 2018"),
        (None, None, None, "2", "01", 3, 12, None, " ", " "),
        ("03", "2021", "9", "9", "2A", None, None, None, "03 2021", "9 2021"),
        ("03", "2021", "9", None, "75", 4, None, None, "03 2021", "9 2021"),
    ]
    assert_rows(
        build_overload_by_lot(appointments, allocations, build_calendar(spark)),
        expected,
    )
    by_key_df = build_overload_by_key(appointments, allocations)
    assert_rows(
        by_key_df.filter("nb_rdv_pris = 20"), [("1", "75", MARCH_1, 20, 250, 45)]
    )


def test_center_mart_has_one_row_per_weekly_count(centers, appointments):
    unmatched_centers = [
        ("3", "Gamma", None, 0, "99999"),
        ("4", "Delta", None, 0, None),
    ]
    expected_by_count = [("1", "Alpha", n, 1, "75001.0") for n in (20, 5)] + [
        ("2", "Beta", n, 0, "1000") for n in (7, 3)
    ]
    assert_rows(
        aggregate_appointments_by_count(centers, appointments, provider="booker"),
        expected_by_count + unmatched_centers,
    )
    expected_by_key = [("1", "Alpha", 25, 1, "75001.0"), ("2", "Beta", 10, 0, "1000")]
    assert_rows(
        aggregate_appointments_by_key(centers, appointments, provider="booker"),
        expected_by_key + unmatched_centers,
    )


def test_geo_dimension_joins_on_exact_or_normalized_postcode(spark, centers):
    areas = [("75001", "Paris", "Île-de-France"), *[("1000", "Ain", "Rhône")] * 2]
    gazetteer_df = make_df_from_tuples(
        spark, "gazetteer", "code_postal nom_departement nom_region", areas
    )
    bourg_row = ("1000", "10", "Bourg", "Ain", "Rhône")
    assert_rows(
        build_geo_dimension(centers, gazetteer_df),
        [("75001.0", "75", "Paris", None, None), bourg_row],
    )
    assert_rows(
        build_geo_dimension(centers, gazetteer_df, "normalized"),
        [("75001.0", "75", "Paris", *areas[0][1:]), bourg_row],
    )


@pytest.mark.parametrize("unit", [1, 2**19, 1_000_003])
def test_transfers_match_largest_surplus_to_largest_shortfall_first(spark, unit):
    balances = {"a": 30, "b": 30, "c": 5, "x": -40, "y": -20, "z": -1, "even": 0}
    rows = [
        (center_id, "75", MARCH_1, 100 * unit, (100 + balance) * unit)
        for center_id, balance in balances.items()
    ]
    transfers_df = plan_transfers(spark.createDataFrame(rows, WEEKLY_SCHEMA)).select(
        "from_centre", "to_centre", "doses"
    )
    assert_rows(
        transfers_df,
        [
            ("a", "x", 30 * unit),
            ("b", "x", 10 * unit),
            ("b", "y", 20 * unit),
            ("c", "z", unit),
        ],
    )


def test_carried_over_doses_expire_after_one_week(spark):
    rows = [(1, 10, 100), (8, 20, 30), (15, 50, None), (22, 0, 9), (30, 5, 0)]
    weekly_df = spark.createDataFrame(
        [("1", "75", date(2021, 3, day), *counts) for day, *counts in rows],
        WEEKLY_SCHEMA,
    )
    assert_rows(
        compute_dose_carryover(weekly_df).select(
            "carried_in", "served", "unmet", "expired", "carried_out"
        ),
        [
            (0, 10, 0, 0, 90),
            (90, 20, 0, 70, 30),
            (30, 30, 20, 0, 0),
            (0, 0, 0, 0, 9),
            (0, 0, 5, 0, 0),
        ],
    )
