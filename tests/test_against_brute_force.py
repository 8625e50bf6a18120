"""Compare search, sketch and clustering results on full tables against brute-force implementations."""

import math
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import product

from tests import brute_force
from tests.plain_files import table
from tests.support import assert_rows
from vialhouse.plans.analytics import directory, geography
from vialhouse.plans.quality import orphans


def test_center_opening_hours(spark, data_dir):
    expected = []
    for gid, row in brute_force.newest(table(data_dir, "centers"), "gid").items():
        daily_minutes = [
            brute_force.count_open_minutes(row[column])
            for column in directory.WEEKDAY_HOURS_COLUMNS
            + directory.WEEKEND_HOURS_COLUMNS
        ]
        expected.append(
            (
                gid,
                sum(daily_minutes),
                sum(daily_minutes[5:]),
                sum(map(bool, daily_minutes)),
            )
        )
    assert_rows(directory.center_opening_hours(spark, data_dir), expected)


def test_center_networks(spark, data_dir):
    contacts = defaultdict(set)
    for row in table(data_dir, "centers"):
        phones = (
            re.sub("[^0-9]", "", row[column] or "")
            for column in ("rdv_tel", "rdv_tel2")
        )
        contacts[row["gid"]] |= {
            ("phone", digits) for digits in phones if len(digits) >= 9
        }
        contacts[row["gid"]] |= {("address", row["id_adr"])} if row["id_adr"] else set()
    gids = [gid for gid in contacts if gid is not None]
    edges = [(a, b) for a, b in product(gids, gids) if contacts[a] & contacts[b]]
    assert_rows(
        directory.center_networks(spark, data_dir),
        brute_force.find_components(gids, edges),
    )


def test_orphan_center_matching(spark, data_dir):
    centers = [row for row in table(data_dir, "centers") if row["gid"] is not None]
    known_ids = {str(row["gid"]) for row in centers}
    named_centers = [row for row in centers if row["nom"] is not None]
    candidates = [
        (row["com_insee"], row["nom"].strip(" ").lower(), row["gid"])
        for row in named_centers
    ]
    allocation_keys = (
        (row["id_centre"], row["nom_centre"], row["commune_insee"])
        for row in table(data_dir, "allocations")
    )
    expected = []
    for (center_id, name, commune), n_rows in Counter(
        key for key in allocation_keys if key[0] not in known_ids
    ).items():
        is_searchable = name is not None and commune is not None
        match = (
            brute_force.find_closest_match(
                commune, name.strip(" ").lower(), candidates, 3
            )
            if is_searchable
            else (None, None)
        )
        expected.append((center_id, name, commune, n_rows, *match))
    assert_rows(orphans.orphan_center_matching(spark, data_dir), expected)


def test_nearest_open_center(spark, data_dir):
    as_of_date = date(2021, 7, 1)
    communes = brute_force.newest(table(data_dir, "gazetteer"), "code_commune_insee")
    open_centers = {
        gid: row
        for gid, row in brute_force.newest(table(data_dir, "centers"), "gid").items()
        if (row["date_ouverture"] or date.max)
        <= as_of_date
        <= (row["date_fermeture"] or date.max)
    }
    commune_coords = brute_force.get_valid_coordinates(
        communes, "latitude", "longitude"
    )
    center_coords = brute_force.get_valid_coordinates(
        open_centers, "lat_coor1", "long_coor1"
    )
    brute_force.assert_nearest(
        geography.nearest_open_center(spark, data_dir),
        commune_coords,
        center_coords,
        20,
    )


def test_retains_communes_when_no_center_is_open(spark, odd_dir):
    communes = brute_force.newest(table(odd_dir, "gazetteer"), "code_commune_insee")
    nearest_df = geography.nearest_open_center(spark, odd_dir, date(2000, 1, 1))
    brute_force.assert_nearest(
        nearest_df,
        brute_force.get_valid_coordinates(communes, "latitude", "longitude"),
        {},
        20,
    )


def test_center_service_areas(spark, data_dir):
    center_coords = brute_force.get_valid_coordinates(
        brute_force.newest(table(data_dir, "centers"), "gid"), "lat_coor1", "long_coor1"
    )
    areas_df = geography.center_service_areas(spark, data_dir)
    assert_rows(
        areas_df.select("gid", "latitude", "longitude"),
        [(gid, *point) for gid, point in center_coords.items()],
    )
    brute_force.assert_good_clusters(areas_df.toPandas(), 12)
