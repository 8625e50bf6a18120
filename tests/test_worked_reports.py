"""Test each report on small inputs against hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from tests.support import assert_rows, write_table
from vialhouse.plans.analytics import (
    coverage,
    demand,
    directory,
    history,
    providers,
    scorecard,
    stock,
    supply,
)
from vialhouse.plans.ingest import deliveries
from vialhouse.plans.marts import centers, measures, overload
from vialhouse.plans.quality import freshness, orphans, postcodes, reconciliation
from vialhouse.plans.warehouse import archive, merges
from vialhouse.schemas import INPUTS
from vialhouse.streaming import live_tables
from vialhouse.streaming.files import stream_consume_once

APPOINTMENT_COLUMNS = "id_centre departement date_debut_semaine nb"
ALLOCATION_COLUMNS = (
    "id_centre code_departement date_debut_semaine doses_allouees rdv_pris"
)
ARCHIVE_COLUMNS = "gid execution_date nom rdv_site_web"
STOCK_COLUMNS = "finess type_de_vaccin code_departement date nb_doses"
ZONE_COLUMNS = "departement_residence classe_age type_vaccin date"
PROVIDER = "https://piquagenda.example/a"
OTHER = "HTTP://Other.example:80"


def day(number):
    """Return the date for a day number, where day 1 is Monday, 1 March 2021."""
    return date(2021, 3, 1) + timedelta(days=number - 1)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on tables given as column names and rows, defaulting to sequential ids and a 31 March load date."""

    def run_job(job, **tables):
        for name in INPUTS:
            columns, *rows = tables.get(name, [""])
            records = (dict(zip(columns.split(), row)) for row in rows)
            write_table(
                tmp_path,
                name,
                (
                    {"id": n, "execution_date": day(31)} | row
                    for n, row in enumerate(records, 1)
                ),
            )
        return job(spark, str(tmp_path))

    return run_job


def test_overload_streak_ends_at_non_overloaded_week(run):
    bookings = {1: 12, 8: 15, 15: 15, 22: 10, 29: 11}
    streaks_df = run(
        supply.overload_streaks,
        appointments=[
            APPOINTMENT_COLUMNS,
            *(("1", "75", day(n), nb) for n, nb in bookings.items()),
        ],
        allocations=[
            ALLOCATION_COLUMNS,
            *(("1", "75", day(n), "10") for n in bookings),
        ],
    )
    assert_rows(streaks_df, [("1", "75", day(1), day(15), 3, 12, day(8))])


def test_top_overloaded_centers_breaks_ties_by_string_id(run):
    bookings = {"1": 30, "2": 20, "10": 20, "3": 13, "4": 12, "5": 11}
    top_centers_df = run(
        supply.top_overloaded_centers,
        appointments=[
            APPOINTMENT_COLUMNS,
            *((center, "75", day(8), nb) for center, nb in bookings.items()),
        ],
        allocations=[
            ALLOCATION_COLUMNS,
            *((center, "75", day(8), "10") for center in bookings),
        ],
        centers=[
            "gid nom rdv_site_web",
            (1, "Old", None),
            (1, "Nord", PROVIDER),
            (2, "Sud", None),
        ],
    )
    expected = [
        ("1", "Nord", 1, 20),
        ("10", None, None, 10),
        ("2", "Sud", 0, 10),
        ("3", None, None, 3),
        ("4", None, None, 2),
    ]
    assert_rows(
        top_centers_df,
        [("75", day(1), rank, *row, 1) for rank, row in enumerate(expected, 1)],
    )


def test_center_history_starts_new_version_when_center_reappears_unchanged(run):
    rows = [
        (1, day(1), "A"),
        (1, day(2), "A"),
        (1, day(3), "B"),
        (2, day(1), "C"),
        (2, day(3), "C"),
    ]
    versions_df = run(history.center_history, center_archive=[ARCHIVE_COLUMNS, *rows])
    assert_rows(
        versions_df.select("gid", "version", "valid_from", "valid_to", "nom"),
        [
            (1, 1, day(1), day(3), "A"),
            (1, 2, day(3), None, "B"),
            (2, 1, day(1), day(2), "C"),
            (2, 2, day(3), None, "C"),
        ],
    )


def test_provider_switches_include_added_and_removed_centers(run):
    rows = [
        (1, day(1), "", OTHER),
        (1, day(2), "", PROVIDER),
        (2, day(1), "", "phone us"),
        (3, day(2), "", OTHER),
    ]
    expected = [
        ("other.example", "piquagenda.example"),
        ("(none)", "(absent)"),
        ("(absent)", "other.example"),
    ]
    assert_rows(
        run(history.provider_switches, center_archive=[ARCHIVE_COLUMNS, *rows]),
        [(day(2), *row, 1) for row in expected],
    )


def test_bookings_are_attributed_to_channel_as_of_their_week(run):
    channels_df = run(
        providers.appointments_provider_asof,
        appointments=[
            APPOINTMENT_COLUMNS,
            *(("1", "75", day(n), n) for n in (1, 8, 15, 22)),
        ],
        center_archive=[
            ARCHIVE_COLUMNS,
            (1, day(2), "", OTHER),
            (1, day(15), "", PROVIDER),
        ],
    )
    assert_rows(
        channels_df,
        [
            (day(1), "75", *row, 1)
            for row in [("unlisted", 1, 1), ("other", 1, 8), ("provider", 2, 37)]
        ],
    )


def test_late_arrival_report_uses_lower_median_and_flags_lags_over_two_weeks(run):
    rows = [(1, day(1)), (2, day(17)), (3, day(30)), (3, day(30)), (4, None)]
    report_df = run(freshness.late_arrival_report, stock_levels=["id date", *rows])
    assert_rows(report_df, [("stock_levels", day(31), 5, 1, 1, 1, 1, 30, day(30))])


def test_reconciliation_reports_join_fanout_and_unmatched_allocations(run):
    totals_df = run(
        reconciliation.mart_reconciliation,
        appointments=[
            APPOINTMENT_COLUMNS,
            ("1", "75", day(1), 10),
            ("2", "75", day(1), 1),
        ],
        allocations=[
            ALLOCATION_COLUMNS,
            *(("1", "75", day(1), doses) for doses in "556"),
            ("3", "75", day(1), "7"),
        ],
    )
    assert_rows(totals_df, [("75", 11, 21, 10, 23, 16, 7)])


def test_scorecard_uses_latest_stock_per_site_and_week(run):
    scorecard_df = run(
        scorecard.department_week_scorecard,
        appointments=[
            APPOINTMENT_COLUMNS,
            ("1", "75", day(1), 15),
            ("2", "75", day(3), 5),
        ],
        allocations=[
            ALLOCATION_COLUMNS,
            ("1", "75", day(1), " 30"),
            ("1", "75", day(1), "NC"),
        ],
        stock_levels=[
            STOCK_COLUMNS,
            ("a", "x", "75", day(1), 99),
            ("a", "x", "75", day(7), 40),
            ("b", "x", "75", day(2), 10),
        ],
        coverage=[
            f"{ZONE_COLUMNS} effectif_1_inj",
            *(
                ("75-1", age, "Tout vaccin", day(7), "8.0")
                for age in ("TOUT_AGE", "18")
            ),
        ],
    )
    assert_rows(scorecard_df, [("75", day(1), 20, 30, 50, 8, 2.5)])


def test_daily_stock_forward_fills_for_a_week_or_until_next_reading(run):
    readings = [
        ("a", "x", "75", day(1), 99),
        ("a", "x", "75", day(1), 10),
        ("a", "x", "75", day(3), 4),
    ]
    daily_df = run(
        stock.stock_daily_by_department, stock_levels=[STOCK_COLUMNS, *readings]
    )
    assert_rows(
        daily_df,
        [
            ("75", "x", day(n), 10 if n < 3 else 4, 1, int(n not in (1, 3)))
            for n in range(1, 10)
        ],
    )


def test_stock_movements_use_last_reading_of_previous_month(run):
    readings = [
        ("a", "x", "75", day(n), doses)
        for n, doses in {0: 50, 2: 0, 3: 0, 4: 36, 9: 24}.items()
    ]
    assert_rows(
        run(stock.stock_movements, stock_levels=[STOCK_COLUMNS, *readings]),
        [
            ("a", "x", date(2021, 2, 1), 1, 0, 0, 0, 50, None),
            ("a", "x", day(1), 4, 36, 62, 1, 24, 12.0),
        ],
    )


def test_coverage_is_population_weighted_and_excludes_masked_zones(run):
    zone_counts = [
        ("a", "100", "1", "1"),
        ("a", "100", "50", "20"),
        ("b", "300.0", "50", "20"),
        ("c", "900", "NS", "1"),
    ]
    columns = f"{ZONE_COLUMNS} region_residence population_insee effectif_cumu_1_inj effectif_cumu_termine"
    rows = [
        (zone, "18", "Tout vaccin", day(7), "11", *counts)
        for zone, *counts in zone_counts
    ]
    assert_rows(
        run(coverage.coverage_by_region_age, coverage=[columns, *rows]),
        [("11", "18", day(7), 2, 1, 400, 100, 40, 0.25, 0.1)],
    )


def test_running_total_audit_compares_consecutive_weeks_only(run):
    weekly_counts = {
        7: ("10", "10"),
        14: ("5", "15"),
        21: ("5", "21"),
        28: ("NS", "20"),
        42: ("1", "3"),
    }
    rows = [("a", "18", "x", day(n), *counts) for n, counts in weekly_counts.items()]
    violations_df = run(
        coverage.coverage_running_total_audit,
        coverage=[f"{ZONE_COLUMNS} effectif_1_inj effectif_cumu_1_inj", *rows],
    )
    expected = [
        (day(21), "1_inj", 15, 5, 21, "mismatch"),
        (day(28), "1_inj", 21, None, 20, "decrease"),
    ]
    assert_rows(violations_df, [("a", "18", "x", *row) for row in expected])


def test_demand_rollup_counts_distinct_centers(run):
    rows = [
        ("1", "75", day(1), 10, "11", 1),
        ("1", "92", day(36), 5, "11", 4),
        ("2", "92", day(36), 2, "11", None),
    ]
    totals_df = run(
        demand.demand_rollup,
        appointments=[f"{APPOINTMENT_COLUMNS} code_region rang_vaccinal", *rows],
    )
    assert totals_df.count() == 10
    assert_rows(
        totals_df.filter("area = 'nation' AND period = 'all'"),
        [("nation", "all", None, None, None, 17, 10, 0, 5, 2, 0, 2)],
    )


def test_demand_trend_skips_missing_weeks(run):
    trend_df = run(
        demand.weekly_demand_trend,
        appointments=[
            APPOINTMENT_COLUMNS,
            *(("1", "75", day(n), nb) for n, nb in {1: 10, 8: 20, 29: 40}.items()),
        ],
    )
    assert_rows(
        trend_df,
        [
            ("1", day(1), 10, None, 10.0, 10),
            ("1", day(8), 20, 10, 15.0, 30),
            ("1", day(29), 40, None, 30.0, 70),
        ],
    )


def test_provider_share_excludes_unlisted_centers(run):
    shares_df = run(
        providers.provider_share_by_region,
        appointments=[
            f"{APPOINTMENT_COLUMNS} code_region",
            *(
                (center, "75", day(8), nb, "11")
                for center, nb in {"1": 10, "2": 30, "02": 5}.items()
            ),
        ],
        centers=["gid rdv_site_web", (1, PROVIDER), (1, None), (2, OTHER)],
    )
    assert_rows(shares_df, [("11", day(1), 45, 40, 10, 2, 1, 0.25)])


def test_open_centers_daily_includes_opening_and_closing_dates(run):
    rows = [
        (1, "97411", day(1), day(2), None),
        (2, "97402", day(2), day(3), True),
        (3, "97402", day(9), day(8), None),
    ]
    daily_df = run(
        directory.open_centers_daily,
        centers=[
            "gid com_insee date_ouverture date_fermeture reserve_professionels_sante",
            *rows,
        ],
    )
    assert_rows(
        daily_df,
        [("974", day(1), 1, 1, 1), ("974", day(2), 2, 1, 1), ("974", day(3), 1, 0, 0)],
    )


def test_shared_postcode_resolves_to_department_with_most_communes(run):
    repaired_df = run(
        postcodes.postcode_repair,
        centers=["gid com_cp", (1, "1020.0"), (2, "75 020 CEDEX 2"), (3, "123")],
        gazetteer=[
            "code_postal code_departement code_commune_insee",
            ("01020", "01", "a"),
            ("1020", "39", "b"),
            ("01020", "39", "c"),
        ],
    )
    assert_rows(
        repaired_df,
        [
            (1, "1020.0", "01020", "39", 2),
            (2, "75 020 CEDEX 2", "75020", None, 0),
            (3, "123", None, None, 0),
        ],
    )


def test_orphan_ids_are_classified_by_reason(run):
    orphans_df = run(
        orphans.orphan_center_ids,
        appointments=[APPOINTMENT_COLUMNS, *zip(["7", " 007.0", "8", "C7", None])],
        centers=["gid", (7,)],
        center_archive=["gid", (7,), (8,)],
    )
    expected = [
        (" 007.0", "misspelt", 7),
        ("8", "retired", 8),
        ("C7", "unknown", None),
        (None, "null_id", None),
    ]
    assert_rows(orphans_df.select("id_centre", "reason", "gid"), expected)


def test_monthly_allocations_skip_and_count_unparseable_values(run):
    rows = [
        ("1", "75", day(1), "+12", "3"),
        ("1", "75", day(8), "12.0", "4"),
        ("2", "75", day(8), None, ""),
    ]
    assert_rows(
        run(overload.allocations_by_month, allocations=[ALLOCATION_COLUMNS, *rows]),
        [("2021", "03", "75", 3, 2, None, 12, 7, 2)],
    )


def test_invalid_measures_are_reported_once_with_occurrence_count(run):
    rows = [
        *[("1", "75", None, "2147483648", "1 200", 1)] * 2,
        ("1", "75", None, " -2147483648 ", None, 2),
    ]
    errors = [
        ("doses_allouees", "2147483648", "out_of_range"),
        ("rdv_pris", "1 200", "not_integer"),
    ]
    report_df = run(
        measures.mart_measure_report, allocations=[f"{ALLOCATION_COLUMNS} id", *rows]
    )
    assert_rows(
        report_df, [(day(31), 1, *error, "1", "75", None, 2) for error in errors]
    )


def test_delivery_status_uses_latest_attempt_per_day(run):
    midnight = datetime(2021, 3, 1)
    attempts = [
        (1, 1, 0, None),
        (2, 1, 3600, b"a"),
        (3, 2, 3601, b"ab"),
        (4, 9, 0, b"a"),
    ]
    files = [
        (n, source, midnight, midnight + timedelta(seconds=delay), content)
        for n, source, delay, content in attempts
    ]
    deliveries_df = run(
        deliveries.manifest_ingest,
        feed_sources=["source_id dataset", (1, "d"), (2, "d"), (3, "d")],
        feed_files=["file_id source_id run_time received_at content", *files],
    )
    assert_rows(
        deliveries_df.drop("run_date", "dataset"),
        [(1, 2, 2, 1, "ok"), (2, 1, 3, 2, "late"), (3, 0, None, None, "missing")],
    )


def test_snapshot_diff_ignores_ids_and_row_order(run):
    files = {1: ["h", "1,a,x", "2,b,x", "3,b,x"], 2: ["h", "1,b,y", "2,c,y", "3,a,y"]}
    rows = [
        (1, "f.csv", datetime(2021, 3, n), *record)
        for n, records in files.items()
        for record in enumerate(records)
    ]
    diff_df = run(
        archive.feed_snapshot_diff,
        transformed_records=["source_id file_name run_time record_pos record", *rows],
    )
    assert_rows(
        diff_df.select("body", "n_before", "n_after"), [("b", 2, 1), ("c", 0, 1)]
    )


def test_late_arriving_older_reading_does_not_overwrite_latest_stock(run):
    readings = [
        ("a", "x", "75", day(2), 5),
        ("a", "x", "75", day(2), 0),
        ("a", "x", "75", day(1), 9),
    ]
    latest_df = run(
        live_tables.stream_latest_stock, stock_levels=[STOCK_COLUMNS, *readings]
    )
    assert_rows(latest_df, [("a", "x", "75", day(2), None, 0, day(31), True)])


def test_streaming_demand_keeps_late_rows_after_far_future_date(run):
    future_date = date(2026, 1, 5)
    rows = [
        ("75", future_date, 1, day(2)),
        ("75", day(1), 2, day(15)),
        ("75", day(7), 3, day(22)),
        (None, None, None, day(3)),
    ]
    columns = "departement date_debut_semaine nb execution_date"
    assert_rows(
        run(live_tables.stream_weekly_demand, appointments=[columns, *rows]),
        [
            ("75", future_date, 1, 1, 0, day(2)),
            ("75", day(1), 2, 5, 1, day(22)),
            (None, None, 1, None, 0, day(3)),
        ],
    )


def test_streaming_overload_status_includes_weeks_from_either_feed(run):
    bookings = [
        (center, "75", day(1), nb)
        for center, nb in [("a", 5), ("a", 5), ("b", 6), ("c", 1), (None, 7)]
    ]
    allocations = [
        (center, "75", day(1), doses)
        for center, doses in zip("abcd", ["9", " 6 ", "NC", "+4"])
    ]
    status_df = run(
        live_tables.stream_overload_status,
        appointments=[APPOINTMENT_COLUMNS, *bookings],
        allocations=[ALLOCATION_COLUMNS, *allocations],
    )
    assert_rows(
        status_df.select("id_centre", "demand", "doses", "status"),
        [
            ("a", 10, 9, "overloaded"),
            ("b", 6, 6, "ok"),
            ("c", 1, None, "no_allocation"),
            ("d", None, 4, "no_demand"),
        ],
    )


def test_empty_records_and_temp_files_are_not_consumed(run):
    records = [
        ("f.csv", 5, "1,é"),
        ("f.csv", 1, "h"),
        ("f.csv", 9, ""),
        ("f.csv.tmp", 1, "h"),
    ]
    rows = [(1, datetime(2021, 3, 1, 23, 30), *record) for record in records]
    consumed_df = run(
        stream_consume_once,
        staged_records=["source_id run_time file_name record_pos record", *rows],
    )
    assert_rows(consumed_df.drop("source_id", "run_time"), [("f.csv", day(1), 2, 4, 5)])


def test_upsert_overwrites_existing_row_even_with_null(run):
    year_end = date(2021, 12, 31)
    new_year = date(2022, 1, 1)
    rows = [
        ("a", 1, year_end),
        ("a", None, new_year),
        ("b", 2, year_end),
        ("b", 3, day(1)),
    ]
    rows += [(None, 4, new_year), (None, 5, new_year)]
    merged_df = run(
        merges.appointments_upsert, appointments=["id_centre nb execution_date", *rows]
    )
    assert_rows(
        merged_df.select("id_centre", "nb", "execution_date", "action"),
        [
            ("a", None, new_year, "updated"),
            ("b", 2, year_end, "kept"),
            (None, 5, new_year, "inserted"),
        ],
    )


def test_directory_merges_into_latest_snapshot_only(run):
    old_rows = [
        (1, day(2), "a", PROVIDER),
        (2, day(2), "b", None),
        (3, day(2), "c", None),
        (4, day(1), "d", None),
    ]
    new_rows = [(1, "A"), (2, "draft"), (2, "b"), (4, "d"), (None, "e")]
    merged_df = run(
        merges.center_directory_merge,
        center_archive=[ARCHIVE_COLUMNS, *old_rows],
        centers=["gid nom", *new_rows],
    )
    assert_rows(
        merged_df.select("gid", "action", "changed", "nom", "rdv_site_web"),
        [
            (1, "updated", "nom,rdv_site_web", "A", None),
            (2, "unchanged", None, "b", None),
            (3, "deleted", None, "c", None),
            (4, "inserted", None, "d", None),
        ],
    )


def test_sort_planned_desc_ranks_nulls_first_with_gaps_after_ties(run):
    bookings = [(center, "75", day(1), 1) for center in "abcde"]
    allocations = [
        (center, "75", day(1), "1", planned)
        for center, planned in zip("abcd", ["9", "10", "10", "NC"])
    ]
    ranked_rows = run(
        overload.sort_planned_desc,
        appointments=[APPOINTMENT_COLUMNS, *bookings],
        allocations=[ALLOCATION_COLUMNS, *allocations],
    ).collect()
    assert [(row.sort_rank, row.rdv_planifies) for row in ranked_rows] == [
        (1, None),
        (1, None),
        (3, 10),
        (3, 10),
        (5, 9),
    ]


def test_sort_hidden_key_ranks_by_individual_booking_count_not_total(run):
    bookings = ["id_centre nb", *[("1", 10)] * 4, ("2", 30)]
    ranked_rows = run(
        centers.sort_hidden_key,
        centers=["gid", (1,), (2,), (3,)],
        appointments=bookings,
    ).collect()
    actual = [(row.sort_rank, row.gid, row.nb_of_appointments) for row in ranked_rows]
    assert actual == [(1, "3", None), (2, "2", 30), (3, "1", 40)]
