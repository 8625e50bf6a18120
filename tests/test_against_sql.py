"""Check that each job expressible in SQL matches the schema and rows of its reference query."""

import pytest

from tests.support import assert_matches_sql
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
from vialhouse.plans.analytics import sql as analytics_sql
from vialhouse.plans.ingest import deliveries
from vialhouse.plans.ingest import sql as ingest_sql
from vialhouse.plans.marts import build, centers, dimensions, measures, overload
from vialhouse.plans.marts import sql as marts_sql
from vialhouse.plans.quality import freshness, orphans, postcodes, reconciliation
from vialhouse.plans.quality import sql as quality_sql
from vialhouse.plans.warehouse import archive, exports, merges
from vialhouse.plans.warehouse import sql as warehouse_sql
from vialhouse.streaming import files, live_tables
from vialhouse.streaming import sql as streaming_sql

REFERENCE_SQL_BY_JOB = {
    deliveries.manifest_ingest: ingest_sql.DELIVERY_STATUS,
    archive.snapshot_archive: warehouse_sql.ARCHIVED_FILES,
    archive.feed_snapshot_diff: warehouse_sql.FEED_SNAPSHOT_DIFF,
    exports.csv_sink: warehouse_sql.EXPORTED_CENTERS,
    merges.appointments_upsert: warehouse_sql.MERGED_APPOINTMENTS,
    merges.center_directory_merge: warehouse_sql.MERGED_DIRECTORY,
    build.build_datamart: marts_sql.DATAMART_SUMMARY,
    dimensions.dim_center: marts_sql.DIM_CENTER,
    dimensions.dim_geo: marts_sql.DIM_GEO,
    dimensions.dim_geo_normalized: marts_sql.DIM_GEO_NORMALIZED,
    overload.overload_monitoring: marts_sql.OVERLOAD_MONITORING,
    overload.overload_monitoring_by_key: marts_sql.OVERLOAD_MONITORING_BY_KEY,
    overload.overload_incremental_refresh: marts_sql.OVERLOAD_INCREMENTAL_REFRESH,
    overload.calendar_demand: marts_sql.CALENDAR_DEMAND,
    overload.calendar_supply: marts_sql.CALENDAR_SUPPLY,
    overload.sort_planned_desc: marts_sql.SORT_PLANNED_DESC,
    overload.allocations_by_month: marts_sql.ALLOCATIONS_BY_MONTH,
    centers.center_appointments: marts_sql.CENTER_APPOINTMENTS,
    centers.center_appointments_by_key: marts_sql.CENTER_APPOINTMENTS_BY_KEY,
    centers.sort_hidden_key: marts_sql.SORT_HIDDEN_KEY,
    measures.mart_measure_report: marts_sql.UNREADABLE_MEASURES,
    reconciliation.mart_reconciliation: quality_sql.MART_RECONCILIATION,
    orphans.orphan_center_ids: quality_sql.ORPHAN_CENTER_IDS,
    postcodes.postcode_repair: quality_sql.POSTCODE_REPAIR,
    freshness.late_arrival_report: quality_sql.LATE_ARRIVAL_REPORT,
    supply.overloaded_center_weeks: analytics_sql.OVERLOADED_CENTER_WEEKS,
    supply.overload_streaks: analytics_sql.OVERLOAD_STREAKS,
    supply.top_overloaded_centers: analytics_sql.TOP_OVERLOADED_CENTERS,
    supply.dose_rebalancing: analytics_sql.DOSE_TRANSFERS,
    supply.dose_carryover: analytics_sql.DOSE_CARRYOVER,
    demand.demand_rollup: analytics_sql.DEMAND_ROLLUP,
    demand.weekly_demand_trend: analytics_sql.WEEKLY_DEMAND_TREND,
    history.center_history: analytics_sql.CENTER_HISTORY,
    history.provider_switches: analytics_sql.PROVIDER_SWITCHES,
    providers.provider_share_by_region: analytics_sql.PROVIDER_SHARE_BY_REGION,
    providers.appointments_provider_asof: analytics_sql.APPOINTMENTS_BY_CHANNEL,
    directory.open_centers_daily: analytics_sql.OPEN_CENTERS_DAILY,
    stock.stock_daily_by_department: analytics_sql.STOCK_DAILY_BY_DEPARTMENT,
    stock.stock_movements: analytics_sql.STOCK_MOVEMENTS,
    coverage.coverage_by_region_age: analytics_sql.COVERAGE_BY_REGION_AGE,
    coverage.coverage_running_total_audit: analytics_sql.COVERAGE_TOTAL_FAULTS,
    scorecard.department_week_scorecard: analytics_sql.DEPARTMENT_WEEK_SCORECARD,
    files.stream_consume_once: streaming_sql.CONSUMED_FILES,
    live_tables.stream_weekly_demand: streaming_sql.DEPARTMENT_TOTALS,
    live_tables.stream_overload_status: streaming_sql.OVERLOAD_STATUS,
    live_tables.stream_latest_stock: streaming_sql.CURRENT_STOCK,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), REFERENCE_SQL_BY_JOB[job], data_dir)


def test_calendar_matches_reference_sql(spark, empty_dir):
    assert_matches_sql(dimensions.build_calendar(spark), marts_sql.DIM_DATE, empty_dir)


def test_clustered_write_preserves_values(spark, data_dir):
    summary_df = exports.clustered_write(spark, data_dir)
    assert_matches_sql(
        summary_df.filter("n_files >= 1").drop("n_files"),
        warehouse_sql.CENTER_ROW_COUNTS,
        data_dir,
    )
