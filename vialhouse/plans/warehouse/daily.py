"""Resumable daily job that loads landed files into the base tables, dimensions, marts and archive.

A run first checkpoints the parsed rows and the status of each new file under a run id. It then
publishes each table from that checkpoint, committing the run id together with the rows. After an
interruption at any point, a restart skips completed steps and finishes that run before processing new files.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.functions.dates import date_literal, run_date
from vialhouse.functions.directory import DEFAULT_PROVIDER
from vialhouse.operators.binding import dispatch_by_dataset, to_typed_rows
from vialhouse.operators.payloads import DELIVERY_ORDER
from vialhouse.operators.record_files import join_file_metadata, union_with_headers
from vialhouse.operators.rows import get_latest_records, filter_newer_records
from vialhouse.plans.marts import build
from vialhouse.plans.marts.measures import report_unreadable
from vialhouse.plans.warehouse.archive import SNAPSHOT_KEY, get_archive_table
from vialhouse.plans.warehouse.intake import (
    PUBLISHED_STATUSES,
    classify_files,
    get_new_files,
    parse_files,
)
from vialhouse.plans.warehouse.load import get_base_table
from vialhouse.schemas import DATASETS, FILE_KEY, Dataset
from vialhouse.session import run_concurrently
from vialhouse.sources.inputs import read_files, read_table
from vialhouse.sources.scratch import frees_scratch, materialize
from vialhouse.sources.tables import Warehouse

log = logging.getLogger(__name__)

_BASE_TABLES = tuple(dataset.table for dataset in DATASETS)
_BUILT_TABLES = (build.CALENDAR, *build.DERIVED_TABLES)

# Column to sum for each table's control total.
_CONTROL_TOTALS = {
    "appointments": "nb",
    "stock_levels": "nb_doses",
    "overload_monitoring": "nb_rdv_pris",
    "center_appointments": "nb_of_appointments",
}


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    provider: str = DEFAULT_PROVIDER,
) -> DataFrame:
    """Run the full daily job and return the row count and control total for each of its eleven tables."""
    warehouse = Warehouse(spark, warehouse_dir)
    DailyRefresh(warehouse, provider).run(
        read_table(spark, data_dir, "feed_sources"), read_files(spark, data_dir)
    )
    return summarize_tables(warehouse)


def daily_refresh_restart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    stop_after: str = "centers",
) -> DataFrame:
    """Simulate recovery: stop the daily job after the given table, restart it and return the overload mart."""
    warehouse = Warehouse(spark, warehouse_dir)
    sources = read_table(spark, data_dir, "feed_sources")
    files = read_files(spark, data_dir)
    DailyRefresh(warehouse).run(sources, files, stop_after)
    DailyRefresh(warehouse).run(sources, files)
    return warehouse.table("overload_monitoring").read()


def daily_refresh_next_day(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    second_run: date = date(2022, 1, 1),
    third_run: date = date(2022, 1, 4),
) -> DataFrame:
    """Replay the deliveries as three incremental runs on one warehouse and summarize the result by source.

    ``second_run`` and ``third_run`` are the first received dates included in those runs.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sources = read_table(spark, data_dir, "feed_sources")
    files = read_files(spark, data_dir)
    received_date = F.col("received_at").cast("date")
    file_run_number = 1 + sum(
        (received_date >= date_literal(day)).cast("int")
        for day in (second_run, third_run)
    )
    for run_number in (1, 2, 3):
        DailyRefresh(warehouse).run(
            sources, files.filter(file_run_number == run_number)
        )
    return summarize_sources(warehouse).unionByName(
        summarize_tables(warehouse, _BUILT_TABLES), allowMissingColumns=True
    )


def summarize_tables(
    warehouse: Warehouse, table_names: Sequence[str] = (*_BASE_TABLES, *_BUILT_TABLES)
) -> DataFrame:
    """Return the row count and control total of each stored base table, dimension and mart."""
    summaries = (
        warehouse.table(name).read().agg(*_control_total_aggs(name))
        for name in table_names
    )
    return reduce(DataFrame.union, summaries)


def summarize_sources(warehouse: Warehouse) -> DataFrame:
    """Return control totals, latest date, hash and valid file counts by status for each source with stored rows."""
    latest_date = F.max("execution_date").alias("execution_date")
    status = F.col("status")
    summaries = (
        warehouse.table(name)
        .read()
        .groupBy("source_id")
        .agg(*_control_total_aggs(name), latest_date)
        for name in _BASE_TABLES
    )
    source_totals = reduce(DataFrame.union, summaries)
    hashes = (
        warehouse.table("published_sources")
        .read()
        .select("source_id", F.col("text_md5").alias("stored_hash"))
    )
    file_counts = (
        warehouse.table("file_log")
        .read()
        .groupBy("source_id")
        .agg(
            F.count_if(status.isin(*PUBLISHED_STATUSES)).alias("n_published"),
            F.count_if(status == "unchanged").alias("n_skipped"),
            F.count_if(status == "late").alias("n_late"),
        )
    )
    summary = source_totals.join(hashes, "source_id").join(file_counts, "source_id")
    return summary.select("table_name", *summary.drop("table_name").columns)


def _control_total_aggs(table_name: str) -> list[Column]:
    total = (
        F.sum(_CONTROL_TOTALS[table_name])
        if table_name in _CONTROL_TOTALS
        else F.lit(None).cast("bigint")
    )
    return [
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("n_rows"),
        total.alias("total"),
    ]


class DailyRefresh:
    """Daily refresh job for one warehouse. All job state is persisted in the warehouse's tables."""

    def __init__(self, warehouse: Warehouse, provider: str = DEFAULT_PROVIDER):
        self.warehouse = warehouse
        self.provider = provider
        self._rows = warehouse.table("last_run/rows", "file_name")
        self._files = warehouse.table("last_run/files")
        self._hashes = warehouse.table("published_sources")
        self._log = warehouse.table("file_log")

    @frees_scratch
    def run(
        self, sources: DataFrame, files: DataFrame, stop_after: str | None = None
    ) -> None:
        """Resume any interrupted run, then process the files not yet recorded in ``file_log``.

        If ``stop_after`` is set, return as soon as that table is published.
        """
        if stop_after is not None and not any(
            stop_after in stage for stage in self._waves()
        ):
            raise ValueError(f"The daily job publishes no table named {stop_after}")
        if self._files.tag() != self._log.tag() and not self._publish(stop_after):
            return
        if self._log.exists():
            files = get_new_files(sources, files, self._log.read(), self._hashes.read())
            if files.isEmpty():
                return
        else:
            files = get_new_files(sources, files)
        parsed_rows = self._rows.replace(parse_files(files))
        self._files.replace(classify_files(parsed_rows), tag=uuid4().hex)
        self._publish(stop_after)

    def _waves(
        self, current_rows: DataFrame | None = None
    ) -> list[dict[str, Callable[[str], object]]]:
        """Return the publish stages in order, each a dict of independent steps keyed by target table.

        ``current_rows`` holds the rows to load.
        """
        warehouse = self.warehouse
        rebuild = partial(build.rebuild, warehouse, warehouse.location, self.provider)
        return [
            {
                **{
                    dataset.table: partial(self._load, current_rows, dataset)
                    for dataset in DATASETS
                },
                build.CALENDAR: lambda run_id: build.ensure_calendar(warehouse),
                "reports/failed_files": self._report_failed,
                "reports/late_files": self._report_late,
            },
            {
                **{name: partial(rebuild, name) for name in build.DERIVED_TABLES},
                "reports/unreadable_allocations": self._report_unreadable,
                "archive": self._archive,
            },
            {"published_sources": self._store_hashes},
            {"file_log": lambda run_id: self._log.append(self._files.read(), run_id)},
        ]

    def _publish(self, stop_after: str | None) -> bool:
        """Execute the latest run's pending steps. Return False if stopped by ``stop_after``."""
        run_id = self._files.tag()
        current_rows = self._rows_of(
            materialize(self._last_files(["source_id", "file_name"], "loaded"))
        )
        for stage in self._waves(current_rows):
            table_names = list(stage)
            if stop_after in stage:
                table_names = table_names[: table_names.index(stop_after) + 1]
            pending_tables = [
                name
                for name in table_names
                if self.warehouse.table(name).tag() != run_id
            ]
            run_concurrently(
                self.warehouse.spark,
                *(partial(stage[name], run_id) for name in pending_tables),
            )
            log.info("Run %s has published %s", run_id, ", ".join(table_names))
            if stop_after in stage:
                return False
        return True

    def _last_files(self, keys: Sequence[str], *statuses: str) -> DataFrame:
        """Return the latest file per key among this run's files with one of the given statuses."""
        files = _filter_by_status(self._files.read(), *statuses)
        return get_latest_records(
            files,
            keys,
            [*DELIVERY_ORDER, "text_md5", "first_pos", "last_pos"],
            DELIVERY_ORDER,
        )

    def _rows_of(self, files: DataFrame) -> DataFrame:
        return join_file_metadata(
            self._rows.read(), files.drop("text_md5"), ["file_id", *FILE_KEY]
        )

    def _load(self, current_rows: DataFrame, dataset: Dataset, run_id: str) -> None:
        typed_rows = to_typed_rows(current_rows, dataset, "source_id", "run_time")
        get_base_table(self.warehouse, dataset).upsert(
            typed_rows, ["source_id"], run_id
        )

    def _archive(self, run_id: str) -> None:
        """Archive loaded and late-arriving files, unless a later file for the same day is already archived."""
        header = dispatch_by_dataset(
            DATASETS, lambda dataset: F.lit(",".join(dataset.columns))
        )
        files = self._last_files(SNAPSHOT_KEY, "loaded", "late")
        if self._log.exists():
            files = filter_newer_records(
                files,
                _filter_by_status(self._log.read(), "loaded", "late"),
                SNAPSHOT_KEY,
                DELIVERY_ORDER,
            )
        records = union_with_headers(
            files.withColumn("header", header), self._rows_of(files), "execution_date"
        )
        get_archive_table(self.warehouse).upsert(records, SNAPSHOT_KEY, run_id)

    def _report_failed(self, run_id: str) -> None:
        failed_files = self._files.read().filter(
            ~F.col("status").isin(*PUBLISHED_STATUSES, "unchanged", "late")
        )
        self.warehouse.report(
            "failed_files",
            failed_files.select("file_id", *FILE_KEY, "status", "bad_row"),
        )

    def _report_late(self, run_id: str) -> None:
        self.warehouse.report(
            "late_files",
            _filter_by_status(self._files.read(), "late").select("file_id", *FILE_KEY),
        )

    def _report_unreadable(self, run_id: str) -> None:
        report_unreadable(
            self.warehouse, self.warehouse.table("allocations").read(), "source_id"
        )

    def _store_hashes(self, run_id: str) -> None:
        latest_files = self._last_files(["source_id"], "loaded", "unchanged").drop(
            "first_pos", "last_pos"
        )
        self._hashes.upsert(latest_files, ["source_id"], run_id)


def _filter_by_status(files: DataFrame, *statuses: str) -> DataFrame:
    return files.filter(F.col("status").isin(*statuses)).withColumn(
        "execution_date", run_date()
    )
