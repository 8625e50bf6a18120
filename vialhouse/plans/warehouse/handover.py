"""Run fetch, transform and load as separate jobs that exchange data only through CSV directories."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.operators.record_files import get_data_records, position_range_aggs
from vialhouse.plans.ingest.fetch import filter_latest_attempts, stage_files
from vialhouse.plans.ingest.transform import consume_staged
from vialhouse.plans.warehouse.load import load_all
from vialhouse.schemas import DATASETS, FILE_KEY
from vialhouse.sources.csv_files import read_exported_records
from vialhouse.sources.inputs import read_files, read_table
from vialhouse.sources.scratch import frees_scratch, materialize
from vialhouse.sources.tables import Warehouse


@frees_scratch
def csv_handover(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the three jobs in sequence, each reading the previous job's CSV output (one file per source and run).

    Returns the data records read back from the transformed files, each with its file's load status.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run_id = uuid4().hex
    staged_dir, transformed_dir = (
        warehouse.path(f"exports/{step}/{run_id}") for step in ("staged", "transformed")
    )
    sources = read_table(spark, data_dir, "feed_sources").filter(
        F.col("dataset").isin([d.name for d in DATASETS])
    )

    stage_files(sources, read_files(spark, data_dir), warehouse, staged_dir)
    consume_staged(
        filter_latest_attempts(materialize(read_exported_records(spark, staged_dir))),
        warehouse,
        transformed_dir,
    )
    records = materialize(read_exported_records(spark, transformed_dir).drop("file_id"))
    file_statuses = load_all(records, warehouse).select(*FILE_KEY, "status")

    files = materialize(
        records.groupBy(*FILE_KEY)
        .agg(*position_range_aggs())
        .join(file_statuses, list(FILE_KEY))
    )
    row_id = F.substring_index("record", ",", 1).cast("bigint")
    return get_data_records(records, files).select(
        *FILE_KEY, row_id.alias("id"), "record", "status"
    )
