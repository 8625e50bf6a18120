"""Materialize intermediate results to storage that survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from vialhouse.sources.folders import Folder

# Folders created by ``materialize`` in the innermost active ``frees_scratch`` scope, keyed by name.
_scratch_folders: ContextVar[dict[str, Folder]] = ContextVar("scratch_folders")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a local session may do without one, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vialhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subfolder of the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/vialhouse-{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write them as Parquet under the checkpoint directory, and read them back.

    Besides truncating lineage, this prepares the smaller side of a join: Spark knows its actual
    size and broadcasts it only below the threshold. Above it, both sides are plain shuffles,
    the plan shape that adaptive query execution needs to split a skewed key across tasks.
    """
    folder = new_scratch_path(rows.sparkSession, "rows")
    _scratch_folders.get({})[folder.rpartition("/")[2]] = Folder(
        rows.sparkSession, folder
    )
    return _materialize_to_parquet(rows, folder)


def frees_scratch(job: Callable) -> Callable:
    """Decorate ``job`` to delete the folders it materialized on exit, except those its returned DataFrame reads.

    Ownership of the remaining folders passes to the calling job, if any, for later cleanup.
    """

    @wraps(job)
    def wrapper(*args, **kwargs):
        created_folders, result = {}, None
        token = _scratch_folders.set(created_folders)
        try:
            result = job(*args, **kwargs)
            return result
        finally:
            _scratch_folders.reset(token)
            input_files = (
                result.inputFiles()
                if created_folders and isinstance(result, DataFrame)
                else []
            )
            referenced_folders = {file.split("/")[-2] for file in input_files}
            for name, folder in created_folders.items():
                if name in referenced_folders:
                    _scratch_folders.get({})[name] = folder
                else:
                    folder.remove()

    return wrapper


@contextmanager
def temporary(rows: DataFrame, partition_by: str | None = None) -> Iterator[DataFrame]:
    """Like ``materialize``, but for large DataFrames: the scratch folder is deleted when the context exits."""
    folder = new_scratch_path(rows.sparkSession, "rows")
    try:
        yield _materialize_to_parquet(rows, folder, partition_by)
    finally:
        Folder(rows.sparkSession, folder).remove()


def _materialize_to_parquet(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(folder, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
