"""Versioned Parquet tables with atomic commits and snapshot isolation for readers.

Overwriting Parquet in place loses the existing data if the write fails. Instead, each write goes to a
new folder and is committed by a small version file listing the table's folders. Old folders are retained
so that readers of earlier versions are unaffected. A job can request deletion of those it wrote itself;
all others are only listed, for the operator's retention policy. Concurrent writers are not supported.
"""

import json
import logging
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vialhouse.operators.rows import no_rows
from vialhouse.sources.folders import Folder
from vialhouse.sources.scratch import new_scratch_path, temporary

log = logging.getLogger(__name__)

# Session config key and default for the bucket count of new bucketed tables.
BUCKETS_SETTING = "spark.vialhouse.buckets"
_DEFAULT_BUCKETS = 16


class MissingTableError(LookupError):
    """Raised when reading a table that has no committed version."""


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    tag: str | None = None
    bucket_by: str | None = None
    buckets: int | None = None


class Table:
    """A versioned table, optionally partitioned or hash-bucketed by a single column.

    The bucket spec is fixed by the first write and stored in the table metadata.
    A write's ``tag`` is committed with its data, so a restarted job can tell which writes completed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        bucket_by: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        if bucket_by and not buckets:
            buckets = int(spark.conf.get(BUCKETS_SETTING, str(_DEFAULT_BUCKETS)))
        self._unwritten = _Version(bucket_by=bucket_by, buckets=buckets)
        self._own_folders: set[str] = set()
        self._versions = Folder(spark, f"{path}/_versions")

    def exists(self) -> bool:
        return bool(self._versions.names())

    def tag(self) -> str | None:
        """Return the tag of the latest commit."""
        return self._current().tag

    def read(self) -> DataFrame:
        version = self._current()
        if version.schema is None:
            raise MissingTableError(f"No table has been published at {self.path}")
        return self._read(version.folders, StructType.fromJson(version.schema))

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return its new contents."""
        version = self._current()
        self._publish(version, df.schema, self._write(df, version), tag)
        return self.read()

    def create_if_absent(self, df: DataFrame) -> DataFrame:
        """Return the table's contents, first creating it from ``df`` if it does not exist."""
        return self.read() if self.exists() else self.replace(df)

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append ``df`` without rewriting or deduplicating against existing rows."""
        version = self._current_for(df)
        self._publish(
            version, df.schema, version.folders + self._write(df, version), tag
        )

    def replace_partitions(self, df: DataFrame, also: Iterable[object] = ()) -> None:
        """Overwrite the partitions present in ``df``, plus those for the date or numeric values in ``also``."""
        version = self._current_for(df)
        new_folders = self._write(df, version)
        affected_partitions = {
            *map(_get_partition_spec, new_folders),
            *(f"{self.partition_by}={value}" for value in also),
        }
        retained_folders = [
            folder
            for folder in version.folders
            if _get_partition_spec(folder) not in affected_partitions
        ]
        self._publish(version, df.schema, retained_folders + new_folders, None)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], tag: str | None = None
    ) -> DataFrame:
        """Replace all existing rows whose key appears in ``df`` and insert the rest, using null-safe key matching.

        Only the partitions present in ``df`` are rewritten, so a key must not move between partitions.
        Returns the upserted rows, read back from storage.
        """
        version = self._current_for(df)
        new_folders = self._write(df, version)
        upserted_df = self._read(new_folders, df.schema)
        affected_partitions = set(map(_get_partition_spec, new_folders))
        retained_folders = [
            folder
            for folder in version.folders
            if _get_partition_spec(folder) not in affected_partitions
        ]
        affected_folders = [
            folder
            for folder in version.folders
            if _get_partition_spec(folder) in affected_partitions
        ]
        if affected_folders:
            existing_df = self._read(affected_folders, df.schema)
            with temporary(upserted_df.select(*keys).distinct()) as keys_df:
                join_condition = [
                    existing_df[key].eqNullSafe(keys_df[key]) for key in keys
                ]
                retained_folders += (
                    affected_folders
                    if keys_df.isEmpty()
                    else self._write(
                        existing_df.join(keys_df, join_condition, "left_anti"), version
                    )
                )
        self._publish(version, df.schema, retained_folders + new_folders, tag)
        return upserted_df

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from earlier versions and failed writes, which a retention job may delete."""
        referenced, unreferenced = set(self._current().folders), []
        referenced_write_folders = {folder.partition("/")[0] for folder in referenced}
        for write_folder in Folder(self.spark, self.path).names():
            if write_folder not in referenced_write_folders:
                unreferenced.append(write_folder)
            elif write_folder not in referenced:
                unreferenced += (
                    folder
                    for folder in self._partitions_of(write_folder)
                    if folder not in referenced
                )
        return [f"{self.path}/{folder}" for folder in unreferenced]

    def free_superseded(self) -> None:
        """Delete unreferenced folders written by this instance. Readers still using them will fail."""
        superseded = self._own_folders.difference(self._current().folders)
        for folder in superseded:
            Folder(self.spark, f"{self.path}/{folder}").remove()
        self._own_folders -= superseded

    def _current(self) -> _Version:
        version_files = self._versions.names()
        return (
            _Version(**json.loads(self._versions.read_text(version_files[-1])))
            if version_files
            else self._unwritten
        )

    def _current_for(self, df: DataFrame) -> _Version:
        """Return the current version after validating that the write matches its schema and partitioning."""
        version = self._current()
        if version.schema is not None:
            table_dtypes = {
                c.name: c.dataType.simpleString()
                for c in StructType.fromJson(version.schema)
            }
            if table_dtypes != dict(df.dtypes):
                raise ValueError(
                    f"{self.path} has columns {table_dtypes}, not {dict(df.dtypes)}"
                )
            if version.partition_by != self.partition_by:
                raise ValueError(
                    f"{self.path} is split by {version.partition_by}, not {self.partition_by}"
                )
        return version

    def _write(self, df: DataFrame, version: _Version) -> list[str]:
        write_folder = f"write=w{uuid4().hex}"
        partition_col = self.partition_by
        if version.bucket_by:
            partition_col = "hash_bucket"
            bucket_id = F.pmod(F.xxhash64(version.bucket_by), F.lit(version.buckets))
            df = df.withColumn(partition_col, bucket_id).hint(
                "rebalance", partition_col
            )
        df.write.parquet(f"{self.path}/{write_folder}", partitionBy=partition_col)
        folders = (
            [write_folder]
            if partition_col is None
            else self._partitions_of(write_folder)
        )
        self._own_folders.update(folders)
        return folders

    def _partitions_of(self, write_folder: str) -> list[str]:
        return [
            f"{write_folder}/{partition}"
            for partition in Folder(self.spark, f"{self.path}/{write_folder}").names()
        ]

    def _read(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return no_rows(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _publish(
        self,
        base_version: _Version,
        schema: StructType,
        folders: list[str],
        tag: str | None,
    ) -> None:
        layout = {"schema": schema.jsonValue(), "partition_by": self.partition_by}
        version = replace(
            base_version,
            number=base_version.number + 1,
            folders=folders,
            tag=tag,
            **layout,
        )
        self._versions.create_text(
            f"{version.number:010d}.json", json.dumps(asdict(version))
        )


def _get_partition_spec(folder: str) -> str:
    """Return the ``column=value`` segment of a folder path, or an empty string for an unpartitioned table."""
    return folder.partition("/")[2]


class Warehouse:
    """A root folder for tables. The location defaults to a new path under the session's checkpoint directory."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (
            location.rstrip("/") if location else new_scratch_path(spark, "warehouse")
        )

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def table(self, name: str, partition_by: str | None = None) -> Table:
        return Table(self.spark, self.path(name), partition_by)

    def bucketed_table(self, name: str, key: str, buckets: int | None = None) -> Table:
        """Return a table hash-bucketed by ``key``, so that upserts rewrite only the affected buckets."""
        return Table(self.spark, self.path(name), bucket_by=key, buckets=buckets)

    def report(self, name: str, findings: DataFrame) -> DataFrame:
        """Write a run's findings to the ``reports/<name>`` table and log a warning if there are any."""
        table = self.table(f"reports/{name}")
        report_df = table.replace(findings)
        if n_findings := report_df.count():
            log.warning(
                "%d %s, listed in %s", n_findings, name.replace("_", " "), table.path
            )
        return report_df
