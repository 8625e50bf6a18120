"""Read and write Hive-style partitioned text (``column=value`` folders) with many small files.

On a mounted file system, Hadoop spawns a process for each file and folder it creates, and Spark
then commits and lists them all on the driver. To avoid this, tasks write, list and read the files
directly. Other storage systems use Spark's writer and reader, with the same layout.

Functions that run in tasks are nested so that executors do not need this package installed.
"""

import os
import re
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from pathlib import Path
from urllib.parse import unquote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vialhouse.operators.rows import no_rows, repartition_across_cores
from vialhouse.sources.folders import Folder

# Match Spark's encoding of partition values in folder names.
_PATH_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1F"#%'*/:=?\\\x7F{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_FILES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 8 << 20


def write_partitioned_text(
    lines: DataFrame, folder: str, keys: Sequence[str], order: str
) -> None:
    """Write ``value`` to a new folder partitioned by ``keys``, with one file per partition, sorted by ``order``."""
    spark = lines.sparkSession
    # Cost scales with file count, not bytes, so fix the partition count to stop AQE coalescing small partitions.
    lines = lines.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), *keys
    )
    target_path = Folder(spark, folder).mounted_path
    if target_path is None:
        lines.sortWithinPartitions(*keys, order).select(
            *keys, "value"
        ).write.partitionBy(*keys).text(folder)
        return
    if target_path.exists():
        raise FileExistsError(target_path)

    # Sort by hash so that tasks do not all contend for the same parent folder.
    lines = lines.withColumn("_hash", F.xxhash64(*keys)).sortWithinPartitions(
        "_hash", *keys, order
    )
    # Write to a staging folder, then commit all files atomically with a single rename.
    staging_path = target_path.with_name(f"_{uuid4().hex}")
    staging_path.mkdir(parents=True)
    try:
        _write_on_executors(lines, str(staging_path), keys)
        (staging_path / "_SUCCESS").touch()
        staging_path.rename(target_path)
    except BaseException:
        Folder(spark, f"file:{staging_path}").remove()
        raise


def read_partitioned_text(
    spark: SparkSession, folder: str, keys: StructType
) -> DataFrame:
    """Return one row per file, with its full text as ``value`` and the partition ``keys`` parsed from its path."""
    schema = StructType([StructField("value", StringType()), *keys])
    source_folder = Folder(spark, folder)
    if not source_folder.names():
        return no_rows(spark, schema)
    if source_folder.mounted_path is None:
        return spark.read.schema(schema).text(folder, wholetext=True)
    files_df = _read_on_executors(
        _list_subfolders(spark, source_folder.mounted_path, len(keys)), keys.names
    )
    partition_cols = (
        F.nullif(key.name, F.lit(_HIVE_DEFAULT_PARTITION))
        .cast(key.dataType)
        .alias(key.name)
        for key in keys
    )
    return files_df.select(F.col("value").cast("string"), *partition_cols)


def _write_on_executors(lines: DataFrame, root: str, keys: Sequence[str]) -> None:
    def format_partition_spec(key: str, value: str | None) -> str:
        return f"{key}=" + _PATH_ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", value or _HIVE_DEFAULT_PARTITION
        )

    def iter_file_chunks(batch: pa.RecordBatch) -> Iterator[tuple]:
        """Return the partition values and concatenated lines of each file in a batch, avoiding per-line Python work."""
        *key_columns, line_values = batch.columns
        key_codes = [
            column.dictionary_encode(null_encoding="encode").indices.to_numpy()
            for column in key_columns
        ]
        offsets = np.flatnonzero(np.diff(key_codes, prepend=-1).any(axis=0))
        lines_by_file = pa.ListArray.from_arrays(
            np.append(offsets, len(line_values)), line_values
        )
        contents = pc.binary_join(lines_by_file, pa.scalar(b"", line_values.type))
        return zip(
            *(column.take(offsets).to_pylist() for column in key_columns),
            contents.to_pylist(),
            strict=True,
        )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Task retries are idempotent: each attempt writes the same files and renames them into place once complete.
        temp_name = f"_{uuid4().hex}"
        chunks = (chunk for batch in batches for chunk in iter_file_chunks(batch))
        for partition_values, file_chunks in groupby(chunks, lambda chunk: chunk[:-1]):
            path = os.path.join(
                root, *map(format_partition_spec, keys, partition_values)
            )
            os.makedirs(path, exist_ok=True)
            with open(f"{path}/{temp_name}", "wb") as file:
                file.writelines(chunk[-1] for chunk in file_chunks)
            os.replace(file.name, f"{path}/part-00000.txt")
        return iter(())

    line = F.concat_ws("", "value", F.lit("\n")).cast("binary").alias("value")
    lines.select(*(F.col(key).cast("string") for key in keys), line).mapInArrow(
        write_batches, "path string"
    ).collect()


def _list_subfolders(spark: SparkSession, root: Path, depth: int) -> DataFrame:
    """List the ``path`` of each folder at ``depth``, repartitioning at each level because fan-out may be skewed."""

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = (path for batch in batches for path in batch["path"].to_pylist())
        children = (
            entry.path
            for path in parents
            for entry in os.scandir(path)
            if not entry.name.startswith(("_", "."))
        )
        while batch_paths := list(islice(children, _FILES_PER_BATCH)):
            yield pa.RecordBatch.from_pydict({"path": batch_paths})

    paths_df = spark.range(0, 1, numPartitions=1).select(F.lit(str(root)).alias("path"))
    for _ in range(depth):
        paths_df = repartition_across_cores(
            paths_df.mapInArrow(list_children, "path string"), "path"
        )
    return paths_df


def _read_on_executors(folders: DataFrame, keys: Sequence[str]) -> DataFrame:
    def read_partition_files(path: str) -> Iterator[dict]:
        partition_values = (
            unquote(segment.partition("=")[2])
            for segment in path.split(os.sep)[-len(keys) :]
        )
        partition_spec = dict(zip(keys, partition_values, strict=True))
        for name in os.listdir(path):
            if not name.startswith(("_", ".")):
                with open(f"{path}/{name}", "rb") as file:
                    yield {"value": file.read(), **partition_spec}

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for row in (
            row
            for batch in batches
            for path in batch["path"].to_pylist()
            for row in read_partition_files(path)
        ):
            rows.append(row)
            n_bytes += len(row["value"])
            if n_bytes >= _BYTES_PER_BATCH or len(rows) >= _FILES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    return folders.mapInArrow(
        read_batches, ", ".join(["value binary", *(f"{key} string" for key in keys)])
    )
