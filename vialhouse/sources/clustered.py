"""Tables bucketed and sorted by key, for point lookups and shuffle-free joins."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.sources.folders import Folder

_BUCKET_COLUMN = "key_bucket"

# Buckets are hash-partitioned across write tasks, so extra partitions reduce collisions.
_PARTITIONS_PER_BUCKET = 4


@dataclass(frozen=True)
class BucketedTable:
    """A bucketed table registered in the session catalog."""

    spark: SparkSession
    name: str
    keys: Sequence[str]
    buckets: int

    def read(self) -> DataFrame:
        return self.spark.table(self.name).drop(_BUCKET_COLUMN)

    def lookup(self, *values: object) -> DataFrame:
        """Return the rows matching the given key values, pruning the scan to a single bucket."""
        df, key_literals = self.spark.table(self.name), []
        for key, value in zip(self.keys, values, strict=True):
            key_literals.append(F.lit(value).cast(df.schema[key].dataType))
            df = df.filter(F.col(key).eqNullSafe(key_literals[-1]))
        return df.filter(
            F.col(_BUCKET_COLUMN) == _compute_bucket_id(key_literals, self.buckets)
        ).drop(_BUCKET_COLUMN)


def write_clustered(
    rows: DataFrame, folder: str, keys: Sequence[str], buckets: int
) -> BucketedTable:
    """Write ``rows`` as a new table version under ``folder``, with one sorted partition per bucket.

    Tables with the same bucket count, and keys of the same types in the same order, can be joined on
    those keys without a shuffle. A skewed bucket is split across multiple tasks and files.
    """
    spark = rows.sparkSession
    table_name = f"clustered_{uuid4().hex}"
    bucketed_df = rows.withColumn(_BUCKET_COLUMN, _compute_bucket_id(keys, buckets))
    rebalanced_df = bucketed_df.hint(
        "rebalance", buckets * _PARTITIONS_PER_BUCKET, _BUCKET_COLUMN
    )
    writer = (
        rebalanced_df.write.partitionBy(_BUCKET_COLUMN)
        .bucketBy(buckets, *keys)
        .sortBy(*keys)
    )
    writer.saveAsTable(
        table_name, format="parquet", path=f"{Folder(spark, folder).uri}/{table_name}"
    )

    # Spark stores the bucket spec only in the catalog, which may not outlive the session.
    ddl = spark.sql(f"SHOW CREATE TABLE {table_name}").first()[0]
    metadata = {
        "name": table_name,
        "keys": list(keys),
        "buckets": buckets,
        "definition": ddl,
    }
    versions = Folder(spark, f"{folder}/_versions")
    versions.create_text(f"{len(versions.names()) + 1:010d}.json", json.dumps(metadata))
    return open_bucketed_table(spark, folder)


def open_bucketed_table(spark: SparkSession, folder: str) -> BucketedTable:
    """Open the latest table version under ``folder``, registering it in the catalog if needed."""
    versions = Folder(spark, f"{folder}/_versions")
    metadata = json.loads(versions.read_text(versions.names()[-1]))
    ddl = metadata.pop("definition")
    if not spark.catalog.tableExists(metadata["name"]):
        spark.sql(ddl)
        spark.catalog.recoverPartitions(metadata["name"])
    return BucketedTable(spark, **metadata)


def _compute_bucket_id(keys: Sequence[Column | str], buckets: int) -> Column:
    """Compute the bucket ID that ``bucketBy`` assigns to a row."""
    return F.pmod(F.hash(*keys), buckets)
