"""Connected components by randomized contraction.

Each iteration ranks the nodes by a newly seeded hash and merges each into the lowest-ranked node
it is known to be connected to. A constant fraction of the nodes is eliminated per iteration, so
even a long chain needs only a logarithmic number of iterations over a shrinking graph (Bögeholz,
Brand and Todor, "In-database connected component analysis", 2020).
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialhouse.sources.scratch import frees_scratch, materialize

# Maximum number of Arrow edge batches that a task holds in memory at once.
_BATCHES_IN_MEMORY = 100


@frees_scratch
def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each distinct ``node`` with its ``component`` (the smallest node ID in it) and component ``size``.

    ``edges`` has the columns ``a`` and ``b``. Node IDs are integers.
    """
    labels = nodes.select("node", F.col("node").alias("label"))
    for parents in _iter_contractions(edges):
        label_mapping = parents.withColumnRenamed("node", "label")
        labels = labels.join(label_mapping, "label", "left").select(
            "node", F.coalesce("parent", "label").alias("label")
        )
    labels = materialize(labels)
    component_sizes = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return labels.join(materialize(component_sizes), "label").select(
        "node", "component", "size"
    )


def _iter_contractions(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield one mapping per iteration from each remaining ``node`` to the ``parent`` it merges into."""
    for seed in count():
        ranked_edges = edges.select(
            "a",
            "b",
            *(
                F.xxhash64(endpoint, F.lit(seed)).alias(f"rank_{endpoint}")
                for endpoint in "ab"
            ),
        )
        star_edges = materialize(_contract_local_components(ranked_edges))
        if star_edges.isEmpty():
            return
        parents = materialize(
            star_edges.groupBy("node").agg(
                F.min_by("root", "root_rank").alias("parent")
            )
        )
        yield parents
        edges = (
            star_edges.join(parents.toDF("node", "a"), "node")
            .join(parents.toDF("root", "b"), "root")
            .filter(F.col("a") != F.col("b"))
            .select("a", "b")
            .distinct()
        )


def _contract_local_components(edges: DataFrame) -> DataFrame:
    """Within each bounded chunk of edges, replace every component with a star rooted at its lowest-ranked node."""
    chunk_size = _BATCHES_IN_MEMORY

    # Nested so that it is pickled by value and executors do not need this package installed.
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, chunk_size)):
            a, b, rank_a, rank_b = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            nodes, first_indices, endpoint_indices = np.unique(
                np.concatenate([a, b]), return_index=True, return_inverse=True
            )
            ranks = np.concatenate([rank_a, rank_b])[first_indices]
            rank_order = np.argsort(ranks)
            left, right = np.split(np.argsort(rank_order)[endpoint_indices], 2)
            root = np.arange(len(nodes))
            while (root[left] != root[right]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[left], root[right]),
                    np.minimum(root[left], root[right]),
                )
                while (root[root] != root).any():
                    root = root[root]
            nodes = nodes[rank_order].astype(np.int64)
            ranks = ranks[rank_order]
            yield pa.record_batch(
                {"node": nodes, "root": nodes[root], "root_rank": ranks[root]}
            )

    return edges.mapInArrow(
        contract_partition, "node bigint, root bigint, root_rank bigint"
    )
