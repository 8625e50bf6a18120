"""Near-duplicate document clustering: Order MinHash generates candidates and banded alignment verifies them.

1. Exact duplicates are collapsed into one node. Nodes are bucketed by their LSH keys.
2. Each node is aligned with the most central node across its buckets, falling back to that of each bucket.
   This resolves a group of close duplicates in linear time, regardless of its size.
3. A bucket with more than two nodes that still spans several clusters is unresolved. To avoid an all-pairs
   comparison, a prefix filter with no false negatives selects the pairs that still need to be aligned.
4. The clusters (duplicate classes) are the connected components of the verified edges.
"""

from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vialhouse.llm.corpus import (
    NULL_ID_SENTINEL,
    unnest_input_row,
    doc_order_key,
    nest_input_row,
    read_corpus,
    text_or_empty,
)
from vialhouse.llm.order_minhash import (
    are_similar,
    permutations,
    shingle_sequence,
    sketch,
)
from vialhouse.operators.components import connected_components
from vialhouse.sources.inputs import ensure_min_parallelism
from vialhouse.sources.scratch import frees_scratch, materialize

# More label propagation steps leave fewer pairs for the prefix filter. They never change the clusters.
_LABEL_STEPS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair at the threshold shares no LSH key with a probability of about ``(1 - threshold**minima) ** keys``,
    which is 3 in 100,000 by default.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    minima: int = 4
    keys: int = 20
    seed: int = 0


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document in the corpus to a cluster of exact and near duplicates."""
    return near_duplicate_classes(
        ensure_min_parallelism(read_corpus(spark, data_dir), "doc_id")
    )


@frees_scratch
def near_duplicate_classes(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` with its cluster's minimum id (``class_id``) and row count (``class_size``).

    Clustering is transitive: a chain of near duplicates forms one cluster. Null, empty and blank texts
    form one cluster, and a text shorter than a shingle matches only the same words. Texts are never
    truncated. Duplicate rows are each counted. A cluster in which no row has an id has a null
    ``class_id``. Other columns are ignored, and an empty input returns no rows.
    """
    rows = docs.select("doc_id", _text_digest().alias("digest")).join(
        _cluster_duplicates(docs, likeness), "digest"
    )
    return rows.select(
        "doc_id",
        F.nullif(F.col("keeper.doc"), F.lit(NULL_ID_SENTINEL)).alias("class_id"),
        "class_size",
    )


@frees_scratch
def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to one row per cluster, keeping the row with the smallest ``doc_id`` and all its columns.

    Null ids sort last, and ties are broken by a hash of the text. Among rows with the same id and
    text, an arbitrary one is kept. See ``near_duplicate_classes`` for edge cases.
    """
    representatives = (
        _cluster_duplicates(docs, likeness)
        .filter(F.col("digest") == F.col("keeper.digest"))
        .select("keeper.*")
    )
    rows = nest_input_row(
        docs, doc=doc_order_key(), digest=_text_digest()
    ).dropDuplicates(["doc", "digest"])
    return unnest_input_row(rows.join(representatives, ["doc", "digest"], "left_semi"))


def _text_digest() -> Column:
    return F.unhex(F.md5(text_or_empty()))


def _cluster_duplicates(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each distinct text's ``digest`` with its cluster's representative (``keeper``) and ``class_size``."""
    nodes = materialize(
        docs.select(
            doc_order_key().alias("doc"),
            _text_digest().alias("digest"),
            _lsh_keys(text_or_empty(), likeness).alias("keys"),
        )
        .groupBy("digest", "keys")
        .agg(F.min("doc").alias("doc"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = materialize(_bucket_members(nodes))
    candidates = nodes.select("node", "doc", "digest").join(
        members.select("node").distinct(), "node"
    )
    texts = docs.select(
        doc_order_key().alias("doc"),
        _text_digest().alias("digest"),
        text_or_empty().alias("text"),
    )
    texts = materialize(
        texts.join(candidates, ["doc", "digest"]).select("node", "text").distinct()
    )

    pivot_pairs = materialize(_generate_pivot_pairs(members))
    pivot_edges = materialize(
        _verify_pairs(pivot_pairs.filter("is_due"), texts, likeness)
    )
    fallback_pairs = pivot_pairs.filter(~F.col("is_due")).join(
        pivot_edges, "a", "left_anti"
    )
    pivot_edges = pivot_edges.unionByName(
        materialize(_verify_pairs(fallback_pairs, texts, likeness))
    )
    unresolved_texts = texts.join(_label_unresolved_nodes(members, pivot_edges), "node")
    prefix_edges = _verify_pairs(
        _generate_prefix_pairs(unresolved_texts, likeness), texts, likeness
    )
    edges = materialize(pivot_edges.select("a", "b").unionByName(prefix_edges))

    connected_nodes = edges.select(
        F.explode(F.array("a", "b")).alias("node")
    ).distinct()
    components = connected_components(connected_nodes, edges).select(
        "node", "component"
    )
    nodes = nodes.drop("keys").join(components, "node", "left")
    nodes = materialize(nodes.withColumn("component", F.coalesce("component", "node")))
    clusters = nodes.groupBy("component").agg(
        F.min(F.struct("doc", "digest")).alias("keeper"),
        F.sum("copies").alias("class_size"),
    )
    return materialize(
        nodes.join(materialize(clusters), "component").select(
            "digest", "keeper", "class_size"
        )
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``key``, ``node`` and bucket ``size`` for LSH buckets with more than one node."""
    members = nodes.select("node", F.explode("keys").alias("key"))
    bucket_sizes = (
        members.groupBy("key").agg(F.count("*").alias("size")).filter(F.col("size") > 1)
    )
    return members.join(materialize(bucket_sizes), "key")


def _generate_pivot_pairs(members: DataFrame) -> DataFrame:
    """Return candidate pairs of a node ``a`` and a pivot ``b`` with its ``pull``, at most one per key of ``a``.

    ``pull`` is a centrality score: the total size of a node's buckets, which is highest for the text
    that the others were copied from. A bucket's pivot is its most central node. ``is_due`` marks pairs to
    verify first: ``b`` is the most central pivot of ``a``, or the pair is an entire bucket, which later stages
    skip. The rest are fallbacks if they come from several buckets, and are otherwise left to the prefix filter.
    """
    centrality = members.withColumn(
        "pull", F.sum("size").over(Window.partitionBy("node"))
    )
    pivots = centrality.groupBy("key").agg(
        F.max(F.struct("pull", F.col("node").alias("b"))).alias("pivot")
    )
    pairs = members.join(materialize(pivots), "key").groupBy("node", "pivot")
    pairs = pairs.agg(F.min("size").alias("size"), F.count("*").alias("buckets"))
    is_primary = (F.col("size") == 2) | (
        F.col("pivot") == F.max("pivot").over(Window.partitionBy("node"))
    )
    pairs = pairs.withColumn("is_due", is_primary).filter(
        "node != pivot.b AND (is_due OR buckets > 1)"
    )
    return pairs.select(F.col("node").alias("a"), "pivot.*", "is_due")


def _label_unresolved_nodes(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes of unresolved buckets, each with a ``label`` shared only within its cluster.

    The label is the node reached by following the edge to the most central pivot for a few hops.
    """
    parents = materialize(
        edges.groupBy("a").agg(F.max(F.struct("pull", "b"))["b"].alias("b"))
    )
    labels = parents.toDF("node", "label")
    for _ in range(_LABEL_STEPS - 1):
        labels = labels.join(parents.toDF("label", "next"), "label", "left")
        labels = labels.select("node", F.coalesce("next", "label").alias("label"))
    labelled_members = members.filter(F.col("size") > 2).join(labels, "node", "left")
    labelled_members = materialize(
        labelled_members.select(
            "key", "node", F.coalesce("label", "node").alias("label")
        )
    )
    buckets = labelled_members.groupBy("key").agg(
        (F.min("label") < F.max("label")).alias("is_open")
    )
    return (
        labelled_members.join(materialize(buckets.filter("is_open")), "key")
        .select("node", "label")
        .distinct()
    )


def _generate_prefix_pairs(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return candidate pairs ``a``, ``b`` with different labels, using a prefix filter with no false negatives.

    With shingles ordered from rare to common, the first one that two similar texts share must leave a
    long enough suffix in both to reach the required overlap (Xiao et al., "Efficient similarity joins for near
    duplicate detection", 2008). Widely quoted passages fall outside the prefix, and the nodes of a
    shingle's largest cluster are never paired with each other. Shingles that occur in exactly the same
    nodes, as adjacent ones usually do, share the join key ``team`` and are joined only once.
    """
    overlap_ratio = likeness.threshold / (1 + likeness.threshold) - 1e-9
    texts = materialize(
        texts.select(
            "node", "label", _shingles(F.col("text"), likeness).alias("shingles")
        )
    )
    shingles = texts.select("node", F.explode("shingles").alias("shingle"))
    shared_shingles = materialize(
        shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    cluster_sizes = materialize(
        texts.groupBy("label").agg(F.count("*").alias("class_size"))
    )
    node_stats = texts.select("node", "label", F.size("shingles").alias("length")).join(
        cluster_sizes, "label"
    )
    # ``room`` is the maximum length of the other text at which this suffix can still reach the required overlap.
    prefixes = materialize(
        shingles.join(shared_shingles, "shingle")
        .select("node", "shingle", F.row_number().over(frequency_window).alias("rest"))
        .join(node_stats, "node")
        .withColumn("room", F.floor(F.col("rest") / overlap_ratio) - F.col("length"))
        .filter(F.col("room") >= F.floor(likeness.threshold * F.col("length")))
    )
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.max(F.struct("class_size", "label"))["label"].alias("largest"),
        F.bit_xor(F.xxhash64("node")).alias("team"),
        F.min("length").alias("least_length"),
        F.max("room").alias("most_room"),
        (F.min("label") < F.max("label")).alias("is_mixed"),
    )
    prefixes = materialize(
        prefixes.join(materialize(shingle_stats.filter("is_mixed")), "shingle")
        .filter(
            (F.col("room") >= F.col("least_length"))
            & (F.col("length") <= F.col("most_room"))
        )
        .groupBy(
            "team",
            "node",
            "label",
            "length",
            (F.col("label") != F.col("largest")).alias("outside"),
        )
        .agg(F.max("room").alias("room"))
    )
    is_candidate = F.expr(
        "x.label != y.label AND x.length <= y.room AND y.length <= x.room"
    )
    pairs = (
        prefixes.filter("outside")
        .alias("x")
        .join(prefixes.alias("y"), "team")
        .filter(is_candidate)
    )
    return pairs.select(
        F.least("x.node", "y.node").alias("a"),
        F.greatest("x.node", "y.node").alias("b"),
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep the ``pairs`` of nodes ``a`` and ``b`` whose full-text alignment meets the similarity threshold."""

    @F.arrow_udf("boolean")
    def is_similar_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        get_shingles = lru_cache(4)(
            lambda text: shingle_sequence(text, likeness.shingle_words)
        )
        sequences = (
            (get_shingles(a.as_py()), get_shingles(b.as_py()))
            for a, b in zip(left, right)
        )
        results = (are_similar(a, b, likeness.threshold) for a, b in sequences)
        return pa.array(results, pa.bool_())

    text_pairs = pairs.join(texts.toDF("a", "text_a"), "a").join(
        texts.toDF("b", "text_b"), "b"
    )
    return text_pairs.filter(
        is_similar_udf.asNondeterministic()("text_a", "text_b")
    ).select(*pairs.columns)


def _lsh_keys(text: Column, likeness: SimilarityConfig) -> Column:
    multipliers = permutations(likeness.keys, likeness.seed)

    @F.arrow_udf("array<bigint>")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        sequences = (
            shingle_sequence(text.as_py(), likeness.shingle_words) for text in texts
        )
        keys = [
            sketch(shingles, multipliers, likeness.minima) for shingles in sequences
        ]
        return pa.array(keys, pa.list_(pa.int64()))

    return sketch_udf(text)


def _shingles(text: Column, likeness: SimilarityConfig) -> Column:
    @F.arrow_udf("array<bigint>")
    def shingle_udf(texts: pa.Array) -> pa.Array:
        hashes = [
            shingle_sequence(text.as_py(), likeness.shingle_words).view("int64")
            for text in texts
        ]
        return pa.array(hashes, pa.list_(pa.int64()))

    return shingle_udf(text)
