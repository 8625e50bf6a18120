"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its output is
written to Parquet and read back by the next stage, so losing an executor never recomputes earlier stages.
Every stage except the last preserves its input columns, including any extra ones. Empty input produces
empty output, and no stage truncates long texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.llm.corpus import (
    unnest_input_row,
    nest_input_row,
    read_corpus,
    text_or_empty,
)
from vialhouse.llm.line_dedup import delete_repeated_runs
from vialhouse.llm.mixing import map_source_to_domain, mix_documents
from vialhouse.llm.near_duplicates import drop_near_duplicates
from vialhouse.llm.packing import pack_documents
from vialhouse.llm.quality_ranker import drop_low_quality, is_held_out
from vialhouse.llm.tokens import make_document_encoder, count_tokens
from vialhouse.operators.rows import fingerprint
from vialhouse.sources.scratch import frees_scratch, materialize
from vialhouse.sources.tables import Warehouse


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table.

    Null text is scored as empty. Identical texts are all kept or all dropped, regardless of their ids.
    """
    return drop_low_quality(
        docs, read_corpus(spark, sf_dir, "labels").filter(~is_held_out())
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated runs of lines, and drop documents left blank as a result.

    ``n_chars`` is recomputed. Null text is kept as an empty string. Duplicate rows get the same edits.
    """
    nested = nest_input_row(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    # Clear the nested copy of the text to avoid shuffling it twice.
    cleaned = delete_repeated_runs(
        nested.withColumn("row", F.col("row").withField("text", F.lit("")))
    )
    is_emptied = (F.col("n_deleted_lines") > 0) & ~F.col("text").rlike(r"\S")
    return unnest_input_row(
        cleaned.filter(~is_emptied), text=F.col("text"), n_chars=F.col("n_chars")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null and empty texts form one cluster. Duplicate rows collapse to one, and null ids sort last.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the input token count using the default weights, and repartition by the seeded sort key.

    Each document appears zero to three times. Null languages and sources form their own groups,
    null text counts as one token, and rows with the same id are sampled together.
    """
    hierarchy = {
        "domain": map_source_to_domain("source"),
        "lang": F.col("lang"),
        "source": F.col("source"),
    }
    nested = nest_input_row(docs, doc_id=F.col("doc_id"), **hierarchy)
    sampled = mix_documents(
        nested, count_tokens(text_or_empty("row.text"), make_document_encoder(spark))
    )
    return unnest_input_row(
        sampled.select("row", "epoch_order").hint("rebalance", "epoch_order")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return the packed sequence segments with their token ids.

    Null or empty text produces only the end-of-document token.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table.

    A stage's input and intermediate results are freed as soon as its output is written. If ``warehouse_dir``
    is set, each output is saved there as a table named after its stage, and a rerun on the same input
    files resumes after the last completed stage. Use a new directory after changing a stage.
    """
    warehouse = Warehouse(spark, warehouse_dir) if warehouse_dir else None
    input_fingerprint = _input_fingerprint(spark, sf_dir) if warehouse else None

    @frees_scratch
    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_corpus(spark, sf_dir)
        name, stage = STAGES[n_stages - 1]
        if warehouse and warehouse.table(name).tag() == input_fingerprint:
            return warehouse.table(name).read()
        result = stage(spark, run_stages(n_stages - 1), sf_dir)
        return (
            warehouse.table(name).replace(result, input_fingerprint)
            if warehouse
            else materialize(result)
        )

    return run_stages(len(STAGES))


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Return a fingerprint that changes when an input file is added, removed or rewritten. Reads only metadata."""
    metadata_cols = [
        f"_metadata.{field}"
        for field in ("file_path", "file_size", "file_modification_time")
    ]
    documents, labels = (
        read_corpus(spark, sf_dir, name).select(*metadata_cols)
        for name in ("documents", "labels")
    )
    return fingerprint(documents.union(labels).distinct())
