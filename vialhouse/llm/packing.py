"""Pack documents into training sequences of several context sizes, grouped into load-balanced steps.

A document first fills as many of the longest context windows as it can. The remainder is routed to the
shortest tier that fits it. Tiers are packed from longest to shortest using best fit, and unused capacity
is filled from the shorter tiers; a piece is split only when no whole piece fits. Sequences of the same
tier and similar attention cost then form a step, distributed evenly across workers (based on Yao et al.,
"Hierarchical balance packing", 2025).

Each task packs its own partition, one bounded pool at a time, which avoids text shuffles and key skew.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialhouse.llm.corpus import read_corpus, text_or_empty
from vialhouse.llm.tokens import Encoder, make_document_encoder

_PLACEMENT_COLUMNS = (
    "start",
    "length",
    "sequence_id",
    "offset",
    "context",
    "step_id",
    "worker",
)
_NUMERIC_COLUMNS = ("doc_id", "row_id", "doc_tokens", *_PLACEMENT_COLUMNS)


@dataclass(frozen=True)
class PackingConfig:
    """Context sizes and step size: each of the ``workers`` processes ``worker_tokens`` tokens per step."""

    tiers: Sequence[int] = (256, 512, 1024, 2048)
    workers: int = 8
    worker_tokens: int = 8192
    pool_tokens: int = 8_000_000

    def __post_init__(self):
        if any(tier < 1 or self.worker_tokens % tier for tier in self.tiers):
            raise ValueError("Every tier must divide worker_tokens")

    def per_step(self, tier: int) -> int:
        return self.workers * self.worker_tokens // tier


class _Piece(NamedTuple):
    length: int
    row: int
    start: int


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into sequences of at most 2048 tokens and return each piece's placement and token checksum."""
    pieces = pack_documents(read_corpus(spark, data_dir)).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "context",
        "step_id",
        "worker",
    )


def pack_documents(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    encode: Encoder | None = None,
) -> DataFrame:
    """Return one row per packed document piece, with ``token_ids`` as little-endian unsigned 32-bit integers.

    A piece covers tokens ``start`` to ``start + length`` of the ``doc_tokens`` in ``doc_id``. It is placed at
    ``offset`` in ``sequence_id``, which has size ``context`` and is assigned to ``worker`` in ``step_id``.
    All sequences and steps are full except the last of a pool, whose sequence uses the longest context.

    A null or empty text yields only the end-of-document token, and a long text is split as often as needed.
    Duplicate rows and rows with a null id are all packed; ``row_id`` distinguishes them. Other columns
    are ignored, and an empty input returns no rows. The result depends on how the input is partitioned,
    but not on the order within a partition, so a retried task produces the same pieces.
    """
    encode = encode or make_document_encoder(docs.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = None
        for pool in _tokenize_into_pools(batches, encode, config.pool_tokens):
            next_sequence_id = (
                pool["row_id"][0].as_py()
                if next_sequence_id is None
                else next_sequence_id
            )
            pieces = _pack_pool(pool, config, next_sequence_id)
            next_sequence_id = int(pieces["sequence_id"].to_numpy().max()) + 1
            yield from pa.Table.from_batches([pieces]).to_batches(2_000)

    rows = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    rows = rows.sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")
    schema = ", ".join(
        [*(f"{name} bigint" for name in _NUMERIC_COLUMNS), "token_ids binary"]
    )
    return rows.withColumn("row_id", F.monotonically_increasing_id()).mapInArrow(
        pack_partition, schema
    )


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence with its padded ``token_ids`` and the piece ``lengths`` for the attention mask."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    ).alias("pieces")
    padding = F.lit(pad_id.to_bytes(4, "little"))
    concatenated_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = pieces.groupBy("step_id", "worker", "sequence_id", "context").agg(
        sorted_pieces
    )
    padded_ids = F.rpad(concatenated_ids, (4 * F.col("context")).cast("int"), padding)
    return sequences.withColumns(
        {"lengths": F.col("pieces.length"), "token_ids": padded_ids}
    ).drop("pieces")


def _tokenize_into_pools(
    batches: Iterator[pa.RecordBatch], encode: Encoder, pool_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Replace each row's text with token ``ids``, yielding a pool whenever the buffer reaches ``pool_tokens``."""
    buffered, remaining_capacity = [], pool_tokens
    for batch in batches:
        row_keys = batch.drop_columns("text")
        for ids in encode(batch["text"]):
            rows = row_keys[: len(ids)].append_column("ids", ids)
            row_keys = row_keys[len(ids) :]
            while len(rows):
                cumulative_tokens = np.cumsum(rows["ids"].value_lengths().to_numpy())
                num_rows = min(
                    int(np.searchsorted(cumulative_tokens, remaining_capacity)) + 1,
                    len(rows),
                )
                buffered.append(rows[:num_rows])
                rows = rows[num_rows:]
                remaining_capacity = (
                    remaining_capacity - cumulative_tokens[num_rows - 1]
                )
                if remaining_capacity <= 0:
                    yield pa.concat_batches(buffered)
                    buffered, remaining_capacity = [], pool_tokens
    if buffered:
        yield pa.concat_batches(buffered)


def _pack_pool(
    pool: pa.RecordBatch, config: PackingConfig, first_sequence_id: int
) -> pa.RecordBatch:
    """Pack a pool and return its pieces in document order, which allows zero-copy slicing of the token ids."""
    lengths = pool["ids"].value_lengths().to_numpy().astype(np.int64)
    row_indices, *placement = np.array(
        sorted(_assign_placements(lengths.tolist(), config, first_sequence_id)),
        np.int64,
    ).T
    offsets = np.concatenate([[0], 4 * np.cumsum(placement[1])]).astype(np.int32)
    ids = pool["ids"].flatten().to_numpy().astype("<u4", copy=False)
    token_ids = pa.Array.from_buffers(
        pa.binary(), len(row_indices), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )
    columns = [
        pool["doc_id"].take(row_indices),
        pool["row_id"].take(row_indices),
        lengths[row_indices],
        *placement,
        token_ids,
    ]
    return pa.record_batch(columns, [*_NUMERIC_COLUMNS, "token_ids"])


def _assign_placements(
    lengths: Sequence[int], config: PackingConfig, sequence_id: int
) -> Iterator[tuple[int, ...]]:
    """Yield each piece's row index and ``_PLACEMENT_COLUMNS`` values.

    A step takes the id of its first sequence, and its sequences are assigned to workers in zigzag order.
    """
    for context, sequences in _fill_tiers(lengths, config).items():
        sequences.sort(key=lambda pieces: -sum(piece.length**2 for piece in pieces))
        for index, pieces in enumerate(sequences):
            index_in_step = index % config.per_step(context)
            round_index, slot = divmod(index_in_step, config.workers)
            worker = config.workers - 1 - slot if round_index % 2 else slot
            offset = 0
            for length, row, start in pieces:
                yield row, start, length, sequence_id, offset, context, sequence_id - index_in_step, worker
                offset += length
            sequence_id += 1


def _fill_tiers(
    lengths: Sequence[int], config: PackingConfig
) -> dict[int, list[list[_Piece]]]:
    """Build the sequences for each context size. A tier also takes pieces from shorter tiers to fill its last step."""
    tiers = sorted(set(config.tiers), reverse=True)
    max_tier = tiers[0]
    packed = {tier: [] for tier in tiers}
    pending = []
    for row, length in enumerate(lengths):
        remainder = length % max_tier
        packed[max_tier] += [
            [_Piece(max_tier, row, start)]
            for start in range(0, length - remainder, max_tier)
        ]
        if remainder:
            pending.append(_Piece(remainder, row, length - remainder))
    pending.sort()
    for tier, next_tier in zip(tiers, [*tiers[1:], 0]):
        while pending and (
            pending[-1].length > next_tier or len(packed[tier]) % config.per_step(tier)
        ):
            pieces, remaining_capacity = [], tier
            while remaining_capacity and pending:
                pieces.append(_take_best_fit(pending, remaining_capacity))
                remaining_capacity -= pieces[-1].length
            packed[max_tier if remaining_capacity else tier].append(pieces)
    return packed


def _take_best_fit(pending: list[_Piece], capacity: int) -> _Piece:
    """Pop the longest pending piece that fits. If none fits, split ``capacity`` tokens off the front of the shortest."""
    num_fitting = bisect_left(pending, (capacity + 1,))
    if num_fitting:
        return pending.pop(num_fitting - 1)
    length, row, start = pending.pop(0)
    insort(pending, _Piece(length - capacity, row, start + capacity))
    return _Piece(capacity, row, start)
