"""Tokenize documents using a tokenizer file in the ``tokenizers`` library format."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

_SLICE_BYTES = 6 << 20
_MAX_CACHE_BYTES = 28 << 20
_WORDS_PER_CALL = 2_000
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# Takes non-null texts and yields their token ID lists, one size-bounded slice at a time.
Encoder = Callable[[pa.Array], Iterator[pa.ListArray]]


def make_document_encoder(
    spark: SparkSession,
    tokenizer_file: str | None = None,
    end_token_id: int = END_OF_DOCUMENT_ID,
) -> Encoder:
    """Create an executor-side encoder that appends ``end_token_id`` to each text as its only special token.

    The file defaults to ``DEFAULT_TOKENIZER`` in the ``TOKENIZER_DIR`` directory. It is read on the
    driver and broadcast, so executors do not need a local copy.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )

    def encode(texts: pa.Array) -> Iterator[pa.ListArray]:
        # Python workers reuse broadcast values across tasks, so the word cache is reused too.
        if "vocabulary" not in broadcast_state.value:
            broadcast_state.value["vocabulary"] = _CachingTokenizer(
                broadcast_state.value["definition"]
            )
        for text_slice in _iter_slices(texts):
            token_ids, offsets = broadcast_state.value["vocabulary"].encode(text_slice)
            pa.default_memory_pool().release_unused()
            terminated_ids = np.insert(token_ids, offsets[1:], end_token_id)
            yield pa.ListArray.from_arrays(
                offsets + np.arange(len(offsets)), terminated_ids, _TOKEN_IDS_TYPE
            )

    return encode


def count_tokens(text: Column, encode: Encoder) -> Column:
    """Count the tokens in a non-null text, including the end-of-document token."""

    @F.arrow_udf("bigint")
    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        lengths = pa.chunked_array(
            [token_ids.value_lengths() for token_ids in encode(texts)], pa.int32()
        )
        return lengths.combine_chunks().cast(pa.int64())

    return count_batch_tokens(text)


class _CachingTokenizer:
    """Cache token IDs per word when the tokenizer discards whitespace, which makes words independent."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe_text = " It's one  small\ttest, of the\r\n\x0b\x0c12 3 . . spaces \n"
        self._by_word = (
            self._encoding(probe_text).ids == self._encoding(probe_text.split()).ids
        )
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all texts and the offsets of the text boundaries."""
        if not self._by_word:
            token_ids = pa.array(
                [
                    np.array(self._encoding(text.as_py()).ids, np.uint32)
                    for text in texts
                ],
                _TOKEN_IDS_TYPE,
            )
            return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded_words = word_lists.values.dictionary_encode()
        token_ids = self._ids_of(encoded_words.dictionary).take(encoded_words.indices)
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[word_lists.offsets.to_numpy()],
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return each word's token IDs. The lookup set is built from the input, as it is smaller than the cache."""
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_word_list = new_words.to_numpy(zero_copy_only=False).tolist()
        new_id_batches = (
            self._tokenize(new_word_list[start : start + _WORDS_PER_CALL])
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        token_ids = pa.concat_arrays([self._ids, *new_id_batches])
        if self._words.nbytes + new_words.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words]),
                token_ids,
            )
        return token_ids.take(cache_indices)

    def _tokenize(self, words: list[str]) -> pa.ListArray:
        encoding = self._encoding(words)
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(
            offsets, np.array(encoding.ids, np.uint32), _TOKEN_IDS_TYPE
        )

    def _encoding(self, text: str | list[str]):
        return self._tokenizer.encode(
            text, is_pretokenized=isinstance(text, list), add_special_tokens=False
        )


def _iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    byte_lengths = pc.binary_length(texts).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(byte_lengths) - byte_lengths) // _SLICE_BYTES, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]
