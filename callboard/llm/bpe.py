"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

A short word is stored as two contiguous rows: its symbols, and the merge rank of each adjacent
pair. Each step merges the lowest-ranked pair and recomputes the two neighbouring ranks, vectorized
over all distinct words in a batch of texts. This is quadratic in word length, so long words use a
heap-based algorithm that gives the same result.

Token ids are packed into one binary value of little-endian unsigned 32-bit integers, the format
that training data loaders memory-map. ``unpack_token_ids`` converts it to an array.
"""

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.llm.batches import index_ranges, map_rows, map_slices
from callboard.llm.columns import let, text_or_empty, with_struct_fields
from callboard.llm.vocabulary import NO_MERGE, Vocabulary

SHORT_WORD_BYTES = 128
ID_BYTES = 4

# Texts are batched until they reach this many characters, so shared words are encoded only once.
_CHARS_AT_ONCE = 1 << 22
_TEXT_BATCH_SIZE = 4_096


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``tokens``, the packed token ids of the full ``text``, and ``n_tokens``.

    Added tokens, such as an end-of-text marker, are matched where they appear in the text but are
    never inserted. Rank ties merge leftmost first. A null or empty text has no tokens. Rows are
    encoded independently, so ids, duplicate rows and empty tables need no special handling.
    """

    def encode_slice(texts: list[str]) -> Iterator[tuple[bytes, int]]:
        return (
            (tokens, len(tokens) // ID_BYTES)
            for tokens in encode_texts(vocabulary, texts)
        )

    schema = "tokens binary, n_tokens bigint"
    return with_struct_fields(
        docs, map_slices(encode_slice, schema, text_or_empty(), rows=_TEXT_BATCH_SIZE)
    )


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``tokens`` into a ``decoded`` text column.

    Null tokens decode to an empty string and unknown ids are skipped. Invalid UTF-8, such as a
    sequence truncated mid-character, is replaced with U+FFFD.
    """
    tokens = F.coalesce("tokens", F.lit(b""))
    decoded = map_rows(partial(decode_tokens, vocabulary), "string", tokens)
    return with_struct_fields(rows, F.struct(decoded.alias("decoded")))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run ``decode(encode(docs))`` in a single UDF, for checking that encoding is lossless."""

    def round_trip(texts: list[str]) -> Iterator[tuple[bytes, int, str]]:
        for tokens in encode_texts(vocabulary, texts):
            yield tokens, len(tokens) // ID_BYTES, decode_tokens(vocabulary, tokens)

    schema = "tokens binary, n_tokens bigint, decoded string"
    return with_struct_fields(
        docs, map_slices(round_trip, schema, text_or_empty(), rows=_TEXT_BATCH_SIZE)
    )


def checksum_columns() -> list[Column]:
    """Return ``n_tokens`` and SHA-256 checksums of a round trip's token ids and decoded text."""
    return [
        F.col("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def unpack_token_ids(tokens: Column) -> Column:
    """Convert packed token ids to an ``array<bigint>``."""

    def unpack(packed: Column) -> Column:
        def read_id(start: Column) -> Column:
            octets = (
                F.substring(packed, start + offset, 1)
                for offset in reversed(range(ID_BYTES))
            )
            return F.conv(F.hex(F.concat(*octets)), 16, 10).cast("long")

        starts = F.sequence(F.lit(1), F.length(packed), F.lit(ID_BYTES))
        return F.when(F.length(packed) == 0, F.array()).otherwise(
            F.transform(starts, read_id)
        )

    return let(tokens, unpack)


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> Iterator[bytes]:
    """Yield the packed token ids of each text."""
    start, n_chars = 0, 0
    for end, text in enumerate(texts, 1):
        n_chars += len(text)
        if n_chars >= _CHARS_AT_ONCE or end == len(texts):
            yield from _encode_batch(vocabulary, texts[start:end])
            start, n_chars = end, 0


def decode_tokens(vocabulary: Vocabulary, tokens: bytes) -> str:
    ids = np.frombuffer(tokens, "<u4", len(tokens) // ID_BYTES)
    return vocabulary.spell(ids).decode(errors="replace")


def _encode_batch(vocabulary: Vocabulary, texts: list[str]) -> Iterator[bytes]:
    split_texts = [
        [
            (pa.array(words, pa.large_binary()), added_id)
            for words, added_id in vocabulary.split(text)
        ]
        for text in texts
    ]
    dict_array = pa.concat_arrays(
        [words for segments in split_texts for words, _ in segments]
    ).dictionary_encode()
    word_tokens = _WordTokens(vocabulary, dict_array.dictionary)
    remaining_indices = dict_array.indices.to_numpy()
    for segments in split_texts:
        packed = bytearray()
        for words, added_id in segments:
            packed += word_tokens.ids(remaining_indices[: len(words)]).tobytes()
            packed += b"" if added_id is None else added_id.to_bytes(ID_BYTES, "little")
            remaining_indices = remaining_indices[len(words) :]
        yield bytes(packed)


class _WordTokens:
    """Token ids for many words in one flat array. Each word's ids start at its byte offset."""

    def __init__(self, vocabulary: Vocabulary, words: pa.LargeBinaryArray) -> None:
        _, offsets, data = words.buffers()
        self._vocabulary = vocabulary
        self._starts = np.frombuffer(offsets, np.int64, len(words) + 1)
        self._counts = np.diff(self._starts)
        self._ids = vocabulary.byte_ids[np.frombuffer(data, np.uint8, self._starts[-1])]
        self._merge_short()
        for word in np.flatnonzero(self._counts > SHORT_WORD_BYTES)[:, None]:
            self._store(
                word, np.array([_merge_long_word(vocabulary, self.ids(word).tolist())])
            )

    def ids(self, words: np.ndarray) -> np.ndarray:
        return self._ids[index_ranges(self._starts[words], self._counts[words])]

    def _merge_short(self) -> None:
        """Apply BPE merges to all short words, longest first.

        Each step shortens every row by one symbol. A word is added to the batch when the row
        width equals its length.
        """
        get_ranks = self._vocabulary.ranks
        lengths = np.diff(self._starts)
        max_length = lengths.max(initial=1, where=lengths <= SHORT_WORD_BYTES)
        words = np.empty(0, np.int64)
        symbols = np.empty((0, max_length), np.uint32)
        ranks = symbols[:, 1:]
        for width in range(max_length, 1, -1):
            new_words = np.flatnonzero(lengths == width)
            byte_ids = self.ids(new_words).reshape(-1, width)
            words = np.append(words, new_words)
            symbols = np.vstack([symbols, byte_ids])
            ranks = np.vstack([ranks, get_ranks(byte_ids[:, :-1], byte_ids[:, 1:])])

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(words)), merge_pos]
            can_merge = min_ranks != NO_MERGE
            self._store(words[~can_merge], symbols[~can_merge])
            words = words[can_merge]
            merge_pos = merge_pos[can_merge]
            symbols = _delete_per_row(symbols[can_merge], merge_pos)
            ranks = _delete_per_row(ranks[can_merge], merge_pos)
            symbols[np.arange(len(words)), merge_pos] = self._vocabulary.merged_ids[
                min_ranks[can_merge]
            ]

            for neighbour in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((neighbour >= 0) & (neighbour < width - 2))
                cols = neighbour[rows]
                ranks[rows, cols] = get_ranks(
                    symbols[rows, cols], symbols[rows, cols + 1]
                )
        self._store(words, symbols)

    def _store(self, words: np.ndarray, symbols: np.ndarray) -> None:
        self._counts[words] = symbols.shape[1]
        self._ids[self._starts[words, None] + np.arange(symbols.shape[1])] = symbols


def _delete_per_row(rows: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``rows`` with the element at ``indices[i]`` removed from each row ``i``."""
    return np.where(
        np.arange(rows.shape[1] - 1) < indices[:, None], rows[:, :-1], rows[:, 1:]
    )


def _merge_long_word(vocabulary: Vocabulary, symbols: list[int | None]) -> list[int]:
    """Apply BPE merges to one word in O(n log n). Each merge sets its right symbol to None."""
    next_idx = list(range(1, len(symbols) + 1))
    prev_idx = list(range(-1, len(symbols)))

    def make_heap_entry(left: int) -> tuple[int, int]:
        has_pair = (
            left >= 0 and symbols[left] is not None and next_idx[left] < len(symbols)
        )
        return (
            vocabulary.rank(symbols[left], symbols[next_idx[left]])
            if has_pair
            else NO_MERGE
        ), left

    heap = sorted(map(make_heap_entry, range(len(symbols))))
    while heap[0][0] != NO_MERGE:
        rank, left = heapq.heappop(heap)
        if make_heap_entry(left) == (rank, left):
            right = next_idx[left]
            symbols[left], symbols[right] = int(vocabulary.merged_ids[rank]), None
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for changed_idx in (prev_idx[left], left):
                heapq.heappush(heap, make_heap_entry(changed_idx))
    return [symbol for symbol in symbols if symbol is not None]
