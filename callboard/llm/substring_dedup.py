"""Deduplicate substrings by hashing lines or paragraphs.

Text units are normalised, hashed and grouped by digest across the corpus. The earliest occurrence
is kept and all others are removed.

A passage pasted into the middle of a line shares no complete line with its source. To detect it,
word windows selected by content alone are also used as units (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). The same windows are selected in every copy of a long passage.
"""

import re
import unicodedata
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain, pairwise

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.llm.batches import map_rows
from callboard.llm.columns import document_key, text_or_empty
from callboard.llm.cutting import Span, remove_spans, merge_spans, span_with_separator
from callboard.llm.groups import materialize_sharded, with_group_aggregates

UNIT_BREAKS = {"line": re.compile(r"\n"), "paragraph": re.compile(r"\n\s*\n")}

_UNITS_SCHEMA = "array<struct<digest: bigint, first: int, end: int>>"
_WORD_PATTERN = re.compile(r"\S+")
_WINDOW_BATCH_SIZE = 1 << 16


def remove_repeated_substrings(
    docs: DataFrame,
    *,
    unit: str = "line",
    window_words: int | None = 26,
    min_words: int = 1,
    rank: Column | None = None,
) -> DataFrame:
    """Remove all but the earliest occurrence of each unit from ``text``, and add ``removed``.

    ``removed`` lists the removed spans as ``start`` and exclusive ``end``, in code points of the
    original text. Units are compared by 64-bit digest after NFC normalisation, case folding and
    whitespace collapsing. Occurrences are ordered by ``rank`` if given, then ``doc_id``, then
    position, so duplicates within a document are also removed. A run of adjacent duplicate units
    is kept if it has fewer than ``min_words`` words.

    A repeated passage of at least ``2 * window_words - 1`` words is removed regardless of position,
    leaving fewer than ``window_words`` words at either end. Set ``window_words`` to None to match
    only whole lines or paragraphs.

    Null, empty and blank texts are unchanged, and a fully duplicated text becomes empty. Null ids
    sort last, and texts sharing an id are ordered by hash. Rows with the same id and text count as
    one document and get the same result. No rows are added or dropped.
    """
    find_units = partial(
        _hash_units, breaks=UNIT_BREAKS[unit], window_words=window_words
    )
    units_col = map_rows(find_units, _UNITS_SCHEMA, text_or_empty())
    rank_cols = [] if rank is None else [rank.alias("rank")]
    units = materialize_sharded(
        docs.select(*rank_cols, document_key().alias("doc"), F.inline(units_col))
    )

    sort_key = F.struct(*(["rank"] if rank_cols else []), "doc.*", "first")
    duplicates = with_group_aggregates(
        units,
        ["digest"],
        having="occurrences > 1",
        occurrences=F.count("*"),
        earliest=F.min(sort_key),
    ).filter(sort_key != F.col("earliest"))
    duplicate_ranges = duplicates.groupBy("doc").agg(
        F.collect_set(F.array("first", "end")).alias("marks")
    )
    return remove_spans(
        docs, duplicate_ranges, partial(_spans_to_remove, min_words=min_words)
    )


def _hash_units(
    text: str, breaks: re.Pattern, window_words: int | None
) -> list[tuple[int, int, int]]:
    """Return the digest, start word index and exclusive end word index of each unit."""
    normalised = unicodedata.normalize("NFC", text).casefold()
    segments = [segment.split() for segment in breaks.split(normalised)]
    bounds = list(accumulate(map(len, segments), initial=0))
    words = chain.from_iterable(segments)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, words)), "<u8", bounds[-1]
    )
    ranges = {(start, end) for start, end in pairwise(bounds) if start < end}
    if window_words:
        ranges.update(
            (start, start + window_words) for start in _winnow(hashes, window_words)
        )
    return [
        (xxhash.xxh3_64_intdigest(hashes[a:b]) - (1 << 63), a, b)
        for a, b in sorted(ranges)
    ]


def _winnow(hashes: np.ndarray, width: int) -> Iterator[int]:
    """Yield the start of the window with the minimum hash sum in each run of ``width`` windows."""
    prefix_sums = np.cumulative_sum(hashes, include_initial=True)
    window_hashes = prefix_sums[width:] - prefix_sums[:-width]
    for offset in range(0, len(window_hashes) - width + 1, _WINDOW_BATCH_SIZE):
        runs = sliding_window_view(
            window_hashes[offset : offset + _WINDOW_BATCH_SIZE + width - 1], width
        )
        yield from set(
            (runs.argmin(axis=1) + np.arange(offset, offset + len(runs))).tolist()
        )


def _spans_to_remove(text: str, word_ranges: list[Span], min_words: int) -> list[Span]:
    word_spans = [match.span() for match in _WORD_PATTERN.finditer(text)]
    merged_ranges = [
        (start, end)
        for start, end in merge_spans(word_ranges)
        if end - start >= min_words
    ]
    return [
        span_with_separator(text, word_spans, start, end)
        for start, end in merged_ranges
    ]
