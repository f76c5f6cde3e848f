"""Line-level deduplication: remove blocks of lines that also appear in earlier documents.

Two documents form a candidate pair if they share a rare line. Each rare line pairs a document with
every earlier one that contains it; since there are few of those, the number of pairs is linear in
the number of lines, not quadratic. Each pair is aligned by patience diff on all its shared rare
lines, and the aligned lines are removed from the later document. A frequent line is treated as a
duplicate without alignment and kept only in the first document that contains it, unless it is a
single short word, which may recur by chance.
"""

import re
from collections import defaultdict
from functools import partial

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callboard.llm.batches import map_rows
from callboard.llm.columns import document_key, text_or_empty
from callboard.llm.cutting import Span, remove_spans, merge_spans, span_with_separator
from callboard.llm.groups import materialize_sharded, with_group_aggregates
from callboard.llm.patience import align
from callboard.workspace import materialize

_UNITS_SCHEMA = "array<struct<digest: binary, places: array<int>, whole: boolean>>"
_LINE_PATTERN = re.compile(r"[^\n]+")


def remove_common_blocks(
    docs: DataFrame, *, rare_holders: int = 32, min_block_chars: int = 20
) -> DataFrame:
    """Remove duplicate blocks from the ``text`` of later documents, and add ``removed``.

    ``removed`` lists the removed spans as ``start`` and exclusive ``end``, in code points of the
    original text. Lines are compared exactly after stripping whitespace, and blank lines are
    ignored. A line is rare if at most ``rare_holders`` rows contain it. A block (a run of adjacent
    duplicate lines) is kept if it has fewer than ``min_block_chars`` characters, e.g. "Yes.". This
    exemption does not apply to whole-document duplicates or to frequent lines of two or more words.
    A rare line is also kept if it was reordered so that no alignment matches it. The first document
    that contains a line keeps all its occurrences.

    Documents are ordered by ``doc_id``, nulls last, with ties broken by a hash of the text. Rows
    with the same id and text count as one document and get the same result. Null, empty and blank
    texts are unchanged, and a whole-document duplicate becomes empty. No rows are added or dropped.
    """
    hashes = map_rows(
        partial(_hash_lines, min_block_chars=min_block_chars),
        _UNITS_SCHEMA,
        text_or_empty(),
    )
    lines = materialize_sharded(
        docs.select(document_key().alias("doc"), F.inline(hashes))
    )
    shared_lines = materialize(
        with_group_aggregates(
            lines,
            ["digest"],
            having="holders > 1",
            holders=F.count("*"),
            origin=F.min("doc"),
        )
    )
    is_rare_line = (F.col("holders") <= rare_holders) & ~F.col("whole")
    duplicates = shared_lines.filter(~is_rare_line & (F.col("doc") != F.col("origin")))
    kind = F.when(F.col("whole"), "whole").otherwise("widespread")
    matches = (
        _aligned_lines(shared_lines.filter(is_rare_line))
        .withColumn("kind", F.lit("aligned"))
        .unionByName(
            duplicates.select(
                "doc", F.explode("places").alias("place"), kind.alias("kind")
            )
        )
    )
    marks = matches.groupBy("doc").agg(
        F.collect_set(F.struct("place", "kind")).alias("marks")
    )
    return remove_spans(
        docs, marks, partial(_spans_to_remove, min_block_chars=min_block_chars)
    )


def _aligned_lines(rare_lines: DataFrame) -> DataFrame:
    """Return ``doc`` and ``place`` for each line that aligns with one in an earlier document."""
    occurrences = F.collect_list(F.struct("doc", "places")).over(
        Window.partitionBy("digest")
    )
    candidate_pairs = (
        rare_lines.select("doc", "places", occurrences.alias("partners"))
        .select("doc", "places", F.explode("partners").alias("partner"))
        .filter("partner.doc < doc")
        .groupBy("doc", F.col("partner.doc").alias("earlier"))
        .agg(F.collect_set(F.array("partner.places", "places")).alias("common"))
    )
    aligned_positions = map_rows(_align_pair, "array<int>", "common")
    return candidate_pairs.select("doc", F.explode(aligned_positions).alias("place"))


def _align_pair(common: list[list[list[int]]]) -> list[int]:
    """Return the positions of the aligned lines in the later document.

    ``common`` holds each shared line's positions in the earlier and the later document.
    """
    earlier, later = (
        sorted(
            (pos, line_id)
            for line_id, positions in enumerate(side)
            for pos in positions
        )
        for side in zip(*common)
    )
    matches = align(
        [line_id for _, line_id in earlier], [line_id for _, line_id in later]
    )
    return [later[i][0] for _, i in matches]


def _hash_lines(text: str, min_block_chars: int) -> list[tuple[bytes, list[int], bool]]:
    """Return the digest of each distinct line with its positions among the non-blank lines.

    A text too short to be removed as a block also gets a whole-document digest, flagged ``True``,
    so that its duplicates are still detected.
    """
    lines = list(filter(None, map(str.strip, text.split("\n"))))
    positions_by_digest = defaultdict(list)
    for pos, line in enumerate(lines):
        positions_by_digest[xxhash.xxh3_128_digest(line.encode())].append(pos)
    hashes = [
        (digest, positions, False) for digest, positions in positions_by_digest.items()
    ]
    if 0 < sum(map(len, lines)) < min_block_chars:
        # The trailing newline keeps a one-line document's digest distinct from that of its line.
        full_text = "\n".join(lines) + "\n"
        hashes.append(
            (xxhash.xxh3_128_digest(full_text.encode()), list(range(len(lines))), True)
        )
    return hashes


def _spans_to_remove(text: str, marks: list[dict], min_block_chars: int) -> list[Span]:
    line_spans = [
        line.span() for line in _LINE_PATTERN.finditer(text) if not line[0].isspace()
    ]

    def is_always_removed(place: int, kind: str) -> bool:
        start, stop = line_spans[place]
        return kind == "whole" or (
            kind == "widespread" and len(text[start:stop].split()) > 1
        )

    blocks = [
        (first, end)
        for first, end in merge_spans(
            (mark["place"], mark["place"] + 1) for mark in marks
        )
        if sum(stop - start for start, stop in line_spans[first:end]) >= min_block_chars
    ]
    blocks += [
        (mark["place"], mark["place"] + 1)
        for mark in marks
        if is_always_removed(**mark)
    ]
    return [
        span_with_separator(text, line_spans, first, end)
        for first, end in merge_spans(blocks)
    ]
