"""Remove marked spans from documents and record their offsets in the original text."""

from collections.abc import Callable, Iterable, Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.llm.batches import map_rows
from callboard.llm.columns import keyed_rows, let, with_struct_fields

Span = tuple[int, int]


def remove_spans(
    docs: DataFrame, marks: DataFrame, to_spans: Callable[[str, list], list[Span]]
) -> DataFrame:
    """Remove the spans ``to_spans(text, marks)`` from each ``text`` and list them in ``removed``.

    ``marks`` has at most one row per ``doc``. Unmarked texts are never sent to Python workers.
    """

    def remove_from_text(
        text: str | None, doc_marks: list | None
    ) -> tuple[str | None, list[Span]]:
        if doc_marks is None:
            return None, []
        spans = merge_spans(to_spans(text, doc_marks))
        bounds = [0, *chain.from_iterable(spans), len(text)]
        return (
            "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
            spans,
        )

    marked_text = F.when(F.col("marks").isNotNull(), F.col("row.text"))
    result_schema = "text string, removed array<struct<start: int, end: int>>"
    fields = let(
        map_rows(remove_from_text, result_schema, marked_text, "marks"),
        lambda result: result.withField(
            "text", F.coalesce(result["text"], F.col("row.text"))
        ),
    )
    return with_struct_fields(
        keyed_rows(docs).join(marks, "doc", "left"), fields, packed_in="row"
    )


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def span_with_separator(text: str, spans: Sequence[Span], first: int, end: int) -> Span:
    """Return the span covering ``spans[first:end]`` plus the whitespace on one side.

    The side with more newlines is left out, to preserve the surrounding line and paragraph breaks.
    At the start or end of the text, the whitespace on both sides is included.
    """
    start, stop = spans[first][0], spans[end - 1][1]
    prev_end = spans[first - 1][1] if first else 0
    next_start = spans[end][0] if end < len(spans) else len(text)
    if first == 0 or end == len(spans):
        return prev_end, next_start
    if text.count("\n", stop, next_start) > text.count("\n", prev_end, start):
        return prev_end, stop
    return start, next_start
