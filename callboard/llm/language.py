"""Language identification using rank-order n-gram profiles.

A profile lists the top character n-grams of a text or language by descending frequency. A text is
assigned the language whose profile has the smallest out-of-place distance to its own (Cavnar and
Trenkle, "N-gram-based text categorization", 1994). N-grams of length one to three are extracted
from lowercased, space-padded words, and each is packed into one integer.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callboard.llm.batches import map_rows, iter_slices
from callboard.llm.columns import text_or_empty, with_struct_fields

UNDETERMINED = "und"

# Profiles are serialized with every task, so their number is capped. More labels raise an error.
MAX_LANGUAGES = 1_000

_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_CHARS_AT_ONCE = 1 << 20
_IS_LETTER = np.strings.isalpha(
    np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
)

Profiles = Mapping[str, Sequence[int]]


def learn_profiles(docs: DataFrame, *, profile_size: int = 1_000) -> Profiles:
    """Return the ``profile_size`` most frequent n-grams per ``lang``, counted over all full texts.

    Ties are broken by shorter n-gram, then by code point. Rows with a null label or no letters
    are ignored, and duplicate rows are counted each time.
    """
    by_frequency = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    profiles = (
        docs.select("lang", "text")
        .dropna()
        .mapInArrow(_counts_by_language, "lang string, gram bigint, count bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", F.row_number().over(by_frequency))
        .filter(F.col("rank") <= profile_size)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"])
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return dict(profiles)


def identify_language(
    docs: DataFrame, profiles: Profiles, *, text_grams: int = 300
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, based on each text's ``text_grams`` most frequent n-grams.

    The score is 1 if every n-gram has the same rank in the language profile, and 0 if the profile
    contains none of them. Ties go to the first language by code point. A text that is null or has
    no letters gets ``und`` with score 0, as does every text if there are no profiles. Only ``text``
    is read, so ids and duplicate rows have no effect. Long texts are processed in full, in chunks.
    """
    classify = _Classifier(profiles, text_grams)
    return with_struct_fields(
        docs, map_rows(classify, "lang_pred string, score double", text_or_empty())
    )


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of ``text`` in ascending order, and their counts."""
    padded = f" {text.lower()}  "
    ngrams, counts = np.unique(
        _extract_ngrams(padded[: _CHARS_AT_ONCE + 2]), return_counts=True
    )
    for start in range(_CHARS_AT_ONCE, len(padded) - 2, _CHARS_AT_ONCE):
        chunk = _extract_ngrams(padded[start : start + _CHARS_AT_ONCE + 2])
        ngrams, bins = np.unique(np.concatenate([ngrams, chunk]), return_inverse=True)
        counts = np.bincount(
            bins, np.concatenate([counts, np.ones_like(chunk)])
        ).astype(np.int64)
    return ngrams, counts


def _extract_ngrams(chunk: str) -> np.ndarray:
    """Return the packed n-grams that start before the last two characters of ``chunk``."""
    code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
    is_letter = _IS_LETTER.take(code_points)
    codes = np.where(is_letter, code_points, _SPACE).astype(np.int64)
    unigrams = codes[:-2]
    bigrams = unigrams << _CODE_POINT_BITS | codes[1:-1]
    trigrams = bigrams << _CODE_POINT_BITS | codes[2:]
    first, second = is_letter[:-2], is_letter[1:-1]
    return np.concatenate([unigrams[first], bigrams[first | second], trigrams[second]])


def _counts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in iter_slices(batch):
            texts_by_lang = defaultdict(list)
            for row in batch_slice.to_pylist():
                texts_by_lang[row["lang"]].append(row["text"])
            for lang, texts in texts_by_lang.items():
                ngrams, counts = count_ngrams(" ".join(texts))
                labels = pa.repeat(lang, len(ngrams))
                yield pa.record_batch({"lang": labels, "gram": ngrams, "count": counts})


class _Classifier:
    """Classify a text by its out-of-place distance to each language profile."""

    def __init__(self, profiles: Profiles, text_grams: int) -> None:
        self._languages = sorted(profiles)
        self._lookups = [
            (np.sort(profiles[lang]), np.argsort(profiles[lang]))
            for lang in self._languages
        ]
        self._text_grams = text_grams
        self._penalty = max([text_grams, *map(len, profiles.values())])

    def __call__(self, text: str) -> tuple[str, float]:
        ngrams, counts = count_ngrams(text)
        if not len(ngrams) or not self._languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self._text_grams]]
        distances = [self._distance(profile, *lookup) for lookup in self._lookups]
        best = int(np.argmin(distances))
        return self._languages[best], 1.0 - distances[best] / (
            self._penalty * len(profile)
        )

    def _distance(
        self, profile: np.ndarray, lang_ngrams: np.ndarray, ranks: np.ndarray
    ) -> int:
        indices = np.minimum(lang_ngrams.searchsorted(profile), len(lang_ngrams) - 1)
        rank_diffs = np.abs(ranks[indices] - np.arange(len(profile)))
        return int(
            np.where(lang_ngrams[indices] == profile, rank_diffs, self._penalty).sum()
        )
