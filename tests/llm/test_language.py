import zlib
from collections import Counter

import pytest

from callboard.llm import language
from callboard.llm.language import count_ngrams, identify_language, learn_profiles
from callboard.llm.queries import language_predictions
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text

TRAINING_DOCUMENTS = [
    (1, "The weather there is rather nothing, then everything.", "en"),
    (2, "Das Schiff ist nicht schlecht, ich schwimme schnell.", "de"),
    (3, "Thanks, with this.", "en"),
    (4, "Qxqxqx qxqx.", None),
    (5, None, "fr"),
    (6, "123", "es"),
]


def reference_profile(text: str, size: int) -> list[str]:
    counts = Counter()
    for word in "".join(c if c.isalpha() else " " for c in text.lower()).split():
        padded = f" {word} "
        counts.update(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def reference_prediction(
    text: str | None, profiles: dict, size: int
) -> tuple[str, float]:
    text_profile = reference_profile(text or "", size)
    if not text_profile:
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(lang_profile.index(g) - rank) if g in lang_profile else size
                for rank, g in enumerate(text_profile)
            ),
            lang,
        )
        for lang, lang_profile in profiles.items()
    )
    return lang, pytest.approx(1 - distance / size / len(text_profile))


def test_predictions_match_brute_force(spark):
    profiles = {
        lang: reference_profile(
            " ".join(text for _, text, label in TRAINING_DOCUMENTS if label == lang), 40
        )
        for lang in ("de", "en")
    }
    learned_profiles = learn_profiles(
        make_documents_df(spark, TRAINING_DOCUMENTS), profile_size=40
    )
    assert learned_profiles.keys() == profiles.keys()
    texts = [*EDGE_CASE_TEXTS, "neither of them", "SCHLICHT", "ъъъ", "² ½ _"]
    predictions_df = identify_language(
        make_documents_df(spark, list(enumerate(texts))),
        learned_profiles,
        text_grams=40,
    )
    assert [(row.lang_pred, row.score) for row in sorted(predictions_df.collect())] == [
        reference_prediction(text, profiles, 40) for text in texts
    ]


def test_held_out_accuracy(spark, medium_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in support.read_rows(medium_dir, "documents")
    }
    rows = language_predictions(spark, medium_dir).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(-5, 25)
    }
    rows = [
        (doc_id, *(("zzz", "no") if is_held_out else ("aaa", "yes")))
        for doc_id, is_held_out in held_out.items()
    ]
    predictions = language_predictions(
        spark, support.write_documents_folder(tmp_path, rows)
    ).collect()
    assert {row.doc_id: row.held_out for row in predictions} == held_out
    assert {row.lang_pred for row in predictions} == {"yes"}


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    text = generate_text(1, 500)
    expected = [array.tolist() for array in count_ngrams(text)]
    monkeypatch.setattr(language, "_CHARS_AT_ONCE", 7)
    assert [array.tolist() for array in count_ngrams(text)] == expected


def test_handles_long_texts_null_ids_duplicates_and_column_collisions(spark):
    text = "the " * 1_000 + "schlecht " * 300_000
    docs = support.with_clashing_columns(
        make_documents_df(spark, [(None, text)] * 2), "score", "count"
    )
    rows = (
        identify_language(
            docs, learn_profiles(make_documents_df(spark, TRAINING_DOCUMENTS))
        )
        .drop("text")
        .collect()
    )
    assert [(row.lang_pred, row["count"]) for row in rows] == [("de", "theirs")] * 2


def test_handles_empty_training_set(spark):
    profiles = learn_profiles(make_documents_df(spark, []))
    assert identify_language(make_documents_df(spark, []), profiles).collect() == []
    assert (
        identify_language(make_documents_df(spark, [(1, "word")]), profiles)
        .first()
        .lang_pred
        == "und"
    )
