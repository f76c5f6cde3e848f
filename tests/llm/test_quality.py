import re
from collections import Counter

import pytest

from callboard.llm.quality import QualityRule, apply_quality_rules
from callboard.llm.queries import quality_filter_results
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, WORD, make_documents_df, generate_text


def reference_quality_metrics(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_reference(spark, sample_dir, tmp_path):
    threshold_text = f"a b c d e {generate_text(1, 40)} a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        threshold_text,
        f"a b c d e {generate_text(1, 39)} a b c d e",
        "a a a a a a",
    ]
    texts += [row["text"] for row in support.read_rows(sample_dir, "documents")]
    folder = support.write_documents_folder(tmp_path, list(enumerate(texts)))
    rows = sorted(quality_filter_results(spark, folder).collect())
    assert [tuple(row)[1:7] for row in rows] == [
        reference_quality_metrics(text) for text in texts
    ]
    assert not any(row.kept for row in rows if row.base_failed)
    assert rows[texts.index(threshold_text)].kept


def test_each_low_quality_text_fails_only_its_rule(spark):
    clean_text = generate_text(2, 120)
    words = clean_text.split()
    lines = clean_text.split("\n")
    failing_texts = {
        "too_short": "the few words of it",
        "repeated_passages": f"{clean_text} {' '.join(words)}",
        "word_length": " ".join(word * 3 if len(word) > 3 else word for word in words),
        "symbols": clean_text.replace(" the ", "### the "),
        "words_without_letters": " ".join(
            f"{word} {i}0" for i, word in enumerate(words)
        ),
        "shouting": " ".join(word.upper() if len(word) > 3 else word for word in words),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "no_stop_words": " ".join(word for word in words if len(word) > 3),
        "repeated_lines": clean_text.replace("\n", "\nMenu\nTop\n"),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}..." for line in lines),
    }
    rows = apply_quality_rules(
        make_documents_df(spark, list(enumerate([clean_text, *failing_texts.values()])))
    ).collect()
    failed_rules = [row.failed_rules for row in sorted(rows)]
    assert failed_rules == [[], *([rule_name] for rule_name in failing_texts)]


def test_filter_agrees_with_quality_labels(spark, medium_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in support.read_rows(medium_dir, "labels")
    }
    rows = [
        row
        for row in quality_filter_results(spark, medium_dir).collect()
        if row.doc_id in labels
    ]
    assert not any(row.kept for row in rows if labels[row.doc_id] == 0)
    high_quality_kept = [
        row.kept for row in rows if labels[row.doc_id] == 1 and not row.base_failed
    ]
    assert sum(high_quality_kept) >= 0.995 * len(high_quality_kept)


@pytest.mark.parametrize(
    "rules, kept", [([], 3), ([QualityRule("long", "n_words", most=2)], 2)]
)
def test_custom_rules_replace_defaults(spark, rules, kept):
    docs_df = make_documents_df(spark, [(1, None), (2, "a b"), (3, "a b c")])
    assert apply_quality_rules(docs_df, rules).filter("kept").count() == kept


def test_long_text_is_counted_without_truncation(spark):
    text = generate_text(3, 200_000) + "\n" + generate_text(3, 1_200)
    row = (
        apply_quality_rules(make_documents_df(spark, [(1, text)]))
        .filter("kept")
        .first()
    )
    assert (row.n_words, row.n_dup_lines, row.n_repeat_words) == (201_200, 100, 2_400)


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark):
    docs_df = make_documents_df(spark, [(None, generate_text(4, 30), None, None)] * 2)
    result_df = apply_quality_rules(
        support.with_clashing_columns(docs_df, "KEPT", "n_words")
    )
    assert [(row.kept, row.n_words, row["a.b"]) for row in result_df.collect()] == [
        (True, 30, "theirs")
    ] * 2
    assert apply_quality_rules(make_documents_df(spark, [])).collect() == []


def test_runs_in_the_jvm_without_a_shuffle(spark, sample_dir):
    plan = support.physical_plan(
        quality_filter_results(spark, sample_dir).filter("kept")
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("[#*$%&|<>]") == 1
