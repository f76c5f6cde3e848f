import random

from pyspark.sql import functions as F

from callboard.llm.queries import texts_without_repeats
from callboard.llm.substring_dedup import remove_repeated_substrings
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text


def run_substring_dedup(spark, texts, **options) -> list[str]:
    rows = sorted(
        remove_repeated_substrings(
            make_documents_df(spark, list(enumerate(texts))), **options
        ).collect()
    )
    for row, text in zip(rows, texts, strict=True):
        assert row.text == (text and support.remove_spans(text, row.removed))
    return [row.text for row in rows]


def test_line_dedup_matches_reference(spark):
    rng = random.Random(1)
    line_pool = [generate_text(seed, 4) for seed in range(150)] + [
        "a very common line"
    ] * 75
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 8))) for _ in range(80)]
    seen, expected = set(), []
    for text in texts:
        unseen_lines = [
            line for line in dict.fromkeys(text.split("\n")) if line not in seen
        ]
        seen.update(unseen_lines)
        expected.append("\n".join(unseen_lines))
    assert run_substring_dedup(spark, texts) == expected


def test_matches_normalized_text_and_reports_original_offsets(spark):
    docs_df = make_documents_df(
        spark, [(1, "Café  au lait"), (2, "😀 first\n CAFÉ au\tlait\r\nlast")]
    )
    row = remove_repeated_substrings(docs_df).filter("doc_id = 2").first()
    assert (row.text, row.removed) == ("😀 first\n last", [(9, 24)])


def test_respects_unit_rank_and_min_words_options(spark):
    texts = ["a b\nc\n\nd", "a\nb c\n \nown\nd"]
    assert run_substring_dedup(spark, texts, unit="paragraph") == [texts[0], "own\nd"]
    assert run_substring_dedup(spark, texts, rank=-F.col("doc_id")) == [
        "a b\nc",
        texts[1],
    ]
    assert run_substring_dedup(spark, ["a\nb\nc", "a\nx\nb\nc"], min_words=2) == [
        "a\nb\nc",
        "a\nx",
    ]


def test_detects_duplicate_passages_over_fifty_words_within_lines(spark, tmp_path):
    def generate_line(seed, n_words):
        return generate_text(seed, n_words, line_words=n_words)

    passages = [generate_line(seed, 51 + seed % 3 * 40) for seed in range(30)]
    texts = [
        f"{generate_line(100 + n, 1 + n)} {passages[n % 30]} {generate_line(300 + n, 9)}"
        for n in range(90)
    ]
    texts += [
        generate_line(seed, 300) + "\nAll rights reserved." for seed in (900, 901)
    ]
    folder = support.write_documents_folder(tmp_path, list(enumerate(texts)))
    for row in texts_without_repeats(spark, folder).collect():
        doc_id, passage = row.doc_id, passages[row.doc_id % 30]
        if 30 <= doc_id < 90:
            start, end = map(int, row.removed_spans.split(":"))
            removed_text = texts[doc_id][start:end].strip()
            assert [
                len(remainder.split()) < 26 for remainder in passage.split(removed_text)
            ] == [True, True]
            assert row.removed_chars == len(texts[doc_id]) - len(row.text)
        elif doc_id == 91:
            assert (row.text, row.n_removed) == (generate_line(901, 300), 1)
        else:
            assert (row.text, row.n_removed) == (texts[doc_id], 0)


def test_query_removes_duplicates_of_any_length(spark, tmp_path):
    # The notice and the other texts are synthetic test data.
    notice = "Free to share under the same terms."
    paragraph = generate_text(1, 10, line_words=5)
    cases = [
        (f"{notice}\n\n{paragraph}", f"{notice}\n\n{paragraph}"),
        ("Yes.", "Yes."),
        (f"before\n{notice}\nafter", "before\nafter"),
        (f"above\n\n{paragraph}\n\nbelow", "above\n\nbelow"),
        ("twice\nYes.\nonce\ntwice", "twice\nonce"),
        (f"{notice}\n\n{paragraph}", ""),
        ("Yes.", ""),
    ]
    texts, expected = zip(*cases)
    folder = support.write_documents_folder(tmp_path, list(enumerate(texts)))
    rows = sorted(texts_without_repeats(spark, folder).collect())
    assert tuple(row.text for row in rows) == expected


def test_handles_edge_case_and_long_texts(spark):
    long_text = generate_text(5, 150_000, line_words=150_000)
    results = run_substring_dedup(
        spark,
        [*EDGE_CASE_TEXTS, None, "", long_text, f"own {long_text}", long_text],
        min_words=2,
    )
    assert results[:6] + results[7:-2] == [
        *EDGE_CASE_TEXTS[:6],
        *EDGE_CASE_TEXTS[7:],
        None,
        "",
        long_text,
    ]
    assert results[6] == "\n\nline"
    assert results[-2].startswith("own") and len(results[-2].split()) <= 51
    assert results[-1] == ""


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark):
    rows = [(None, "a\nb"), (1, "a"), (1, "a"), (2, "a\nc"), (2, "a\nc"), (2, "d\na")]
    docs_df = support.with_clashing_columns(
        make_documents_df(spark, rows), "removed", "marks", "digest"
    )
    results = remove_repeated_substrings(docs_df).collect()
    assert sorted((row.text, row.marks) for row in results) == [
        (t, "theirs") for t in "aabccd"
    ]
    assert run_substring_dedup(spark, []) == []
