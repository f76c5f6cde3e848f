import random
from collections import Counter
from itertools import combinations, pairwise

from hypothesis import given
from hypothesis import strategies as st

from callboard.llm.line_dedup import remove_common_blocks
from callboard.llm.patience import align
from callboard.llm.queries import texts_without_common_blocks
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text


def run_line_dedup(spark, texts, **options) -> list[str]:
    docs = make_documents_df(spark, list(enumerate(texts)))
    rows = sorted(remove_common_blocks(docs, **options).collect())
    for row, text in zip(rows, texts, strict=True):
        assert row.text == (text and support.remove_spans(text, row.removed))
    return [row.text for row in rows]


def make_lines(letters: str) -> str:
    return "\n".join(f"this is the whole of line {letter}" for letter in letters)


def reference_line_dedup(texts: list[str], max_rare_doc_freq: int) -> list[str]:
    """Deduplicate by brute force, aligning each text with all earlier ones on shared rare lines."""
    lines_by_doc = [text.split("\n") for text in texts]
    result = []
    doc_freq = Counter(line for lines in lines_by_doc for line in set(lines))
    rare_lines = {
        line for line, count in doc_freq.items() if count <= max_rare_doc_freq
    }
    for doc_index, lines in enumerate(lines_by_doc):
        removed_indices = set()
        for earlier_lines in lines_by_doc[:doc_index]:
            shared_lines = set(lines) & set(earlier_lines)
            removed_indices |= {
                i for i, line in enumerate(lines) if line in shared_lines - rare_lines
            }
            rare_indices = [
                i for i, line in enumerate(lines) if line in shared_lines & rare_lines
            ]
            earlier_rare_lines = [
                line for line in earlier_lines if line in shared_lines & rare_lines
            ]
            removed_indices |= {
                rare_indices[n]
                for _, n in align(earlier_rare_lines, [lines[i] for i in rare_indices])
            }
        result.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return result


@given(st.text("abcde", max_size=14), st.text("abcde", max_size=14))
def test_alignment_is_common_subsequence(earlier, later):
    matches = align(earlier, later)
    assert all(earlier[a] == later[b] for a, b in matches)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(matches))
    assert align(later, later) == [(i, i) for i in range(len(later))]


@given(st.permutations(range(7)))
def test_unique_items_align_as_longest_common_subsequence(later):
    subsequences = (seq for size in range(8) for seq in combinations(later, size))
    assert len(align(range(7), later)) == max(
        len(seq) for seq in subsequences if list(seq) == sorted(seq)
    )


def test_alignment_anchors_on_unique_items_first():
    assert align("x--u", "u--y") == [(3, 0)]
    assert align("1a-b-2", "3a-b-4") == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_removes_common_blocks_from_later_document(spark):
    texts = [
        make_lines("abcde"),
        make_lines("xbcdy"),
        make_lines("abcde"),
        make_lines("ydz"),
    ]
    assert run_line_dedup(spark, texts) == [
        make_lines("abcde"),
        make_lines("xy"),
        "",
        make_lines("z"),
    ]


def test_keeps_moved_line_except_in_duplicate_document(spark):
    texts = [make_lines("abcd"), make_lines("dabc"), make_lines("dabc")]
    assert run_line_dedup(spark, texts) == [make_lines("abcd"), make_lines("d"), ""]


def test_removes_block_found_in_any_earlier_document(spark):
    texts = [
        make_lines(letters)
        for letters in ("abcd", "dcba", "abcd", "dcba", "abcd", "xdcbay")
    ]
    assert run_line_dedup(spark, texts)[2:] == ["", "", "", make_lines("xy")]


def test_shuffled_lines_match_brute_force_up_to_doc_frequency_threshold(spark):
    rng = random.Random(3)
    texts = [make_lines(rng.sample("aabcdefg", 8)) for _ in range(32)]
    texts += [make_lines(rng.choices("mnopqrstuvwx", k=9)) for _ in range(56)]
    assert run_line_dedup(spark, texts) == reference_line_dedup(texts, 32)


def test_removes_short_line_only_as_part_of_block(spark):
    texts = [
        f"Yes.\n{make_lines('a')}",
        f"Yes.\n{make_lines('b')}",
        f"{make_lines('c')}\n Yes. \n\n{make_lines('a')}",
    ]
    assert run_line_dedup(spark, texts) == [*texts[:2], make_lines("c")]


def test_empties_duplicate_documents_regardless_of_length(spark):
    texts = [f"Yes.\n{make_lines('a')}", "Yes.", "No.\nYes.", "Yes.\nNo."]
    duplicates = ["Yes.", "No.\nYes.", " Yes.\r\n\nNo.\n"]
    assert run_line_dedup(spark, texts + duplicates) == [*texts, "", "", ""]
    assert run_line_dedup(spark, ["Yes."] * 40) == ["Yes.", *[""] * 39]


def test_removes_frequent_multiword_line_regardless_of_length(spark):
    texts = [f"own {i}\nRead more.\nmiddle {i}\nThe.\nend {i}" for i in range(33)]
    deduped_texts = [text.replace("Read more.\n", "") for text in texts]
    assert run_line_dedup(spark, texts) == [texts[0], *deduped_texts[1:]]
    assert run_line_dedup(spark, texts[:32]) == texts[:32]


def test_removes_block_shared_by_many_documents(spark):
    texts = [f"{make_lines('ab')}\n{generate_text(i, 6)}" for i in range(2_000)]
    assert run_line_dedup(spark, texts) == [
        texts[0],
        *(generate_text(i, 6) for i in range(1, 2_000)),
    ]


def test_matches_sequential_reference(spark):
    rng = random.Random(2)
    line_pool = [generate_text(seed, 3) for seed in range(120)] + [
        "footer",
        "header",
    ] * 8
    starts = [rng.randrange(len(line_pool)) for _ in range(100)]
    texts = [
        "\n".join(rng.choices(line_pool[start : start + 6], k=7)) for start in starts
    ]
    assert run_line_dedup(
        spark, texts, rare_holders=5, min_block_chars=0
    ) == reference_line_dedup(texts, 5)


def test_preserves_every_distinct_line_in_corpus(spark, sample_dir):
    def extract_lines(rows):
        return [line for row in rows for line in row["text"].split("\n") if line]

    before = extract_lines(support.read_rows(sample_dir, "documents"))
    after = extract_lines(texts_without_common_blocks(spark, sample_dir).collect())
    assert set(after) == set(before) and len(after) < len(before)


def test_handles_edge_case_and_very_long_texts(spark):
    long_text = generate_text(5, 200_000, line_words=5)
    texts = [*EDGE_CASE_TEXTS, None, "", long_text, f"own\n{long_text}\nend"]
    assert run_line_dedup(spark, texts) == [*texts[:-1], "own\nend"]


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark):
    rows = [(None, "ab"), (1, "a"), (1, "a"), (2, "ac"), (2, "ac"), (2, "da")]
    docs = make_documents_df(
        spark, [(doc_id, make_lines(letters)) for doc_id, letters in rows]
    )
    result_rows = remove_common_blocks(
        support.with_clashing_columns(docs, "removed", "places")
    ).collect()
    assert sorted((row.text, row.places) for row in result_rows) == [
        (make_lines(letter), "theirs") for letter in "aabccd"
    ]
    assert run_line_dedup(spark, []) == []
