import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text

pytestmark = support.needs_tokenizers


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 120) for doc_id in range(30)}
    dirty_texts = {
        30: "buy $$$ now ### " * 30,
        31: clean_texts[1],
        32: f"{generate_text(32, 120)}\n{generate_text(2, 36)}",
        33: clean_texts[3].replace("\n", " "),
        34: None,
    }
    texts = clean_texts | dirty_texts
    rows = [
        (doc_id, text, "en", "a" if doc_id < 24 else "b")
        for doc_id, text in texts.items()
    ]
    folder = support.write_documents_folder(tmp_path, rows)
    tokenized = corpus_pipeline.run(spark, folder, output=f"{folder}/out").collect()
    filtered, line_deduped, near_deduped, mixed = (
        spark.read.parquet(f"{folder}/out/{name}").collect()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )

    assert {row.doc_id for row in filtered} == {*clean_texts, 31, 32, 33}
    assert {row.doc_id: row.text for row in line_deduped} == clean_texts | {
        32: generate_text(32, 120),
        33: texts[33],
    }
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert sorted(near_deduped) == sorted(
        row for row in line_deduped if row.doc_id != 33
    )
    assert set(mixed) <= set(near_deduped)
    assert Counter(row.source for row in mixed) == {"a": 10, "b": 21}
    assert sorted((row.doc_id, row.decoded_sha256) for row in tokenized) == sorted(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    )


@pytest.mark.parametrize(
    "stage, long_rows",
    [
        (corpus_pipeline.filter_quality, 3),
        (corpus_pipeline.dedup_lines, 2),
        (corpus_pipeline.dedup_near_copies, 1),
        (corpus_pipeline.mix_sources, 3),
        (corpus_pipeline.tokenize, 3),
    ],
)
def test_each_stage_handles_edge_case_rows_and_column_collisions(
    spark, stage, long_rows
):
    long_text = generate_text(1, 50_000)
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (20, long_text, "long", None),
        (20, long_text, "long", None),
        (None, long_text, "long", None),
    ]
    colliding_columns = "given", "kept", "removed", "epoch", "n_words"
    docs = support.with_clashing_columns(
        make_documents_df(spark, rows), *colliding_columns
    )
    result_df = stage(spark, docs, "unused")
    result_rows = result_df.collect()
    assert sum(row.lang == "long" for row in result_rows) == long_rows
    if stage is not corpus_pipeline.tokenize:
        assert result_df.dtypes == docs.dtypes
        assert {row[name] for row in result_rows for name in colliding_columns} == {
            "theirs"
        }


def test_empty_input_returns_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, support.write_documents_folder(tmp_path, [])
        ).collect()
        == []
    )
