import hashlib
import os
import struct
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callboard.llm import bpe
from callboard.llm.queries import token_digests
from callboard.llm.settings import VOCABULARY_FILE
from callboard.llm.vocabulary import TOKENIZER_DIR_ENV_VAR, read_vocabulary
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text

pytestmark = support.needs_tokenizers

TRICKY = [
    "I'll've  it's 'S 're\t\t x   ",
    "a <|endoftext|> b<|endoftext|><|endoftext|>  <|endoftext",
    "aaaaaaa ======= 0000000",
    "x࢏Ᲊy \U00011de0 9 𝒜𝒷 \U000323b0s",
    "ab" * 50_000 + " " * 30_000 + "語" * 20_000,
    generate_text(1, 100_000),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], VOCABULARY_FILE)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(VOCABULARY_FILE)


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def test_digests_match_tokenizers_library(spark, library, sample_dir, tmp_path):
    sample_texts = [row["text"] for row in support.read_rows(sample_dir, "documents")]
    texts = [*EDGE_CASE_TEXTS, *TRICKY, *sample_texts]
    expected = []
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        payloads = (
            pack_token_ids(ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    folder = support.write_documents_folder(tmp_path, list(enumerate(texts)))
    assert sorted(token_digests(spark, folder).collect()) == expected


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text(" \n'aelst1é😀"), max_size=4))
def test_encoding_matches_library_and_round_trips(library, vocabulary, texts):
    encoded = list(bpe.encode_texts(vocabulary, texts))
    assert encoded == [
        pack_token_ids(library.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert [bpe.decode_tokens(vocabulary, tokens) for tokens in encoded] == texts


@settings(deadline=None)
@given(st.lists(st.text("aeinrst", max_size=60) | st.text("=-", max_size=60)))
def test_heap_merge_matches_rank_array_merge(vocabulary, words):
    rank_array_tokens = list(bpe.encode_texts(vocabulary, words))
    with patch.object(bpe, "SHORT_WORD_BYTES", 1), patch.object(
        bpe, "_CHARS_AT_ONCE", 20
    ):
        assert list(bpe.encode_texts(vocabulary, words)) == rank_array_tokens


def test_decode_handles_truncated_characters_unknown_ids_and_null(
    spark, library, vocabulary
):
    ids = [*library.encode("a😀").ids[:-1], 4_000_000_000, 50_256]
    tokens_df = spark.createDataFrame(
        [(pack_token_ids(ids),), (None,), (b"",)], "tokens binary"
    )
    decoded_df = bpe.decode(tokens_df, vocabulary).select(
        "decoded", bpe.unpack_token_ids(F.col("tokens"))
    )
    assert decoded_df.collect() == [
        (library.decode(ids, False), ids),
        ("", None),
        ("", []),
    ]


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(
    spark, vocabulary
):
    docs = support.with_clashing_columns(
        make_documents_df(spark, [(None, "a b")] * 2), "tokens", "decoded"
    )
    rows = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert [(row.n_tokens, row.decoded, row.row) for row in rows] == [
        (2, "a b", "theirs")
    ] * 2
    assert bpe.encode(make_documents_df(spark, []), vocabulary).collect() == []


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary("word_bpe_49k.json")
