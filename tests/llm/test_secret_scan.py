import base64
import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from callboard.llm.queries import secret_spans
from callboard.llm.secret_scan import (
    ALPHABET,
    generate_labelled_samples,
    scan_secrets,
    train_models,
)
from callboard.llm.tables import read_table
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]

# All credentials in this file are synthetic test data.
SECRET_SAMPLES = [
    "😀 é PassWord = 'not-a-real-one' and API_KEY:abcdef, apikey=abcde",
    '{"token": "' + "ab12" * 10 + '"}',
    "token:token:abcdefgh secret=secret=x toKen=abcdefgh",
    f"AKIA{'X' * 15} AKIA{'X' * 16} xAKIAAKIA{'7' * 30}z",
    f"{'f' * 23} {'0' * 24}\n{'A' * 30}",
]


def reference_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


@pytest.fixture(scope="module")
def models(spark, sample_dir):
    return train_models(
        generate_labelled_samples(read_table(spark, sample_dir, "documents"))
    )


def test_regex_spans_match_reference(spark, sample_dir, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *SECRET_SAMPLES, " 😀 ".join(SECRET_SAMPLES * 3_000)]
    texts += [row["text"] for row in support.read_rows(sample_dir, "documents")]
    result_df = secret_spans(
        spark, support.write_documents_folder(tmp_path, list(enumerate(texts)))
    )
    assert not re.search("Python|Arrow|Exchange", support.physical_plan(result_df))
    for row, text in zip(sorted(result_df.collect()), texts, strict=True):
        spans = reference_spans(text)
        counts = [
            sum(span.startswith(kind) for span in spans) for kind, *_ in SECRET_PATTERNS
        ]
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("random")
        ] == spans


def test_score_is_log_likelihood_ratio(spark):
    rows = [
        ("ab", True),
        ("ab", True),
        ("aa", False),
        (None, True),
        ("ab", None),
        ("", False),
    ]
    trained_models = train_models(
        spark.createDataFrame(rows, "token string, is_secret boolean")
    )
    tokens_df = spark.createDataFrame(
        [("ab",), ("é!",), ("a",), (None,)], "token string"
    )
    scores = [
        row[0]
        for row in tokens_df.select(trained_models.score(F.col("token"))).collect()
    ]
    smoothing_total = 0.5 * (len(ALPHABET) + 1)
    log_ratio = math.log(2.5 / (2 + smoothing_total)) - math.log(
        0.5 / (1 + smoothing_total)
    )
    assert scores == [pytest.approx(log_ratio, abs=1e-3), 0, None, None]


def test_distinguishes_held_out_random_strings_from_identifiers(
    spark, models, medium_dir
):
    rng = random.Random(1)
    secrets = [base64.b64encode(rng.randbytes(18)).decode() for _ in range(200)]
    secrets += [rng.randbytes(10).hex().upper() for _ in range(200)]
    corpus = " ".join(
        row["text"] for row in support.read_rows(medium_dir, "documents")[-300:]
    )
    words = re.findall(r"\b[a-z]{6,}\b", corpus)
    identifiers = [
        sep.join(rng.sample(words, 3)) for sep in ("", "_", "-") for _ in range(100)
    ]
    identifiers += ["".join(map(str.title, rng.sample(words, 3))) for _ in range(100)]
    docs_df = make_documents_df(
        spark, list(enumerate(f"é {token}." for token in secrets + identifiers))
    )
    detections = [
        row.secrets for row in sorted(scan_secrets(docs_df, models).collect())
    ]
    hits = [
        spans == [(2, 2 + len(token), "random")]
        for spans, token in zip(detections, secrets)
    ]
    assert sum(hits) >= 0.95 * len(secrets)
    assert sum(map(bool, detections[len(secrets) :])) <= 0.01 * len(identifiers)


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(
    spark, models, tmp_path
):
    docs_df = make_documents_df(spark, [(None, "passwd=made-up", None, None)] * 2)
    rows = scan_secrets(
        support.with_clashing_columns(docs_df, "secrets", "start"), models
    ).collect()
    assert [(row.secrets, row.start) for row in rows] == [
        ([(0, 14, "assign")], "theirs")
    ] * 2
    assert (
        secret_spans(spark, support.write_documents_folder(tmp_path, [])).collect()
        == []
    )
