import random
import re
from itertools import combinations

import pytest
import xxhash

from callboard.llm.groups import materialize_sharded
from callboard.llm.queries import near_duplicates
from callboard.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from callboard.llm.tables import read_table
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, WORD, make_documents_df, generate_text


def reference_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_at_least_one_mask_excludes_all_differing_bits_within_radius(radius):
    for fixed_mask in (0, covering_masks(radius)[0]):
        masks = covering_masks(radius, fixed_mask)
        assert all(
            -(2**63) <= mask < 2**63 and mask & fixed_mask == fixed_mask
            for mask in masks
        )
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        for differing_bits in map(sum, combinations(free_bits, radius)):
            assert any(mask & differing_bits == 0 for mask in masks)


def test_groups_match_reference(spark, sample_dir, tmp_path):
    words = generate_text(1, 900).split()
    shifted_texts = [" ".join(words[i * 2 : i * 2 + 700]) for i in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO\nwords",
        "a b c d",
        generate_text(2, 70_000),
        *shifted_texts,
        *shifted_texts[:3] * 50,
    ]
    texts += [row["text"] for row in support.read_rows(sample_dir, "documents")]
    fingerprint_by_text = {text: reference_fingerprint(text) for text in set(texts)}
    fingerprints = dict(enumerate(fingerprint_by_text[text] for text in texts))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    components = reference_connected_components(fingerprints, edges)
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[min_id]) > 2
        for doc_id, min_id in components.items()
    )

    result_df = near_duplicates(
        spark, support.write_documents_folder(tmp_path, list(enumerate(texts)))
    )
    assert sorted(result_df.collect()) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    ]


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(3)
    flip_masks = (sum(1 << bit for bit in rng.sample(range(40), 4)) for _ in range(900))
    fingerprints = {-(2**63) ^ mask for mask in flip_masks}
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    edges = build_fingerprint_edges(
        materialize_sharded(fingerprints_df), max_distance=2, bucket_size=4
    ).collect()
    reference_edges = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 2
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, reference_edges)


def test_handles_null_ids_duplicates_and_column_collisions(spark):
    text_a, text_b, text_c = (generate_text(seed, 40) for seed in range(3))
    rows = [
        (None, text_a),
        (4, text_a),
        (3, text_a.upper()),
        (3, text_a.upper()),
        (None, text_b),
        (4, text_c),
    ]
    docs_df = support.with_clashing_columns(
        make_documents_df(spark, rows), "fingerprint", "keeper"
    )
    groups = [
        (row.doc_id, row.component_id)
        for row in near_duplicate_groups(docs_df).collect()
    ]
    assert sorted(groups, key=str) == [
        (3, 3),
        (3, 3),
        (4, 3),
        (4, 4),
        (None, 3),
        (None, None),
    ]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.text for row in deduped_df.collect()) == sorted(
        [text_a.upper(), text_b, text_c]
    )


def test_texts_are_shuffled_once(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = support.physical_plan(
        drop_near_duplicates(read_table(session, sample_dir, "documents"))
    )
    plan_above_text_scan, _ = re.split(r"FileScan parquet \[doc_id#\w+,text#", plan)
    assert plan_above_text_scan.count("Exchange ") == 1


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
