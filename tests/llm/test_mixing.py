from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from callboard.llm.mixing import assign_round_robin_weights, plan_mix
from callboard.llm.queries import source_mix
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, WORD, make_documents_df, generate_text


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    unclamped_weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    clamped_targets = {}
    while True:
        scale = Fraction(
            sum(sizes.values()) - sum(clamped_targets.values()),
            sum(unclamped_weights.values()),
        )
        over_limit = [
            source
            for source, weight in unclamped_weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not over_limit:
            return clamped_targets | {
                source: weight * scale for source, weight in unclamped_weights.items()
            }
        for source in over_limit:
            clamped_targets[source] = 3 * sizes[source]
            del unclamped_weights[source]


def make_weights_df(spark, **weights_by_source):
    return spark.createDataFrame(
        list(weights_by_source.items()), "source string, weight int"
    )


def test_targets_are_clamped_redistributed_and_met(spark, tmp_path):
    counts = {"big": 600, "Zed": 4, "mid": 70, "é": 150, "😀": 30, "￿": 9, None: 55}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (i, generate_text(i, 1 + i % 40), "en", source)
        for i, source in enumerate(sources)
    ]
    rows += [(5_000 + i, text, None, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(6_000, None, None, "void"), (6_001, "long " * 100_000, "en", "big")]
    sizes = {row[0]: len(WORD.findall(row[1] or "")) for row in rows}
    rows_by_source = defaultdict(list)
    for row in source_mix(
        spark, support.write_documents_folder(tmp_path, rows)
    ).collect():
        assert row.size == sizes.pop(row.doc_id)
        rows_by_source[row.source].append(row)
    assert not sizes

    totals = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(totals).items():
        source_rows = rows_by_source[source]
        assert {row.source_size for row in source_rows} == {totals[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [float(target)] * len(source_rows)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        repeat_counts = {row.repeats for row in source_rows}
        assert max(repeat_counts) <= min(3, min(repeat_counts) + 1)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = make_documents_df(
        spark, [(i, generate_text(i, 10), "en", "ab"[i % 2]) for i in range(200)]
    )

    def count_sampled_docs(df, seed):
        mix = plan_mix(df, make_weights_df(spark, a=1, b=3), seed=seed)
        return Counter(row.doc_id for row in mix.apply(df).collect())

    baseline = count_sampled_docs(docs, 0)
    assert Counter(doc_id % 2 for doc_id in baseline.elements()) == {0: 50, 1: 150}
    assert (
        baseline
        == count_sampled_docs(docs.repartition(7), 0)
        != count_sampled_docs(docs, 1)
    )


def test_handles_null_ids_duplicates_column_collisions_and_unweighted_sources(spark):
    rows = [(None, "x y", "en", "a")] * 2 + [
        (1, "z", "en", "unlisted"),
        (2, "z", "en", "zero"),
    ]
    docs = support.with_clashing_columns(
        make_documents_df(spark, rows), "epoch", "draw", "size", "target"
    )
    mix = plan_mix(
        docs, make_weights_df(spark, a=1, zero=0, absent=5), share=10, max_epochs=2
    )
    mixed = mix.apply(docs).collect()
    assert sorted((row.source, row.epoch, row.draw) for row in mixed) == [
        *[("a", 1, "theirs")] * 2,
        *[("a", 2, "theirs")] * 2,
    ]


def test_empty_input_returns_empty_mix(spark):
    docs = make_documents_df(spark, [])
    mix = plan_mix(docs, assign_round_robin_weights(docs, (1, 2)))
    assert mix.allocation().collect() == mix.apply(docs).collect() == []
