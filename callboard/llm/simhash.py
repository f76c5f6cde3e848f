"""Near-duplicate detection using SimHash and covering locality-sensitive hashing.

Fingerprints are bucketed by a family of bit masks. For any ``max_distance`` bits, at least one mask
excludes them all, so no near-duplicate pair is missed (Pagh, "Locality-sensitive hashing without
false negatives", 2016). Fingerprints in an oversized bucket agree on its masked bits, so the bucket
is split by a covering family over the remaining bits, which preserves that guarantee.
"""

from collections.abc import Iterable
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.llm.batches import map_rows
from callboard.llm.columns import document_key, keyed_rows, text_or_empty
from callboard.llm.groups import materialize_sharded, with_group_aggregates
from callboard.operators.components import component_leaders
from callboard.workspace import materialize

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42

_ALL_BITS = (1 << FINGERPRINT_BITS) - 1
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed bigint) and ``component_id`` for each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the minimum ``doc_id`` in the connected component. Buckets with more than
    ``bucket_size`` fingerprints are split, which does not affect the result.

    Null, empty and blank texts have fingerprint 0 and are matched normally. Tied bit votes give 0.
    Duplicate rows are preserved. Rows with null ids are matched too, but ``component_id`` is null
    only if every id in the component is null. Other columns are dropped. Empty input gives empty
    output.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance, bucket_size)
    return grouped.select(
        "doc.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 256,
) -> DataFrame:
    """Keep one row with the minimum ``doc_id`` from each ``near_duplicate_groups`` group."""
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance, bucket_size)
    canonical_keys = grouped.filter("doc = keeper").select("doc").distinct()
    return (
        keyed_rows(docs)
        .dropDuplicates(["doc"])
        .join(canonical_keys, "doc", "semi")
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of UTF-8 text by strict bitwise majority of its XXH64 shingle hashes.

    Only ASCII letters are lowercased. Text shorter than ``shingle_words`` forms a single shingle.
    """
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(SHINGLE_SEED)
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while chunk := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def covering_masks(max_distance: int, fixed_mask: int = 0) -> list[int]:
    """Build a covering family of signed masks that all include the bits of ``fixed_mask``.

    For any ``max_distance`` free bits, at least one mask excludes them all. Each free bit is
    assigned a non-zero binary vector of dimension ``max_distance + 1``, and a vector's mask includes
    the bits whose vectors are not orthogonal to it over GF(2). Any set with fewer vectors than
    dimensions has a common non-zero orthogonal vector, which guarantees coverage.
    """
    vectors = sorted(range(1, 2 << max_distance), key=int.bit_count)
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not fixed_mask >> bit & 1]
    bit_values = {bit: 1 << bit for bit in free_bits} | {
        FINGERPRINT_BITS - 1: -1 << FINGERPRINT_BITS - 1
    }
    bit_vectors = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}
    return [
        fixed_mask
        | sum(
            bit_values[bit]
            for bit in free_bits
            if (bit_vectors[bit] & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Build edges with the same connected components as the full near-duplicate graph.

    Expects sharded, distinct ``fingerprint`` rows. Each bucket emits fewer edges than it has members.
    """
    # A bucket of up to 2 ** max_distance members may have too few free bits left to be split.
    is_small = F.col("members") <= max(bucket_size, 1 << max_distance)
    entries = _bucket_by_masks(
        distinct_fingerprints.withColumn("mask", F.lit(0)), [0], max_distance
    )
    small_buckets = []
    while True:
        collisions = materialize(
            with_group_aggregates(
                entries, ["mask", "bucket"], having="members > 1", members=F.count("*")
            )
        )
        small_buckets.append(collisions.filter(is_small))
        oversized_buckets = collisions.filter(~is_small)
        masks = [
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        ]
        if not masks:
            break
        entries = _bucket_by_masks(oversized_buckets, masks, max_distance).distinct()

    buckets = reduce(DataFrame.unionByName, small_buckets).groupBy("mask", "bucket")
    build_edges = partial(_spanning_edges, max_distance=max_distance)
    edges = map_rows(build_edges, "array<struct<a: bigint, b: bigint>>", "fingerprints")
    return buckets.agg(F.collect_set("fingerprint").alias("fingerprints")).select(
        F.inline(edges)
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each row's ``doc`` key, ``fingerprint`` and its group's minimum key as ``keeper``."""
    hash_text = partial(fingerprint, shingle_words=shingle_words)
    fingerprint_col = map_rows(
        hash_text, "bigint", text_or_empty().cast("binary")
    ).alias("fingerprint")
    doc_fingerprints = materialize_sharded(
        docs.select(document_key().alias("doc"), fingerprint_col)
    )
    distinct_fingerprints = materialize_sharded(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc").alias("first"), F.collect_set("shard").alias("held_by")
        )
    )
    components = component_leaders(
        build_fingerprint_edges(distinct_fingerprints, max_distance, bucket_size)
    )
    labelled = materialize(
        distinct_fingerprints.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        )
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    canonical_keys = with_group_aggregates(
        labelled, ["component"], keeper=F.min("first")
    )
    keys_by_shard = canonical_keys.select(
        "fingerprint", "keeper", F.explode("held_by").alias("shard")
    )
    return doc_fingerprints.join(keys_by_shard, ["fingerprint", "shard"])


def _bucket_by_masks(
    df: DataFrame, masks: Iterable[int], max_distance: int
) -> DataFrame:
    """Explode each row over the covering masks that extend its current mask, and add ``bucket``."""
    families_sql = ", ".join(
        f"{mask}L, array({', '.join(f'{child_mask}L' for child_mask in covering_masks(max_distance, mask))})"
        for mask in masks
    )
    exploded = df.selectExpr(
        "fingerprint", "shard", f"explode(map({families_sql})[mask]) AS mask"
    )
    return exploded.withColumn("bucket", F.expr("fingerprint & mask"))


def _spanning_edges(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    """Return star graph edges for each connected component of near-duplicate fingerprints."""
    edges, unvisited = [], set(fingerprints)
    while unvisited:
        component = [min(unvisited)]
        unvisited.remove(component[0])
        for node in component:
            neighbours = [
                x
                for x in unvisited
                if ((node ^ x) & _ALL_BITS).bit_count() <= max_distance
            ]
            unvisited.difference_update(neighbours)
            component += neighbours
        edges += [(component[0], member) for member in component[1:]]
    return edges
