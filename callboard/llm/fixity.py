"""Audit two replicas of a WARC archive by comparing their Merkle trees.

Each file has a tree. A leaf hashes one record's offset range and stored bytes, and a parent hashes
the ranges and digests of its children in order. The comparison starts at the roots and descends
only into mismatched nodes until it reaches the damaged records.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.llm.columns import with_struct_fields
from callboard.llm.warc import read_ranges, read_records
from callboard.workspace import materialize, run_concurrently

_NODE_KEY = ["file", "node"]


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees of all files, as one DataFrame of ``file, node, start, end, digest`` per level.

    Level 0 holds the leaves, indexed by record number. The parent of node n is ``n div fan_out``.
    """

    levels: tuple[DataFrame, ...]
    fan_out: int

    @property
    def roots(self) -> DataFrame:
        return self.levels[-1]


def build_forest(
    index: DataFrame, archive_dir: str, *, fan_out: int = 32
) -> MerkleForest:
    """Build Merkle trees for the replica in ``archive_dir`` from the byte ranges in ``index``.

    Each file gets an extra leaf that hashes the number of trailing bytes after its last record.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    ranges = _leaf_ranges(index)
    is_tail = F.col("length") == 0
    trailing_bytes = F.greatest(F.col("file_size") - F.col("offset"), F.lit(0))
    content = F.when(is_tail, trailing_bytes.cast("string")).otherwise(
        F.sha2("stored", 256)
    )
    leaves = read_ranges(ranges, archive_dir).select(
        *_NODE_KEY,
        F.col("offset").alias("start"),
        (
            F.col("offset") + F.when(is_tail, trailing_bytes).otherwise(F.col("length"))
        ).alias("end"),
        _digest("leaf", "offset", "length", content),
    )
    levels = [materialize(leaves)]
    max_node = levels[0].agg(F.max("node")).first()[0]
    while max_node:
        levels.append(materialize(_build_parent_level(levels[-1], fan_out)))
        max_node //= fan_out
    return MerkleForest(tuple(levels), fan_out)


def find_mismatched_leaves(
    left_forest: MerkleForest, right_forest: MerkleForest
) -> DataFrame:
    """Return ``file, node, start, end`` for the leaves that differ between two forests.

    Both forests must be built from the same index. If all roots match, no other level is read.
    """
    mismatches = None
    for left, right in zip(
        left_forest.levels[::-1], right_forest.levels[::-1], strict=True
    ):
        if mismatches is not None:
            first_child = F.col("node") * left_forest.fan_out
            children = F.explode(
                F.sequence(first_child, first_child + left_forest.fan_out - 1)
            )
            child_keys = mismatches.select("file", children.alias("node"))
            left, right = (
                level.join(child_keys, _NODE_KEY, "semi") for level in (left, right)
            )
        mismatches = materialize(
            left.alias("ours")
            .join(right.alias("theirs"), _NODE_KEY)
            .filter("ours.digest != theirs.digest")
            .select(
                *_NODE_KEY,
                "ours.start",
                F.greatest("ours.end", "theirs.end").alias("end"),
            )
        )
        if mismatches.isEmpty():
            break
    return mismatches


def audit_replicas(
    index: DataFrame, primary: str, replica: str, *, fan_out: int = 32
) -> DataFrame:
    """Compare the ``primary`` and ``replica`` directories and add ``status`` to the archive index.

    The status is ``intact`` if both hold the same bytes. Mismatched records are parsed and
    classified as ``primary_damaged``, ``replica_damaged``, ``both_damaged``, or ``diverged`` if
    both are valid. A record counts as damaged if it is truncated or its file is missing. If the
    number of bytes after a file's last record differs, an extra row reports that range as
    ``trailing_bytes``. Identical corruption in both copies is not detected; use ``read_records``.

    Duplicate index rows are audited once and all returned. A row with a null file, record number,
    offset or length is ``unplaced``. An empty index returns no rows.
    """
    forests = run_concurrently(
        index.sparkSession,
        lambda: build_forest(index, primary, fan_out=fan_out),
        lambda: build_forest(index, replica, fan_out=fan_out),
    )
    mismatches = find_mismatched_leaves(*forests).selectExpr(
        "file", "node AS record_no", "start AS offset", "end - start AS length"
    )
    keys = mismatches.columns
    primary_checks, replica_checks = (
        read_records(mismatches, archive_dir).select(
            *keys, F.col("is_sound").alias(name)
        )
        for name, archive_dir in (
            ("primary_sound", primary),
            ("replica_sound", replica),
        )
    )
    packed = index.select(*keys, F.struct("*").alias("entry"))
    status = F.expr("""CASE
            WHEN entry IS NULL THEN 'trailing_bytes'
            WHEN file IS NULL OR record_no + offset + length IS NULL THEN 'unplaced'
            WHEN primary_sound IS NULL THEN 'intact'
            WHEN primary_sound AND replica_sound THEN 'diverged'
            WHEN primary_sound THEN 'replica_damaged'
            WHEN replica_sound THEN 'primary_damaged'
            ELSE 'both_damaged'
        END""")
    audited = packed.join(
        materialize(primary_checks.join(replica_checks, keys)), keys, "full"
    )
    return with_struct_fields(
        audited, F.struct(*keys, status.alias("status")), packed_in="entry"
    )


def _leaf_ranges(index: DataFrame) -> DataFrame:
    records = (
        index.selectExpr("file", "record_no AS node", "offset", "length")
        .dropna()
        .distinct()
    )
    tails = records.groupBy("file").agg(
        F.expr("max(node) + 1 AS node"), F.expr("max(offset + length) AS offset")
    )
    return records.unionByName(tails.withColumn("length", F.lit(0)))


def _build_parent_level(level: DataFrame, fan_out: int) -> DataFrame:
    child_digests = F.sort_array(F.collect_list(F.struct("node", "digest")))["digest"]
    return level.groupBy("file", F.expr(f"node div {fan_out}").alias("node")).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        _digest("node", F.min("start"), F.max("end"), child_digests),
    )


def _digest(prefix: str, *parts: Column | str) -> Column:
    """Hash ``parts`` with a prefix for domain separation between leaves and internal nodes."""
    return F.sha2(F.concat_ws(":", F.lit(prefix), *parts), 256).alias("digest")
