import gzip
import hashlib
import shutil
from base64 import b32encode, b64encode
from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException

from callboard.llm.fixity import audit_replicas, build_forest, find_mismatched_leaves
from callboard.llm.tables import SCHEMAS
from callboard.llm.warc import index_archive, read_records, write_archive
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, generate_text

CAPTURED_AT = datetime(2025, 3, 4, 5, 6, 7, tzinfo=UTC)
LOCATION_COLUMNS = ["file", "record_no", "offset", "length"]

# The pages are synthetic, and the tests simulate corruption on copies of their archive.
PAGES = [
    *(
        (i, f"http://example.com/{i}", f"<p>{generate_text(i, 60)}</p>")
        for i in range(100)
    ),
    *((100 + i, None, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    (200, "http://example.com/é\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n"),
    *[(None, "http://example.com/twice", "same")] * 2,
    (201, "http://example.com/long", generate_text(0, 600_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("an archive")
    pages_df = spark.createDataFrame(PAGES, SCHEMAS["pages"]).coalesce(1)
    pages_df = support.with_clashing_columns(pages_df, "file", "offset")
    return folder, write_archive(pages_df, str(folder), CAPTURED_AT, file_bytes=8_000)


def flip_bit(folder, entry) -> None:
    content = bytearray((folder / entry.file).read_bytes())
    content[entry.offset + entry.length // 2] ^= 1
    (folder / entry.file).write_bytes(content)


def test_pages_round_trip_through_archive(archive):
    folder, index_df = archive
    records = read_records(index_df, str(folder)).collect()
    assert Counter(
        (row.page_id, row.url, row.block.decode()) for row in records
    ) == Counter((page_id, url, html or "") for page_id, url, html in PAGES)
    assert {
        (row.headers["warc-type"], row.headers["warc-date"]) for row in records
    } == {("resource", "2025-03-04T05:06:07Z")}
    assert len({row.headers["warc-record-id"] for row in records}) == len(PAGES)
    assert gzip.decompress((folder / records[0].file).read_bytes()).startswith(
        b"WARC/1.1\r\n"
    )


def test_rebuilt_index_matches_original(spark, archive):
    folder, index_df = archive
    rebuilt_df = index_archive(spark, str(folder))
    assert sorted(rebuilt_df.select(LOCATION_COLUMNS).collect()) == sorted(
        index_df.select(LOCATION_COLUMNS).collect()
    )


def test_indexing_stops_at_corrupt_gzip_member(spark, tmp_path):
    member = gzip.compress(
        b"WARC/1.0\r\nWARC-Target-URI: u\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    (tmp_path / "a.warc.gz").write_bytes(member + b"junk" * 9_000 + member)
    records = read_records(index_archive(spark, str(tmp_path)), str(tmp_path)).collect()
    assert sorted(
        (row.offset, row.length, row.url, row.is_sound) for row in records
    ) == [
        (0, len(member), "u", True),
        (len(member), 36_000 + len(member), None, False),
    ]


def test_validates_block_against_declared_digest(spark, tmp_path):
    def make_gzip_member(block: str, digest: str) -> bytes:
        header = (
            f"WARC/1.0\r\nWARC-Block-Digest: {digest}\r\nContent-Length: {len(block)}"
        )
        return gzip.compress(f"{header}\r\n\r\n{block}\r\n\r\n".encode())

    digests = [
        f"sha1:{b32encode(hashlib.sha1(b'true').digest()).decode()}",
        f"SHA-256:{hashlib.sha256(b'true').hexdigest()}",
        f"md5:{b64encode(hashlib.md5(b'true').digest()).decode()}",
        "unheard-of:1234",
    ]
    members = (
        make_gzip_member(block, digest)
        for block in ("true", "fake")
        for digest in digests
    )
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    records_df = read_records(index_archive(spark, str(tmp_path)), str(tmp_path))
    assert sorted(
        row.record_no for row in records_df.collect() if not row.is_sound
    ) == [4, 5, 6]


def test_index_rows_with_null_location_are_marked_invalid(spark, archive):
    folder, index_df = archive
    filename, _, offset, length = (
        index_df.filter("record_no = 0").select(LOCATION_COLUMNS).first()
    )
    rows = [
        (filename, 0, offset, length),
        (filename, 1, None, length),
        (filename, 2, offset, None),
    ]
    malformed_df = spark.createDataFrame(
        [*rows, (None, 3, offset, length)], index_df.select(LOCATION_COLUMNS).schema
    )
    validity = {
        row.record_no: row.is_sound
        for row in read_records(malformed_df, str(folder)).collect()
    }
    assert validity == {0: True, 1: False, 2: False, 3: False}


def test_audit_locates_each_corruption_type(spark, archive, tmp_path):
    folder, index_df = archive
    primary, replica = (
        shutil.copytree(folder, tmp_path / name) for name in ("one", "two")
    )
    entries = sorted(index_df.select(LOCATION_COLUMNS).collect())
    file_entries = [
        [e for e in entries if e.file == name]
        for name in sorted({e.file for e in entries})
    ]
    expected = dict.fromkeys(entries, "intact")

    for entry, target_dir, status in [
        (file_entries[0][0], primary, "primary_damaged"),
        (file_entries[0][7], replica, "replica_damaged"),
        (file_entries[1][3], primary, "both_damaged"),
    ]:
        flip_bit(target_dir, entry)
        expected[entry] = status
    (replica / file_entries[1][0].file).unlink()
    with open(replica / file_entries[2][0].file, "r+b") as file:
        file.truncate(file_entries[2][-3].offset + 5)
    lost_entries = {*file_entries[1], *file_entries[2][-3:]} - {file_entries[1][3]}
    expected |= dict.fromkeys(lost_entries, "replica_damaged")
    last = file_entries[3][-1]
    with open(replica / last.file, "r+b") as file:
        file.seek(4)
        file.write(b"time")
        file.seek(last.offset + last.length)
        file.write(b"extra")
    expected[file_entries[3][0]] = "diverged"
    expected[last.file, last.record_no + 1, last.offset + last.length, 5] = (
        "trailing_bytes"
    )

    audit_df = audit_replicas(index_df, str(primary), str(replica), fan_out=3)
    assert {
        tuple(row)[:4]: row.status
        for row in audit_df.select(*LOCATION_COLUMNS, "*").collect()
    } == expected


def test_matching_merkle_roots_short_circuit_comparison(archive):
    folder, index_df = archive
    forest = build_forest(index_df, str(folder), fan_out=5)
    assert forest.roots.count() == index_df.select("file").distinct().count()
    roots_only = replace(
        forest, levels=(*[None] * (len(forest.levels) - 1), forest.roots)
    )
    assert find_mismatched_leaves(roots_only, roots_only).collect() == []


def test_audit_handles_duplicate_and_incomplete_index_rows_and_column_collisions(
    spark, archive
):
    folder, index_df = archive
    filename = index_df.first().file
    rows = index_df.filter(index_df.file == filename).collect()
    malformed_df = spark.createDataFrame(
        [*rows, rows[0], (filename, None, None, 1, None, None)], index_df.schema
    )
    malformed_df = support.with_clashing_columns(
        malformed_df, "status", "node", "entry"
    )
    audit_rows = audit_replicas(malformed_df, str(folder), str(folder)).collect()
    assert Counter(row.status for row in audit_rows) == {
        "intact": len(rows) + 1,
        "unplaced": 1,
    }


def test_write_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    pages_df = spark.createDataFrame([], SCHEMAS["pages"])
    index_df = write_archive(pages_df, str(tmp_path), CAPTURED_AT)
    assert audit_replicas(index_df, str(tmp_path), str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_archive(pages_df, str(tmp_path), CAPTURED_AT)
