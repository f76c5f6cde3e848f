"""Write, index and read WARC archives: folders of files with one gzip member per record.

An archive's index has one row per record, with its ``file``, ``record_no`` (from 0), ``offset``,
``length`` and ``url``. The index is the source of truth for the archive's contents and lets tasks
read one file in parallel. Executors access the folder directly, so it must be on a shared mount or
an object store.
"""

import gzip
import hashlib
import zlib
from base64 import b16encode, b32encode, b64encode
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from callboard.filesystem import FileSystem
from callboard.llm.batches import map_rows, iter_slices
from callboard.llm.columns import with_struct_fields
from callboard.operators.skew import get_shuffle_partitions
from callboard.workspace import save

INDEX_FOLDER = "index"
SUFFIX = ".warc.gz"

_INDEX_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_no": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
    }
)
_PAGE_INDEX_SCHEMA = _INDEX_SCHEMA.append(pa.field("page_id", pa.int64()))
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha224", "sha256", "sha384", "sha512"}
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 20
_SCAN_BYTES = 1 << 14


def write_archive(
    pages: DataFrame, folder: str, captured_at: datetime, *, file_bytes: int = 1 << 28
) -> DataFrame:
    """Write each page (``page_id``, ``url``, ``html``) as a resource record and return the index.

    Each task rolls over to a new file after ``file_bytes``. File names include a content hash and
    files are committed only when complete, so task retries are idempotent. The index, which also
    has ``page_id``, is saved to the folder last; the write fails if an index already exists.

    Null html is stored as an empty block and a null url as ``about:blank``. Invalid URI characters
    are percent-encoded. Duplicate rows and rows with null ids each get a record. Empty input
    produces no WARC files.
    """
    folder = FileSystem(pages.sparkSession, folder).qualify(folder)
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        rows = (
            row
            for batch in batches
            for chunk in iter_slices(batch)
            for row in chunk.to_pylist()
        )
        records = (
            (row, _serialize_record(row, warc_date, f"{partition_id}/{i}"))
            for i, row in enumerate(rows)
        )
        for file_no, first_record in enumerate(records):
            stem = f"part-{partition_id:05d}-{file_no:04d}"
            entries = _write_file(
                folder, stem, chain([first_record], records), file_bytes
            )
            yield pa.RecordBatch.from_pylist(entries, _PAGE_INDEX_SCHEMA)

    input_df = pages.selectExpr("bigint(page_id) AS page_id", "url", "html")
    return save(
        input_df.mapInArrow(write_partition, from_arrow_schema(_PAGE_INDEX_SCHEMA)),
        f"{folder}/{INDEX_FOLDER}",
    )


def index_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Index a folder's ``.warc.gz`` files, including third-party ones, streaming each file once.

    If a gzip member cannot be decompressed, the rest of its file becomes one entry with a null url.
    """
    folder = FileSystem(spark, folder).qualify(folder)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_folder(folder)
        for file_name in (
            name for batch in batches for name in batch["file"].to_pylist()
        ):
            with filesystem.open_input_stream(
                f"{root}/{file_name}", None, _READ_BYTES
            ) as stream:
                entries = [
                    (file_name, i, *entry)
                    for i, entry in enumerate(_iter_gzip_members(stream.read))
                ]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(_INDEX_SCHEMA.names, e)) for e in entries], _INDEX_SCHEMA
            )

    files = spark.read.format("binaryFile").load(folder, pathGlobFilter=f"*{SUFFIX}")
    file_names = files.select(F.substring_index("path", "/", -1).alias("file"))
    return file_names.mapInArrow(index_partition, from_arrow_schema(_INDEX_SCHEMA))


def read_ranges(ranges: DataFrame, folder: str) -> DataFrame:
    """Read each byte range (``file``, ``offset``, ``length``) into ``stored``; add ``file_size``.

    Nearby ranges are coalesced into one read. A range is truncated at end of file, and is empty if
    its offset or length is null. A null or missing file gives empty bytes and a null size.
    Duplicate rows are preserved.
    """
    spark = ranges.sparkSession
    folder = FileSystem(spark, folder).qualify(folder)
    ranges = ranges.drop("stored", "file_size")

    def read_group(group: pa.Table) -> pa.Table:
        offsets, lengths = (
            group[name].fill_null(0).to_numpy() for name in ("offset", "length")
        )
        lengths = lengths * group["offset"].is_valid().to_numpy()
        start = offsets.min()
        stop = (offsets + lengths).max()
        data, file_size = _read_bytes(folder, group["file"][0].as_py(), start, stop)
        payloads = [
            data[pos : pos + length] for pos, length in zip(offsets - start, lengths)
        ]
        return group.append_column(
            "stored", pa.array(payloads, pa.binary())
        ).append_column("file_size", pa.array([file_size] * len(payloads), pa.int64()))

    added_columns = {
        "stored": F.lit(None).cast("binary"),
        "file_size": F.lit(None).cast("long"),
    }
    group_keys = F.col("file"), F.expr(f"offset div {_READ_BYTES}")
    # Set the partition count explicitly: the index is small, so AQE would coalesce to too few tasks.
    grouped = ranges.repartition(get_shuffle_partitions(spark), *group_keys).groupBy(
        *group_keys
    )
    return grouped.applyInArrow(read_group, ranges.withColumns(added_columns).schema)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the indexed records, adding ``headers`` (lowercase names), ``block`` and ``is_sound``.

    ``is_sound`` is true if the gzip member decompresses with a valid checksum and contains a WARC
    record matching its declared length and block digest. The digest is checked only if present and
    its algorithm is supported. Headers and block are null for invalid records and for rows with a
    null file, offset or length.
    """
    return_schema = "headers map<string, string>, block binary, is_sound boolean"
    parsed = with_struct_fields(
        read_ranges(index, folder), map_rows(_parse_record, return_schema, "stored")
    )
    return parsed.drop("stored", "file_size")


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and path."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://", 1), safe=":/@")
    )


def _read_bytes(
    folder: str, file_name: str | None, start: int, stop: int
) -> tuple[bytes, int | None]:
    """Return a byte range, truncated at EOF, and the file size (None if the file is missing)."""
    if file_name:
        filesystem, root = open_folder(folder)
        with suppress(FileNotFoundError), filesystem.open_input_file(
            f"{root}/{file_name}"
        ) as file:
            size = file.size()
            return (
                file.read_at(min(stop, size) - start, start) if start < size else b""
            ), size
    return b"", None


def _serialize_record(page: dict, warc_date: str, sequence_id: str) -> bytes:
    block = (page["html"] or "").encode()
    uri = quote(page["url"] or "about:blank", safe=_URI_PUNCTUATION)
    digest = hashlib.sha256(block).hexdigest()
    headers = (
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{uuid5(NAMESPACE_URL, f'{uri} {warc_date} {digest} {sequence_id}').urn}>",
        f"WARC-Date: {warc_date}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Block-Digest: sha256:{digest}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(block)}",
    )
    record = "\r\n".join(headers).encode() + _BLANK_LINE + block + _BLANK_LINE
    return gzip.compress(record, compresslevel=4, mtime=0)


def _write_file(
    folder: str, stem: str, records: Iterable[tuple[dict, bytes]], file_bytes: int
) -> list[dict]:
    """Write records until the file reaches ``file_bytes``, and return their index entries."""
    filesystem, root = open_folder(folder)
    filesystem.create_dir(root)
    temp_path = f"{root}/_draft-{uuid4().hex}"
    digest = hashlib.sha256()
    entries = []
    offset = 0
    with filesystem.open_output_stream(temp_path, None) as stream:
        for record_no, (page, member) in zip(count(), records):
            stream.write(member)
            digest.update(member)
            location = {"record_no": record_no, "offset": offset, "length": len(member)}
            entries.append({"page_id": page["page_id"], "url": page["url"], **location})
            offset += len(member)
            if offset >= file_bytes:
                break
    file_name = f"{stem}-{digest.hexdigest()[:16]}{SUFFIX}"
    filesystem.move(temp_path, f"{root}/{file_name}")
    return [{"file": file_name, **entry} for entry in entries]


def _iter_gzip_members(
    read: Callable[[int], bytes],
) -> Iterator[tuple[int, int, str | None]]:
    """Yield the offset, length and target URI of each gzip member in a stream."""
    offset, buffer = 0, read(_SCAN_BYTES)
    while buffer:
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        prefix = b""
        length = 0
        while buffer and not decompressor.eof:
            with suppress(zlib.error):
                prefix = (prefix + decompressor.decompress(buffer))[:_SCAN_BYTES]
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data or read(_SCAN_BYTES)
        yield offset, length, (
            _parse_headers(prefix).get("warc-target-uri") if decompressor.eof else None
        )
        offset += length


def _parse_headers(record: bytes) -> dict[str, str]:
    lines = record.partition(_BLANK_LINE)[0].decode(errors="replace").split("\r\n")[1:]
    fields = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _parse_record(
    member: bytes,
) -> tuple[list[tuple[str, str]] | None, bytes | None, bool]:
    try:
        record = zlib.decompress(member, _GZIP_FORMAT)
    except zlib.error:
        return None, None, False
    headers = _parse_headers(record)
    block = record.partition(_BLANK_LINE)[2].removesuffix(_BLANK_LINE)
    is_complete = record.startswith(b"WARC/") and headers.get("content-length") == str(
        len(block)
    )
    if is_complete and _passes_digest_check(
        block, headers.get("warc-block-digest", "")
    ):
        return list(headers.items()), block, True
    return None, None, False


def _passes_digest_check(block: bytes, declared_digest: str) -> bool:
    """Check a block against an ``algorithm:value`` digest; missing or unsupported algorithms pass.

    The header does not specify an encoding, so base16, base32 and base64 are all accepted.
    """
    algorithm, _, value = declared_digest.lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    encoded_digests = (
        encode(digest).decode().lower() for encode in (b16encode, b32encode, b64encode)
    )
    return any(encoded.rstrip("=") == value.rstrip("=") for encoded in encoded_digests)
