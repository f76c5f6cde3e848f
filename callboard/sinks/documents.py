"""Parallel writer for named, single-file documents of any size.

A document consists of opening text, comma-separated records and closing text. The records are
range-partitioned and written as text fragments, so a large document is sorted and encoded in
parallel. The fragments are then concatenated using the cheapest method the file system supports,
and the result is renamed into place, so readers see either the old document or the new one.
"""

import os
import sys
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import BinaryIO
from urllib.parse import unquote

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.filesystem import FileSystem
from callboard.workspace import checkpoint, run_concurrently

# Serialize this module's functions with each task so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEPARATOR = ","
_COPY_BUFFER_BYTES = 8 << 20


@dataclass(frozen=True)
class _Fragment:
    """The first ``length`` bytes of a file."""

    path: str
    length: int


def write_documents(
    df: DataFrame,
    folder: str,
    *,
    order: Sequence[str],
    opening: str,
    closing: str,
    even_if_empty: Collection[str] = (),
) -> list[str]:
    """Write or overwrite one file in ``folder`` per ``file_name``, and return the file names.

    Each file contains its rows' ``text``, sorted by ``order``. Files listed in ``even_if_empty``
    are written even if they have no rows. Other files in the folder are not modified.
    """
    spark = df.sparkSession
    fs = FileSystem(spark, folder)
    with fs.staging_folder(folder) as staging:
        bodies = dict.fromkeys(even_if_empty, []) | _write_fragments(
            df, order, fs, staging
        )
        header = _write_text_fragment(fs, f"{staging}/opening", opening)
        footer = _write_text_fragment(fs, f"{staging}/closing", closing)
        documents = {
            f"{staging}/{name}": [header, *body, footer]
            for name, body in bodies.items()
        }
        if not documents:
            return []
        if fs.is_mounted:
            _concat_at_offsets(spark, documents)
        elif fs.can_concatenate(staging):
            _concat_hdfs_blocks(spark, fs, documents)
        else:
            _concat_as_streams(spark, documents)
        for name in bodies:
            fs.replace(f"{staging}/{name}", f"{folder}/{name}")
    return sorted(bodies)


def _write_fragments(
    df: DataFrame, order: Sequence[str], fs: FileSystem, staging: str
) -> dict[str, list[_Fragment]]:
    """Write and return each document's ordered fragments, at most partitions + documents in total."""
    root = f"{staging}/fragments"
    # Checkpoint because range partitioning reads its input twice, first to sample it.
    df = checkpoint(df.select("file_name", *order, "text"))
    writer = (
        df.repartitionByRange("file_name", *order)
        .sortWithinPartitions("file_name", *order)
        .select("file_name", "text")
        .write.partitionBy("file_name")
        .option("maxRecordsPerFile", 0)
    )
    _, (expected_bytes,) = run_concurrently(
        df.sparkSession,
        lambda: writer.text(root, compression="none", lineSep=SEPARATOR),
        df.agg(F.zeroifnull(F.sum(F.octet_length("text") + len(SEPARATOR)))).first,
    )
    bodies = {}
    for subfolder in fs.entries(root):
        if not subfolder.startswith("file_name="):
            continue
        sizes = fs.entries(f"{root}/{subfolder}")
        parts = sorted(
            (name for name in sizes if name.startswith("part-")), key=_parse_task_number
        )
        sizes[parts[-1]] -= len(SEPARATOR)
        fragments = [
            _Fragment(f"{root}/{subfolder}/{part}", sizes[part]) for part in parts
        ]
        bodies[unquote(subfolder.removeprefix("file_name="))] = fragments
    actual_bytes = sum(fragment.length for body in bodies.values() for fragment in body)
    if actual_bytes + len(bodies) * len(SEPARATOR) != expected_bytes:
        raise OSError(
            f"fragments are missing from {root}; do all executors share that folder?"
        )
    return bodies


def _parse_task_number(part_file: str) -> int:
    return int(part_file.split("-")[1])


def _write_text_fragment(fs: FileSystem, path: str, text: str) -> _Fragment:
    fs.write_text(path, text)
    return _Fragment(path, len(text.encode()))


def _concat_at_offsets(
    spark: SparkSession, documents: dict[str, list[_Fragment]]
) -> None:
    """Copy fragments to their offsets in parallel on a shared mount. Each copy is idempotent."""
    copy_specs = []
    for target, fragments in documents.items():
        with open(_to_local_path(target), "xb") as document:
            document.truncate(sum(fragment.length for fragment in fragments))
        offsets = accumulate((fragment.length for fragment in fragments), initial=0)
        copy_specs += [
            (fragment, target, offset) for fragment, offset in zip(fragments, offsets)
        ]

    def copy_to_offset(copy_spec: tuple[_Fragment, str, int]) -> None:
        fragment, target, offset = copy_spec
        with open(_to_local_path(fragment.path), "rb") as source, open(
            _to_local_path(target), "r+b"
        ) as sink:
            sink.seek(offset)
            _copy_bytes(source, sink, fragment.length)

    num_buffers = (
        sum(fragment.length for fragment, _, _ in copy_specs) // _COPY_BUFFER_BYTES
    )
    spark.sparkContext.parallelize(
        copy_specs, min(len(copy_specs), num_buffers + 1)
    ).foreach(copy_to_offset)


def _concat_hdfs_blocks(
    spark: SparkSession, fs: FileSystem, documents: dict[str, list[_Fragment]]
) -> None:
    """Merge fragments with HDFS concat, copying only each document's head and tail."""
    to_copy, to_concat = {}, {}
    for target, fragments in documents.items():
        middle_paths = [fragment.path for fragment in fragments[2:-2]]
        if middle_paths:
            # HDFS concat requires all files to be in the same directory.
            head = f"{middle_paths[0]}.head"
            tail = f"{middle_paths[-1]}.tail"
            to_copy |= {head: fragments[:2], tail: fragments[-2:]}
            to_concat[target] = [head, *middle_paths, tail]
        else:
            to_copy[target] = fragments
    _concat_as_streams(spark, to_copy)
    for target, (head, *rest) in to_concat.items():
        fs.concatenate(head, rest)
        fs.rename(head, target)


def _concat_as_streams(
    spark: SparkSession, documents: dict[str, list[_Fragment]]
) -> None:
    """Concatenate fragments by buffered copy, for stores that only support sequential writes."""

    def stream_document(document: tuple[str, list[_Fragment]]) -> None:
        target, fragments = document
        arrow_fs, path = _resolve_arrow_location(target)
        with arrow_fs.open_output_stream(path, compression=None) as sink:
            for fragment in fragments:
                source_path = _resolve_arrow_location(fragment.path)[1]
                with arrow_fs.open_input_stream(
                    source_path, compression=None
                ) as source:
                    _copy_bytes(source, sink, fragment.length)

    spark.sparkContext.parallelize(list(documents.items()), len(documents)).foreach(
        stream_document
    )


def _copy_bytes(source: BinaryIO, sink: BinaryIO, length: int) -> None:
    while length:
        block = source.read(min(length, _COPY_BUFFER_BYTES))
        if not block:
            raise EOFError("a fragment is shorter than its listing said")
        sink.write(block)
        length -= len(block)


def _to_local_path(path: str) -> str:
    return os.path.normpath(path.removeprefix("file:"))


def _resolve_arrow_location(path: str):
    from pyarrow.fs import FileSystem as ArrowFileSystem

    return ArrowFileSystem.from_uri(path.replace("s3a://", "s3://", 1))
