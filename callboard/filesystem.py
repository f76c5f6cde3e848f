"""File system metadata operations for any path scheme, using Spark's Hadoop client."""

import os
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system containing ``folder``. Never transfers bulk data."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(folder).getFileSystem(self._conf)

    @property
    def is_mounted(self) -> bool:
        """Whether paths are plain operating-system paths, as on a shared mount."""
        return self._fs.getUri().getScheme() == "file"

    def can_concatenate(self, path: str) -> bool:
        """Return whether files can be concatenated without copying data, as on HDFS."""
        return self._fs.hasPathCapability(
            self._path(path), "fs.capability.paths.concat"
        )

    def qualify(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def parquet_rows(self, path: str) -> int:
        """Return the row count from a Parquet file's footer, or 0 for an empty file."""
        parquet = self._jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(self._path(path), self._conf)
        if not input_file.getLength():
            return 0
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            return reader.getRecordCount()

    def entries(self, folder: str) -> dict[str, int]:
        """Map each entry name in ``folder`` to its size; empty if the folder does not exist."""
        if not self.exists(folder):
            return {}
        entries = self._fs.listStatus(self._path(folder))
        return {entry.getPath().getName(): entry.getLen() for entry in entries}

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def create_whole(self, path: str, text: str) -> None:
        """Create a small file atomically. If two writers race, one fails.

        These guarantees hold on mounts and HDFS, but not on object stores, which lack atomic rename.
        """
        with self.staging_folder(path.rpartition("/")[0]) as staging:
            self.write_text(f"{staging}/text", text)
            if self.is_mounted:
                # A rename would overwrite a concurrent writer's file; a hard link fails instead.
                link_uris = f"{staging}/text", self.qualify(path)
                os.link(*(self._path(uri).toUri().getPath() for uri in link_uris))
            else:
                self.rename(f"{staging}/text", path)

    def concatenate(self, target: str, sources: list[str]) -> None:
        """Move the contents of ``sources``, in order, to the end of ``target``."""
        self._fs.concat(
            self._path(target), self._array(self._path, map(self._path, sources))
        )

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if ``target`` already exists."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            error_class = FileExistsError if self.exists(target) else OSError
            raise error_class(f"could not rename {source} to {target}")

    def replace(self, source: str, target: str) -> None:
        """Move a fully written file to ``target``, overwriting any existing file."""
        if self._fs.rename(self._path(source), self._path(target)):
            return
        hadoop = self._jvm.org.apache.hadoop.fs
        context = hadoop.FileContext.getFileContext(self._fs.getUri(), self._conf)
        overwrite = self._array(
            hadoop.Options.Rename, [hadoop.Options.Rename.OVERWRITE]
        )
        context.rename(self._path(source), self._path(target), overwrite)

    def delete(self, path: str) -> None:
        """Recursively delete a path. Only use on paths the caller created in this run."""
        self._fs.delete(self._path(path), True)

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Create a hidden staging folder in ``parent`` and delete it when the context exits."""
        folder = self.qualify(f"{parent}/_staging-{uuid4().hex}")
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self.delete(folder)

    def session_folder(self, parent: str) -> str:
        """Create a scratch folder in ``parent`` that is deleted when the application exits."""
        folder = f"{parent}/scratch-{uuid4().hex}"
        self.make_folder(folder)
        self._fs.deleteOnExit(self._path(folder))
        return folder

    def _array(self, java_class, values):
        values = tuple(values)
        array = self._gateway.new_array(java_class, len(values))
        for index, value in enumerate(values):
            array[index] = value
        return array
