"""Small-file operations on any Hadoop-compatible file system."""

import fnmatch
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

# Folder paths generated by this process. Only these are eligible for deletion.
_own_folders: set[str] = set()

# Disable the .crc files that Hadoop writes on local disks. Parquet has its own checksums.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class StorageUsage(NamedTuple):
    """File count and total size in bytes."""

    files: int
    bytes: int


class Folder:
    """A folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        apache = spark._jvm.org.apache
        self.path = path
        self._to_path = apache.hadoop.fs.Path
        self._apache = apache
        self._files = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def contains(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._files.exists(self._at(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted basenames of paths matching a glob pattern under this folder."""
        statuses = self._files.globStatus(self._at(pattern))
        paths = self._apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        # Fetch the array as one string to avoid several JVM calls per element.
        listing = self._apache.commons.lang3.ArrayUtils.toString(paths).strip("{}")
        names = (path.rpartition("/")[2] for path in listing.split(","))
        return sorted(fnmatch.filter(names, pattern.rpartition("/")[2]))

    def new_name(self, label: str) -> str:
        """Generate a unique subfolder name and register it as deletable by this process."""
        name = f"{label}-{uuid.uuid4().hex[:20]}"
        _own_folders.add(f"{self.path}/{name}")
        return name

    def remove_own(self, name: str) -> bool:
        """Delete a subfolder or a path inside it; return False if this process does not own it."""
        if f"{self.path}/{name.partition('/')[0]}" not in _own_folders:
            return False
        self._files.delete(self._at(name), True)
        _own_folders.discard(f"{self.path}/{name}")
        return True

    def make(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._files.mkdirs(self._at(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder; fail if the destination exists."""
        if self.contains(new_name) or not self._files.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name} was written by another job")

    def usage(self, *names: str) -> StorageUsage:
        """Return the total file count and size of the given subfolders."""
        stats = [self._files.getContentSummary(self._at(name)) for name in names]
        return StorageUsage(
            sum(s.getFileCount() for s in stats), sum(s.getLength() for s in stats)
        )

    def row_groups(self, name: str) -> int | None:
        """Return a Parquet file's row group count, or None if the path is not a file."""
        if not self._files.isFile(self._at(name)):
            return None
        reader = self._apache.parquet.hadoop.ParquetFileReader
        return (
            reader.readFooter(self._files.getConf(), self._at(name)).getBlocks().size()
        )

    def row_count(self, name: str) -> int:
        """Return the total row count of a subfolder's Parquet files from their footers."""
        reader = self._apache.parquet.hadoop.ParquetFileReader
        conf = self._files.getConf()
        total = 0
        for file in self.names(f"{name}/*.parquet"):
            row_groups = reader.readFooter(conf, self._at(f"{name}/{file}")).getBlocks()
            total += sum(
                row_groups.get(i).getRowCount() for i in range(row_groups.size())
            )
        return total

    def uri(self) -> str:
        """Return the folder's fully qualified URI, which resolves the same way on every node."""
        return (
            self._files.makeQualified(self._to_path(self.path)).toUri().toASCIIString()
        )

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file; fail if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        return self.read(name).decode()

    def publish_text(self, name: str, text: str) -> None:
        """Write UTF-8 text to a new file using ``publish``."""
        self.publish(name, text.encode())

    def _at(self, name: str):
        return self._to_path(f"{self.path}/{name}")
