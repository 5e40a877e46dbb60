"""Binary file I/O from within Spark tasks, on any filesystem that Arrow supports."""

import uuid

import xxhash
from pyarrow import fs
from pyspark import TaskContext


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class PartFile:
    """A content-addressed part file that is published only once it is fully written.

    A retried task either overwrites its file with identical bytes or writes a different file.
    In both cases, the offsets reported by a completed task remain valid.
    """

    def __init__(self, dir_uri: str, suffix: str):
        self._files, self._folder = locate(dir_uri)
        self._files.create_dir(self._folder)
        self._draft = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        self._stream = self._files.open_output_stream(self._draft, buffer_size=2**20)
        self._digest = xxhash.xxh3_64()
        self._suffix = suffix
        self.size = 0

    def append(self, data: bytes) -> dict[str, int]:
        """Append bytes and return their ``offset`` and ``length``."""
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)
        return {"offset": self.size - len(data), "length": len(data)}

    def publish(self) -> str:
        """Close the file, move it to its final path and return the file name."""
        self._stream.close()
        partition_id = TaskContext.get().partitionId()
        name = f"part-{partition_id:05d}-{self._digest.hexdigest()}{self._suffix}"
        self._files.move(self._draft, f"{self._folder}/{name}")
        return name


class RangeReader:
    """Reads byte ranges from files in a directory, keeping the most recently read file open."""

    def __init__(self, dir_uri: str):
        self._files, self._folder = locate(dir_uri)
        self._name = self._file = None

    def __enter__(self) -> "RangeReader":
        return self

    def __exit__(self, *_exc_info) -> None:
        self._close()

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        """Read ``length`` bytes starting at ``offset``, or the whole file by default."""
        if name != self._name:
            self._close()
            self._name, self._file = name, self._files.open_input_file(
                f"{self._folder}/{name}"
            )
        return self._file.read_at(
            self._file.size() if length is None else length, offset
        )

    def _close(self) -> None:
        if self._file is not None:
            self._file.close()
