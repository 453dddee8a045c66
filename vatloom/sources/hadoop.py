"""Directory operations via the Hadoop FileSystem API, so they work on any storage Spark can use."""

from collections.abc import Iterator, Sequence
from copy import copy
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A directory entry. `size` is in bytes for files and None for directories."""

    name: str
    size: int | None

    @property
    def is_folder(self) -> bool:
        return self.size is None


class HadoopPath:
    """A path on any file system available to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._to_path(path)
        self._fs = jvm_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(jvm_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "HadoopPath":
        return self._at(self._to_path(self._path, f"./{name}"))

    @property
    def name(self) -> str:
        return self._path.getName()

    def parent(self) -> "HadoopPath":
        return self._at(self._path.getParent())

    def uri(self) -> str:
        """Return the absolute, percent-encoded URI that Spark reports in `_metadata.file_path`."""
        return self._to_path(str(self)).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def touch(self) -> None:
        self._fs.create(self._path, True).close()

    def entries(self) -> Iterator[FileEntry]:
        """Yield direct children, including empty and hidden ones, using a paginated listing."""
        listing = self._fs.listStatusIterator(self._path)
        while listing.hasNext():
            status = listing.next()
            yield FileEntry(
                status.getPath().getName(), status.getLen() if status.isFile() else None
            )

    def folders_holding(self, file_name: str) -> list[str]:
        """Return the names of direct, non-hidden subdirectories that contain `file_name`."""
        matches = self._matches(f"[!.]*/{file_name}")
        return [match.getPath().getParent().getName() for match in matches]

    def shares_file_system(self, other: "HadoopPath") -> bool:
        return self._fs.getUri().equals(other._fs.getUri())

    def move_to(self, target: "HadoopPath") -> None:
        """Rename this path to `target`, which must be on the same file system and not yet exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"{self} can't be renamed to {target}")

    def _at(self, path: JavaObject) -> "HadoopPath":
        clone = copy(self)
        clone._path = path
        return clone

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        return self._fs.globStatus(self._to_path(self._path, pattern)) or []


class WorkFolder(HadoopPath):
    """A working directory created by the running application, which never deletes any others."""

    def create_until_exit(self) -> None:
        """Create the directory and register it for deletion on application exit."""
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
