"""File utilities for any Hadoop-compatible file system (HDFS, object store, local)."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory path accessible from every node in the cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        # Look up the fully qualified name to avoid a failed classpath search per package segment.
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for use by non-Spark readers."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def is_on_local_disk(self) -> bool:
        return self.uri().startswith("file:")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or [] if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def make_folder(self) -> SharedPath:
        self._fs.mkdirs(self._path)
        return self

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def draft(self) -> SharedPath:
        """Return a unique, hidden staging path in this directory, to be renamed once written."""
        return self / f"_draft-{uuid4().hex}"

    def publish(self, name: str, content: bytes) -> SharedPath:
        """Write a file to this directory atomically, so readers never see partial content."""
        staging_path = self.draft()
        stream = self._fs.create(staging_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return staging_path.move_to(self / name)

    def move_to(self, target: SharedPath) -> SharedPath:
        """Rename this path to ``target``, raising ``FileExistsError`` if it already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")
        return target


class NewFolder(SharedPath):
    """A directory created and owned by this object. Deletes are restricted to such directories."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.make_folder()

    def relocate(self, target: SharedPath) -> None:
        """Move the directory and point this object at the new location."""
        self.move_to(target)
        self.path, self._path = target.path, target._path

    def remove_part(self, name: str) -> None:
        self._fs.delete((self / name)._path, True)


class TemporaryFolder(NewFolder):
    """A uniquely named temporary directory, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/tideline-{uuid4().hex}")
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
