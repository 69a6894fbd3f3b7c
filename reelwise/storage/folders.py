"""Helpers for directories and small text files on any file system configured for Spark."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system; `uri` is its fully qualified path."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._new_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.uri = self._file_system.makeQualified(self._new_path(path)).toString()

    def names(self, subdir: str) -> list[str]:
        """List the entry names in a subdirectory, or return an empty list if it does not exist."""
        if not self.has(subdir):
            return []
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path(subdir))
        ]

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._file_system.exists(self._path(name))

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._file_system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        stream = self._file_system.create(self._path(f"{name}.draft"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(f"{name}.draft", name)

    def rename(self, src: str, dst: str) -> None:
        """Rename a fully written file or subdirectory created by the caller. The destination must not exist."""
        self._file_system.mkdirs(self._path(dst).getParent())
        if self.has(dst) or not self._file_system.rename(
            self._path(src), self._path(dst)
        ):
            raise OSError(f"Could not create {self.uri}/{dst}.")

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory created by the caller."""
        self._file_system.delete(self._path(name), True)

    def _path(self, name: str):
        return self._new_path(f"{self.uri}/{name}")
