"""Directory operations on any file system Spark supports, using the Hadoop FileSystem API."""

import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Methods take paths relative to it, which may be nested."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._as_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._files = self._at("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self, rel_path: str = "") -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        return self._list(rel_path)

    def matching(self, rel_path: str, pattern: str) -> list[str]:
        """Return the sorted entry names in a directory that match a glob pattern."""
        return self._list(rel_path, self._as_filter(pattern))

    def count(self, rel_path: str, pattern: str) -> int:
        """Count the directory entries that match a glob pattern without fetching each name."""
        return len(self._files.listStatus(self._at(rel_path), self._as_filter(pattern)))

    def contains(self, rel_path: str) -> bool:
        return self._files.exists(self._at(rel_path))

    def add_folder(self, rel_path: str) -> None:
        self._files.mkdirs(self._at(rel_path))

    def add_text(self, rel_path: str, text: str) -> None:
        """Create a small text file. Fail if the path already exists."""
        with closing(self._files.create(self._at(rel_path), False)) as stream:
            stream.write(text.encode())

    def read_text(self, rel_path: str) -> str:
        with closing(self._files.open(self._at(rel_path))) as stream:
            return stream.readAllBytes().decode()

    def move(self, src_path: str, dst_path: str) -> None:
        """Rename a file or directory if it exists. The destination's parent directory must already exist."""
        if self.contains(src_path) and not self._files.rename(
            self._at(src_path), self._at(dst_path)
        ):
            raise OSError(f"cannot move {src_path} to {dst_path} in {self.path}")

    def _remove(self, rel_path: str) -> None:
        self._files.delete(self._at(rel_path), True)

    def _list(self, rel_path: str, *filters: Any) -> list[str]:
        statuses = (
            self._files.listStatus(self._at(rel_path), *filters)
            if self.contains(rel_path)
            else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def _at(self, rel_path: str) -> Any:
        return self._as_path(f"{self.path}/{rel_path}")


class TemporaryFolder(Folder):
    """A uniquely named directory under ``parent``, deleted when the Spark application exits if not removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/tallyhouse-{uuid.uuid4().hex}")
        self.add_folder("")
        self._files.deleteOnExit(self._at(""))

    def remove(self) -> None:
        self._remove("")
        self._files.cancelDeleteOnExit(self._at(""))
