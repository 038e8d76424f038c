"""Small-file I/O and directory listing on any file system configured for Spark (HDFS, S3, local)."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop file system directory that may not exist yet. Names and glob patterns are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        path = self._jvm.org.apache.hadoop.fs.Path(str(location))
        self.filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.hadoop_path = self.filesystem.makeQualified(path)
        self.uri: str = self.hadoop_path.toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def size_in_bytes(self) -> int:
        return self.filesystem.getContentSummary(self.hadoop_path).getLength()

    def file_count(self) -> int:
        return self.filesystem.getContentSummary(self.hadoop_path).getFileCount()

    def has(self, name: str) -> bool:
        return self.filesystem.exists(self._path(name))

    def is_file(self, name: str) -> bool:
        return self.filesystem.isFile(self._path(name))

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, in sorted order."""
        return [self._name(status) for status in self._glob(pattern)]

    def find_last(self, pattern: str) -> str | None:
        matches = self._glob(pattern)
        return self._name(matches[-1]) if matches else None

    def read_json(self, name: str) -> Any:
        stream = self.filesystem.open(self._path(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def overwrite_json(self, name: str, content: Any) -> None:
        """Overwrite a JSON file in place. This is not atomic: readers may see a partial write."""
        stream = self.filesystem.create(self._path(name), True)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically create a JSON file, raising ``FileExistsError`` if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.overwrite_json(temp_name, content)
        temp_path = self._path(temp_name)
        target_path = self._path(name)
        if self.filesystem.exists(target_path) or not self.filesystem.rename(
            temp_path, target_path
        ):
            self.filesystem.delete(temp_path, False)
            raise FileExistsError(self / name)

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self / name)

    def _glob(self, pattern: str):
        return self.filesystem.globStatus(self._path(pattern)) or []

    def _name(self, status) -> str:
        return status.getPath().toString().removeprefix(self / "")
