"""Read and write small metadata files on any Hadoop-compatible file system."""

import json
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on the local disk, HDFS or an object store. Names are relative to its root."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._hadoop_path(str(path))
        self._files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._files.makeQualified(location).toString()

    def path(self, name: str) -> str:
        """Return the fully qualified path of ``name``."""
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._files.exists(self._locate(name))

    def children(self, name: str) -> list[str]:
        """List the sorted names in a subfolder, excluding those that Spark treats as hidden."""
        if not self.exists(name):
            return []
        names = [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._locate(name))
        ]
        return sorted(child for child in names if not child.startswith(("_", ".")))

    def summary(self, name: str) -> dict[str, int]:
        """Return the size, file count and modification time of a file or folder."""
        content = self._files.getContentSummary(self._locate(name))
        modified = self._files.getFileStatus(self._locate(name)).getModificationTime()
        return {
            "bytes": content.getLength(),
            "files": content.getFileCount(),
            "modified": modified,
        }

    def read_json(self, name: str) -> dict:
        """Read and parse a JSON file."""
        stream = self._files.open(self._locate(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        """Create a JSON file atomically. Raises ``FileExistsError`` if it already exists."""
        parent, _, _ = name.rpartition("/")
        temp_path = self._locate(f"{parent}/_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._locate(name)):
            raise FileExistsError(f"another writer created {self.path(name)}")

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))
