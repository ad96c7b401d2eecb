"""Read and write small metadata files on any Hadoop file system: local, HDFS or object store."""

import json
import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def scheme(self) -> str:
        """Return the URI scheme, such as ``file``, ``hdfs`` or ``s3a``."""
        return self.absolute().partition(":")[0]

    def mounted_path(self) -> str | None:
        """Return the local OS path, or ``None`` if the scheme is not ``file``."""
        if self.scheme() != "file":
            return None
        return self._fs.makeQualified(self._hadoop_path).toUri().getPath()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._hadoop_path)
        ]

    def require_replaceable(self) -> None:
        """Raise ``FileExistsError`` if the path holds anything but unversioned Spark output.

        Guards against data loss from overwriting a mistyped path.
        """
        for name in self.names():
            if name == "_versions" or not (
                name.startswith(("part-", "_", ".")) or "=" in name
            ):
                raise FileExistsError(
                    f"Will not replace {self.path}, which holds {name}"
                )

    def read_json(self) -> dict:
        """Read a JSON object written by ``write_json``."""
        stream = self._fs.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: dict) -> None:
        """Create a JSON file, serializing dates and times as ISO strings."""
        self.write_bytes(json.dumps(content, default=str).encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_file = self._sibling(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._hadoop_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this file. The target must not exist yet."""
        self._fs.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"Cannot move {self.path} to {target.path}")

    def _sibling(self, name: str) -> "Location":
        return Location(
            self._spark, f"{self._hadoop_path.getParent().toString()}/{name}"
        )
