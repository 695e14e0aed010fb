"""Listing, renaming and small JSON record I/O for a folder on any Hadoop file system."""

import json
import posixpath
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so a Spark reader treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder that may not exist yet. Methods take relative paths and never delete data."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._hadoop_path(uri)
        self._fs = root_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri = self._fs.makeQualified(root_path).toString().rstrip("/")

    def path(self, name: str) -> str:
        """Return the fully qualified URI of an entry."""
        return f"{self.uri}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self.path(name))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self, name: str) -> bool:
        return self._fs.isFile(self._at(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def make(self, name: str = "") -> None:
        """Create a folder and its parents, if absent."""
        self._fs.mkdirs(self._at(name))

    def names(self, folder: str = "") -> list[str]:
        """List the entries visible to a Spark reader (no leading `_` or `.`), sorted by name."""
        if not self.exists(folder):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._at(folder))
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def names_ending_in(self, folder: str, suffix: str) -> list[str]:
        """List visible entries ending in `suffix`, filtering in the JVM to handle large folders."""
        if not self.exists(folder):
            return []
        glob_filter = getattr(self._spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            f"[^_.]*{suffix}"
        )
        statuses = self._fs.listStatus(self._at(folder), glob_filter)
        return [status.getPath().getName() for status in statuses]

    def count(self, folder: str) -> int:
        """Return the number of entries in a folder."""
        return len(self._fs.listStatus(self._at(folder))) if self.exists(folder) else 0

    def leaves(self, folder: str, depth: int) -> list[str]:
        """List the entries nested `depth` subfolders below `folder`, as paths relative to it."""
        entries = self.names(folder)
        for _ in range(depth):
            entries = [
                f"{parent}/{name}"
                for parent in entries
                for name in self.names(posixpath.join(folder, parent))
            ]
        return entries

    def first_line(self, name: str) -> str | None:
        """Return the first line of a text file, or None for a folder or an empty file."""
        if not self.is_file(name):
            return None
        jvm = self._spark._jvm
        reader = getattr(jvm, "java.io.InputStreamReader")(
            self._fs.open(self._at(name)), "UTF-8"
        )
        try:
            return getattr(jvm, "java.io.BufferedReader")(reader).readLine()
        finally:
            reader.close()

    def move(self, source: str, destination: str) -> None:
        """Rename a file or folder. The destination must not already exist."""
        if self.exists(destination):
            raise FileExistsError(self.path(destination))
        self.make(posixpath.dirname(destination))
        if not (
            self.exists(source)
            and self._fs.rename(self._at(source), self._at(destination))
        ):
            raise OSError(
                f"Could not move {self.path(source)} to {self.path(destination)}."
            )

    def write_record(self, name: str, record: dict[str, Any]) -> None:
        """Write a new JSON record atomically, using a temporary file and a rename."""
        temp_path = posixpath.join(
            posixpath.dirname(name), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(self._at(temp_path), False)
        try:
            stream.write(bytearray(json.dumps(record), "ascii"))
        finally:
            stream.close()
        self.move(temp_path, name)

    def read_record(self, name: str) -> dict[str, Any] | None:
        """Read a JSON record, or return None if it does not exist."""
        if not self.exists(name):
            return None
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
