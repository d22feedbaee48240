"""Small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substr, unix_millis

_EMPTY_AUTHORITY = re.compile(r"\A([^:/]+):///")


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def input_files(df: DataFrame) -> dict[str, str]:
    """Return a path-to-URI mapping of the DataFrame's input files, including empty files."""
    # Join the URIs in the JVM, since ``DataFrame.inputFiles`` would fetch them one at a time.
    string_utils = df.sparkSession._jvm.org.apache.hadoop.util.StringUtils
    joined_uris = string_utils.join(" ", df._jdf.inputFiles())
    uris = (_EMPTY_AUTHORITY.sub(r"\1:/", uri) for uri in joined_uris.split(" ") if uri)
    return {unquote(uri): uri for uri in uris}


@dataclass(frozen=True)
class StoredFile:
    """File metadata: full ``path``, ``uri``, folder-relative ``name`` and modification time."""

    path: str
    uri: str
    name: str
    modified_ms: int


class Folder:
    """A folder on shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's non-hidden entries."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def files(self) -> Iterator[StoredFile]:
        """Recursively yield all non-hidden files, including the empty ones that Spark scans skip.

        Executors fetch modification times. The driver only looks them up for empty files.
        """
        location = self._system.makeQualified(self._path)
        root = location.getParent() if self.is_file() else location
        prefix_length = len(root.toString().rstrip("/")) + 1
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        listing = reader.load(escape_glob_path(location.toString()))
        mtimes = listing.select(
            substr("path", lit(prefix_length + 1)), unix_millis("modificationTime")
        )
        mtime_by_name = dict(
            mtimes.coalesce(self._spark.sparkContext.defaultParallelism).collect()
        )
        for path, uri in input_files(listing).items():
            name = path[prefix_length:]
            if any(part.startswith((".", "_")) for part in name.split("/")):
                continue
            if name not in mtime_by_name:
                status = self._system.getFileStatus(self._new_path(path))
                mtime_by_name[name] = status.getModificationTime()
            yield StoredFile(path, uri, name, mtime_by_name[name])

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a file atomically via a hidden temp file. Return False if the target exists."""
        target_path = self._new_path(self._path, name)
        temp_path = self._new_path(self._path, f".{name}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._system.exists(target_path) and self._system.rename(
            temp_path, target_path
        )


class TempFolder:
    """A uniquely named temporary folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(self._new_path(parent), f"starloom-{uuid.uuid4().hex}")
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._system.mkdirs(path)
        self._system.deleteOnExit(path)
        self._location = self._system.makeQualified(path).toString()

    def new_child(self) -> tuple[str, Callable[[], object]]:
        """Return a unique child path and a cleanup callback that deletes it."""
        location = f"{self._location}/{uuid.uuid4().hex}"
        return location, lambda: self._system.delete(self._new_path(location), True)
