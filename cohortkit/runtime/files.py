"""Small-file operations on any file system accessible to Spark.

Atomic writes rely on an atomic rename, which HDFS and POSIX file systems provide. Object stores that
implement rename as a copy are fine for inputs and scratch space, but not for persistent tables.
"""

import contextlib
import json
import posixpath
import uuid
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Append path components to a directory path or URI."""
    return posixpath.join(folder, *parts)


def unique_name(prefix: str) -> str:
    """Generate a file or directory name that is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex}"


class HadoopFileSystem:
    """Wrapper around the session's Hadoop file systems, used for manifests, reports and directory moves."""

    def __init__(self, spark: SparkSession):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._new_path(path)
        return hadoop_path.getFileSystem(self._hadoop_conf), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def make_folder(self, folder: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)

    def make_scratch_folder(self, parent: str) -> str:
        """Create a temporary directory under `parent` that is deleted when the application exits."""
        folder = join_path(parent, unique_name("scratch"))
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return folder

    @contextlib.contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a new hidden staging directory under `parent` and delete it when the context exits."""
        folder = join_path(parent, unique_name("_staging"))
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)
        try:
            yield folder
        finally:
            fs.delete(hadoop_path, True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raise `FileExistsError` if the target already exists."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(f"{target} already exists")
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._new_path(source), hadoop_path):
            raise OSError(f"could not move {source} to {target}")

    def publish_once(self, folder: str, write_fn: Callable[[str], object]) -> None:
        """Call `write_fn` with a staging path, then rename its output to `folder`. No-op if `folder` exists."""
        if not self.exists(folder):
            with self.staging_folder(
                posixpath.dirname(folder.rstrip("/"))
            ) as staging_dir:
                write_fn(join_path(staging_dir, "draft"))
                self.move(join_path(staging_dir, "draft"), folder)

    def read_json(self, path: str) -> Any:
        """Read and parse a JSON file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def publish_json(self, path: str, content: Any) -> None:
        """Create a JSON file atomically by writing a hidden temporary file and renaming it."""
        temp_path = join_path(posixpath.dirname(path), unique_name("_draft"))
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_path, path)
