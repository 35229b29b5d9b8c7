"""Directory operations built on the Hadoop FileSystem API, so they work on any file system Spark can read."""

import json
import time
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where a local directory can serve as shared storage."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def generate_unique_name() -> str:
    """Return a name that is unique across runs and sorts by creation time."""
    return f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"


class ManagedFileSystem:
    """Wrapper around the file system containing `root`. An instance can only delete paths it allocated."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._own: set[str] = set()
        self._versions: dict[str, list[str]] = defaultdict(list)
        self.root = self._fs.makeQualified(self._path(root)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List a directory's non-hidden entries in sorted order, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def is_empty(self, directory: str) -> bool:
        return not self._fs.listStatusIterator(self._path(directory)).hasNext()

    def make(self, directory: str) -> None:
        self._fs.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename a fully written file or directory to its final path, which must not already exist."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot move {source} to {target}")

    def read_note(self, directory: str) -> dict:
        """Read the latest version of the JSON metadata file in `directory`, or return an empty dict if none exists."""
        if not (versions := self.names(directory)):
            return {}
        stream = self._fs.open(self._path(f"{directory}/{versions[-1]}"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def update_note(self, directory: str, entries: dict) -> None:
        """Upsert entries into the JSON metadata file and publish the new version atomically."""
        payload = json.dumps(self.read_note(directory) | entries, indent=2)
        temp_path = f"{directory}/_{generate_unique_name()}"
        final_path = self.claim(directory)
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(payload.encode())
        finally:
            stream.close()
        self.move(temp_path, final_path)
        self.supersede(directory, final_path)

    def claim(self, parent: str) -> str:
        """Allocate a unique path under `parent`, owned by this instance."""
        path = f"{parent}/{generate_unique_name()}"
        self._own.add(path)
        return path

    @contextmanager
    def attempt(self, parent: str) -> Iterator[str]:
        """Yield a new output path under `parent` and delete it if the block raises."""
        output_dir = self.claim(parent)
        try:
            yield output_dir
        except BaseException:
            self.discard(output_dir)
            raise

    def supersede(self, resource: str, path: str) -> None:
        """Register `path` as the latest version of `resource`.

        The previous version from this run is retained for in-flight readers; older ones from this run are deleted.
        """
        versions = self._versions[resource]
        versions.append(path)
        if len(versions) > 2:
            self.discard(versions.pop(0))

    def discard_superseded(self, resource: str) -> None:
        """Delete all versions of `resource` written by this run except the latest."""
        while len(self._versions[resource]) > 1:
            self.discard(self._versions[resource].pop(0))

    def discard(self, path: str) -> None:
        """Recursively delete a path allocated by `claim`, or a direct child of one."""
        if self._own.isdisjoint({path, path.rpartition("/")[0]}):
            raise ValueError(f"{path} was not made by this run")
        self._fs.delete(self._path(path), True)
        self._own.discard(path)
