"""JSON manifests that list the Parquet folders in each version of a store.

All I/O uses the Hadoop FileSystem API, so a store can be located anywhere Spark can write.
"""

import json
import uuid

from pyspark.sql import SparkSession


class ConcurrentPublishError(RuntimeError):
    """Raised when another writer has published a version since this writer read the store."""


class ManifestLog:
    """A folder of versioned manifests, each of which is published atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files, self._folder = _get_filesystem_and_path(spark, folder)

    def latest(self) -> int:
        """Return the latest version number, or 0 if nothing has been published."""
        statuses = self._files.globStatus(self._folder.suffix("/*.json")) or []
        names = (status.getPath().getName() for status in statuses)
        return max((int(name.removesuffix(".json")) for name in names), default=0)

    def read(self, version: int) -> dict:
        """Read the manifest of a published version."""
        stream = self._files.open(self._manifest(version))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write(self, version: int, manifest: dict) -> None:
        """Publish a manifest by writing a temporary file and renaming it into place."""
        temp_path = self._folder.suffix(f"/{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(manifest).encode())
        finally:
            stream.close()
        target = self._manifest(version)
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise ConcurrentPublishError(
                f"{target.toString()} was published by another writer"
            )

    def _manifest(self, version: int):
        return self._folder.suffix(f"/{version:010d}.json")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
