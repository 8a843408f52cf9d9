"""Folder operations and atomic commits on any Hadoop-compatible file system.

A job writes its files to a unique path and then commits a versioned manifest that references them.
Readers use the latest manifest, so they see all of a job's output or none of it. Nothing is
overwritten or deleted: files from an interrupted job simply remain unreferenced.
"""

import json
import logging
import uuid

from pyspark.sql import SparkSession

_MANIFESTS = "_manifests"
_log = logging.getLogger(__name__)


class ConcurrentPublishError(RuntimeError):
    """Another job published to the folder since this one read it."""


class Folder:
    """A Hadoop FileSystem wrapper for a folder that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._hadoop_path(str(path))
        self._files = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(root_path).toString()

    def resolve(self, name: str) -> str:
        """Resolve `name` against this folder. Fully qualified paths are returned unchanged."""
        return self._hadoop_path(self.path, name).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self.path, name))

    def entries(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        statuses = self._files.listStatus(self._hadoop_path(self.path, subfolder))
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def move(self, name: str, new_name: str) -> None:
        """Move an entry within the folder. The destination must not exist."""
        destination = self._hadoop_path(self.path, new_name)
        self._files.mkdirs(destination.getParent())
        if self.has(new_name) or not self._files.rename(
            self._hadoop_path(self.path, name), destination
        ):
            raise FileExistsError(f"Cannot move {name} to {new_name} in {self.path}")

    def date_in_name_order(self) -> None:
        """Set increasing modification times so that a file stream processes the entries in name order."""
        for mtime_seconds, name in enumerate(self.entries("."), start=1):
            entry_path = self._hadoop_path(self.path, name)
            self._files.setTimes(entry_path, 1000 * mtime_seconds, -1)
            if (
                self._files.getFileStatus(entry_path).getModificationTime()
                != 1000 * mtime_seconds
            ):
                raise OSError(
                    f"Files in {self.path} cannot be dated; deliver the rows to an inbox in order instead"
                )

    def newest_manifest(self) -> tuple[int, dict]:
        """Return the version and content of the latest manifest, or (0, {}) if there is none."""
        # Versions are consecutive, so exponential search finds the latest without listing the full history.
        version, stride = 0, 1
        while self.has(_manifest_name(stride)):
            version, stride = stride, stride * 2
        while stride := stride // 2:
            if self.has(_manifest_name(version + stride)):
                version += stride
        if not version:
            return 0, {}
        stream = self._files.open(self._hadoop_path(self.path, _manifest_name(version)))
        try:
            return version, json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_manifest(self, version: int, manifest: dict) -> None:
        """Commit `manifest` as `version`, which must be one greater than the latest version read."""
        temp_path = self._hadoop_path(
            self.path, f"{_MANIFESTS}/.draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(manifest, indent=1).encode())
        finally:
            stream.close()
        name = _manifest_name(version)
        if self.has(name) or not self._files.rename(
            temp_path, self._hadoop_path(self.path, name)
        ):
            raise ConcurrentPublishError(
                f"Version {version} of {self.path} exists already"
            )
        _log.info("Published version %d of %s", version, self.path)


def _manifest_name(version: int) -> str:
    return f"{_MANIFESTS}/{version:010d}.json"


def unique_folder_name(version: int) -> str:
    """Generate a unique folder name for one attempt to publish `version`."""
    return f"v{version:010d}-{uuid.uuid4().hex[:12]}"
