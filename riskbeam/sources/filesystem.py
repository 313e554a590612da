"""File-system operations on any Hadoop-compatible store (local, HDFS, object stores).

Spark reaches Hadoop's ``FileSystem`` only through the session's JVM gateway,
so every such call is confined to this module.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession


class FileSystem:
    """Thin helper over Hadoop's ``FileSystem`` for one session."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def is_dir(self, path: str) -> bool:
        return self.exists(path) and bool(self._fs(path).getFileStatus(self._path(path)).isDirectory())

    def is_complete(self, path: str) -> bool:
        """A folder written by Spark is complete once its ``_SUCCESS`` marker exists."""
        return self.exists(path.rstrip("/") + "/_SUCCESS")

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(
            s.getPath().getName() for s in self._fs(path).listStatus(self._path(path)) if s.isDirectory()
        )

    def size(self, path: str) -> int:
        """Bytes of all files at or below ``path``."""
        return self._fs(path).getContentSummary(self._path(path)).getLength()

    def modified(self, path: str) -> datetime:
        """When ``path`` was last changed, in UTC without a time zone."""
        millis = self._fs(path).getFileStatus(self._path(path)).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, timezone.utc).replace(tzinfo=None)

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def rename(self, src: str, dst: str) -> None:
        """Move ``src`` to ``dst``; the target must not exist (no silent nesting)."""
        if self.exists(dst):
            raise FileExistsError(f"cannot move {src} onto existing {dst}")
        if not self._fs(src).rename(self._path(src), self._path(dst)):
            raise OSError(f"rename {src} -> {dst} failed")

    def write_text(self, path: str, text: str) -> None:
        """Write a small marker file (run ids and similar bookkeeping)."""
        out = self._fs(path).create(self._path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str | None:
        if not self.exists(path):
            return None
        stream = self._fs(path).open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
