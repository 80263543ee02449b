"""File-system helpers over Hadoop's FileSystem API, so that lake paths on
HDFS, object stores and local disk are handled the same way.

Only listing, renaming and creating folders are offered, plus removal of a
folder that the caller created in the same run (staging output). Data that
was there before a run is never deleted here: superseded files are moved
aside under the table (see :mod:`courtlake.sources.lake`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class LakeFS:
    """Thin wrapper over ``org.apache.hadoop.fs.FileSystem`` for one session."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()
        self._made: set[str] = set()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def is_dir(self, path: str) -> bool:
        p = self._path(path)
        fs = p.getFileSystem(self._conf)
        return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())

    def list(self, path: str) -> list[tuple[str, str, bool]]:
        """``(name, full path, is_dir)`` of the entries directly under ``path``."""
        p = self._path(path)
        fs = p.getFileSystem(self._conf)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            sp = st.getPath()
            out.append((sp.getName(), sp.toString(), bool(st.isDirectory())))
        return sorted(out)

    def data_files(self, path: str) -> list[str]:
        """Visible data files directly under ``path`` (not ``_`` or ``.`` names)."""
        return [full for name, full, is_dir in self.list(path) if not is_dir and name[:1] not in ("_", ".")]

    def amount(self, path: str) -> tuple[int, int]:
        """Number and bytes of all files below ``path``."""
        if not self.exists(path):
            return 0, 0
        found = self._fs(path).getContentSummary(self._path(path))
        return found.getFileCount(), found.getLength()

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def rename(self, src: str, dst: str) -> None:
        """Move ``src`` to ``dst``; the parent of ``dst`` is created first."""
        d = self._path(dst)
        fs = d.getFileSystem(self._conf)
        fs.mkdirs(d.getParent())
        if not fs.rename(self._path(src), d):
            raise OSError(f"could not move {src} to {dst}")

    def fresh_dir(self, parent: str, prefix: str) -> str:
        """A new, unique folder path under ``parent`` that this run owns."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"
        self._made.add(path)
        return path

    def remove_own(self, path: str) -> None:
        """Remove a folder made by :meth:`fresh_dir` in this run; anything else is refused."""
        if path not in self._made:
            raise PermissionError(f"refusing to remove {path}: not created by this run")
        self._fs(path).delete(self._path(path), True)
        self._made.discard(path)
