"""Utilities for small files and folders on shared cluster storage."""

from __future__ import annotations

import posixpath
import re
import uuid
from dataclasses import dataclass
from functools import lru_cache

from pyarrow import fs
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder handle that can be used on both the driver and the executors."""

    filesystem: fs.FileSystem
    root: str

    def names(self) -> list[str]:
        """List the names of direct children. The list is empty if the folder does not exist."""
        entries = self.filesystem.get_file_info(
            fs.FileSelector(self.root, allow_not_found=True)
        )
        return sorted(entry.base_name for entry in entries)

    def files(self) -> list[str]:
        """List all files recursively, as paths relative to the folder."""
        selector = fs.FileSelector(self.root, allow_not_found=True, recursive=True)
        paths = (
            entry.path
            for entry in self.filesystem.get_file_info(selector)
            if entry.is_file
        )
        return sorted(posixpath.relpath(path, self.root) for path in paths)

    def create(self) -> None:
        self.filesystem.create_dir(self.root)

    def read_text(self, name: str) -> str | None:
        try:
            with self.filesystem.open_input_stream(
                f"{self.root}/{name}", None
            ) as stream:
                return stream.read().decode()
        except FileNotFoundError:
            return None

    def write_text(self, name: str, text: str) -> None:
        """Write to a hidden temporary file and rename it, so readers never see a partial write."""
        target_path = f"{self.root}/{name}"
        parent = posixpath.dirname(target_path)
        temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
        self.filesystem.create_dir(parent)
        with self.filesystem.open_output_stream(temp_path, None) as stream:
            stream.write(text.encode())
        self.filesystem.move(temp_path, target_path)


@lru_cache(maxsize=16)
def _get_default_filesystem(spark: SparkSession) -> str:
    return spark.sql("SET fs.defaultFS").first()["value"].rstrip("/")


def resolve_folder(spark: SparkSession, path: str) -> Folder:
    """Resolve `path` to a `Folder`, using Spark's default filesystem if it has no URI scheme."""
    if not re.match(r"\w+:/", path):
        default_fs = _get_default_filesystem(spark)
        if not (path.startswith("/") or default_fs == "file:"):
            raise ValueError(f"{path!r} must be an absolute path on {default_fs}")
        path = default_fs + path
    if path.startswith("file:"):
        return Folder(
            fs.LocalFileSystem(), posixpath.abspath(re.sub("^file:(//)?", "", path))
        )
    return Folder(*fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path)))
