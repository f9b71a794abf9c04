"""Filesystem access for Python workers, which cannot use Spark's Hadoop client."""

import os
import re
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow filesystem and path. All executors must share the filesystem."""
    scheme = re.match(r"([a-z][a-z0-9]*):/", path)
    if scheme is None or scheme[1] == "file":
        return LocalFileSystem(), os.path.abspath(re.sub(r"^file:/+", "/", path))
    return FileSystem.from_uri(quote(re.sub(r"^s3a:", "s3:", path), safe=":/@"))
