"""File access from Python tasks via PyArrow: local and mounted folders, S3, GCS, Azure and HDFS."""

import re
from urllib.parse import quote

from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path, which is not percent-encoded, to a PyArrow filesystem and the path within it."""
    if "://" not in (local_path := re.sub("^file:(//)?", "", path)):
        return fs.LocalFileSystem(), local_path.rstrip("/")
    filesystem, fs_path = fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")
    )
    return filesystem, fs_path.rstrip("/")
