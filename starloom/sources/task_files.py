"""File access from inside Python tasks, which cannot use Hadoop's file system clients."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyarrow import fs

# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-formatted URI to an Arrow file system and a path within it."""
    scheme, authority, path = re.fullmatch(
        r"([^:/]+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups()
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    return fs.FileSystem.from_uri(f"{scheme}://{authority or ''}{quote(path)}")
