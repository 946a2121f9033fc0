"""Path helpers shared by readers and sinks (no file access here)."""

from __future__ import annotations

import os
import re
from urllib.parse import urlparse

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.-]*:")


def has_scheme(path: str) -> bool:
    """True when ``path`` starts with a URI scheme such as ``s3a:``."""
    return bool(_SCHEME.match(path)) and not re.match(r"^[A-Za-z]:[\\/]", path)


def path_part(path: str) -> str:
    """The path component of a location, absolute and without a trailing slash."""
    if has_scheme(path):
        p = urlparse(path).path
    else:
        p = os.path.abspath(path)
    return p.rstrip("/") or "/"


def overlaps(a: str, b: str) -> bool:
    """True when one location lies inside the other (or they are equal)."""
    pa, pb = path_part(a), path_part(b)
    return pa == pb or pa.startswith(pb.rstrip("/") + "/") or pb.startswith(pa.rstrip("/") + "/")


def check_output_path(output: str | None, inputs=()) -> str:
    """Refuse an empty output location or one overlapping an input."""
    if output is None or not str(output).strip():
        raise ValueError("output path is empty")
    for source in inputs:
        if source and overlaps(output, source):
            raise ValueError(f"output path {output!r} overlaps input {source!r}")
    return output


def plain_path(file_path: Column | str) -> Column:
    """A listed file location (as the binaryFile source gives it, not
    percent-encoded) without its scheme and authority."""
    c = F.col(file_path) if isinstance(file_path, str) else file_path
    return F.regexp_replace(c, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")


def relative_to(path: Column, root: str) -> Column:
    """``path`` (a plain path column) relative to ``root``, with ``/`` separators."""
    prefix = path_part(root).rstrip("/") + "/"
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)


def scanned_file_name() -> Column:
    """The base name of the file a row was read from, without the percent-encoding that scans give it."""
    name = F.col("_metadata.file_name")
    # Decoding would turn a plus sign into a space; scans leave it as it is. It takes longer than reading
    # a row, so only names that need it are decoded.
    return F.when(name.contains("%"), F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))).otherwise(name)
