"""Path helpers shared by readers and sinks."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = re.compile(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?")


def bare_path(path: str) -> str:
    """``path`` without a URI scheme and authority and without a trailing slash."""
    p = _SCHEME.sub("", path)
    return p.rstrip("/") or "/"


def overlaps(a: str, b: str) -> bool:
    """True when one path is the other or lies below it."""
    x, y = bare_path(a), bare_path(b)
    return x == y or x.startswith(y.rstrip("/") + "/") or y.startswith(x.rstrip("/") + "/")


def refuse_overlap(output: str, *inputs: str) -> None:
    """Refuse an output folder that is, contains or lies inside an input: replacing
    it would delete the input before the job reads it."""
    for src in inputs:
        if overlaps(output, src):
            raise ValueError(f"output {output!r} overlaps input {src!r}")


def decoded_file_path(uri: Column) -> Column:
    """A file URI from ``_metadata.file_path`` as a plain, percent-decoded path.

    The URI keeps '+' literally, while URL decoding would turn it into a space, so
    it is escaped first.
    """
    no_scheme = F.regexp_replace(uri, r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    return F.try_url_decode(F.replace(no_scheme, F.lit("+"), F.lit("%2B")))


def relative_to(path: Column, root: str) -> Column:
    """``path`` with the folder ``root`` cut off, keeping the leading '/'."""
    r = bare_path(root)
    r = "" if r == "/" else r
    return F.when(path.startswith(r + "/"), F.substring(path, len(r) + 1, 1 << 30)).otherwise(path)
