"""Input tables as sources of a stream."""

from __future__ import annotations

import glob as _glob
import re


def table_glob(tables_dir: str, name: str) -> str:
    """A path pattern matching exactly one input table file.

    File stream sources need a folder or a pattern; bracketing the last
    character turns the file name into a pattern that matches only itself.
    """
    base = f"{tables_dir.rstrip('/')}/{name}.parquet"
    return re.sub(r"(.)$", r"[\1]", _glob.escape(base))
