"""Code-list and area-code helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_list(c: Column | str, sep: str = ";") -> Column:
    """Split a delimited code list, untrimmed; empty elements are kept.

    The separator is taken literally, not as a pattern.
    """
    return F.split(_col(c), re.escape(sep), -1)


def area_prefix(c: Column | str, n: int = 4) -> Column:
    """First ``n`` characters (fewer when shorter, NULL stays NULL)."""
    return F.substring(_col(c), 1, n)


def has_prefix(c: Column | str, prefixes: tuple[str, ...]) -> Column:
    """True when the text starts with any of the prefixes."""
    c = _col(c)
    cond = c.startswith(prefixes[0])
    for p in prefixes[1:]:
        cond = cond | c.startswith(p)
    return cond
