"""Repeatable splits and samples of documents by their id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RANGE = 1 << 30


def fold(parts: int, key: str = "doc_id") -> Column:
    """The document's part: crc32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def bounded_sample(rows: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """All rows if there are at most ``size``, else about ``size`` of them, chosen by a hash of the key."""
    count = rows.count()
    if count <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(_RANGE)) < size * _RANGE // count)
