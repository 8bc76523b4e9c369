"""Row and state hashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def state_hash(columns: Sequence[str | Column], separator: str = "||") -> Column:
    """Lower-case hex SHA-256 of the columns as text, NULL as empty text, joined by `separator`."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in columns]
    return F.sha2(F.concat_ws(separator, *parts), 256)


def row_hash64(columns: Sequence[str | Column]) -> Column:
    """64-bit hash of a row's values in column order that tells NULL from every value.

    Spark's hash functions skip NULL arguments, so each value is preceded by its NULL flag:
    (NULL, 'a') and ('a', NULL) hash differently, and NULL differs from empty text.
    """
    args: list[Column] = []
    for c in columns:
        col = _col(c)
        args.extend([col.isNull(), col])
    return F.xxhash64(*args)
