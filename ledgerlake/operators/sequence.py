"""Ordered-sequence operators that stay balanced when one key holds most of the rows.

A plain `Window.partitionBy(key)` sends every row of a key to one task, so a house account
with a third of all rows becomes one straggler task. These operators split each key's
sequence into cells (key, bucket), where the bucket is a coarse, monotone function of the
order (for example the UTC day of a timestamp). The window runs per cell, and the value that
crosses a cell boundary comes from a per-cell summary: the edge row of each cell, taken from
the same windowed rows. Rows and summary read the same columns, so both use one scan and one
shuffle by cell. The summary's window per key holds one row per bucket, bounded by the calendar rather than by the data. The summary
joins back on the cell key, which the large side is already partitioned by.

Order columns are sorted ascending with NULLs first and must form a total order within a key
(add tie-breakers); the bucket must be non-decreasing in that order, NULL buckets first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_GROUP = "__seq_group"
_BUCKET = "__seq_bucket"
_CELL = "__seq_cell"
_PAYLOAD = "__seq_payload"
_WITHIN = "__seq_within"
_CARRY = "__seq_carry"
_SUMMARY = "__seq_summary"


# Keys with at least this share of the rows get fine cells: at most 1 / share of them.
FREQUENT = 1e-3


def cells_by_key(df: DataFrame, key: str, fine: Callable[[Column], Column]) -> Callable[[Column], Column]:
    """Sequence cells sized by key: `fine` buckets for NULL and the frequent keys of `df`, one cell for
    each other key.

    A sketch of bounded size names the frequent keys in one pass over that column. It may name a few too
    many, which only gives them finer cells."""
    top = F.expr(f"approx_top_k({key}, {int(1 / FREQUENT)}, {int(8 / FREQUENT)})")
    found = df.agg(F.count(F.lit(1)).alias("rows"), top.alias("top")).first()
    frequent = [item["item"] for item in found["top"] or [] if item["count"] >= FREQUENT * found["rows"]]
    return lambda order: F.when(F.col(key).isNull() | F.col(key).isin(frequent), fine(order))


def _cells(df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    group = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)])
    return (df.withColumn(_GROUP, group)
              .withColumn(_BUCKET, bucket)
              .withColumn(_CELL, F.struct(F.col(_GROUP).alias("g"), F.col(_BUCKET).alias("b"))))


def _order(order: Sequence[str | Column]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c) for c in order]


def _within(order: Sequence[str | Column]):
    return Window.partitionBy(_CELL).orderBy(*[c.asc_nulls_first() for c in _order(order)])


def _across():
    return Window.partitionBy(F.col(f"{_CELL}.g")).orderBy(F.col(f"{_CELL}.b").asc_nulls_first())


def _finish(df: DataFrame, summary: DataFrame, name: str, value: Column) -> DataFrame:
    joined = df.join(summary.select(_CELL, _CARRY), on=_CELL, how="left")
    return joined.withColumn(name, value).drop(_GROUP, _BUCKET, _CELL, _PAYLOAD, _WITHIN, _CARRY, _EDGE)


_EDGE = "__seq_edge"


def _with_all_columns(d: DataFrame, columns: Sequence[str]) -> DataFrame:
    """`d` unchanged, with a condition that always holds and needs every one of `columns`.

    Without it the optimizer keeps other columns for the summary than for the rows, the two
    shuffles by cell differ, and Spark can't reuse one for the other."""
    return d.where(F.hash(*columns) >= F.lit(-(1 << 31)))


def _edge(order: Sequence[str | Column], last: bool) -> Column:
    """True on the last (or first) row of a cell, from the same window as the values."""
    probe = F.lead(F.lit(1)) if last else F.lag(F.lit(1))
    return probe.over(_within(order)).isNull()


def _cell_summary(d: DataFrame, value: str) -> DataFrame:
    """One row per cell taken from the windowed rows, so it reuses their shuffle."""
    return d.where(F.col(_EDGE)).select(_CELL, F.col(value).alias(_SUMMARY))


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 bucket: Column, values: Sequence[str], name: str) -> DataFrame:
    """Add `name`, a struct of `values` from the previous row of the key; NULL for the first."""
    d = _cells(df, keys, bucket).withColumn(_PAYLOAD, F.struct(*[F.col(v) for v in values]))
    d = d.withColumn(_WITHIN, F.lag(_PAYLOAD).over(_within(order))).withColumn(_EDGE, _edge(order, True))
    d = _with_all_columns(d, df.columns)
    summary = _cell_summary(d, _PAYLOAD).withColumn(_CARRY, F.lag(_SUMMARY).over(_across()))
    return _finish(d, summary, name, F.coalesce(F.col(_WITHIN), F.col(_CARRY)))


def next_row(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
             bucket: Column, values: Sequence[str], name: str) -> DataFrame:
    """Add `name`, a struct of `values` from the next row of the key; NULL for the last."""
    d = _cells(df, keys, bucket).withColumn(_PAYLOAD, F.struct(*[F.col(v) for v in values]))
    d = d.withColumn(_WITHIN, F.lead(_PAYLOAD).over(_within(order))).withColumn(_EDGE, _edge(order, False))
    d = _with_all_columns(d, df.columns)
    summary = _cell_summary(d, _PAYLOAD).withColumn(_CARRY, F.lead(_SUMMARY).over(_across()))
    return _finish(d, summary, name, F.coalesce(F.col(_WITHIN), F.col(_CARRY)))


def carry_forward(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  bucket: Column, value: str, name: str) -> DataFrame:
    """Add `name`: the last non-NULL `value` at or before each row of the key (as-of fill)."""
    d = _cells(df, keys, bucket)
    upto = _within(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn(_WITHIN, F.last(value, ignorenulls=True).over(upto)).withColumn(_EDGE, _edge(order, True))
    d = _with_all_columns(d, df.columns)
    before = _across().rowsBetween(Window.unboundedPreceding, -1)
    summary = _cell_summary(d, _WITHIN).withColumn(_CARRY, F.last(_SUMMARY, ignorenulls=True).over(before))
    return _finish(d, summary, name, F.coalesce(F.col(_WITHIN), F.col(_CARRY)))


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                bucket: Column, value: str, name: str) -> DataFrame:
    """Add `name`: the sum of `value` over the key's rows up to and including each row."""
    d = _cells(df, keys, bucket)
    upto = _within(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn(_WITHIN, F.sum(value).over(upto)).withColumn(_EDGE, _edge(order, True))
    d = _with_all_columns(d, df.columns)
    before = _across().rowsBetween(Window.unboundedPreceding, -1)
    summary = _cell_summary(d, _WITHIN).withColumn(_CARRY, F.sum(_SUMMARY).over(before))
    total = F.coalesce(F.col(_WITHIN), F.lit(0)) + F.coalesce(F.col(_CARRY), F.lit(0))
    return _finish(d, summary, name, total)
