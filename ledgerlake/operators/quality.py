"""Validation rules and latest-row deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def classify(df: DataFrame, rules: Sequence[tuple[str, Column]], name: str,
             default: str = "VALID") -> DataFrame:
    """Set `name` to the label of the first rule whose condition is true, else `default`.

    A rule whose condition is NULL does not fire, as in SQL CASE.
    """
    expr = None
    for label, condition in rules:
        expr = F.when(condition, F.lit(label)) if expr is None else expr.when(condition, F.lit(label))
    return df.withColumn(name, F.lit(default) if expr is None else expr.otherwise(F.lit(default)))


def latest_per_key(df: DataFrame, keys: Sequence[str], newest_first: Sequence[Column]) -> DataFrame:
    """Keep one row per key (NULL is one key value): the first in `newest_first` order.

    `row_number() == 1` lets Spark insert a partial group limit before the shuffle, so each
    map task ships at most one row per key and a hot key cannot flood one reducer.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*newest_first))
    return df.withColumn("__rank", rank).where(F.col("__rank") == 1).drop("__rank")


def top_n_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int,
                    rank_name: str = "rank") -> DataFrame:
    """Keep the first `n` rows of each group in `order`, numbered 1..n without ties."""
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn(rank_name, rank).where(F.col(rank_name) <= n)
