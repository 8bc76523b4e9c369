"""Schema backfill and conformance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def backfill(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add each absent column with its default; columns that exist keep their values and NULLs."""
    missing = {name: value for name, value in defaults.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def conform(df: DataFrame, schema: StructType, defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Project to `schema`, matching names case-insensitively, casting to its types.

    Columns of `df` without a target are dropped; targets without a source take their default
    from `defaults`, else NULL.
    """
    defaults = defaults or {}
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        source = by_lower.get(field.name.lower())
        if source is not None:
            value = F.col(source)
        else:
            value = defaults.get(field.name, F.lit(None))
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def distinct_fields(schema: StructType, taken: Sequence[str] = ()) -> StructType:
    """The fields of `schema` under names that no two columns share, whatever their case.

    The first field keeps its name; one that repeats it, or a name in `taken`, gets a number: `side`, `Side_2`.
    Casting a struct to the result renames its fields by position, so each keeps its own values.
    """
    used, fields = {name.lower() for name in taken}, []
    own = {f.name.lower() for f in schema}
    for f in schema:
        name, number = f.name, 1
        while name.lower() in used or (number > 1 and name.lower() in own):
            number += 1
            name = f"{f.name}_{number}"
        used.add(name.lower())
        fields.append(StructField(name, f.dataType, f.nullable))
    return StructType(fields)
