"""Reading JSON Lines files into a raw table with lineage.

Without a schema, Spark infers one from all files of the glob: fields are unioned across
files, and a field missing from a file reads as NULL. With a declared schema there is no
inference pass. In both cases a line that is not exactly one JSON object, or does not fit the
schema, is kept in the `_corrupt_record` column rather than failing the load. Blank lines are skipped.
Fields whose names differ only by case stay apart: all but the first get a number (`Side`, `side_2`).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.json import parse_object
from ..functions.time import instant
from ..operators.schema import distinct_fields

CORRUPT = "_corrupt_record"
LINEAGE = ["source_file", "source_name", "ingestion_ts"]


def read_json_lines(spark: SparkSession, path: str | list[str], source_name: str,
                    ingestion_ts: datetime | Column, schema: StructType | None = None) -> DataFrame:
    """Read JSON Lines files and add `source_file`, `source_name` and `ingestion_ts`."""
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    lines = spark.read.text(path)
    folders = [c for c in lines.columns if c != "value"]  # columns that come from folder names
    corrupt = StructField(CORRUPT, StringType(), True)
    if schema is None:
        exact = spark.newSession()  # has settings of its own, so the caller's stay as they are
        exact.conf.set("spark.sql.caseSensitive", "true")
        schema = exact.read.options(**options).json(path).schema
        if CORRUPT not in schema.fieldNames():
            schema = StructType([corrupt, *schema.fields])
    elif CORRUPT not in schema.fieldNames():
        schema = StructType([*schema.fields, corrupt])
    fields = StructType([f for f in schema.fields if f.name not in folders])
    named = distinct_fields(fields, [*folders, *LINEAGE])
    parsed = (lines.where(F.trim("value") != "")
              .select("*", F.col("_metadata.file_path").alias("source_file"), parse_object("value").isNotNull().alias("good"),
                      F.from_json("value", fields, options).cast(named).alias("record")))
    value = lambda name: F.when(F.col("good"), F.col("record").getField(name))
    columns = [value(f.name).otherwise(F.col("value")).alias(CORRUPT) if f.name == CORRUPT else value(f.name).alias(f.name)
               for f in named]
    return parsed.select(*columns, *folders, "source_file",
                         F.lit(source_name).alias("source_name"), instant(ingestion_ts).alias("ingestion_ts"))


def well_formed(raw: DataFrame) -> DataFrame:
    """Rows that parsed; drops the corrupt-record column."""
    if CORRUPT not in raw.columns:
        return raw
    return raw.where(F.col(CORRUPT).isNull()).drop(CORRUPT)


def malformed(raw: DataFrame) -> DataFrame:
    """Rows of lines that did not parse, with every column (the line text is in `_corrupt_record`)."""
    if CORRUPT not in raw.columns:
        return raw.limit(0)
    return raw.where(F.col(CORRUPT).isNotNull())
