"""Ingest of landed JSON lines into the raw tables, with lineage, quarantine and a commit
log, plus the landing-level data-quality views."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.time import EPOCH, instant
from ..operators.schema import distinct_fields
from ..sources.landing import (ACCOUNT_FIELDS, TRADE_FIELDS, parsed_rows, quarantined_lines,
                               with_objects)
from ..sources.sinks import read_back
from ..sources.tables import LANDING_LINES, RAW_ACCOUNTS, RAW_TRADES, read_table
from ..sources.workspace import join_path, work_area
from .reconciliation import DEFAULT_RUN_TS
from .trades import evolved_defaults, refine_trades

FEEDS = {
    "trades": (TRADE_FIELDS, "trade_events", RAW_TRADES),
    "accounts": (ACCOUNT_FIELDS, "account_events", RAW_ACCOUNTS),
}


def landed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDING_LINES).where(F.col("feed") == feed)


def ingest_lines(lines: DataFrame, feed: str, warehouse: str, run_ts: datetime) -> DataFrame:
    """Parse landed lines of one feed, quarantine broken ones and append both to the warehouse.

    The raw table is partitioned by the landing file's batch_id and written with dynamic
    partition overwrite, so loading a file again (a restart, or a rerun) replaces its rows
    instead of adding them. The commit log gets one row per loaded file, written last.
    """
    fields, source_name, table_name = FEEDS[feed]
    objects = with_objects(lines)
    rows = parsed_rows(objects, fields, source_name, run_ts, keep=["batch_id"])
    raw_path = join_path(warehouse, "bronze", source_name)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(raw_path))
    bad = quarantined_lines(objects, keep=["batch_id"])
    (bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id").parquet(join_path(warehouse, "quarantine", f"{source_name}_lines")))
    files = (lines.groupBy("batch_id", "source_file").agg(F.lit(1).alias("__n"))
             .select("batch_id", F.lit(table_name).alias("table_name"), "source_file",
                     F.lit("append").alias("operation"), instant(run_ts).alias("committed_at")))
    (files.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy("batch_id").parquet(join_path(warehouse, "_commits", "load_batches")))
    stored = read_back(lines.sparkSession, raw_path, rows)
    return stored.where(F.col("ingestion_ts") == instant(run_ts)).select(*fields, "source_file", "line_no",
                                                                         "source_name", "ingestion_ts")


def bronze_trade_ingest(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                        run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    warehouse = warehouse or work_area(spark, "bronze_trade_ingest")
    return ingest_lines(landed(spark, tables_dir, "trades"), "trades", warehouse, run_ts)


def bronze_account_ingest(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                          run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    warehouse = warehouse or work_area(spark, "bronze_account_ingest")
    return ingest_lines(landed(spark, tables_dir, "accounts"), "accounts", warehouse, run_ts)


def parsed_landing(lines: DataFrame, feed: str, run_ts: datetime, keep=(), presence=()) -> DataFrame:
    fields, source_name, _ = FEEDS[feed]
    return parsed_rows(lines, fields, source_name, run_ts, keep=list(keep), presence=list(presence))


def backfill_by_file(rows: DataFrame, defaults: Mapping[str, object] = None) -> DataFrame:
    """Apply the old-producer defaults per landing file: a field that no line of a file carries
    gets its default on every row of that file; a field carried by any line keeps each row's
    own value, NULL included. Presence flags come from `parsed_rows(presence=...)`."""
    defaults = defaults or evolved_defaults()
    per_file = rows.groupBy("source_file").agg(
        *[F.max(F.col(f"has_{f}")).alias(f"__file_has_{f}") for f in defaults])
    j = rows.join(per_file, on="source_file", how="left")
    return j.withColumns({f: F.when(F.col(f"__file_has_{f}"), F.col(f)).otherwise(v)
                          for f, v in defaults.items()})


def backfill_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = parsed_landing(landed(spark, tables_dir, "trades"), "trades", DEFAULT_RUN_TS,
                          presence=list(evolved_defaults()))
    return backfill_by_file(rows).select("source_file", "line_no", "trade_id", "currency", "venue",
                                         "settlement_date")


# Newest landed line of a trade id: latest landing, then greatest file name, then line.
def landed_order():
    return [F.col("landed_ts").desc(), F.col("__file").desc(), F.col("__line").desc()]


def default_ingestion_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine landed trade lines that carry no ingestion time: every row gets the epoch, and
    replays are resolved by landing order."""
    rows = parsed_landing(landed(spark, tables_dir, "trades"), "trades", DEFAULT_RUN_TS,
                          keep=["landed_ts"])
    bare = (rows.withColumn("__file", F.col("source_file")).withColumn("__line", F.col("line_no"))
            .drop("source_file", "line_no", "source_name", "ingestion_ts"))
    refined = refine_trades(bare.withColumn("ingestion_ts", instant(EPOCH)), landed_order())
    return refined.drop("source_file")


def schema_drift(lines: DataFrame) -> DataFrame:
    """Per landed file, which top-level fields its JSON-object lines carry, and how often."""
    objects = with_objects(lines).where(F.col("__object").isNotNull())
    keys = objects.select("source_file",
                          F.explode(F.array_distinct(F.json_object_keys("payload"))).alias("field_name"))
    per_key = keys.groupBy("source_file", "field_name").agg(F.count(F.lit(1)).alias("line_count"))
    per_file = objects.groupBy("source_file").agg(F.count(F.lit(1)).alias("object_lines"))
    return per_key.join(per_file, on="source_file", how="inner")


def schema_drift_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema_drift(read_table(spark, tables_dir, LANDING_LINES))


def landing_reconciliation(lines: DataFrame) -> DataFrame:
    """Per landed file: lines received, rows parsed, lines quarantined, PASS or WARN."""
    objects = with_objects(lines)
    return (objects.groupBy("source_file")
            .agg(F.max("feed").alias("feed"), F.count(F.lit(1)).alias("line_count"),
                 F.count_if(F.col("__object").isNotNull()).alias("parsed_count"))
            .withColumn("quarantined_count", F.col("line_count") - F.col("parsed_count"))
            .withColumn("status", F.when(F.col("quarantined_count") == 0, "PASS").otherwise("WARN")))


def landing_ingest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_reconciliation(read_table(spark, tables_dir, LANDING_LINES))


def _variant_schema_to_ddl(schema: str) -> str:
    ddl = re.sub(r"\bOBJECT<", "STRUCT<", schema)
    ddl = re.sub(r"(^|: |<)VOID(?=$|[,>])", r"\1STRING", ddl)  # as a type, not within a field name
    return re.sub(r"([A-Za-z_][A-Za-z0-9_]*): ", lambda m: f"`{m.group(1)}`: ", ddl)


def infer_json_lines(lines: DataFrame, payload: str = "payload") -> DataFrame:
    """Parse JSON-object lines with the schema inferred from the data: the union of all fields
    seen, with types merged across lines (conflicting types become variant).

    Inference is one distributed aggregate (`schema_of_variant_agg`) whose only output, the
    schema text, is read on the driver; parsing then runs on the executors with that schema. Fields
    whose names differ only by case stay apart: all but the first get a number (`Side`, `side_2`).
    """
    objects = with_objects(lines, payload).where(F.col("__object").isNotNull())
    schema = objects.agg(F.schema_of_variant_agg("__object").alias("s")).first()["s"]
    if schema is None:
        return objects.select("source_file", "line_no")
    fields = StructType.fromDDL(_variant_schema_to_ddl(schema))
    parsed = F.from_json(F.col(payload), fields).cast(distinct_fields(fields, ["source_file", "line_no"]))
    return objects.select("source_file", "line_no", parsed.alias("__row")).select(
        "source_file", "line_no", "__row.*")


def ingest_json_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    return infer_json_lines(read_table(spark, tables_dir, LANDING_LINES))


# ---- reference SQL (DuckDB) for tests --------------------------------------------------------

def _typed(field: str, kind: str) -> str:
    path = f"'$.\"{field}\"'"
    payload = "CASE WHEN json_valid(payload) THEN payload END"
    if kind == "string":
        return f"CASE WHEN json_type(payload, {path}) = 'VARCHAR' THEN json_extract_string(payload, {path}) END"
    if kind == "long":
        return (f"CASE WHEN json_type(payload, {path}) IN ('BIGINT', 'UBIGINT') "
                f"THEN try_cast(json_extract(payload, {path}) AS BIGINT) END")
    return (f"CASE WHEN json_type(payload, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract(payload, {path}) AS DOUBLE) END")


def _ingest_sql(feed: str) -> str:
    fields, source_name, _ = FEEDS[feed]
    cols = ",\n  ".join(f"{_typed(f, k)} AS {f}" for f, k in fields.items())
    return f"""
SELECT {cols},
  source_file, line_no, '{source_name}' AS source_name, TIMESTAMPTZ '2026-09-01 00:00:00+00' AS ingestion_ts
FROM landing_lines
WHERE feed = '{feed}' AND (CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END)
"""


BRONZE_TRADE_INGEST_SQL = _ingest_sql("trades")
BRONZE_ACCOUNT_INGEST_SQL = _ingest_sql("accounts")

LANDING_INGEST_RECONCILIATION_SQL = """
SELECT source_file, max(feed) AS feed, count(*) AS line_count,
       count(*) FILTER (WHERE (CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END)) AS parsed_count,
       count(*) - count(*) FILTER (WHERE (CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END)) AS quarantined_count,
       CASE WHEN count(*) = count(*) FILTER (WHERE (CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END))
            THEN 'PASS' ELSE 'WARN' END AS status
FROM landing_lines GROUP BY source_file
"""

SCHEMA_DRIFT_BY_FILE_SQL = """
WITH obj AS (SELECT source_file, payload FROM landing_lines
             WHERE (CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END)),
keys AS (SELECT source_file, unnest(list_distinct(json_keys(payload))) AS field_name FROM obj)
SELECT k.source_file, k.field_name, count(*) AS line_count, any_value(o.n) AS object_lines
FROM keys k JOIN (SELECT source_file, count(*) AS n FROM obj GROUP BY 1) o USING (source_file)
GROUP BY 1, 2
"""


def pending_landed_sql(feed: str) -> str:
    """Typed lines of landed files that the raw commit log does not list yet, in DuckDB SQL."""
    fields, _, _ = FEEDS[feed]
    cols = ",\n  ".join(f"{_typed(f, k)} AS {f}" for f, k in fields.items())
    return f"""
SELECT {cols},
  source_file, line_no, landed_ts, batch_id
FROM landing_lines
WHERE feed = '{feed}' AND (CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END)
  AND batch_id NOT IN (SELECT batch_id FROM load_batches)
"""
