"""Contiguous shards of nearly equal byte size.

Documents are range-partitioned by id. Per-partition totals give every partition its global start
by a prefix sum over one row per partition; a running sum within the partition then places each
document on the corpus's byte axis, which is cut at equal targets. No task sees more than its own
range, and a document goes to the shard that holds its middle byte, so a shard's size differs from
the target by at most one document at either end.

Defined results: a NULL text has no bytes; documents without an id come first; rows that repeat an
id lie next to each other; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.sources.sinks import write_and_read
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.workspace import work_area

# Bytes a document costs in a shard besides its text.
RECORD_OVERHEAD = 16


def assign_shards(docs: DataFrame, shards: int, work: str) -> DataFrame:
    """doc_id, size, text checksum, shard and gapless slot within the shard of every document."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    measured = docs.select("doc_id", (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
                           F.crc32(text).alias("text_crc32"))
    ranged = write_and_read(measured.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()),
                            f"{work}/ranged")
    # One row per partition: the window without a key stays small however large the corpus is.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    bases = totals.select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("base_bytes"),
                          F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("base_rows"),
                          F.sum("bytes").over(everything).alias("total"))
    running = Window.partitionBy("part").orderBy("doc_id", "text_crc32", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    middle = (F.col("base_bytes") + F.sum("size").over(running)) * 2 - F.col("size")
    placed = (ranged.join(F.broadcast(bases), "part")
              .withColumn("middle", middle.cast("decimal(38,0)"))
              .withColumn("row", F.col("base_rows") + F.count("*").over(running))
              .withColumn("shard", F.expr(f"CAST(middle * {int(shards)} div (2 * total) AS INT)"))
              .select("doc_id", "size", "text_crc32", "shard", "row"))
    placed = write_and_read(placed, f"{work}/placed")
    first = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return (placed.join(F.broadcast(first), "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")))


def write_shards(docs: DataFrame, shards: int, path: str, work: str, rows_per_file: int = 100_000) -> None:
    """Write `docs` as one folder per shard, each in files of at most `rows_per_file` documents."""
    placed = assign_shards(docs, shards, work).select(
        F.col("doc_id").alias("placed_id"), "shard", "slot", (F.col("slot") / rows_per_file).cast("long").alias("file"))
    joined = docs.join(placed, F.col("doc_id").eqNullSafe(F.col("placed_id"))).drop("placed_id")
    (joined.repartition("shard", "file").sortWithinPartitions("shard", "slot").drop("file")
     .write.partitionBy("shard").option("maxRecordsPerFile", rows_per_file).parquet(path))


def balanced_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Deal the whole corpus into contiguous shards of near-equal bytes."""
    placed = assign_shards(read_table(spark, tables_dir, "documents"), shards, work_area(spark, "balanced_shards"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


BALANCED_SHARDS_SQL = """
WITH d AS (
  SELECT doc_id, octet_length(encode(coalesce(text, ''))) + 16 AS size FROM documents),
c AS (
  SELECT *, sum(size) OVER (ORDER BY doc_id) AS upto, sum(size) OVER () AS total FROM d),
s AS (
  SELECT *, CAST((2 * upto - size) * 40 // (2 * total) AS INT) AS shard FROM c)
SELECT doc_id, CAST(size AS BIGINT) AS size, 'bytes' AS law, shard,
       row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot
FROM s
"""
