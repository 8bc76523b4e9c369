"""Exact deduplication of documents whose texts are equal up to ASCII white space.

Digests that make up a noticeable share of all rows would send that share to one task. A
frequent-items sketch (a mergeable Misra-Gries summary) names the candidates, an exact count
confirms the winners, and their group results are broadcast, so those rows never move. All other
digests are grouped by an ordinary shuffle, where no group can exceed the chosen share of rows.

Defined results: a NULL text counts as empty; empty texts are copies of each other; rows that
repeat a document id and its text are kept or dropped together; an empty table gives
an empty result; further columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.sources.sinks import write_and_read
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.workspace import work_area

ASCII_BLANKS = " \t\n\x0b\x0c\r"
# A digest with at least this share of all rows is removed map-side: at most 1 / share winners.
HOT_SHARE = 1e-4
# The sketch overestimates a count by at most 3.5 / TRACKED of all rows.
TRACKED = 65_536


def without_blanks(text):
    """`text` without its ASCII white space."""
    return reduce(lambda t, blank: F.replace(t, F.lit(blank), F.lit("")), ASCII_BLANKS, text)


def text_digest() -> Column:
    return F.sha2(without_blanks(F.coalesce("text", F.lit(""))).cast("binary"), 256)


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, length in code points and digest of the normalised text of every document."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.length(text).cast("long").alias("n_points"),
                       text_digest().alias("text_sha256"))


def hot_groups(digests: DataFrame, share: float = HOT_SHARE) -> DataFrame:
    """Digests with at least `share` of all rows, with their exact size and surviving document."""
    top = F.expr(f"approx_top_k(text_sha256, {int(2 / share)}, {max(TRACKED, int(4 / share))})")
    candidates = digests.agg(F.transform(top, lambda x: x["item"]).alias("items")).select(
        F.explode("items").alias("text_sha256"))
    least = digests.count() * share
    return (digests.join(F.broadcast(candidates), "text_sha256")
            .groupBy("text_sha256").agg(F.count("*").alias("group_size"), _best().alias("best"))
            .where(F.col("group_size") >= F.lit(least)))


def _rank():
    return F.struct((-F.col("n_points")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id")


def _best():
    return F.min(_rank())


def find_copies(docs: DataFrame, work: str, share: float = HOT_SHARE) -> DataFrame:
    """One row per document: the document of its group that stays, group size, digest.

    Of equal texts the longest original stays, then the smallest id. `work` is a shared folder.
    """
    spark = docs.sparkSession
    digests = write_and_read(text_digests(docs), f"{work}/digests")
    hot = write_and_read(hot_groups(digests, share), f"{work}/hot")
    tagged = digests.join(F.broadcast(hot), "text_sha256", "left")
    same = Window.partitionBy("text_sha256")
    rest = (tagged.where(F.col("best").isNull())
            .withColumn("group_size", F.count("*").over(same)).withColumn("best", _best().over(same)))
    return tagged.where(F.col("best").isNotNull()).unionByName(rest).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, work: str) -> DataFrame:
    """`docs` with one document of each group of equal texts."""
    dropped = find_copies(docs, work).where(~F.col("kept")).select(
        F.col("doc_id").alias("dropped_id"), F.col("text_sha256").alias("dropped_sha256"))
    same = docs["doc_id"].eqNullSafe(dropped["dropped_id"]) & (text_digest() == dropped["dropped_sha256"])
    return docs.join(dropped, same, "left_anti")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group every document of the corpus with its exact copies."""
    return find_copies(read_table(spark, tables_dir, "documents"), work_area(spark, "exact_copies"))


EXACT_COPIES_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         sha256(translate(coalesce(text, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13), '')) AS text_sha256
  FROM documents)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256 ORDER BY n DESC, doc_id)
"""
