"""Versions of the raw trade table from its commit log: history, time travel and diffs.

Every load of the raw table is a commit (a load_batches row); its batch_id is the snapshot id
and stamps the rows it brought. Commits are ordered by committed_at, then batch_id. The table
at snapshot S holds the rows of the commits from the last overwrite at or before S (or the
first commit) up to S, so old snapshots read the same whatever is committed later.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import instant, utc_month
from ..operators.sequence import carry_forward, previous_row, running_sum
from ..sources.tables import LOAD_BATCHES, RAW_TRADES, TRADE_EVENTS, read_table

AS_OF_DEFAULT = datetime(2026, 2, 1, tzinfo=timezone.utc)
HOUSE_ACCOUNT = "ACC0000000001"
RAW_COLUMNS = ["trade_id", "account_id", "symbol", "side", "quantity", "price", "trade_ts",
               "currency", "venue", "settlement_date", "execution_algo", "source_file", "batch_id",
               "line_no", "ingestion_ts", "ingest_seq"]
COMMIT_ORDER = ["committed_at", "batch_id"]


def commits(load_batches: DataFrame, table_name: str = RAW_TRADES) -> DataFrame:
    return load_batches.where(F.col("table_name") == table_name).select(
        "batch_id", "committed_at", "operation", "table_name")


def history(commit_log: DataFrame) -> DataFrame:
    """Commits newest first with the snapshot id of the commit before each."""
    with_parent = previous_row(commit_log, ["table_name"], COMMIT_ORDER, utc_month("committed_at"),
                               ["batch_id"], "__parent")
    return (with_parent.select("committed_at", F.col("batch_id").alias("snapshot_id"),
                               F.col("__parent.batch_id").alias("parent_id"), "operation")
            .orderBy(F.col("committed_at").desc(), F.col("snapshot_id").desc()))


def _position(committed_at, batch_id):
    return F.struct(F.lit(committed_at).cast("timestamp").alias("committed_at"),
                    F.lit(batch_id).cast("long").alias("batch_id"))


def snapshot_batches(commit_log: DataFrame, snapshot_id: int) -> DataFrame:
    """The commits whose rows make up the table at `snapshot_id` (an unknown id raises)."""
    row = commit_log.where(F.col("batch_id") == snapshot_id).select(*COMMIT_ORDER).first()
    if row is None:
        raise ValueError(f"unknown snapshot {snapshot_id}")
    pos = F.struct(*[F.col(c) for c in COMMIT_ORDER])
    upto = commit_log.where(pos <= _position(row["committed_at"], row["batch_id"]))
    base = upto.agg(F.max(F.when(F.col("operation") == "overwrite", pos)).alias("o"),
                    F.min(pos).alias("first")).first()
    start = base["o"] or base["first"]
    return upto.where(pos >= _position(start["committed_at"], start["batch_id"])).select("batch_id")


def snapshot_at(commit_log: DataFrame, t: datetime) -> int:
    """The last commit at or before instant t (ties by greater batch_id); earlier t raises."""
    pos = F.struct(*[F.col(c) for c in COMMIT_ORDER])
    row = commit_log.where(F.col("committed_at") <= instant(t)).agg(F.max(pos).alias("p")).first()
    if row is None or row["p"] is None:
        raise ValueError(f"{t} is before the first commit")
    return row["p"]["batch_id"]


def table_at(raw: DataFrame, commit_log: DataFrame, snapshot_id: int) -> DataFrame:
    """Rows of the raw table at a snapshot, repeats kept."""
    return raw.join(snapshot_batches(commit_log, snapshot_id), on="batch_id", how="left_semi")


def diff(raw: DataFrame, commit_log: DataFrame, older: int, newer: int) -> DataFrame:
    """Rows at `newer` minus rows at `older`, as multisets. Rows carry their batch_id, so a row
    is in both snapshots exactly when its batch is, with the same multiplicity."""
    gone = snapshot_batches(commit_log, older)
    kept = snapshot_batches(commit_log, newer).join(gone, on="batch_id", how="left_anti")
    return raw.join(kept, on="batch_id", how="left_semi")


def sizes(raw: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Per commit: the rows it added and the table's row count at that snapshot."""
    added = raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("added_rows"))
    c = (commit_log.join(added, on="batch_id", how="left")
         .withColumn("added_rows", F.coalesce("added_rows", F.lit(0)).cast("long")))
    bucket = utc_month("committed_at")
    c = running_sum(c, ["table_name"], COMMIT_ORDER, bucket, "added_rows", "__through")
    c = c.withColumn("__before_base", F.when(F.col("operation") == "overwrite",
                                             F.col("__through") - F.col("added_rows")))
    c = carry_forward(c, ["table_name"], COMMIT_ORDER, bucket, "__before_base", "__base")
    return c.select(F.col("batch_id").alias("snapshot_id"), "committed_at", "added_rows",
                    (F.col("__through") - F.coalesce("__base", F.lit(0))).cast("long").alias("table_rows"))


# ---- jobs over the feed tables -------------------------------------------------------------

def _inputs(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, TRADE_EVENTS).select(*RAW_COLUMNS),
            commits(read_table(spark, tables_dir, LOAD_BATCHES)))


def snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history(commits(read_table(spark, tables_dir, LOAD_BATCHES)))


def read_as_of_version(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None,
                       account_id: str = HOUSE_ACCOUNT) -> DataFrame:
    """The raw table after a commit (default: the one in force at 2026-02-01), one account."""
    raw, log = _inputs(spark, tables_dir)
    s = snapshot_id if snapshot_id is not None else snapshot_at(log, AS_OF_DEFAULT)
    return table_at(raw, log, s).where(F.col("account_id") == account_id).select(*RAW_COLUMNS)


def read_as_of_timestamp(spark: SparkSession, tables_dir: str, t: datetime = AS_OF_DEFAULT,
                         symbol: str | None = None) -> DataFrame:
    """The raw table as it stood at instant t, one symbol (default: the snapshot's busiest)."""
    raw, log = _inputs(spark, tables_dir)
    rows = table_at(raw, log, snapshot_at(log, t))
    if symbol is None:
        top = (rows.where(F.col("symbol").isNotNull()).groupBy("symbol").count()
               .orderBy(F.col("count").desc(), "symbol").first())
        symbol = top["symbol"] if top else ""
    return rows.where(F.col("symbol") == symbol).select(*RAW_COLUMNS)


def snapshot_diff(spark: SparkSession, tables_dir: str, older: int | None = None,
                  newer: int | None = None) -> DataFrame:
    """Rows brought between two snapshots (default: 2026-02-01 to the latest commit)."""
    raw, log = _inputs(spark, tables_dir)
    older = older if older is not None else snapshot_at(log, AS_OF_DEFAULT)
    newer = newer if newer is not None else snapshot_at(log, datetime(9999, 1, 1, tzinfo=timezone.utc))
    return diff(raw, log, older, newer).select("batch_id", "line_no", "trade_id", "account_id", "symbol",
                                               "side", "quantity", "price", "trade_ts")


def rows_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, log = _inputs(spark, tables_dir)
    return sizes(raw, log)


# ---- reference SQL (DuckDB) for tests --------------------------------------------------------

SNAPSHOT_HISTORY_SQL = """
SELECT committed_at, batch_id AS snapshot_id,
       lag(batch_id) OVER (ORDER BY committed_at, batch_id) AS parent_id, operation
FROM load_batches WHERE table_name = 'bronze.trades'
ORDER BY committed_at DESC, snapshot_id DESC
"""

ROWS_BY_SNAPSHOT_SQL = """
WITH c AS (
  SELECT b.batch_id, b.committed_at, b.operation,
         (SELECT count(*) FROM trade_events t WHERE t.batch_id = b.batch_id) AS added_rows
  FROM load_batches b WHERE table_name = 'bronze.trades'),
s AS (
  SELECT *, sum(added_rows) OVER (ORDER BY committed_at, batch_id) AS through,
         sum(CASE WHEN operation = 'overwrite' THEN 1 ELSE 0 END) OVER (ORDER BY committed_at, batch_id) AS seg
  FROM c)
SELECT batch_id AS snapshot_id, committed_at, added_rows,
       CAST(through - coalesce((SELECT max(s2.through - s2.added_rows) FROM s s2
                                WHERE s2.operation = 'overwrite' AND s2.seg = s.seg AND s.seg > 0), 0) AS BIGINT)
         AS table_rows
FROM s
"""
