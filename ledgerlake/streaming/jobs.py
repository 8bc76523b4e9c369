"""The four streaming jobs: landing ingest, refined trades, daily summary, account dimension."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.accounts import DIMENSION_COLUMNS
from ..plans.incremental import (ARRIVAL, apply_events, catch_up_summary, current_trades, dimension_table,
                                 mark_summary, moved_trades, raw_arrival, raw_history, read_summary, refresh_dates,
                                 summary_path, trade_table)
from ..plans.reconciliation import DEFAULT_RUN_TS
from ..plans.trades import REFINED_COLUMNS, prepare_trades
from ..sources.landing import TRADE_FIELDS, parsed_rows, quarantined_lines, with_objects
from ..sources.sinks import read_back
from ..sources.tables import ACCOUNT_EVENTS, LANDING_LINES, TRADE_EVENTS, read_table
from ..sources.workspace import join_path, work_area
from .sources import run_to_end, table_stream


FILE_GROUPS = 32  # folders of an epoch, however many files landed


def _in_epoch(df: DataFrame, epoch: int) -> DataFrame:
    return df.withColumn("epoch", F.lit(epoch).cast("long")).withColumn("file_group", F.pmod(F.hash("source_file"), F.lit(FILE_GROUPS)))


def _by_epoch(df: DataFrame, path: str, epoch: int) -> None:
    (_in_epoch(df, epoch).repartition("file_group").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("epoch", "file_group").parquet(path))


def streaming_landing_ingest(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed trade lines into the raw trade table, each (source_file, line_no) once.

    The stored tables themselves tell which lines came before, whatever the delay: both are
    partitioned by epoch and group of landed files, so a micro-batch reads only the groups of its own
    files and no state grows with the stream. An epoch that runs again overwrites its partitions.
    ingestion_ts is the micro-batch's processing time.
    """
    warehouse = warehouse or work_area(spark, "streaming_landing_ingest")
    raw_path = join_path(warehouse, "bronze", "trade_events")
    bad_path = join_path(warehouse, "quarantine", "trade_event_lines")
    none = with_objects(read_table(spark, tables_dir, LANDING_LINES).where("false"))
    raw = _in_epoch(parsed_rows(none, TRADE_FIELDS, "trade_events", DEFAULT_RUN_TS), 0)
    bad = _in_epoch(quarantined_lines(none), 0)
    for empty, path in ((raw, raw_path), (bad, bad_path)):
        empty.write.mode("ignore").partitionBy("epoch", "file_group").parquet(path)  # so that both can be read before anything arrived
    key = ["source_file", "line_no"]

    def handle(batch: DataFrame, epoch: int) -> None:
        lines = batch.groupBy(*key).agg(F.min("payload").alias("payload")).persist()
        try:
            stored = [*key, "epoch", "file_group"]
            seen = read_back(spark, raw_path, raw).select(*stored).unionByName(
                read_back(spark, bad_path, bad).select(*stored)).where(F.col("epoch") < epoch)
            groups = _in_epoch(batch.select("source_file").distinct(), epoch).select("file_group").distinct()
            seen = seen.join(groups, "file_group", "left_semi").select(*key)
            objects = with_objects(lines.join(seen, key, "left_anti"))
            now = datetime.now(timezone.utc)
            _by_epoch(parsed_rows(objects, TRADE_FIELDS, "trade_events", now), raw_path, epoch)
            _by_epoch(quarantined_lines(objects), bad_path, epoch)
        finally:
            lines.unpersist()

    lines = table_stream(spark, tables_dir, LANDING_LINES, max_files_per_trigger).where(F.col("feed") == "trades")
    run_to_end(lines, handle, join_path(warehouse, "_checkpoints", "landing"))
    return read_back(spark, raw_path, raw).drop("epoch", "file_group")


def _refine_handler(table, after=None):
    def handle(batch: DataFrame, epoch: int) -> None:
        if epoch <= table.step():  # applied before a restart
            return
        updates = prepare_trades(batch).withColumn(ARRIVAL, raw_arrival()).select(*REFINED_COLUMNS, ARRIVAL)
        before = table.head()
        table.apply(updates, epoch, "stream", DEFAULT_RUN_TS)
        if after is not None:
            after(before, epoch)
    return handle


def _stream_table(spark: SparkSession, tables_dir: str, warehouse: str, compact_every: int):
    table = trade_table(spark, tables_dir, warehouse, DEFAULT_RUN_TS, "silver_trades_stream", seed=False)
    table.compact_every = compact_every
    return table


def streaming_trade_refine(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                           max_files_per_trigger: int | None = None, compact_every: int = 16) -> DataFrame:
    """Upsert each micro-batch of raw trade lines into the refined table, latest line per id.

    A micro-batch appends only its own rows; readers merge them with the last compacted base."""
    warehouse = warehouse or work_area(spark, "streaming_trade_refine")
    table = _stream_table(spark, tables_dir, warehouse, compact_every)
    run_to_end(table_stream(spark, tables_dir, TRADE_EVENTS, max_files_per_trigger), _refine_handler(table),
               join_path(warehouse, "_checkpoints", "refine"))
    stored = current_trades(table)
    return (spark.createDataFrame([], table.schema) if stored is None else stored).select(*REFINED_COLUMNS)


def streaming_daily_summary(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                            max_files_per_trigger: int | None = None, compact_every: int = 16) -> DataFrame:
    """Keep the daily summary exact as lines arrive: a replayed or corrected trade moves its
    amounts, because each micro-batch takes the old values of its trades out and puts the new ones in."""
    warehouse = warehouse or work_area(spark, "streaming_daily_summary")
    table = _stream_table(spark, tables_dir, warehouse, compact_every)
    path = summary_path(warehouse)
    catch_up_summary(table, path, DEFAULT_RUN_TS)

    def refresh(before, step):
        if before is None:
            catch_up_summary(table, path, DEFAULT_RUN_TS)
        else:
            refresh_dates(path, *moved_trades(table, before, step))
            mark_summary(table, DEFAULT_RUN_TS)

    run_to_end(table_stream(spark, tables_dir, TRADE_EVENTS, max_files_per_trigger), _refine_handler(table, refresh),
               join_path(warehouse, "_checkpoints", "summary"))
    return read_summary(spark, path)


def streaming_account_scd2(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                           max_files_per_trigger: int | None = None, compact_every: int = 16) -> DataFrame:
    """Merge each micro-batch of account events into the dimension; late events split the
    interval they fall in, because changed accounts are rebuilt from their full history. A
    micro-batch appends only the changed accounts' versions (merge on read)."""
    warehouse = warehouse or work_area(spark, "streaming_account_scd2")
    dim, history = dimension_table(spark, warehouse, "silver_account_scd2_stream", compact_every)

    def handle(batch: DataFrame, epoch: int) -> None:
        if epoch <= dim.step():
            return
        apply_events(dim, history, raw_history(batch), epoch, "stream", DEFAULT_RUN_TS)

    run_to_end(table_stream(spark, tables_dir, ACCOUNT_EVENTS, max_files_per_trigger), handle,
               join_path(warehouse, "_checkpoints", "scd2"))
    stored = dim.current(dim.schema)
    return (spark.createDataFrame([], dim.schema) if stored is None else stored).select(*DIMENSION_COLUMNS)


# ---- reference SQL (DuckDB) for tests: each stream ends equal to its batch table ----------

def _sql():
    from ..plans.accounts import ACCOUNT_DIMENSION_SQL
    from ..plans.trades import DAILY_TRADE_SUMMARY_SQL, REFINED_TRADES_SQL

    return REFINED_TRADES_SQL, DAILY_TRADE_SUMMARY_SQL, ACCOUNT_DIMENSION_SQL


STREAMING_TRADE_REFINE_SQL, STREAMING_DAILY_SUMMARY_SQL, STREAMING_ACCOUNT_SCD2_SQL = _sql()
