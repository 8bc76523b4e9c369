"""The five reconciliation checks between raw and refined trades, as one audit table."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.money import PRICE, to_decimal
from ..operators.audit import (balance_row, balance_validation as balance_check, checksum,
                               checksum_match as checksum_check, combine, net_amount, null_counts, null_threshold as null_check,
                               null_threshold_row, primary_key_duplicates as key_check,
                               row_count_match as count_check, stored_checksum_match)
from ..sources.sinks import write_and_read
from ..sources.tables import RAW_TRADES, REFINED_TRADES, TRADE_EVENTS, read_table
from ..sources.workspace import join_path, work_area
from .trades import refine_trades

# Fixed run time used when a caller gives none, so reruns produce identical audit rows.
DEFAULT_RUN_TS = datetime(2026, 9, 1, tzinfo=timezone.utc)
CHECKSUM_COLUMNS = ["trade_id", "account_id", "symbol", "side", "quantity", "price"]


def checksum_projection(df: DataFrame) -> DataFrame:
    """The checksum columns cast to the refined types."""
    return df.select(
        F.col("trade_id").cast("string"), F.col("account_id").cast("string"),
        F.col("symbol").cast("string"), F.col("side").cast("string"),
        F.col("quantity").try_cast("long").alias("quantity"), to_decimal("price", PRICE).alias("price"))


def write_refined(refined: DataFrame, path: str) -> tuple[DataFrame, Decimal]:
    """Write the refined table; return it as stored, and the checksum of the rows written.

    The checksum is taken while the rows are written, so they are computed once."""
    written = Observation()
    stored = write_and_read(refined.observe(written, checksum(CHECKSUM_COLUMNS).alias("checksum")), path)
    return stored, written.get.get("checksum", Decimal(0))


def audit_run(raw: DataFrame, stored_refined: DataFrame, written_checksum: Decimal, run_ts) -> DataFrame:
    """Five audit rows: count of raw vs refined, duplicate refined keys, checksum of the rows
    written against the stored table, NULL currency share (limit 0) and the net balance.

    All checks read the stored tables (see `write_refined` for the checksum). The NULL-share and balance rows share one aggregate of the
    stored table, whose shuffle Spark reuses, so that table is scanned once for both."""
    stats = stored_refined.agg(*null_counts(stored_refined, "currency"), net_amount())
    return combine([
        count_check(raw, stored_refined, RAW_TRADES, REFINED_TRADES, run_ts),
        key_check(stored_refined, REFINED_TRADES, ["trade_id"], run_ts),
        stored_checksum_match(written_checksum, stored_refined, REFINED_TRADES, CHECKSUM_COLUMNS, run_ts),
        null_threshold_row(stats, REFINED_TRADES, "currency", 0, run_ts),
        balance_row(stats, REFINED_TRADES, run_ts),
    ])


# ---- single checks over the feed tables ----------------------------------------------------

def row_count_match(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    raw = read_table(spark, tables_dir, TRADE_EVENTS)
    return count_check(raw, refine_trades(raw), RAW_TRADES, REFINED_TRADES, run_ts)


def primary_key_duplicates(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    return key_check(read_table(spark, tables_dir, TRADE_EVENTS), RAW_TRADES, ["trade_id"], run_ts)


def checksum_match(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    raw = read_table(spark, tables_dir, TRADE_EVENTS)
    return checksum_check(checksum_projection(raw), checksum_projection(refine_trades(raw)),
                          RAW_TRADES, REFINED_TRADES, CHECKSUM_COLUMNS, run_ts)


def null_threshold(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                   limit: float = 0) -> DataFrame:
    refined = refine_trades(read_table(spark, tables_dir, TRADE_EVENTS))
    return null_check(refined, REFINED_TRADES, "currency", limit, run_ts)


def balance_validation(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    return balance_check(refine_trades(read_table(spark, tables_dir, TRADE_EVENTS)), REFINED_TRADES, run_ts)


def reconciliation_audit_run(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                             run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Write the refined table, then the audit of it, last; return the audit as stored."""
    warehouse = warehouse or work_area(spark, "reconciliation_audit_run")
    raw = read_table(spark, tables_dir, TRADE_EVENTS)
    stored, written = write_refined(refine_trades(raw), join_path(warehouse, "silver", "trades"))
    return write_and_read(audit_run(raw, stored, written, run_ts),
                          join_path(warehouse, "audit", "reconciliation_results"))


# ---- reference SQL (DuckDB) for tests --------------------------------------------------------

def _sql():
    from .trades import REFINED_TRADES_SQL as R

    ts = "TIMESTAMPTZ '2026-09-01 00:00:00+00'"
    count = f"""
SELECT 'row_count_match' AS check_name, 'bronze.trades' AS source_table, 'silver.trades' AS target_table,
       CASE WHEN s = t THEN 'PASS' ELSE 'FAIL' END AS status, s || ':' || t AS metric_value,
       'source_count=' || s || ', target_count=' || t AS details, {ts} AS audit_ts
FROM (SELECT (SELECT count(*) FROM trade_events) AS s, (SELECT count(*) FROM ({R})) AS t)
"""
    keys = f"""
SELECT 'primary_key_duplicates' AS check_name, 'bronze.trades' AS source_table,
       'bronze.trades' AS target_table, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(n AS VARCHAR) AS metric_value, 'duplicate_key_count=' || n AS details, {ts} AS audit_ts
FROM (SELECT count(*) AS n FROM (SELECT trade_id FROM trade_events GROUP BY trade_id HAVING count(*) > 1))
"""
    nulls = f"""
SELECT 'null_threshold' AS check_name, 'silver.trades' AS source_table, 'silver.trades' AS target_table,
       CASE WHEN nulls = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(CAST(CAST(CASE WHEN rows = 0 THEN 0 ELSE (2 * nulls * 1000000 + rows) // (2 * rows) END AS DECIMAL(38,0))
            / 1000000 AS DECIMAL(9,6)) AS VARCHAR) AS metric_value,
       'column=currency, nulls=' || nulls || ', rows=' || rows AS details, {ts} AS audit_ts
FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE currency IS NULL) AS nulls FROM ({R}))
"""
    balance = f"""
SELECT 'balance_validation' AS check_name, 'silver.trades' AS source_table, 'silver.trades' AS target_table,
       CASE WHEN net = 0 THEN 'PASS' ELSE 'WARN' END AS status,
       coalesce(CAST(net AS VARCHAR), 'None') AS metric_value,
       'Net signed notional must be explained by inventory movement.' AS details, {ts} AS audit_ts
FROM (SELECT CAST(sum(signed_notional) AS DECIMAL(38,2)) AS net FROM ({R}))
"""
    return count, keys, nulls, balance


ROW_COUNT_MATCH_SQL, PRIMARY_KEY_DUPLICATES_SQL, NULL_THRESHOLD_SQL, BALANCE_VALIDATION_SQL = _sql()
