"""The feed tables a deployment receives: raw trade and account events, landed lines,
the raw-table commit log and earlier audit results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .workspace import join_path

TRADE_EVENTS = "trade_events"
ACCOUNT_EVENTS = "account_events"
LANDING_LINES = "landing_lines"
LOAD_BATCHES = "load_batches"
AUDIT_HISTORY = "audit_history"

# Names the audit rows and commit log use for the layers.
RAW_TRADES = "bronze.trades"
RAW_ACCOUNTS = "bronze.account_events"
REFINED_TRADES = "silver.trades"
ACCOUNT_DIMENSION = "silver.account_scd2"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from a folder of tables."""
    return spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))
