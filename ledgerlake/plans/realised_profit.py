"""Realised profit: sold shares matched to bought ones, first in first out, and the shares still open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import TOTAL
from ..functions.time import utc_date
from ..operators.sequence import carry_forward, previous_row, running_sum
from ..sources.sinks import write_and_read, write_table
from ..sources.workspace import join_path, work_area
from .trades import REFINED_TRADES_SQL, refined_trades, valid_trades

HOLDING = ["account_id", "symbol", "currency"]
# Shares per sequence cell: a holding with many more is spread over tasks.
CELL_SHARES = 1_000_000


def matched_shares(refined: DataFrame) -> DataFrame:
    """Runs of shares that belong to one purchase and one sale, or to one of them while the other is missing.

    Bought and sold shares of a holding are numbered from 1 in trade order. The last share numbers of all its
    trades cut the numbers into runs: between two cuts, the next purchase and the next sale to end are those
    that the shares belong to. So there is one run per trade at most, and no join of purchases with sales.
    """
    trades = valid_trades(refined).where("account_id IS NOT NULL AND trade_ts IS NOT NULL AND quantity IS NOT NULL").select(
        "account_id", "symbol", F.coalesce("currency", F.lit("USD")).alias("currency"), "trade_id", "quantity", "price", "trade_ts",
        F.coalesce(F.col("side") == "BUY", F.lit(False)).alias("bought"))
    numbered = running_sum(trades, [*HOLDING, "bought"], ["trade_ts", "trade_id"], utc_date("trade_ts"), "quantity", "last_share")
    trade = F.struct("trade_id", "price", "trade_ts")
    ends = numbered.select(*HOLDING, "last_share", "bought", F.when(F.col("bought"), trade).alias("purchase"),
                           F.when(~F.col("bought"), trade).alias("sale"))
    cell = F.floor(F.col("last_share") / CELL_SHARES)
    runs = previous_row(ends, HOLDING, ["last_share", "bought"], cell, ["last_share"], "cut")
    backwards: list[Column] = [-F.col("last_share"), ~F.col("bought")]
    for side in ("purchase", "sale"):
        runs = carry_forward(runs, HOLDING, backwards, -cell, side, f"next_{side}")
    shares = F.col("last_share") - F.coalesce(F.col("cut.last_share"), F.lit(0))
    return runs.select(*HOLDING, F.col("next_purchase").alias("purchase"), F.col("next_sale").alias("sale"),
                       shares.alias("quantity")).where("quantity > 0")


def open_trades(runs: DataFrame) -> DataFrame:
    """Trades with shares that nothing has closed yet, and how many."""
    trade = F.coalesce("purchase", "sale")
    return runs.where("purchase IS NULL OR sale IS NULL").select(
        *HOLDING, trade["trade_id"].alias("trade_id"), F.when(F.col("sale").isNull(), "BUY").otherwise("SELL").alias("side"),
        F.col("quantity").alias("open_quantity"), trade["price"].alias("price"), trade["trade_ts"].alias("trade_ts"))


def closed_trades(runs: DataFrame) -> DataFrame:
    """Pairs of trades that close shares with each other, and the profit that this realises."""
    gain = F.col("quantity").cast("decimal(20,0)") * (F.col("sale.price") - F.col("purchase.price"))
    return runs.where("purchase IS NOT NULL AND sale IS NOT NULL").select(
        *HOLDING, F.col("purchase.trade_id").alias("buy_trade_id"), F.col("sale.trade_id").alias("sell_trade_id"), "quantity",
        F.greatest("purchase.trade_ts", "sale.trade_ts").alias("closed_ts"), F.round(gain, 2).cast(TOTAL).alias("realised_profit"))


def realised_profit_fifo(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the trades with open shares as `gold/open_trades`; returns the closed pairs."""
    warehouse = warehouse or work_area(spark, "realised_profit_fifo")
    runs = write_and_read(matched_shares(refined_trades(spark, tables_dir)), join_path(warehouse, "gold", "matched_shares"))
    write_table(open_trades(runs), join_path(warehouse, "gold", "open_trades"))
    return closed_trades(runs)


# ---- reference SQL (DuckDB) for tests --------------------------------------------------------

REALISED_PROFIT_SQL = f"""
WITH t AS (SELECT * REPLACE (coalesce(currency, 'USD') AS currency), coalesce(side = 'BUY', false) AS bought
           FROM ({REFINED_TRADES_SQL})
           WHERE validation_status = 'VALID' AND account_id IS NOT NULL AND trade_ts IS NOT NULL AND quantity IS NOT NULL),
n AS (SELECT *, sum(quantity) OVER (PARTITION BY account_id, symbol, currency, bought ORDER BY trade_ts, trade_id) AS hi FROM t)
SELECT b.account_id, b.symbol, b.currency, b.trade_id AS buy_trade_id, s.trade_id AS sell_trade_id,
       CAST(least(b.hi, s.hi) - greatest(b.hi - b.quantity, s.hi - s.quantity) AS BIGINT) AS quantity,
       greatest(b.trade_ts, s.trade_ts) AS closed_ts,
       CAST(round(CAST(least(b.hi, s.hi) - greatest(b.hi - b.quantity, s.hi - s.quantity) AS DECIMAL(18,0)) * (s.price - b.price), 2)
            AS DECIMAL(38,2)) AS realised_profit
FROM n b JOIN n s ON b.account_id = s.account_id AND b.symbol IS NOT DISTINCT FROM s.symbol AND b.currency = s.currency
 AND b.bought AND NOT s.bought AND b.hi - b.quantity < s.hi AND s.hi - s.quantity < b.hi
"""
