"""Figures that move after the fact: the daily summary as reported and as it is now, the share inventory
from day to day, and a refinement that loses no line of mixed file formats."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import PRICE, TOTAL, mean_half_up
from ..functions.time import instant, utc_date
from ..operators.quality import latest_per_key
from ..sources.tables import LOAD_BATCHES, TRADE_EVENTS, read_table
from .snapshots import AS_OF_DEFAULT, commits, snapshot_at, snapshot_batches
from .trades import (REFINED_COLUMNS, REFINED_TRADES_SQL, SUMMARY_KEYS, daily_trade_summary_sql, landing_order,
                     parsed_trade_lines_sql, prepare_trades, refined_trades, refined_trades_sql, valid_trades)

FIGURES = ["trade_count", "total_quantity", "gross_notional", "net_signed_notional", "avg_price"]
LATEST_COMMIT = datetime(9999, 1, 1, tzinfo=timezone.utc)


def restated_figures(raw: DataFrame, commit_log: DataFrame, t: datetime) -> DataFrame:
    """Daily figures that differ between the raw table at instant `t` and after its last commit.

    Both states come from one scan and one grouping by trade: its latest line within each state."""
    old, new = (snapshot_batches(commit_log, snapshot_at(commit_log, at)) for at in (t, LATEST_COMMIT))
    states = (old.withColumn("state", F.lit("old")).unionByName(new.withColumn("state", F.lit("new")))
              .groupBy("batch_id").agg(F.collect_set("state").alias("states")))
    lines = prepare_trades(raw).withColumn("trade_date", utc_date("trade_ts")).join(states, "batch_id")
    line = F.struct("ingestion_ts", "ingest_seq", "validation_status", *SUMMARY_KEYS, "quantity", "notional", "signed_notional", "price")
    latest = lambda state: F.max(F.when(F.array_contains("states", state), line)).alias(state)
    trades = lines.groupBy("trade_id").agg(latest("old"), latest("new"))
    each = (trades.select(F.explode(F.array(*[F.struct(F.lit(s).alias("state"), F.col(s).alias("line")) for s in ("old", "new")])).alias("x"))
            .select("x.state", "x.line.*").where(F.col("validation_status") == "VALID")
            .where(F.col("trade_date") < utc_date(instant(t))))

    def figures(state: str) -> list[Column]:
        own = lambda c: F.when(F.col("state") == state, F.col(c))
        return [F.count_if(F.col("state") == state).alias(f"{state}_trade_count"), F.sum(own("quantity")).alias(f"{state}_total_quantity"),
                F.sum(own("notional")).cast(TOTAL).alias(f"{state}_gross_notional"),
                F.sum(own("signed_notional")).cast(TOTAL).alias(f"{state}_net_signed_notional"),
                mean_half_up(F.sum(own("price")), F.count(own("price")), 4, PRICE).alias(f"{state}_avg_price")]

    both = each.groupBy(*SUMMARY_KEYS).agg(*figures("old"), *figures("new"))
    same = F.lit(True)
    for figure in FIGURES:
        same = same & F.col(f"old_{figure}").eqNullSafe(F.col(f"new_{figure}"))
    change = F.when(F.col("old_trade_count") == 0, "ADDED").when(F.col("new_trade_count") == 0, "REMOVED").otherwise("CHANGED")
    count = lambda c: F.when(F.col(c) > 0, F.col(c)).alias(c)
    values = [count(f"{state}_{f}") if f == "trade_count" else F.col(f"{state}_{f}") for f in FIGURES for state in ("old", "new")]
    return both.where(~same).select(*SUMMARY_KEYS, change.alias("change"), *values)


def share_inventory(refined: DataFrame) -> DataFrame:
    """Opening, bought, sold and closing shares per account, symbol and trade date.

    Trades are summed per day first, so what is carried on has one row per day and no large group."""
    quantity = F.coalesce("quantity", F.lit(0))
    bought = F.coalesce(F.col("side") == "BUY", F.lit(False))
    daily = (valid_trades(refined).withColumn("trade_date", utc_date("trade_ts")).groupBy("account_id", "symbol", "trade_date")
             .agg(F.sum(F.when(bought, quantity).otherwise(0)).alias("bought_quantity"),
                  F.sum(F.when(bought, 0).otherwise(quantity)).alias("sold_quantity")))
    upto = Window.partitionBy("account_id", "symbol").orderBy(F.col("trade_date").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    moved = F.col("bought_quantity") - F.col("sold_quantity")
    return daily.withColumn("closing_quantity", F.sum(moved).over(upto)).select(
        "account_id", "symbol", "trade_date", (F.col("closing_quantity") - moved).alias("opening_quantity"),
        "bought_quantity", "sold_quantity", "closing_quantity")


def refine_every_format(raw: DataFrame) -> DataFrame:
    """Refined trades of old and new file formats together: NULL currencies and venues get the old
    format's defaults, and lines without a trade id stay apart, each under its own place in its file."""
    lines = prepare_trades(raw).withColumns({"currency": F.coalesce("currency", F.lit("USD")), "venue": F.coalesce("venue", F.lit("UNKNOWN"))})
    own_place = F.when(F.col("trade_id").isNull(), F.struct("batch_id", "line_no"))
    return latest_per_key(lines.withColumn("__place", own_place), ["trade_id", "__place"], landing_order(raw.columns)).select(
        "batch_id", "line_no", *REFINED_COLUMNS)


# ---- jobs over the feed tables -------------------------------------------------------------

def restated_daily_figures(spark: SparkSession, tables_dir: str, t: datetime = AS_OF_DEFAULT) -> DataFrame:
    return restated_figures(read_table(spark, tables_dir, TRADE_EVENTS), commits(read_table(spark, tables_dir, LOAD_BATCHES)), t)


def inventory_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return share_inventory(refined_trades(spark, tables_dir))


def refine_mixed_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refine_every_format(read_table(spark, tables_dir, TRADE_EVENTS))


# ---- reference SQL (DuckDB) for tests --------------------------------------------------------

def _restated_sql() -> str:
    log = "SELECT * FROM load_batches WHERE table_name = 'bronze.trades'"

    def summary(upto: str) -> str:
        own = f"SELECT * FROM ({log}) WHERE committed_at <= {upto}"
        base = f"""coalesce((SELECT max((committed_at, batch_id)) FROM ({own}) WHERE operation = 'overwrite'),
                            (SELECT min((committed_at, batch_id)) FROM ({own})))"""
        rows = f"(SELECT * FROM trade_events WHERE batch_id IN (SELECT batch_id FROM ({own}) WHERE (committed_at, batch_id) >= {base}))"
        return f"SELECT * FROM ({daily_trade_summary_sql(refined_trades_sql(rows))}) WHERE trade_date < DATE '2026-02-01'"

    same = " AND ".join(f"o.{k} IS NOT DISTINCT FROM n.{k}" for k in SUMMARY_KEYS)
    keys = ", ".join(f"CASE WHEN n.trade_count IS NULL THEN o.{k} ELSE n.{k} END AS {k}" for k in SUMMARY_KEYS)
    values = ", ".join(f"o.{f} AS old_{f}, n.{f} AS new_{f}" for f in FIGURES)
    differ = " OR ".join(f"o.{f} IS DISTINCT FROM n.{f}" for f in FIGURES)
    return f"""
SELECT {keys}, CASE WHEN o.trade_count IS NULL THEN 'ADDED' WHEN n.trade_count IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change, {values}
FROM ({summary("TIMESTAMPTZ '2026-02-01 00:00:00+00'")}) o FULL JOIN ({summary("TIMESTAMPTZ '9999-01-01 00:00:00+00'")}) n ON {same}
WHERE {differ}
"""


RESTATED_DAILY_FIGURES_SQL = _restated_sql()

INVENTORY_MOVEMENT_SQL = f"""
SELECT *, CAST(closing_quantity - bought_quantity + sold_quantity AS BIGINT) AS opening_quantity
FROM (SELECT *, CAST(sum(bought_quantity - sold_quantity) OVER (
        PARTITION BY account_id, symbol ORDER BY trade_date NULLS FIRST) AS BIGINT) AS closing_quantity
      FROM (SELECT account_id, symbol, CAST(timezone('UTC', trade_ts) AS DATE) AS trade_date,
                   CAST(coalesce(sum(quantity) FILTER (side = 'BUY'), 0) AS BIGINT) AS bought_quantity,
                   CAST(coalesce(sum(quantity) FILTER (side IS DISTINCT FROM 'BUY'), 0) AS BIGINT) AS sold_quantity
            FROM ({REFINED_TRADES_SQL}) WHERE validation_status = 'VALID' GROUP BY ALL))
"""

REFINE_MIXED_FORMATS_SQL = f"""
SELECT * REPLACE (coalesce(currency, 'USD') AS currency, coalesce(venue, 'UNKNOWN') AS venue)
FROM ({parsed_trade_lines_sql("trade_events")})
QUALIFY row_number() OVER (PARTITION BY trade_id, CASE WHEN trade_id IS NULL THEN (batch_id, line_no) END
                           ORDER BY ingestion_ts DESC, ingest_seq DESC) = 1
"""
