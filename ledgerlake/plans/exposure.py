"""Exposure reports on trades and the account states they met: by currency, against credit limits, and by
settlement date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import TOTAL
from ..functions.time import utc_date, utc_hour
from ..operators.sequence import next_row, running_sum
from .accounts import ACCOUNT_DIMENSION_SQL, account_dimension
from .positions import POINT_IN_TIME_JOIN_SQL, POSITION_KEYS, attach_account_state, joined_trades
from .trades import REFINED_TRADES_SQL, refined_trades, valid_trades

SETTLEMENT_AS_OF = date(2026, 6, 30)


def positions_by_currency(refined: DataFrame, dim: DataFrame) -> DataFrame:
    """Exposure per account state and trade currency; amounts of different currencies never meet."""
    return (attach_account_state(refined, dim, keep=["currency"]).groupBy(*POSITION_KEYS, "currency")
            .agg(F.count(F.lit(1)).alias("trade_count"), F.sum("signed_notional").cast(TOTAL).alias("net_signed_notional"),
                 F.sum(F.abs("signed_notional")).cast(TOTAL).alias("gross_notional")))


def limit_breaches(joined: DataFrame) -> DataFrame:
    """Unbroken runs of an account's trade instants at which its exposure is above its credit limit.

    Running sums number the runs: all instants of a run have equally many instants without a breach
    before them. Sums and neighbours are found per cell of account and hour, so a run may cross cells
    and an account may have any number of trades."""
    instants = (joined.where("account_id IS NOT NULL AND trade_ts IS NOT NULL").groupBy("account_id", "trade_ts")
                .agg(F.sum(F.coalesce("signed_notional", F.lit(0))).cast(TOTAL).alias("amount"),
                     F.max("credit_limit").alias("credit_limit"), F.count(F.lit(1)).alias("trades")))
    sequence = (["account_id"], ["trade_ts"], utc_hour("trade_ts"))
    exposed = running_sum(instants, *sequence, "amount", "exposure").withColumn("exposure", F.abs("exposure").cast(TOTAL))
    judged = exposed.withColumn("within", F.when(F.col("exposure") > F.col("credit_limit"), 0).otherwise(1))
    numbered = next_row(running_sum(judged, *sequence, "within", "run"), *sequence, ["trade_ts"], "following")
    return (numbered.where("within = 0").groupBy("account_id", "run")
            .agg(F.min("trade_ts").alias("breach_from"), F.max_by("following.trade_ts", "trade_ts").alias("breach_to"),
                 F.max("exposure").alias("peak_exposure"), F.sum("trades").alias("trade_count")).drop("run"))


def unsettled_trades(refined: DataFrame, as_of: date) -> DataFrame:
    """Valid trades known by `as_of` that settle later or at no known date, by date and currency."""
    day = F.lit(as_of).cast("date")
    traded = utc_date("trade_ts")
    open_trades = valid_trades(refined).where((traded.isNull() | (traded <= day))
                                              & (F.col("settlement_date").isNull() | (F.col("settlement_date") > day)))
    return (open_trades.groupBy("settlement_date", "currency")
            .agg(F.count(F.lit(1)).alias("trade_count"), F.sum("notional").cast(TOTAL).alias("gross_notional"),
                 F.sum("signed_notional").cast(TOTAL).alias("net_signed_notional"))
            .select("settlement_date", "currency", F.date_diff("settlement_date", day).alias("days_to_settlement"),
                    "trade_count", "gross_notional", "net_signed_notional"))


# ---- jobs over the feed tables -------------------------------------------------------------

def account_positions_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positions_by_currency(refined_trades(spark, tables_dir), account_dimension(spark, tables_dir))


def credit_limit_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return limit_breaches(joined_trades(spark, tables_dir))


def settlement_aging(spark: SparkSession, tables_dir: str, as_of: date = SETTLEMENT_AS_OF) -> DataFrame:
    return unsettled_trades(refined_trades(spark, tables_dir), as_of)


# ---- reference SQL (DuckDB) for tests --------------------------------------------------------

ACCOUNT_POSITIONS_BY_CURRENCY_SQL = f"""
SELECT t.account_id, v.customer_id, v.region, v.status, t.currency, count(*) AS trade_count,
       CAST(sum(t.signed_notional) AS DECIMAL(38,2)) AS net_signed_notional,
       CAST(sum(abs(t.signed_notional)) AS DECIMAL(38,2)) AS gross_notional
FROM (SELECT * FROM ({REFINED_TRADES_SQL}) WHERE validation_status = 'VALID') t
LEFT JOIN (SELECT * FROM ({ACCOUNT_DIMENSION_SQL}) WHERE valid_to IS NULL OR valid_to > valid_from) v
  ON t.account_id = v.account_id AND v.valid_from <= t.trade_ts AND (v.valid_to IS NULL OR t.trade_ts < v.valid_to)
GROUP BY ALL
"""

CREDIT_LIMIT_BREACHES_SQL = f"""
WITH instants AS (
  SELECT account_id, trade_ts, sum(coalesce(signed_notional, 0)) AS amount, max(credit_limit) AS credit_limit, count(*) AS trades
  FROM ({POINT_IN_TIME_JOIN_SQL}) WHERE account_id IS NOT NULL AND trade_ts IS NOT NULL GROUP BY ALL),
exposed AS (
  SELECT *, abs(sum(amount) OVER w) AS exposure, lead(trade_ts) OVER w AS following
  FROM instants WINDOW w AS (PARTITION BY account_id ORDER BY trade_ts)),
numbered AS (
  SELECT *, coalesce(exposure > credit_limit, false) AS breach,
         sum(CASE WHEN exposure > credit_limit THEN 0 ELSE 1 END) OVER (PARTITION BY account_id ORDER BY trade_ts) AS run
  FROM exposed)
SELECT account_id, min(trade_ts) AS breach_from,
       CASE WHEN bool_or(following IS NULL) THEN NULL ELSE max(following) END AS breach_to,
       CAST(max(exposure) AS DECIMAL(38,2)) AS peak_exposure, CAST(sum(trades) AS BIGINT) AS trade_count
FROM numbered WHERE breach GROUP BY account_id, run
"""

SETTLEMENT_AGING_SQL = f"""
SELECT settlement_date, currency, CAST(settlement_date - DATE '2026-06-30' AS INTEGER) AS days_to_settlement,
       count(*) AS trade_count, CAST(sum(notional) AS DECIMAL(38,2)) AS gross_notional,
       CAST(sum(signed_notional) AS DECIMAL(38,2)) AS net_signed_notional
FROM ({REFINED_TRADES_SQL})
WHERE validation_status = 'VALID' AND (trade_ts IS NULL OR CAST(timezone('UTC', trade_ts) AS DATE) <= DATE '2026-06-30')
  AND (settlement_date IS NULL OR settlement_date > DATE '2026-06-30')
GROUP BY ALL
"""
