"""Reports on the trades' way through the layers: daily changes for the regulator, execution cost per
algorithm, and what became of every raw line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import TOTAL
from ..functions.time import utc_date
from ..operators.quality import latest_per_key
from ..sources.tables import TRADE_EVENTS, read_table
from .trades import REFINED_TRADES_SQL, landing_order, parsed_trade_lines_sql, prepare_trades, refined_trades, valid_trades

REPORTED_COLUMNS = ["account_id", "symbol", "side", "quantity", "price", "trade_ts", "currency", "venue",
                    "settlement_date", "execution_algo"]


def trade_report(raw: DataFrame) -> DataFrame:
    """New, amended and cancelled trades by UTC ingestion date, each against the state of the day before.

    A date's last line of a trade is its state from then on, so one row per trade and date is enough, and the
    window that compares them holds at most one row per date. Lines without a trade id are never reportable.
    """
    lines = prepare_trades(raw).where(F.col("trade_id").isNotNull()).withColumn("report_date", utc_date("ingestion_ts"))
    states = latest_per_key(lines, ["trade_id", "report_date"], landing_order(raw.columns)).select(
        "trade_id", "report_date", F.when(F.col("validation_status") == "VALID", F.struct(*REPORTED_COLUMNS)).alias("after"))
    before = F.lag("after").over(Window.partitionBy("trade_id").orderBy("report_date"))
    after = F.col("after")
    action = (F.when(F.col("before").isNull() & after.isNotNull(), "NEW").when(after.isNull() & F.col("before").isNotNull(), "CANCELLED")
              .when(~after.eqNullSafe(F.col("before")), "AMENDED"))
    return (states.withColumn("before", before).withColumn("action", action).where(F.col("action").isNotNull())
            .select("report_date", "trade_id", "action", F.coalesce("after", "before").alias("trade"))
            .select("report_date", "trade_id", "action", "trade.*"))


def execution_cost(refined: DataFrame) -> DataFrame:
    """What each algorithm and venue paid above, or got below, the day's average price, in basis points.

    With the average as a quotient of sums, the cost of many trades follows from the sums of their quantities
    and amounts. So trades are summed once, and only sums meet their day's totals. Costs are exact up to the
    last division: a trade alone in its day, symbol and currency costs 0.
    """
    market = ["trade_date", "symbol", "currency"]
    priced = valid_trades(refined).where("quantity IS NOT NULL AND price IS NOT NULL AND trade_ts IS NOT NULL")
    sums = (priced.withColumns({"trade_date": utc_date("trade_ts"), "bought": F.coalesce(F.col("side") == "BUY", F.lit(False))})
            .groupBy(*market, "execution_algo", "venue", "bought")
            .agg(F.count(F.lit(1)).alias("trades"), F.sum("notional").alias("notional"),
                 F.sum(F.col("quantity").cast("decimal(20,0)")).alias("shares"),
                 F.sum(F.col("quantity").cast("decimal(20,0)") * F.col("price")).alias("paid")))
    day = Window.partitionBy(*market)
    excess = F.col("paid") * F.col("day_shares") - F.col("day_paid") * F.col("shares")
    cost = F.when(F.col("bought"), excess).otherwise(-excess).cast("double") / F.col("day_shares").cast("double")
    at_average = (F.col("day_paid") * F.col("shares")).cast("double") / F.col("day_shares").cast("double")
    return (sums.withColumns({"day_shares": F.sum("shares").over(day), "day_paid": F.sum("paid").over(day)})
            .groupBy("execution_algo", "venue", "currency")
            .agg(F.sum("trades").alias("trade_count"), F.sum("notional").cast(TOTAL).alias("gross_notional"),
                 F.round(F.lit(10000.0) * F.sum(cost) / F.sum(at_average), 4).alias("cost_bps")))


def line_outcomes(raw: DataFrame) -> DataFrame:
    """Per load, how many raw lines were repeated, replaced by another line of their trade, invalid, or summarised."""
    read = (raw.groupBy("batch_id", "line_no").agg(F.count(F.lit(1)).alias("copies")).groupBy("batch_id")
            .agg(F.sum("copies").alias("line_count"), F.sum(F.col("copies") - 1).alias("repeated_count")))
    valid = F.col("validation_status") == "VALID"
    kept = (latest_per_key(prepare_trades(raw), ["trade_id"], landing_order(raw.columns)).groupBy("batch_id")
            .agg(F.count_if(~valid).alias("invalid_count"), F.count_if(valid).alias("summarised_count")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return (read.unionByName(kept, allowMissingColumns=True).groupBy("batch_id")
            .agg(*[total(c) for c in ("line_count", "repeated_count", "invalid_count", "summarised_count")])
            .select("batch_id", "line_count", "repeated_count",
                    F.expr("line_count - repeated_count - invalid_count - summarised_count").alias("replaced_count"),
                    "invalid_count", "summarised_count"))


def daily_trade_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_report(read_table(spark, tables_dir, TRADE_EVENTS))


def execution_cost_by_algo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return execution_cost(refined_trades(spark, tables_dir))


def raw_to_summary_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_outcomes(read_table(spark, tables_dir, TRADE_EVENTS))


# ---- reference SQL (DuckDB) for tests --------------------------------------------------------

_STATE = ", ".join(REPORTED_COLUMNS)

DAILY_TRADE_REPORT_SQL = f"""
WITH lines AS (SELECT *, CAST(timezone('UTC', ingestion_ts) AS DATE) AS report_date
               FROM ({parsed_trade_lines_sql("trade_events")}) WHERE trade_id IS NOT NULL),
changed AS (SELECT DISTINCT trade_id, report_date FROM lines),
state AS (SELECT c.trade_id, c.report_date, l.report_date < c.report_date AS earlier, l.validation_status, {", ".join("l." + c for c in REPORTED_COLUMNS)}
          FROM changed c JOIN lines l ON l.trade_id = c.trade_id AND l.report_date <= c.report_date
          QUALIFY row_number() OVER (PARTITION BY c.trade_id, c.report_date, l.report_date < c.report_date
                                     ORDER BY l.ingestion_ts DESC, l.ingest_seq DESC) = 1),
b AS (SELECT * FROM state WHERE earlier AND validation_status = 'VALID'),
a AS (SELECT * FROM state WHERE NOT earlier AND validation_status = 'VALID')
SELECT coalesce(a.report_date, b.report_date) AS report_date, coalesce(a.trade_id, b.trade_id) AS trade_id,
       CASE WHEN b.trade_id IS NULL THEN 'NEW' WHEN a.trade_id IS NULL THEN 'CANCELLED' ELSE 'AMENDED' END AS action,
       {", ".join(f"CASE WHEN a.trade_id IS NULL THEN b.{c} ELSE a.{c} END AS {c}" for c in REPORTED_COLUMNS)}
FROM a FULL JOIN b ON a.trade_id = b.trade_id AND a.report_date = b.report_date
WHERE a.trade_id IS NULL OR b.trade_id IS NULL OR {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in REPORTED_COLUMNS)}
"""

EXECUTION_COST_SQL = f"""
WITH t AS (SELECT *, CAST(quantity AS DOUBLE) AS q, CAST(price AS DOUBLE) AS p,
                  CAST(timezone('UTC', trade_ts) AS DATE) AS trade_date
           FROM ({REFINED_TRADES_SQL})
           WHERE validation_status = 'VALID' AND quantity IS NOT NULL AND price IS NOT NULL AND trade_ts IS NOT NULL),
m AS (SELECT *, sum(q * p) OVER w / sum(q) OVER w AS average FROM t WINDOW w AS (PARTITION BY trade_date, symbol, currency))
SELECT execution_algo, venue, currency, count(*) AS trade_count, CAST(sum(notional) AS DECIMAL(38,2)) AS gross_notional,
       round(10000 * sum(CASE WHEN side = 'BUY' THEN q * (p - average) ELSE q * (average - p) END) / sum(q * average), 4) AS cost_bps
FROM m GROUP BY ALL
"""

LINE_OUTCOMES_SQL = f"""
WITH lines AS (SELECT *, row_number() OVER (PARTITION BY batch_id, line_no ORDER BY ingest_seq) AS copy
               FROM ({parsed_trade_lines_sql("trade_events")})),
judged AS (SELECT *, CASE WHEN copy > 1 THEN NULL
                          ELSE row_number() OVER (PARTITION BY trade_id, copy > 1 ORDER BY ingestion_ts DESC, ingest_seq DESC) END AS place
           FROM lines)
SELECT batch_id, count(*) AS line_count, count(*) FILTER (WHERE copy > 1) AS repeated_count,
       count(*) FILTER (WHERE place > 1) AS replaced_count,
       count(*) FILTER (WHERE place = 1 AND validation_status <> 'VALID') AS invalid_count,
       count(*) FILTER (WHERE place = 1 AND validation_status = 'VALID') AS summarised_count
FROM judged GROUP BY batch_id
"""
