"""Trade preset: typing, valuing, validating and deduplicating raw trade lines, and the
daily trade facts and reports built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.money import AMOUNT, PRICE, TOTAL, mean_half_up, to_decimal
from ..functions.time import EPOCH, as_timestamp, instant, parse_iso_date, utc_date
from ..operators.quality import classify, latest_per_key
from ..operators.schema import backfill
from ..sources.sinks import write_and_read
from ..sources.tables import TRADE_EVENTS, read_table
from ..sources.workspace import join_path, work_area

# Defaults for fields that old producers never sent; only absent columns are filled.
def evolved_defaults() -> dict[str, Column]:
    return {
        "currency": F.lit("USD"),
        "venue": F.lit("UNKNOWN"),
        "settlement_date": F.lit(None).cast("string"),
    }


def optional_columns() -> dict[str, Column]:
    return {
        "execution_algo": F.lit(None).cast("string"),
        "source_file": F.lit(None).cast("string"),
    }

# Validation outcomes, first match wins; a NULL quantity, price or side fires no rule.
def trade_rules() -> list[tuple[str, Column]]:
    return [
        ("INVALID_MISSING_TRADE_ID", F.col("trade_id").isNull()),
        ("INVALID_QUANTITY", F.col("quantity") <= 0),
        ("INVALID_PRICE", F.col("price") <= 0),
        ("INVALID_SIDE", ~F.col("side").isin("BUY", "SELL")),
    ]

# Newest line of a trade id: latest ingestion, then the loader's sequence number.
def landing_order(columns: Sequence[str] = ("ingestion_ts", "ingest_seq")) -> list[Column]:
    """Newest line first: latest ingestion, then the loader's sequence number. Inputs without a
    sequence number break ties by file name and then a hash of the line, so the surviving line
    never depends on task scheduling."""
    order = [F.col("ingestion_ts").desc()]
    if "ingest_seq" in columns:
        return order + [F.col("ingest_seq").desc()]
    if "source_file" in columns:
        order.append(F.col("source_file").desc_nulls_last())
    return order + [F.xxhash64(*[F.col(c) for c in columns if c != "ingestion_ts"]).desc()]

REFINED_COLUMNS = [
    "trade_id", "account_id", "symbol", "side", "quantity", "price", "trade_ts", "currency",
    "venue", "settlement_date", "execution_algo", "notional", "signed_notional",
    "validation_status", "source_file", "ingestion_ts",
]
SUMMARY_KEYS = ["trade_date", "symbol", "side", "currency"]


def type_trades(df: DataFrame) -> DataFrame:
    """Parse trade_ts (ISO 8601) and settlement_date (yyyy-MM-dd); price to decimal(18,4)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    typed = {
        "trade_ts": as_timestamp("trade_ts", types["trade_ts"]),
        "quantity": F.col("quantity").try_cast("long"),
        "price": to_decimal("price", PRICE),
    }
    if "settlement_date" in types:
        typed["settlement_date"] = (parse_iso_date("settlement_date")
                                    if isinstance(types["settlement_date"], StringType)
                                    else F.col("settlement_date").cast("date"))
    return df.withColumns(typed)


def value_trades(df: DataFrame) -> DataFrame:
    """notional = quantity x price rounded half up to cents; signed negative unless side is BUY."""
    notional = to_decimal(F.round(F.col("quantity").cast("decimal(20,0)") * F.col("price"), 2), AMOUNT)
    return (df.withColumn("notional", notional)
              .withColumn("signed_notional",
                          F.when(F.col("side") == "BUY", F.col("notional")).otherwise(-F.col("notional"))))


def validate_trades(df: DataFrame, rules: Sequence[tuple[str, Column]] | None = None) -> DataFrame:
    return classify(df, trade_rules() if rules is None else rules, "validation_status")


def prepare_trades(raw: DataFrame) -> DataFrame:
    """Backfill absent fields, default a missing ingestion time to the epoch, type, value and
    validate every line, without deduplication."""
    df = backfill(raw, evolved_defaults())
    df = backfill(df, {**optional_columns(), "ingestion_ts": instant(EPOCH)})
    return validate_trades(value_trades(type_trades(df)))


def refine_trades(raw: DataFrame, newest_first: Sequence[Column] | None = None) -> DataFrame:
    """The refined trade table: one row per trade_id (NULL ids are one key), the newest line
    whatever its validity, typed, valued and validated. By default the newest line is the
    latest ingestion, then the loader's highest sequence number."""
    order = landing_order(raw.columns) if newest_first is None else newest_first
    latest = latest_per_key(prepare_trades(raw), ["trade_id"], order)
    return latest.select(*REFINED_COLUMNS)


def valid_trades(refined: DataFrame) -> DataFrame:
    return refined.where(F.col("validation_status") == "VALID")


def daily_trade_summary(refined: DataFrame) -> DataFrame:
    """Valid trades by UTC trade date, symbol, side and currency (NULL is its own group)."""
    return (valid_trades(refined).withColumn("trade_date", utc_date("trade_ts"))
            .groupBy(*SUMMARY_KEYS)
            .agg(F.count(F.lit(1)).alias("trade_count"),
                 F.sum("quantity").alias("total_quantity"),
                 F.sum("notional").cast(TOTAL).alias("gross_notional"),
                 F.sum("signed_notional").cast(TOTAL).alias("net_signed_notional"),
                 F.sum("price").alias("__price_sum"), F.count("price").alias("__price_n"))
            .withColumn("avg_price", mean_half_up("__price_sum", "__price_n", 4, PRICE))
            .drop("__price_sum", "__price_n"))


def _side_amount(side: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("side") == side, F.col("gross_notional"))), F.lit(0)).cast(TOTAL)


def daily_symbol_notional_report(summary: DataFrame) -> DataFrame:
    """Roll the daily summary up over side, ordered by date, symbol and currency."""
    return (summary.groupBy("trade_date", "symbol", "currency")
            .agg(F.sum("trade_count").alias("trade_count"),
                 F.sum("gross_notional").cast(TOTAL).alias("gross_notional"),
                 F.sum("net_signed_notional").cast(TOTAL).alias("net_signed_notional"))
            .orderBy(F.col("trade_date").asc_nulls_first(), F.col("symbol").asc_nulls_first(),
                     F.col("currency").asc_nulls_first()))


def buy_sell_imbalance_report(summary: DataFrame) -> DataFrame:
    """Bought, sold and net notional per symbol, largest absolute net first."""
    return (summary.groupBy("symbol")
            .agg(_side_amount("BUY").alias("buy_notional"), _side_amount("SELL").alias("sell_notional"),
                 F.sum("net_signed_notional").cast(TOTAL).alias("net_signed_notional"))
            .orderBy(F.abs("net_signed_notional").desc_nulls_last(), F.col("symbol").asc_nulls_first()))


def daily_net_by_currency_report(summary: DataFrame) -> DataFrame:
    """Bought, sold and net notional per UTC day and currency; currencies never mix."""
    return (summary.groupBy("trade_date", "currency")
            .agg(_side_amount("BUY").alias("buy_notional"), _side_amount("SELL").alias("sell_notional"),
                 F.sum("net_signed_notional").cast(TOTAL).alias("net_signed_notional")))


def validation_counts_daily(refined: DataFrame) -> DataFrame:
    return (refined.withColumn("trade_date", utc_date("trade_ts"))
            .groupBy("trade_date", "validation_status").agg(F.count(F.lit(1)).alias("trade_count")))


def quarantine(refined: DataFrame) -> DataFrame:
    """Refined trades that failed validation; validation_status is the reason."""
    return refined.where(F.col("validation_status") != "VALID").select(
        "trade_id", "account_id", "symbol", "side", "quantity", "price", "trade_ts",
        "validation_status", "source_file", "ingestion_ts")


def trade_line_checks(raw: DataFrame) -> DataFrame:
    """Every raw line typed, valued and validated, repeats kept."""
    return prepare_trades(raw).select(
        "batch_id", "line_no", "trade_id", "side", "quantity", "price", "trade_ts",
        "settlement_date", "notional", "signed_notional", "validation_status")


# ---- jobs over the feed tables -------------------------------------------------------------

def refined_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refine_trades(read_table(spark, tables_dir, TRADE_EVENTS))


def silver_trade_refine(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the refined trade table (replacing any earlier copy) and return it as stored."""
    warehouse = warehouse or work_area(spark, "silver_trade_refine")
    return write_and_read(refined_trades(spark, tables_dir), join_path(warehouse, "silver", "trades"))


def validate_trade_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_line_checks(read_table(spark, tables_dir, TRADE_EVENTS))


def invalid_trade_quarantine(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write refined trades that failed validation to the quarantine table and return it."""
    warehouse = warehouse or work_area(spark, "invalid_trade_quarantine")
    return write_and_read(quarantine(refined_trades(spark, tables_dir)),
                          join_path(warehouse, "quarantine", "trades"))


def gold_daily_summary(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the daily trade summary table and return it as stored."""
    warehouse = warehouse or work_area(spark, "gold_daily_summary")
    return write_and_read(daily_trade_summary(refined_trades(spark, tables_dir)),
                          join_path(warehouse, "gold", "daily_trade_summary"))


def daily_symbol_notional(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_symbol_notional_report(daily_trade_summary(refined_trades(spark, tables_dir)))


def buy_sell_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buy_sell_imbalance_report(daily_trade_summary(refined_trades(spark, tables_dir)))


def daily_net_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_net_by_currency_report(daily_trade_summary(refined_trades(spark, tables_dir)))


def validation_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation_counts_daily(refined_trades(spark, tables_dir))


# ---- reference SQL (DuckDB) for tests --------------------------------------------------------

def parsed_trade_lines_sql(source: str) -> str:
    """Typing, values and validation of every line of a trade relation, in DuckDB SQL."""
    return r"""
SELECT *,
  CASE WHEN trade_id IS NULL THEN 'INVALID_MISSING_TRADE_ID'
       WHEN quantity <= 0 THEN 'INVALID_QUANTITY'
       WHEN price <= 0 THEN 'INVALID_PRICE'
       WHEN side NOT IN ('BUY', 'SELL') THEN 'INVALID_SIDE'
       ELSE 'VALID' END AS validation_status
FROM (
  SELECT *, CASE WHEN side = 'BUY' THEN notional ELSE -notional END AS signed_notional
  FROM (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(trade_ts,
                 '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
             THEN try_cast(CASE WHEN regexp_matches(trade_ts, '(Z|[+-]\d{2}:\d{2})$') THEN trade_ts
                                ELSE trade_ts || '+00:00' END AS TIMESTAMPTZ) END AS trade_ts,
        CASE WHEN regexp_full_match(settlement_date, '\d{4}-\d{2}-\d{2}')
             THEN try_cast(settlement_date AS DATE) END AS settlement_date,
        CAST(price AS DECIMAL(18,4)) AS price),
      CAST(round(CAST(quantity AS DECIMAL(20,0)) * CAST(price AS DECIMAL(18,4)), 2) AS DECIMAL(18,2))
        AS notional
    FROM """ + source + """))
"""

PARSED_TRADE_LINES_SQL = parsed_trade_lines_sql("trade_events")


def refined_trades_sql(source: str = "trade_events",
                       newest_first: str = "ingestion_ts DESC, ingest_seq DESC") -> str:
    """The refined table over a trade relation, in DuckDB SQL."""
    return f"""
SELECT trade_id, account_id, symbol, side, quantity, price, trade_ts, currency, venue,
       settlement_date, execution_algo, notional, signed_notional, validation_status,
       source_file, ingestion_ts
FROM ({parsed_trade_lines_sql(source)})
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY {newest_first}) = 1
"""


REFINED_TRADES_SQL = refined_trades_sql()


def daily_trade_summary_sql(refined: str) -> str:
    """The daily summary over a refined relation, in DuckDB SQL."""
    return f"""
SELECT trade_date, symbol, side, currency, trade_count, total_quantity, gross_notional,
       net_signed_notional,
       CAST(CAST((2 * s + n) // (2 * n) AS DECIMAL(38,0)) / 10000 AS DECIMAL(18,4)) AS avg_price
FROM (
  SELECT CAST(timezone('UTC', trade_ts) AS DATE) AS trade_date, symbol, side, currency,
         count(*) AS trade_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
         CAST(sum(notional) AS DECIMAL(38,2)) AS gross_notional,
         CAST(sum(signed_notional) AS DECIMAL(38,2)) AS net_signed_notional,
         CAST(sum(price) * 10000 AS HUGEINT) AS s, count(price) AS n
  FROM ({refined}) WHERE validation_status = 'VALID'
  GROUP BY ALL)
"""


DAILY_TRADE_SUMMARY_SQL = daily_trade_summary_sql(REFINED_TRADES_SQL)

DAILY_SYMBOL_NOTIONAL_SQL = f"""
SELECT * FROM (
SELECT trade_date, symbol, currency, CAST(sum(trade_count) AS BIGINT) AS trade_count,
       CAST(sum(gross_notional) AS DECIMAL(38,2)) AS gross_notional,
       CAST(sum(net_signed_notional) AS DECIMAL(38,2)) AS net_signed_notional
FROM ({DAILY_TRADE_SUMMARY_SQL}) GROUP BY ALL)
ORDER BY trade_date NULLS FIRST, symbol NULLS FIRST, currency NULLS FIRST
"""

BUY_SELL_IMBALANCE_SQL = f"""
SELECT * FROM (
SELECT symbol,
       CAST(coalesce(sum(gross_notional) FILTER (WHERE side = 'BUY'), 0) AS DECIMAL(38,2)) AS buy_notional,
       CAST(coalesce(sum(gross_notional) FILTER (WHERE side = 'SELL'), 0) AS DECIMAL(38,2)) AS sell_notional,
       CAST(sum(net_signed_notional) AS DECIMAL(38,2)) AS net_signed_notional
FROM ({DAILY_TRADE_SUMMARY_SQL}) GROUP BY symbol)
ORDER BY abs(net_signed_notional) DESC NULLS LAST, symbol NULLS FIRST
"""

DAILY_NET_BY_CURRENCY_SQL = f"""
SELECT trade_date, currency,
       CAST(coalesce(sum(gross_notional) FILTER (WHERE side = 'BUY'), 0) AS DECIMAL(38,2)) AS buy_notional,
       CAST(coalesce(sum(gross_notional) FILTER (WHERE side = 'SELL'), 0) AS DECIMAL(38,2)) AS sell_notional,
       CAST(sum(net_signed_notional) AS DECIMAL(38,2)) AS net_signed_notional
FROM ({DAILY_TRADE_SUMMARY_SQL}) GROUP BY ALL
"""

VALIDATION_STATUS_DAILY_SQL = f"""
SELECT CAST(timezone('UTC', trade_ts) AS DATE) AS trade_date, validation_status,
       count(*) AS trade_count
FROM ({REFINED_TRADES_SQL}) GROUP BY ALL
"""

INVALID_TRADE_QUARANTINE_SQL = f"""
SELECT trade_id, account_id, symbol, side, quantity, price, trade_ts, validation_status,
       source_file, ingestion_ts
FROM ({REFINED_TRADES_SQL}) WHERE validation_status <> 'VALID'
"""

VALIDATE_TRADE_LINES_SQL = f"""
SELECT batch_id, line_no, trade_id, side, quantity, price, trade_ts, settlement_date, notional,
       signed_notional, validation_status
FROM ({PARSED_TRADE_LINES_SQL})
"""
