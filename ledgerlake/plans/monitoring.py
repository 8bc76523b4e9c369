"""Producer and loader monitoring over the raw trade lines, and approximate breadth and
distribution metrics over refined trades."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import AMOUNT
from ..functions.time import parse_iso_timestamp, utc_date
from ..sources.tables import ACCOUNT_EVENTS, TRADE_EVENTS, read_table
from .trades import REFINED_COLUMNS, refined_trades, valid_trades

VERSION_FIELDS = ["account_id", "symbol", "side", "quantity", "price", "trade_ts"]
# Relative standard deviation for distinct-count sketches: 5% error is five deviations.
DISTINCT_RSD = 0.01
# Rank accuracy of quantile sketches: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def conflicts(raw: DataFrame) -> DataFrame:
    """Trade ids whose copies disagree on trade fields (NULL equal to NULL).

    Two aggregations with partial combining: first per (trade_id, version), then per trade_id.
    """
    per_version = (raw.where(F.col("trade_id").isNotNull())
                   .groupBy("trade_id", *VERSION_FIELDS)
                   .agg(F.count(F.lit(1)).alias("n"), F.min("ingestion_ts").alias("lo"),
                        F.max("ingestion_ts").alias("hi")))
    return (per_version.groupBy("trade_id")
            .agg(F.sum("n").alias("line_count"), F.count(F.lit(1)).alias("version_count"),
                 F.min("lo").alias("first_ingestion_ts"), F.max("hi").alias("last_ingestion_ts"))
            .where(F.col("version_count") > 1))


def lateness(raw: DataFrame, event_time: str = "trade_ts") -> DataFrame:
    """Per load: its lines, those whose `event_time` parses, those landed more than a day after it, and
    the greatest lag in whole seconds."""
    ts = parse_iso_timestamp(event_time)
    lag_us = F.unix_micros("ingestion_ts") - F.unix_micros(ts)
    lag_s = (lag_us - F.pmod(lag_us, F.lit(1_000_000))) / F.lit(1_000_000)
    return raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(ts).alias("parsed_count"),
        F.count_if(lag_us > F.lit(86_400_000_000)).alias("late_count"),
        F.max(lag_s).cast("long").alias("max_lag_seconds"))


def retries(raw: DataFrame) -> DataFrame:
    per_line = raw.groupBy("batch_id", "line_no").agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("batch_id").agg(
        F.sum("n").alias("line_count"), F.count(F.lit(1)).alias("distinct_lines"),
        F.count_if(F.col("n") > 1).alias("repeated_lines"))


def line_history(raw: DataFrame, trade_ids: Sequence[str] | DataFrame) -> DataFrame:
    """Every raw line of the given trade ids in arrival order, with the latest flagged."""
    if isinstance(trade_ids, DataFrame):
        lines = raw.join(trade_ids.select("trade_id").distinct(), on="trade_id", how="left_semi")
    else:
        lines = raw.where(F.col("trade_id").isin(list(trade_ids)))
    w = Window.partitionBy("trade_id").orderBy("ingestion_ts", "ingest_seq", "line_no")
    ranked = (lines.withColumn("arrival_rank", F.row_number().over(w))
              .withColumn("__last", F.count(F.lit(1)).over(Window.partitionBy("trade_id"))))
    return ranked.select("trade_id", "arrival_rank", (F.col("arrival_rank") == F.col("__last")).alias("is_latest"),
                         "batch_id", "line_no", "ingestion_ts", "account_id", "side", "quantity", "price",
                         "trade_ts")


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: rows, NULLs and their share, from a single aggregate pass."""
    from ..functions.money import quotient_half_up

    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
                                for i, c in enumerate(df.columns)]))
    return counts.select(F.col("__rows").alias("row_count"), stack.alias("s")).select(
        "s.column_name", "row_count", "s.null_count",
        F.coalesce(quotient_half_up("s.null_count", "row_count", 6), F.lit(0)).cast("decimal(9,6)").alias("null_ratio"))


def distinct_accounts(valid: DataFrame, group: str) -> DataFrame:
    return valid.groupBy(group).agg(
        F.approx_count_distinct("account_id", DISTINCT_RSD).cast("double").alias("approx_accounts"),
        F.count(F.lit(1)).alias("trade_count"))


def notional_quantiles(valid: DataFrame) -> DataFrame:
    q = F.percentile_approx("notional", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (valid.where(F.col("notional").isNotNull()).groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("symbol", "n", *[F.col("q")[i].cast(AMOUNT).alias(f"p{p}") for i, p in enumerate((50, 95, 99))]))


# ---- jobs over the feed tables -------------------------------------------------------------

def replay_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conflicts(read_table(spark, tables_dir, TRADE_EVENTS))


def late_arrivals_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lateness(read_table(spark, tables_dir, TRADE_EVENTS))


def account_event_lateness_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lateness(read_table(spark, tables_dir, ACCOUNT_EVENTS), "event_ts")


def duplicate_lines_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retries(read_table(spark, tables_dir, TRADE_EVENTS))


def trade_line_history(spark: SparkSession, tables_dir: str,
                       trade_ids: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Line history of the given ids; by default of every disputed trade (conflicting replays)."""
    raw = read_table(spark, tables_dir, TRADE_EVENTS)
    return line_history(raw, conflicts(raw) if trade_ids is None else trade_ids)


def null_profile_refined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_profile(refined_trades(spark, tables_dir).select(*REFINED_COLUMNS))


def approx_distinct_accounts_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_accounts(valid_trades(refined_trades(spark, tables_dir)), "symbol")


def approx_daily_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = valid_trades(refined_trades(spark, tables_dir)).withColumn("trade_date", utc_date("trade_ts"))
    return distinct_accounts(valid, "trade_date").drop("trade_count")


def approx_notional_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notional_quantiles(valid_trades(refined_trades(spark, tables_dir)))


# ---- reference SQL (DuckDB) for tests --------------------------------------------------------

REPLAY_CONFLICTS_SQL = """
SELECT trade_id, CAST(sum(n) AS BIGINT) AS line_count, count(*) AS version_count,
       min(lo) AS first_ingestion_ts, max(hi) AS last_ingestion_ts
FROM (SELECT trade_id, account_id, symbol, side, quantity, price, trade_ts, count(*) AS n,
             min(ingestion_ts) AS lo, max(ingestion_ts) AS hi
      FROM trade_events WHERE trade_id IS NOT NULL GROUP BY ALL)
GROUP BY trade_id HAVING count(*) > 1
"""

DUPLICATE_LINES_BY_BATCH_SQL = """
SELECT batch_id, CAST(sum(n) AS BIGINT) AS line_count, count(*) AS distinct_lines,
       count(*) FILTER (WHERE n > 1) AS repeated_lines
FROM (SELECT batch_id, line_no, count(*) AS n FROM trade_events GROUP BY ALL) GROUP BY batch_id
"""

def _late_sql() -> str:
    from .trades import PARSED_TRADE_LINES_SQL

    return f"""
SELECT batch_id, count(*) AS line_count, count(trade_ts) AS parsed_count,
       count(*) FILTER (WHERE epoch_us(ingestion_ts) - epoch_us(trade_ts) > 86400000000) AS late_count,
       CAST(max(floor((epoch_us(ingestion_ts) - epoch_us(trade_ts)) / 1000000)) AS BIGINT) AS max_lag_seconds
FROM ({PARSED_TRADE_LINES_SQL}) GROUP BY batch_id
"""


LATE_ARRIVALS_BY_BATCH_SQL = _late_sql()

ACCOUNT_EVENT_LATENESS_BY_BATCH_SQL = r"""
SELECT batch_id, count(*) AS line_count, count(t) AS parsed_count,
       count(*) FILTER (WHERE epoch_us(ingestion_ts) - epoch_us(t) > 86400000000) AS late_count,
       CAST(max(floor((epoch_us(ingestion_ts) - epoch_us(t)) / 1000000)) AS BIGINT) AS max_lag_seconds
FROM (SELECT *, CASE WHEN regexp_full_match(event_ts, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
                     THEN try_cast(CASE WHEN regexp_matches(event_ts, '(Z|[+-]\d{2}:\d{2})$') THEN event_ts
                                        ELSE event_ts || '+00:00' END AS TIMESTAMPTZ) END AS t
      FROM account_events)
GROUP BY batch_id
"""

TRADE_LINE_HISTORY_SQL = f"""
SELECT trade_id, CAST(arrival_rank AS INTEGER) AS arrival_rank, arrival_rank = n AS is_latest, batch_id,
       line_no, ingestion_ts, account_id, side, quantity, price, trade_ts
FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingestion_ts, ingest_seq, line_no) AS arrival_rank,
             count(*) OVER (PARTITION BY trade_id) AS n
      FROM trade_events WHERE trade_id IN (SELECT trade_id FROM ({REPLAY_CONFLICTS_SQL})))
"""
