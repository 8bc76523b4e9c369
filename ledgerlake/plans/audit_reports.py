"""Reports over the history of reconciliation results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import utc_month
from ..sources.tables import AUDIT_HISTORY, read_table

GROUP = ["check_name", "source_table", "target_table"]
AUDIT_OUTPUT = ["audit_ts", "check_name", "source_table", "target_table", "status", "metric_value", "details"]


def exceptions(audit: DataFrame) -> DataFrame:
    """Every result that did not pass, newest first; repeated rows kept."""
    return (audit.where(F.col("status") != "PASS").select(*AUDIT_OUTPUT)
            .orderBy(F.col("audit_ts").desc(), F.col("check_name").asc()))


def failure_trend(audit: DataFrame) -> DataFrame:
    """Runs, failing runs and warning runs per UTC month and check; a run written twice counts once."""
    per_run = (audit.groupBy(utc_month("audit_ts").alias("month"), "check_name", "run_id")
               .agg(F.max(F.col("status") == "FAIL").alias("failed"),
                    F.max(F.col("status") == "WARN").alias("warned")))
    return per_run.groupBy("month", "check_name").agg(
        F.count(F.lit(1)).alias("run_count"), F.count_if("failed").alias("fail_count"),
        F.count_if("warned").alias("warn_count"))


def latest_by_check(audit: DataFrame) -> DataFrame:
    """The newest result per check and tables, and how many runs since it last passed."""
    runs = audit.groupBy(*GROUP, "run_id").agg(
        F.max("audit_ts").alias("audit_ts"),
        F.max_by(F.struct("status", "metric_value", "details"), F.col("audit_ts")).alias("r"),
        F.max(F.when(F.col("status") == "PASS", F.col("audit_ts"))).alias("pass_ts"))
    last_pass = runs.groupBy(*GROUP).agg(F.max("pass_ts").alias("last_pass"))
    j = runs.join(last_pass, on=GROUP, how="inner")
    since = F.col("last_pass").isNull() | (F.col("audit_ts") > F.col("last_pass"))
    return j.groupBy(*GROUP).agg(
        F.max_by(F.struct("r.status", "r.metric_value", "r.details", "audit_ts"),
                 F.struct("audit_ts", "run_id")).alias("latest"),
        F.count_if(since).alias("runs_since_pass")).select(
        *GROUP, "latest.status", "latest.metric_value", "latest.details", "latest.audit_ts", "runs_since_pass")


def audit_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exceptions(read_table(spark, tables_dir, AUDIT_HISTORY))


def audit_failure_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failure_trend(read_table(spark, tables_dir, AUDIT_HISTORY))


def audit_latest_by_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_by_check(read_table(spark, tables_dir, AUDIT_HISTORY))


# ---- reference SQL (DuckDB) for tests --------------------------------------------------------

AUDIT_EXCEPTIONS_SQL = """
SELECT audit_ts, check_name, source_table, target_table, status, metric_value, details
FROM audit_history WHERE status <> 'PASS' ORDER BY audit_ts DESC, check_name
"""

AUDIT_FAILURE_TREND_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', audit_ts)) AS DATE) AS month, check_name,
       count(DISTINCT run_id) AS run_count,
       count(DISTINCT run_id) FILTER (WHERE status = 'FAIL') AS fail_count,
       count(DISTINCT run_id) FILTER (WHERE status = 'WARN') AS warn_count
FROM audit_history GROUP BY ALL
"""

AUDIT_LATEST_BY_CHECK_SQL = """
WITH g AS (
  SELECT check_name, source_table, target_table,
         max(audit_ts) FILTER (WHERE status = 'PASS') AS last_pass
  FROM audit_history GROUP BY ALL)
SELECT a.check_name, a.source_table, a.target_table, a.status, a.metric_value, a.details, a.audit_ts,
       (SELECT count(DISTINCT run_id) FROM audit_history h
        WHERE h.check_name = a.check_name AND h.source_table = a.source_table
          AND h.target_table = a.target_table AND (g.last_pass IS NULL OR h.audit_ts > g.last_pass))
         AS runs_since_pass
FROM audit_history a JOIN g USING (check_name, source_table, target_table)
QUALIFY row_number() OVER (PARTITION BY a.check_name, a.source_table, a.target_table
                           ORDER BY a.audit_ts DESC, a.run_id DESC) = 1
"""
