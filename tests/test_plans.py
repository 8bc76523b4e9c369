"""Plan shapes and properties that matter at scale."""

import re
from collections import Counter

import pytest

from ledgerlake.plans import (accounts, reconciliation,
                              trades)
from ledgerlake.sources.sinks import read_back, write_table
from ledgerlake.sources.tables import TRADE_EVENTS, read_table

from .oracle import spark_rows
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct", "FlatMapGroupsInPandas"]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_refine_limits_rows_per_key_before_the_shuffle(spark, sf0001):
    plan = executed_plan(trades.refined_trades(spark, sf0001))
    assert plan.count("WindowGroupLimit") == 2
    assert "ReadSchema: struct<trade_id:string,account_id:string" in plan and "line_no" not in plan.split("ReadSchema")[1]


def test_refine_is_idempotent_and_ignores_partitioning(spark, sf0001):
    raw = read_table(spark, sf0001, TRADE_EVENTS)
    once = trades.refine_trades(raw)
    cols = trades.REFINED_COLUMNS
    shuffled = trades.refine_trades(raw.repartition(7, "account_id"))
    assert Counter(spark_rows(once)) == Counter(spark_rows(shuffled.select(*cols)))
    twice = trades.refine_trades(once.join(raw.select("trade_id", "ingest_seq").dropDuplicates(["trade_id"]),
                                           "trade_id", "left"))
    assert once.count() == twice.count()


def test_dimension_tiles_time_with_one_open_version(spark, sf0001):
    checks = {r.check_name: r for r in accounts.scd2_integrity_checks(spark, sf0001).collect()}
    assert {k: v.status for k, v in checks.items()} == {
        "current_per_account": "PASS", "interval_overlap": "PASS", "interval_gap": "PASS"}


def test_partitioned_writer_splits_a_large_partition(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("if(id % 10 = 0, id % 7, 99) AS part", "id")
    write_table(rows, str(tmp_path / "table"), partition_by=["part"])
    files = {p.name: len(list(p.glob("*.parquet"))) for p in (tmp_path / "table").glob("part=*")}
    assert files.pop("part=99") > 3 and max(files.values()) <= 2 and len(files) == 7
    assert read_back(spark, str(tmp_path / "table")).agg({"id": "sum"}).first()[0] == sum(range(20_000))


def test_audit_compares_stored_rows_with_those_written(spark, sf0001, tmp_path):
    raw = read_table(spark, sf0001, TRADE_EVENTS)
    stored, written = reconciliation.write_refined(trades.refine_trades(raw), str(tmp_path / "trades"))

    def status(table):
        rows = reconciliation.audit_run(raw, table, written, reconciliation.DEFAULT_RUN_TS).collect()
        return {r.check_name: r.status for r in rows}["checksum_match"]
    assert status(stored) == "PASS"
    assert status(stored.withColumn("quantity", stored["quantity"] + 1)) == "FAIL"
