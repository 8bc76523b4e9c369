"""Incremental, replayed and streaming jobs end equal to the batch definitions."""

import tempfile

from ledgerlake.plans import accounts, trades
from ledgerlake.plans.reconciliation import DEFAULT_RUN_TS
from ledgerlake.sources.tables import  read_table
from ledgerlake.streaming import jobs as streaming

from .oracle import spark_rows
from collections import Counter


def same(a, b):
    ca, cb = Counter(spark_rows(a)), Counter(spark_rows(b.select(*a.columns)))
    assert ca == cb, (len(ca), len(cb), list((ca - cb).elements())[:3], list((cb - ca).elements())[:3])


def scratch():
    return tempfile.mkdtemp(prefix="ll-inc-", dir="/tmp")


def test_streaming_refine_and_summary_equal_batch(spark, sf001):
    same(streaming.streaming_trade_refine(spark, sf001, scratch()), trades.refined_trades(spark, sf001))
    same(streaming.streaming_daily_summary(spark, sf001, scratch()),
         trades.daily_trade_summary(trades.refined_trades(spark, sf001)))


def test_streaming_scd2_equals_full_build(spark, sf001):
    same(streaming.streaming_account_scd2(spark, sf001, scratch()), accounts.account_dimension(spark, sf001))


def test_streaming_over_many_micro_batches_with_compaction(spark, sf001):
    import os
    import pyarrow.parquet as pq

    staged = tempfile.mkdtemp(prefix="ll-stream-src-", dir="/tmp")
    table = pq.read_table(os.path.join(sf001, "trade_events.parquet"))
    n = table.num_rows
    for i in range(5):
        name = "trade_events.parquet" if i == 0 else f"trade_events_{i}.parquet"
        pq.write_table(table.slice(i * n // 5, (i + 1) * n // 5 - i * n // 5), os.path.join(staged, name))
    w = scratch()
    got = streaming.streaming_trade_refine(spark, staged, w, max_files_per_trigger=1, compact_every=2)
    expected = trades.refine_trades(spark.read.parquet(*[os.path.join(staged, f) for f in os.listdir(staged)]))
    same(got, expected)
    summary = streaming.streaming_daily_summary(spark, staged, scratch(), max_files_per_trigger=1, compact_every=2)
    same(summary, trades.daily_trade_summary(expected))


def test_streaming_dimension_over_many_micro_batches_with_compaction(spark, sf001):
    import os
    import pyarrow.parquet as pq

    staged = tempfile.mkdtemp(prefix="ll-stream-acct-", dir="/tmp")
    table = pq.read_table(os.path.join(sf001, "account_events.parquet"))
    n = table.num_rows
    for i in range(5):
        name = "account_events.parquet" if i == 0 else f"account_events_{i}.parquet"
        pq.write_table(table.slice(i * n // 5, (i + 1) * n // 5 - i * n // 5), os.path.join(staged, name))
    got = streaming.streaming_account_scd2(spark, staged, scratch(), max_files_per_trigger=1, compact_every=2)
    expected = accounts.dimension(accounts.account_versions(
        spark.read.parquet(*[os.path.join(staged, f) for f in os.listdir(staged)])))
    same(got, expected)
