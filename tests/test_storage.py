"""Writes and reads: partitioned layouts, schema evolution, loads, exports, whole runs."""

import datetime as dt
import os
import tempfile
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.plans import landing, trades
from ledgerlake.sources.sinks import read_back, read_folders, write_table
from ledgerlake.sources.tables import read_table
from ledgerlake.streaming import jobs as streaming

from .oracle import spark_rows


def scratch():
    return tempfile.mkdtemp(prefix="ll-store-", dir="/tmp")


def same(a, b):
    ca, cb = Counter(spark_rows(a)), Counter(spark_rows(b.select(*a.columns)))
    assert ca == cb, (sum(ca.values()), sum(cb.values()), list((ca - cb).elements())[:3])


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_folders_are_listed_and_read_by_tasks(spark):
    path, at = os.path.join(scratch(), "folders"), dt.datetime(2026, 1, 5, 12, tzinfo=dt.timezone.utc)
    symbols = ["A/B", "50%", "é x=1", "K:O", None]
    rows = [(dt.date(2026, 1, 1 + i % 2) if i else None, i, Decimal(i), at, symbols[i % 5]) for i in range(20)]
    df = spark.createDataFrame(rows, "day date, n int, price decimal(18,4), at timestamp, symbol string")
    write_table(df, path, partition_by=["day", "symbol"])
    write_table(df, path, "append", ["day", "symbol"])  # with Spark's writer
    got = read_folders(spark, path, df.schema, ["day", "symbol"])
    assert got.dtypes == df.dtypes
    same(got, df.union(df))
    assert "FileScan" not in plan_of(got)


def test_raw_ingest_rerun_replaces_its_rows(spark, sf0001):
    w = scratch()
    first = landing.bronze_trade_ingest(spark, sf0001, w).count()
    second = landing.bronze_trade_ingest(spark, sf0001, w).count()
    assert first == second > 0
    quarantine = spark.read.parquet(os.path.join(w, "quarantine", "trade_events_lines"))
    recon = landing.landing_ingest_reconciliation(spark, sf0001).where("feed = 'trades'")
    assert quarantine.count() == recon.agg(F.sum("quarantined_count")).first()[0]


def test_streaming_landing_ingest_counts_each_line_once(spark, sf0001):
    got = streaming.streaming_landing_ingest(spark, sf0001, scratch())
    batch = landing.bronze_trade_ingest(spark, sf0001, scratch())
    cols = [c for c in batch.columns if c != "ingestion_ts"]
    same(got.select(*cols), batch.select(*cols).dropDuplicates(["source_file", "line_no"]))


def test_streamed_files_share_folders(spark, sf0001, tmp_path):
    # Made-up files of one line each, every tenth of them broken.
    lines = spark.range(400).select(
        F.lit("trades").alias("feed"), F.concat(F.lit("f"), F.col("id")).alias("source_file"), F.lit(1).cast("long").alias("line_no"),
        F.when(F.col("id") % 10 == 0, "{").otherwise(F.concat(F.lit('{"trade_id": "'), "id", F.lit('"}'))).alias("payload"))
    stored = read_table(spark, sf0001, "landing_lines")
    lines = stored.where("false").unionByName(lines, allowMissingColumns=True)
    lines.write.parquet(str(tmp_path / "landing_lines.parquet"))
    got = streaming.streaming_landing_ingest(spark, str(tmp_path), str(tmp_path / "w"))
    assert {r.trade_id for r in got.collect()} == {str(i) for i in range(400) if i % 10}
    for table, rows in (("bronze/trade_events", 360), ("quarantine/trade_event_lines", 40)):
        assert spark.read.parquet(str(tmp_path / "w" / table)).count() == rows
        assert len(list((tmp_path / "w" / table).rglob("*.parquet"))) <= streaming.FILE_GROUPS + 1


def test_partitioned_table_keeps_values_and_holds_nothing_but_its_files(spark, tmp_path):
    days = [dt.date(1, 1, 1), dt.date(2026, 1, 2), None]
    names = ["a/b=c%d", "Zürich 'x'", "", None, "[1]"]
    rows = [(i, days[i % 3], names[i % 5], dt.datetime(1700 + i, 1, 1, tzinfo=dt.timezone.utc), Decimal(i) / 8)
            for i in range(60)]
    df = spark.createDataFrame(rows, "id long, day date, name string, at timestamp, price decimal(18,4)")
    for _ in range(2):  # the second write replaces the first
        write_table(df, str(tmp_path / "table"), partition_by=["day", "name"])
        got = read_back(spark, str(tmp_path / "table"), df)
        assert got.schema == df.schema
        same(got, df.withColumn("name", F.expr("nullif(name, '')")))  # as in every table with folders of text values
    folders = list((tmp_path / "table").glob("day=*/name=*"))
    assert len(folders) == 12
    assert {file.suffix for folder in folders for file in folder.iterdir()} == {".parquet"}  # no checksum files, which take a process each
