"""Operators on small hand-built rows, including odd ones."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.functions.time import parse_iso_timestamp, parse_iso_date, utc_date
from ledgerlake.operators.history import as_of, join_as_of
from ledgerlake.operators.sequence import carry_forward, next_row, previous_row, running_sum
from ledgerlake.plans import accounts, trades

UTC = dt.timezone.utc
RUN = dt.datetime(2026, 9, 1, tzinfo=UTC)
TRADE_SCHEMA = "trade_id string, account_id string, symbol string, side string, quantity long, price double, trade_ts string"


def ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=None)


def test_backfill_adds_only_absent_columns(spark):
    # A file whose producer sends venues, with gaps, but knows neither currencies nor settlement dates.
    feed = spark.range(6).select(
        F.format_string("late-%d", "id").alias("trade_id"), F.lit("ACC7").alias("account_id"), F.lit("ZZK").alias("symbol"),
        F.lit("SELL").alias("side"), (F.col("id") + 3).alias("quantity"), F.lit(0.35).alias("price"),
        F.lit("2025-03-30T01:30:00Z").alias("trade_ts"), F.when(F.col("id") % 3 == 0, "XPAR").alias("venue"))
    rows = trades.refine_trades(feed).collect()
    assert {r.currency for r in rows} == {"USD"} and {r.settlement_date for r in rows} == {None}
    assert sorted(r.trade_id for r in rows if r.venue == "XPAR") == ["late-0", "late-3"]
    assert sum(r.venue is None for r in rows) == 4


def test_values_and_validation(spark):
    rows = [("T1", "A", "S", "BUY", 7, 3.25, "2026-04-09T07:15:00Z"),
            ("T2", "A", "S", "SELL", 40, 0.75, "2026-04-09T07:16:00Z"),
            ("T3", "A", "S", "SELL", 0, 12.0, "2026-04-09T07:17:00Z"),
            (None, "A", "S", "SELL", 0, 12.0, "x"),
            ("T5", "A", "S", "buy", 1, 1.0, None),
            ("T6", "A", "S", " BUY", 1, 0.0, None),
            ("T7", "A", "S", None, None, None, "2026-01-02 14:30:00"),
            ("T8", "A", "S", "HOLD", 1, 1.005, "2026-01-02T14:30:00-02:00")]
    got = {r.trade_id: r for r in trades.refine_trades(spark.createDataFrame(rows, TRADE_SCHEMA)).collect()}
    assert got["T1"].validation_status == "VALID" and got["T1"].signed_notional == Decimal("22.75")
    assert got["T2"].signed_notional == Decimal("-30.00")
    assert got["T3"].validation_status == "INVALID_QUANTITY"
    assert got[None].validation_status == "INVALID_MISSING_TRADE_ID"
    assert got["T5"].validation_status == "INVALID_SIDE"
    assert got["T6"].validation_status == "INVALID_PRICE"
    assert got["T7"].validation_status == "VALID" and got["T7"].notional is None
    assert got["T8"].price == Decimal("1.0050") and got["T8"].notional == Decimal("1.01")
    assert got["T8"].signed_notional == Decimal("-1.01")
    assert got["T8"].trade_ts == ts("2026-01-02T16:30:00")


@pytest.mark.parametrize("text,expected", [
    ("2025-01-01T14:04:40Z", "2025-01-01T14:04:40"),
    ("2025-01-01T15:12:00.250Z", "2025-01-01T15:12:00.250000"),
    ("2025-01-01 15:12:00Z", "2025-01-01T15:12:00"),
    ("2025-01-01T10:00:00-02:00", "2025-01-01T12:00:00"),
    ("2025-01-01T10:00:00", "2025-01-01T10:00:00"),
    ("2025-02-30T10:00:00Z", None), ("not-a-timestamp", None), ("", None), (None, None),
    ("2025-01-01T10:00:00+0200", None), ("2025-01-01T24:00:00Z", None), ("2025-01-01  10:00:00Z", None),
])
def test_timestamp_parsing(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_iso_timestamp("s").alias("t")).first().t
    assert (got.isoformat() if got else None) == expected


def test_timestamp_parsing_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([("2025-01-01T23:30:00Z",)], "s string").select(
            F.unix_micros(parse_iso_timestamp("s")).alias("us"), utc_date(parse_iso_timestamp("s")).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.us == 1735774200000000 and row.d == dt.date(2025, 1, 1)


def test_dates(spark):
    got = [r.d for r in spark.createDataFrame([("2026-02-03",), ("TBD",), ("2026-02-30",), (None,)], "s string")
           .select(parse_iso_date("s").alias("d")).collect()]
    assert got == [dt.date(2026, 2, 3), None, None, None]


def test_dedupe_keeps_latest_line_whatever_its_validity(spark):
    schema = TRADE_SCHEMA + ", ingestion_ts timestamp, ingest_seq long"
    t1, t2 = dt.datetime(2026, 1, 1, tzinfo=UTC), dt.datetime(2026, 1, 2, tzinfo=UTC)
    rows = [("T1", "A", "S", "BUY", 10, 1.0, None, t1, 1),
            ("T1", "A", "S", "BUY", -10, 1.0, None, t2, 2),
            ("T2", "A", "S", "BUY", 1, 1.0, None, t2, 7),
            ("T2", "A", "S", "SELL", 1, 1.0, None, t2, 9),
            (None, "A", "S", "BUY", 1, 1.0, None, t1, 3),
            (None, "B", "S", "BUY", 1, 1.0, None, t1, 4)]
    got = {r.trade_id: r for r in trades.refine_trades(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == 3
    assert got["T1"].validation_status == "INVALID_QUANTITY"
    assert got["T2"].side == "SELL"
    assert got[None].account_id == "B"


def test_summary_skips_invalid_and_rounds_mean_half_up(spark):
    rows = [("T1", "A", "S", "SELL", 4, 2.5, "2026-04-09T20:00:00Z"),
            ("T2", "A", "S", "SELL", 9, 0.0, "2026-04-09T21:00:00Z"),
            ("T3", "A", "S", "SELL", 2, 2.50005, "2026-04-09T22:00:00Z")]
    out = trades.daily_trade_summary(trades.refine_trades(spark.createDataFrame(rows, TRADE_SCHEMA))).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.trade_count, r.total_quantity, r.gross_notional) == (2, 6, Decimal("15.00"))
    assert r.avg_price == Decimal("2.5001")


ACCOUNT_SCHEMA = ("account_id string, customer_id string, status string, region string, credit_limit long, "
                  "risk_score long, event_ts string, event_seq long")


def dim_of(spark, rows):
    return accounts.dimension(accounts.account_versions(spark.createDataFrame(rows, ACCOUNT_SCHEMA)))


def test_repeated_state_adds_no_version_and_intervals_meet(spark):
    rows = [("A", "C", "REVIEW", "LATAM", 720, 9, "2025-11-03T06:00:00Z", 1),
            ("A", "C", "REVIEW", "LATAM", 720, 9, "2025-11-04T06:00:00Z", 2),
            ("A", "C", "CLOSED", "LATAM", 0, 9, "2025-12-24T18:30:00Z", 3)]
    got = dim_of(spark, rows).orderBy("valid_from").collect()
    assert len(got) == 2
    assert got[0].valid_to == got[1].valid_from == ts("2025-12-24T18:30:00")
    assert [r.current_flag for r in got] == [False, True]
    assert got[0].credit_limit == Decimal("720.00")


def test_state_returning_and_customer_change_alone(spark):
    rows = [("A", "C1", "ACTIVE", "AMER", 1, 1, "2026-01-01T00:00:00Z", 1),
            ("A", "C2", "ACTIVE", "AMER", 1, 1, "2026-01-05T00:00:00Z", 2),
            ("A", "C2", "REVIEW", "AMER", 1, 1, "2026-01-10T00:00:00Z", 3),
            ("A", "C2", "ACTIVE", "AMER", 1, 1, "2026-01-20T00:00:00Z", 4),
            ("B", "C3", None, "", 1, 1, "2026-01-01T00:00:00Z", 5),
            ("B", "C3", None, None, 1, 1, "2026-01-02T00:00:00Z", 6)]
    shuffled = list(rows)
    random.Random(7).shuffle(shuffled)
    got = dim_of(spark, shuffled)
    a = got.where("account_id = 'A'").orderBy("valid_from").collect()
    assert [r.status for r in a] == ["ACTIVE", "REVIEW", "ACTIVE"]
    assert a[0].customer_id == "C1"
    assert got.where("account_id = 'B'").count() == 2
    assert a[0].state_hash == a[2].state_hash != a[1].state_hash


def test_equal_event_times_break_ties_by_sequence(spark):
    rows = [("A", "C", "ACTIVE", "AMER", 1, 1, "2026-01-01T00:00:00Z", 2),
            ("A", "C", "REVIEW", "AMER", 1, 1, "2026-01-01T00:00:00Z", 1),
            ("A", "C", "CLOSED", "AMER", 1, 1, "2026-01-03T00:00:00Z", 3)]
    got = accounts.account_versions(spark.createDataFrame(rows, ACCOUNT_SCHEMA)).orderBy("valid_from", "event_seq").collect()
    assert [r.status for r in got] == ["REVIEW", "ACTIVE", "CLOSED"]
    assert got[0].valid_from == got[0].valid_to


def test_state_as_of_between_changes(spark):
    rows = [("A", "C", "SUSPENDED", "APAC", 1, 5, "2025-06-10T00:00:00Z", 1),
            ("A", "C", "CLOSED", "APAC", 1, 4, "2025-06-20T00:00:00Z", 2)]
    got = as_of(dim_of(spark, rows), F.lit(dt.datetime(2025, 6, 19, 23, 59, tzinfo=UTC))).collect()
    assert [(r.status, r.risk_score) for r in got] == [("SUSPENDED", 5)]


def brute_force_join(facts, dim):
    live = dim.where(F.col("valid_from").isNotNull()
                     & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))
    cond = ((facts.account_id == live.account_id) & (live.valid_from <= facts.trade_ts)
            & (live.valid_to.isNull() | (facts.trade_ts < live.valid_to)))
    return facts.join(live.withColumnRenamed("account_id", "dim_account"),
                      (facts.account_id == F.col("dim_account")) & (live.valid_from <= facts.trade_ts)
                      & (live.valid_to.isNull() | (facts.trade_ts < live.valid_to)), "left").select(
        facts.trade_id, "status", "valid_from")


def test_as_of_join_edges_and_hot_key_match_range_join(spark):
    d = lambda day, h=0: dt.datetime(2026, 1, day, h, tzinfo=UTC)
    dim = spark.createDataFrame([
        ("A", "S1", d(1), d(5)), ("A", "S2", d(5), d(5)), ("A", "S3", d(5), d(9)), ("A", "S4", d(9), None),
        ("B", "S1", None, d(3)), ("B", "S2", d(3), None), (None, "SX", d(1), None),
    ], "account_id string, status string, valid_from timestamp, valid_to timestamp")
    facts = [("t1", "A", d(5)), ("t2", "A", d(4, 23)), ("t3", "A", d(1)), ("t4", "B", d(2)),
             ("t5", "Z", d(6)), ("t6", None, d(6)), ("t7", "A", None), ("t8", "B", d(3))]
    rnd = random.Random(3)
    facts += [(f"h{i}", "A", d(1 + rnd.randrange(20), rnd.randrange(24))) for i in range(400)]
    fdf = spark.createDataFrame(facts, "trade_id string, account_id string, trade_ts timestamp")
    got = join_as_of(fdf, dim, ["account_id"], "trade_ts", ["status"])
    assert got.count() == len(facts)
    exp = {r.trade_id: (r.status, r.valid_from) for r in brute_force_join(fdf, dim).collect()}
    mine = {r.trade_id: (r.status, r.valid_from) for r in got.collect()}
    assert mine == exp
    assert mine["t1"][0] == "S3" and mine["t3"][0] == "S1" and mine["t8"][0] == "S2"
    assert mine["t4"] == (None, None) and mine["t6"] == (None, None) and mine["t7"] == (None, None)


def test_sequence_operators_match_plain_windows(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(600):
        key = "HOT" if rnd.random() < 0.5 else rnd.choice(["k1", "k2", None])
        t = None if rnd.random() < 0.03 else dt.datetime(2026, 1, 1, tzinfo=UTC) + dt.timedelta(hours=rnd.randrange(24 * 20))
        rows.append((key, t, i, rnd.choice([None, 1, 2, 3])))
    df = spark.createDataFrame(rows, "k string, t timestamp, seq long, v long")
    bucket = utc_date("t")
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first(), "seq")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exp = df.select("seq", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n"),
                    F.last("v", ignorenulls=True).over(upto).alias("c"), F.sum("v").over(upto).alias("s"))
    got = previous_row(df, ["k"], ["t", "seq"], bucket, ["v"], "p")
    got = next_row(got, ["k"], ["t", "seq"], bucket, ["v"], "n")
    got = carry_forward(got, ["k"], ["t", "seq"], bucket, "v", "c")
    got = running_sum(got, ["k"], ["t", "seq"], bucket, "v", "s")
    mine = {r.seq: (r.p.v if r.p else None, r.n.v if r.n else None, r.c, r.s) for r in got.collect()}
    theirs = {r.seq: (r.p, r.n, r.c, r.s if r.s is not None else 0) for r in exp.collect()}
    first_or_last = {r.seq for r in df.select("seq", F.row_number().over(w).alias("i"),
                                             F.count("*").over(Window.partitionBy("k")).alias("m")).collect()}
    assert len(mine) == len(theirs) == len(first_or_last)
    for seq, (p, n, c, s) in theirs.items():
        mp, mn, mc, ms = mine[seq]
        assert (mc, ms) == (c, s), seq
        assert mp == p and mn == n, seq


# ---- checks ------------------------------------------------------------------------------

def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]
