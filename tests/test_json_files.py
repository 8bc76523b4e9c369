"""JSON Lines files: schema union across files, lineage, malformed lines, then refine."""

import datetime as dt
import os
import tempfile

from pyspark.sql.types import LongType, StructField, StructType

from ledgerlake.plans import trades
from ledgerlake.functions.time import parse_iso_date
from ledgerlake.plans.landing import infer_json_lines
from ledgerlake.sources.json_files import malformed, read_json_lines, well_formed

RUN = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)

# Made-up trade lines: an early file with few fields, a later one with more and a line cut short.
EARLY = ['{"trade_id":"K7","account_id":"FERN","symbol":"YAK","side":"SELL","quantity":6,"price":11.5,"trade_ts":"2026-05-04T08:00:00Z"}',
         '{"trade_id":"K8","account_id":"MOSS","symbol":"EMU","side":"BUY","quantity":3,"price":0.25,"trade_ts":"2026-05-04T08:01:00Z"}']
LATER = ['{"trade_id":"K9","account_id":"MOSS","symbol":"EMU","side":"BUY","quantity":1,"price":7,"trade_ts":"2026-05-06T12:00:00Z","currency":"CHF","venue":"XSWX","settlement_date":"2026-05-08","desk":{"floor":2}}',
         '{"trade_id":"K10","account_id":"MOSS","symb', '']


def write_files():
    root = tempfile.mkdtemp(prefix="ll-json-", dir="/tmp")
    for name, lines in [("early.json", EARLY), ("later.json", LATER)]:
        with open(os.path.join(root, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    return root


def test_inferred_schema_unions_fields_and_keeps_lineage(spark):
    raw = read_json_lines(spark, write_files() + "/*.json", "trade_events", RUN)
    good = well_formed(raw)
    assert {"currency", "venue", "settlement_date", "desk", "source_file", "source_name", "ingestion_ts"} <= set(good.columns)
    rows = {r.trade_id: r for r in good.collect()}
    assert set(rows) == {"K7", "K8", "K9"}
    assert rows["K7"].currency is None and rows["K9"].currency == "CHF"
    assert rows["K7"].source_file.endswith("early.json") and rows["K9"].source_name == "trade_events"
    bad = malformed(raw).collect()
    assert len(bad) == 1 and bad[0].source_file.endswith("later.json")


def test_two_objects_on_a_line_are_kept_as_text(spark):
    # Made-up lines; the second one has lost the line break between its objects.
    root = tempfile.mkdtemp(prefix="ll-json-", dir="/tmp")
    with open(os.path.join(root, "a.json"), "w") as f:
        f.write('{"a":1}\n{"a":2}{"b":3}\n\n{"a":4,"b":5}\n')
    for schema in (None, StructType([StructField("a", LongType()), StructField("b", LongType())])):
        raw = read_json_lines(spark, root, "lines", RUN, schema)
        assert sorted(r.a for r in well_formed(raw).collect()) == [1, 4]
        assert [(r.a, r._corrupt_record) for r in malformed(raw).collect()] == [(None, '{"a":2}{"b":3}')]


def test_refine_after_json_ingest(spark):
    good = well_formed(read_json_lines(spark, write_files(), "trade_events", RUN))
    refined = {r.trade_id: r for r in trades.refine_trades(good).collect()}
    assert len(refined) == 3 and all(r.validation_status == "VALID" for r in refined.values())
    assert refined["K7"].currency is None and refined["K7"].venue is None
    assert str(refined["K7"].signed_notional) == "-69.00"


def test_inferred_fields_keep_their_names(spark):
    lines = spark.createDataFrame([("f", 1, '{"VOID_CODE":"x","note":null}')], "source_file string, line_no long, payload string")
    row = infer_json_lines(lines).first()
    assert (row.VOID_CODE, row.note) == ("x", None)


def test_a_date_ends_with_its_day(spark):
    rows = spark.createDataFrame([("2026-02-03",), ("2026-02-03\n",)], "d string").select(parse_iso_date("d").isNotNull().alias("ok"))
    assert [r.ok for r in rows.collect()] == [True, False]


def test_fields_that_differ_by_case_keep_their_values(spark, tmp_path):
    lines = ['{"Venue": "north", "lot": 1}', '{"venue": "south", "line_no": 8}', '{"VENUE": "east", "venue": "west"}']
    (tmp_path / "venues.jsonl").write_text("\n".join(lines))
    read = read_json_lines(spark, str(tmp_path / "venues.jsonl"), "venues", RUN)
    table = spark.createDataFrame([("f", i, text) for i, text in enumerate(lines)], "source_file string, line_no long, payload string")
    for df, own in ((read, "line_no"), (infer_json_lines(table), "line_no_2")):
        df.write.parquet(str(tmp_path / own))  # which needs names that differ beyond their case
        rows = [r.asDict() for r in spark.read.parquet(str(tmp_path / own)).collect()]
        venues = [sorted(v for k, v in r.items() if k.lower().startswith("venue") and v) for r in rows]
        assert sorted(venues) == [["east", "west"], ["north"], ["south"]]
        assert [r[own] for r in rows if r[own] is not None] == [8]
