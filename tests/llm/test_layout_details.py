"""Shards against reference SQL, the network's gradients against differences, and writers without rows."""

import duckdb
import numpy as np

from ledgerlake.llm import language_id
from ledgerlake.llm.chat_format import format_and_verify
from ledgerlake.llm.shards import BALANCED_SHARDS_SQL, assign_shards
from ledgerlake.llm.warc import read_archives, write_archives


def test_shards_equal_reference_sql(corpus, folder):
    docs, _ = corpus
    db = duckdb.connect()
    db.register("documents", docs.select("doc_id", "text").toArrow())
    expected = db.execute(f"SELECT doc_id, size, shard, slot FROM ({BALANCED_SHARDS_SQL})").fetchall()
    assert sorted(map(tuple, assign_shards(docs, 40, folder).select("doc_id", "size", "shard", "slot").collect())) == sorted(expected)


def test_gradients_equal_differences():
    rnd = np.random.default_rng(4)
    draw = lambda *shape: rnd.normal(0, 0.4, shape).astype(np.float32)
    by_byte, recurrent, steps = draw(3 * language_id.HIDDEN, 7), draw(3 * language_id.HIDDEN, language_id.HIDDEN), rnd.integers(0, 7, (6, 5))
    states, kept = language_id._states(by_byte, recurrent, steps, keep=True)
    weights = draw(*states.shape)  # the loss is the weighted sum of all states
    loss = lambda b, r: float((language_id._states(b, r, steps)[0].astype(float) * weights).sum())
    d_bytes, d_recurrent = language_id._gradients(by_byte, recurrent, steps, kept, weights)
    for _ in range(5):
        b, r, step = draw(*by_byte.shape), draw(*recurrent.shape), np.float32(1e-3)
        for db, dr in ((b, 0 * r), (0 * b, r)):
            slope = (loss(by_byte + step * db, recurrent + step * dr) - loss(by_byte - step * db, recurrent - step * dr)) / (2 * float(step))
            told = float((d_bytes * db).sum() + (d_recurrent * dr).sum())
            assert abs(slope - told) <= 0.02 * (np.linalg.norm(d_bytes) + np.linalg.norm(d_recurrent))


def test_no_rows(spark, corpus, folder):
    assert assign_shards(corpus[0].where("false"), 5, f"{folder}/shards").count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(pages, f"{folder}/pages")).count() == 0
    records = spark.createDataFrame([], "conv_id long, turn long, record string")
    assert format_and_verify(records, f"{folder}/chats").count() == 0
