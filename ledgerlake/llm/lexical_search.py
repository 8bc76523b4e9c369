"""Ranked search of a whole corpus for the documents that match each of many text items best.

The items' terms form one automaton (Aho-Corasick) that is broadcast. Every term is guarded by a blank
on both sides, and texts are cleaned so that exactly one kind of blank separates terms; a single scan of
a text then counts the occurrences of all terms, without an index of the documents. The first pass over
the corpus gathers how many documents hold each term, the second one scores: a term found adds its part
to every item that holds it, and each task keeps the best documents of each item.

Items are taken in blocks of at most `BLOCK_BYTES` of text, which bounds the automaton; each block is
searched in the whole corpus.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII, A-Z in lower case.
Defined results: documents that are NULL or have no term match nothing and don't count in the statistics;
documents without an id count there but aren't listed; rows that repeat an id are listed each; items
that repeat an id count as one with the terms of all; items without terms, and empty tables, give no
rows; further columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cached_property, reduce
from math import floor, log
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.sources.tables import read_table

BLOCK_BYTES = 8_000_000
# Documents scored together.
TOGETHER = 256
# Every ASCII character but letters and digits becomes a blank; A-Z become a-z.
CLEANED = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
N_DOCS, N_TERMS = -1, -2


def cleaned(text: str) -> bytes:
    return text.encode().translate(CLEANED)


class Items:
    """A block of items: their terms, and which items hold each term."""

    def __init__(self, rows: list[tuple]):
        terms_of: dict = {}
        for item_id, text in rows:
            terms_of.setdefault(item_id, set()).update(cleaned(text or "").decode().split(" "))
        self.ids = list(terms_of)
        number: dict[str, int] = {}
        pairs = [(number.setdefault(term, len(number)), i)
                 for i, terms in enumerate(terms_of.values()) for term in sorted(terms - {""})]
        self.terms = list(number)
        by_term = np.array(sorted(pairs), np.int64).reshape(-1, 2)
        self.holders = by_term[:, 1]  # items of the first term, then of the second, ...
        self.first = np.searchsorted(by_term[:, 0], np.arange(len(self.terms) + 1))

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for i, term in enumerate(self.terms):
            found.add_word(f" {term} ", i)
        found.make_automaton()
        return found

    def count(self, text: str | None) -> tuple[int, dict[int, int]]:
        """Number of terms in `text`, and occurrences of the items' terms by number."""
        clean = cleaned(text or "")
        return len(clean.split()), Counter(map(itemgetter(1), self.automaton.iter(f" {clean.decode()} ")))


def corpus_statistics(docs: DataFrame, items: Items) -> dict[int, int]:
    """Documents that hold each term, by its number; with the numbers of all documents and terms."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for batch in batches:
            for text in batch["text"]:
                n, counts = shared.value.count(text)
                if n:
                    found.update(counts.keys())
                    found[N_DOCS] += 1
                    found[N_TERMS] += n
        yield pd.DataFrame({"term": list(found), "n": list(found.values())}, dtype=np.int64)

    counted = docs.select("text").mapInPandas(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    return {row.term: row.n for row in counted.collect()}  # a row per term of the block


class Best:
    """The best documents of each item so far: highest score, then smallest id."""

    def __init__(self, items: int, keep: int):
        self.keep, self.least = keep, np.ones(items, np.int64)
        self.rows = np.empty((0, 3), np.int64)  # item, document, score

    def add(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        doc, item = np.nonzero(scores >= self.least)
        self.rows = np.concatenate([self.rows, np.stack([item, doc_ids[doc], scores[doc, item]], 1)])
        if len(self.rows) > 4 * self.keep * len(self.least):
            self.prune()

    def prune(self) -> np.ndarray:
        item, doc, score = self.rows.T
        order = np.lexsort((doc, -score, item))
        rows = self.rows[order]
        place = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        last = rows[place == self.keep - 1]
        self.least[last[:, 0]] = last[:, 2]
        self.rows = rows[place < self.keep]
        return self.rows


def search_block(docs: DataFrame, items: Items, keep: int) -> DataFrame:
    """Best documents of each item within each task: item (its number in the block), doc_id, score."""
    known = corpus_statistics(docs, items)
    n_docs, n_terms = known.get(N_DOCS, 0), known.get(N_TERMS, 0)
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * known.get(i, 0) + 1))) for i in range(len(items.terms))], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((items, weights))

    def score(counts: list[tuple[int, dict[int, int]]]) -> np.ndarray:
        items, weights = shared.value
        doc = np.repeat(np.arange(len(counts)), [len(c) for _, c in counts])
        length = 10 + 90 * np.array([n for n, _ in counts], np.int64) * n_docs // n_terms
        term = np.fromiter((t for _, c in counts for t in c), np.int64, len(doc))
        times = np.fromiter((n for _, c in counts for n in c.values()), np.int64, len(doc))
        part = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
        holders = items.first[term + 1] - items.first[term]
        at = np.arange(holders.sum()) + np.repeat(items.first[term] - np.cumsum(holders) + holders, holders)
        scores = np.zeros(len(counts) * len(items.ids), np.int64)
        np.add.at(scores, np.repeat(doc, holders) * len(items.ids) + items.holders[at], np.repeat(part, holders))
        return scores.reshape(len(counts), -1)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items, _ = shared.value
        best = Best(len(items.ids), keep)
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                rows = batch.iloc[at:at + TOGETHER]
                best.add(rows["doc_id"].to_numpy(np.int64), score([items.count(text) for text in rows["text"]]))
        yield pd.DataFrame(best.prune(), columns=["item", "doc_id", "score"])

    listed = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    return listed.mapInPandas(search, "item bigint, doc_id bigint, score bigint")


def search_documents(docs: DataFrame, items: DataFrame, keep: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """item_id, rank, doc_id and score of the `keep` best documents for each item (item_id, text)."""
    spark, kind = docs.sparkSession, items.schema["item_id"].dataType
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    in_block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = []
    for number in range(blocks):
        block = Items([tuple(row) for row in items.where(in_block == number).select("item_id", "text").collect()])
        if block.terms:
            ids = spark.createDataFrame(list(enumerate(block.ids)), f"item bigint, item_id {kind.simpleString()}")
            best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
            found.append(search_block(docs, block, keep).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)
                         .join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))
    empty = items.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    return reduce(DataFrame.unionByName, found) if found else empty


def matching_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents of the corpus for every benchmark item."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
