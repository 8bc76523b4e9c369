"""Phrases of two to five words that occur together more often than chance, per language.

Every place of a text is a suffix of up to five words; a phrase's occurrences are the suffixes that start
with it. Suffixes are sent to partitions by language and leading two words, so that a partition sees all
suffixes of its phrases. There pointers to them are sorted by their words, one word after the other: the
pointers that share one more word are a phrase's suffixes, their size is the phrase's count, and those of
phrases that are too rare are dropped before the next word.

Four passes over the texts keep the suffixes few: the first counts words, the second pairs of frequent
words, the third runs of three whose pairs are frequent, and the last writes the suffixes, cut where a run
is not frequent. What is frequent is named by bit filters of fixed size, which can only let too much pass.
Runs are counted by their slot in the filter: a task sends the slots of a slice in blocks, one per part of
the filter, and whoever gets a part adds its blocks up in an array.
Leading words with more suffixes than an even partition has are counted by an ordinary sum instead, so
no task gets an outsized group.

Texts are cut into pieces at . , ; : ! ? and line breaks, pieces into words at blanks and tabs; A-Z count
as a-z. Defined results: a NULL text counts as empty; a NULL language is `und`; repeated rows count each;
an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.batches import small_batches
from ledgerlake.sources.sinks import write_and_read
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.workspace import work_area

LONGEST = 5
UNKNOWN = "und"
BATCH_BYTES = 8_000_000  # of texts taken apart by language
SLICE = 3_000_000  # bytes of text that a task works on at once
SLOTS = 1 << 26  # bits of a filter: 8 MB
FILTER_PART = 1 << 15  # bits that one row of a filter holds
SORTED_TOGETHER = 500_000  # suffixes of a partition
SUMMED_TOGETHER = 300_000  # rows that a task holds to sum them up
# A-Z become a-z, tabs blanks, and everything that ends a piece a full stop.
CLEANED = bytes(46 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def slices(texts: list[str | None], size: int = SLICE) -> Iterator[str]:
    """The cleaned texts in strings of about `size` bytes that end where a piece does."""
    held, held_size = [], 0
    for text in texts:
        clean, at = (text or "").encode().translate(CLEANED), 0
        while len(clean) - at > size:
            end = clean.rfind(b".", at, at + size) + 1 or clean.find(b".", at + size) + 1 or len(clean)
            yield clean[at:end].decode()
            at = end
        held.append(clean[at:])
        held_size += len(clean) - at
        if held_size > size:
            yield b".".join(held).decode()
            held, held_size = [], 0
    yield b".".join(held).decode()


class Words:
    """The words of a slice in order, as places in its vocabulary; `END` stands between pieces."""

    END = -1

    def __init__(self, text: str, lang: str):
        flat = pc.split_pattern(pa.array([text.replace(".", " . ")]), " ").flatten().dictionary_encode()
        self.vocabulary, order = flat.dictionary, flat.indices.to_numpy()
        seeds = pd.util.hash_array(self.vocabulary.to_numpy(zero_copy_only=False), categorize=False)
        self.keys = seeds * np.uint64(0x9E3779B97F4A7C15) + np.uint64(crc32(lang.encode()))
        names = {name: self.vocabulary.index(name).as_py() for name in ("", ".")}
        order = np.where(order == names["."], self.END, order)[order != names[""]]
        self.order = np.append(order, [self.END] * LONGEST).astype(np.int64)

    def slots(self, at: np.ndarray, length: int) -> np.ndarray:
        """The slots of the runs of `length` words that start at the places `at`."""
        keys = self.keys[self.order[at]]
        for i in range(1, length):
            keys = keys * np.uint64(0xD6E8FEB86659FD93) + self.keys[self.order[at + i]]
        return _slots(keys)

    def frequent(self, bits: np.ndarray, length: int) -> np.ndarray:
        """For every place, whether a run of `length` words starts there that passes the filter."""
        fit = self.order >= 0
        for i in range(1, length):
            fit[:-i] &= self.order[i:] >= 0
        at = np.flatnonzero(fit)
        slots = self.slots(at, length)
        fit[at] = bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1
        return fit


def _slots(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ keys >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return (keys >> np.uint64(38)).astype(np.int64)  # the upper 26 bits


def bit_filter(slots: DataFrame) -> np.ndarray:
    """A bit per slot, set for those in `slots` (slot)."""
    return joined_filter(slots.select((F.col("slot") / FILTER_PART).cast("int").alias("part"), (F.col("slot") % FILTER_PART).alias("bit"))
                         .repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))


def joined_filter(parts: DataFrame) -> np.ndarray:
    """The filter whose parts are the rows of `parts` (part, bits); bits of missing parts are not set."""
    bits = np.zeros(SLOTS // 8, np.uint8)
    for row in parts.collect():  # 8 MB at most, whatever the corpus
        bits[row.part * FILTER_PART // 8:(row.part + 1) * FILTER_PART // 8] = np.frombuffer(row.bits, np.uint8)
    return bits


def _summed(rows: Iterator[pa.RecordBatch], most: int = SUMMED_TOGETHER) -> Iterator[pa.RecordBatch]:
    """`rows` with n summed up over equal rows, as far as about `most` rows are held at a time."""
    held, n = [], 0
    for batch in rows:
        held.append(batch)
        n += batch.num_rows
        if n > most:
            held = _sums(held)
            if (n := sum(b.num_rows for b in held)) > most // 2:
                yield from held
                held, n = [], 0
    yield from _sums(held)


def _sums(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    if not held:
        return []
    names = held[0].schema.names
    sums = pa.Table.from_batches(held).group_by([name for name in names if name != "n"]).aggregate([("n", "sum")])
    return sums.rename_columns([name.removesuffix("_sum") for name in sums.column_names]).select(names).to_batches()


def _by_slice(docs: DataFrame, work, schema: str, gathered=_summed) -> DataFrame:
    """Rows that `work` (lang, words) gives for the slices of all texts, language by language, by default
    summed up over n within each task."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, BATCH_BYTES):
            pa.default_memory_pool().release_unused()
            for lang in batch.column("lang").unique().to_pylist():
                for text in slices(batch.column("text").filter(pc.equal(batch.column("lang"), lang)).to_pylist()):
                    yield pa.RecordBatch.from_pydict(work(lang, Words(text, lang)))

    return docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").mapInArrow(lambda b: gathered(each(b)), schema)


def count_words(docs: DataFrame) -> DataFrame:
    """lang, word, slot in the filter and n of every word."""
    def count(lang: str, words: Words) -> dict:
        n = np.bincount(words.order[words.order >= 0], minlength=len(words.vocabulary))
        used = np.flatnonzero(n)
        return {"lang": pa.repeat(lang, len(used)), "word": words.vocabulary.take(pa.array(used)), "slot": _slots(words.keys)[used], "n": n[used]}

    return _by_slice(docs, count, "lang string, word string, slot bigint, n bigint").groupBy("lang", "word", "slot").agg(F.sum("n").alias("n"))


def frequent_runs(docs: DataFrame, length: int, shorter: np.ndarray, least: int) -> np.ndarray:
    """A filter of the runs of `length` words that occur `least` times or more and of which both runs of one
    word less pass the filter `shorter`; runs that share a slot count as one."""
    shared = docs.sparkSession.sparkContext.broadcast(shorter)

    def block(lang: str, words: Words) -> dict:
        fit = words.frequent(shared.value, length - 1)
        slot, n = np.unique(words.slots(np.flatnonzero(fit[:-1] & fit[1:]), length), return_counts=True)
        part = slot // FILTER_PART
        first = np.flatnonzero(np.diff(part, prepend=-1))
        ends = np.append(first, len(slot))
        return {"part": part[first], "places": _binary(ends, (slot % FILTER_PART).astype(np.uint16)), "n": _binary(ends, n.astype(np.uint32))}

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(FILTER_PART, np.int64))
        for batch in batches:
            for part, places, n in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                counts[part][np.frombuffer(places, np.uint16)] += np.frombuffer(n, np.uint32)
        for part, n in counts.items():
            yield pa.RecordBatch.from_pydict({"part": [part], "bits": [np.packbits(n >= least, bitorder="little").tobytes()]})

    blocks = _by_slice(docs, block, "part bigint, places binary, n binary", iter)
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return joined_filter(blocks.repartition(tasks, "part").mapInArrow(add, "part bigint, bits binary"))


def _binary(ends: np.ndarray, values: np.ndarray) -> pa.Array:
    """`values` cut at `ends`, as binary values."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((ends * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def frequent_suffixes(docs: DataFrame, pairs: np.ndarray, triples: np.ndarray) -> DataFrame:
    """lang, suffix (two to five words) and n: suffixes as far as their pairs and triples pass the filters."""
    shared = docs.sparkSession.sparkContext.broadcast((pairs, triples))

    def gather(lang: str, words: Words) -> dict:
        in_pairs, in_triples = words.frequent(shared.value[0], 2), words.frequent(shared.value[1], 3)
        at = np.flatnonzero(in_pairs)
        columns, goes_on = [words.order[at], words.order[at + 1]], np.ones(len(at), bool)
        for k in range(2, LONGEST):
            goes_on = goes_on & in_triples[at + k - 2]
            columns.append(np.where(goes_on, words.order[np.minimum(at + k, len(words.order) - 1)], Words.END))
        rows = np.stack(columns)[:, np.lexsort(columns)]
        first = np.flatnonzero(np.append(True, (rows[:, 1:] != rows[:, :-1]).any(0))) if len(at) else at
        n, rows = np.diff(np.append(first, len(at))), rows[:, first].T
        ends = np.append(0, np.cumsum((rows >= 0).sum(1)))
        listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.vocabulary.take(pa.array(rows[rows >= 0])))
        return {"lang": pa.repeat(lang, len(n)), "suffix": pc.binary_join(listed, " "), "n": n}

    return _by_slice(docs, gather, "lang string, suffix string, n bigint")


def shared_beginnings(columns: np.ndarray, sizes: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorts pointers to the rows of `columns` (a row per column of words), one column after the other.

    For every number of columns: a pointer to each beginning with `least` or more, and their summed sizes.
    Cells below 0 are beyond a row's end."""
    at, group = np.arange(columns.shape[1]), np.zeros(columns.shape[1], np.int64)
    for words in columns:
        keys = words[at]
        goes_on = keys >= 0
        at, keys = at[goes_on], group[goes_on] * (int(words.max(initial=0)) + 1) + keys[goes_on]
        order = np.argsort(keys)
        at, keys = at[order], keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(at) else at
        size = np.add.reduceat(sizes[at], first) if len(at) else at
        enough = size >= least
        yield at[first[enough]], size[enough]
        members = np.diff(np.append(first, len(at)))
        at, group = at[np.repeat(enough, members)], np.repeat(np.arange(enough.sum()), members[enough])


def _sort_partition(least: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held) if (held := [b for b in batches if b.num_rows]) else None
        if rows is None:
            return
        rows = rows.combine_chunks()
        words = pc.split_pattern(rows["suffix"].combine_chunks(), " ")
        coded, ends = words.flatten().dictionary_encode(), words.offsets.to_numpy()
        columns = np.full((LONGEST + 1, len(words)), -1, np.int32)
        langs = rows["lang"].combine_chunks().dictionary_encode()
        columns[0] = langs.indices.to_numpy()
        row = np.repeat(np.arange(len(words)), np.diff(ends))
        columns[np.arange(len(row)) - ends[:-1][row] + ends[0] + 1, row] = coded.indices.to_numpy()
        for depth, (at, n) in enumerate(shared_beginnings(columns, rows["n"].to_numpy(), least)):
            if depth > 1:  # the language and two words or more
                spelled = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * depth, pa.int32()),
                                                   coded.dictionary.take(pa.array(columns[1:depth + 1, at].T.ravel())))
                yield pa.RecordBatch.from_pydict({"lang": langs.dictionary.take(pa.array(columns[0, at])),
                                                  "phrase": pc.binary_join(spelled, " "), "a": n})
    return count


def count_phrases(suffixes: DataFrame, least: int) -> DataFrame:
    """lang, phrase and its count a, for phrases of at least two words that occur `least` times or more.
    `suffixes` is a stored table."""
    rows = suffixes.count()
    partitions = max(int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // SORTED_TOGETHER)
    led = suffixes.withColumn("lead", F.xxhash64("lang", F.substring_index("suffix", " ", 2)))  # leads that share it go together
    hot = F.broadcast(led.groupBy("lead").count().where(F.col("count") > max(1, rows // partitions))
                      .drop("count"))  # fewer rows than there are partitions
    by_sort = (led.join(hot, "lead", "left_anti").repartition(partitions, "lead")
               .select("lang", "suffix", "n").mapInArrow(_sort_partition(least), "lang string, phrase string, a bigint"))
    words = F.split("suffix", " ")
    beginnings = F.transform(F.sequence(F.lit(2), F.size(words)), lambda k: F.array_join(F.slice(words, 1, k), " "))
    by_sum = (led.join(hot, "lead", "left_semi").select("lang", F.explode(beginnings).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= least))
    return by_sort.unionByName(by_sum)


def score_phrases(phrases: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """`phrases` with the counts l and r of the two parts of their weakest cut, n and score."""
    counts = phrases.select("lang", "phrase", "a").unionByName(
        words.where(F.col("n") >= least).select("lang", F.col("word").alias("phrase"), F.col("n").alias("a")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    parts = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", "a", parts.alias("parts"), F.explode(F.sequence(F.lit(1), F.size(parts) - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("parts", F.lit(1), F.col("k")), " ").alias("first"),
                       F.array_join(F.slice("parts", F.col("k") + 1, F.size("parts")), " ").alias("rest"))
    whole = "decimal(19,0)"  # products of two need up to 38 digits
    score = F.expr(f"(cast(a * 1000 as {whole}) * cast(n as {whole})) div (cast(l as {whole}) * cast(r as {whole}))")
    return (cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
            .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def without_parts(phrases: DataFrame) -> DataFrame:
    """`phrases` without those that occur only inside a longer one.

    A longer phrase of the same count holds one of just one word more that has that count too."""
    parts = F.split("phrase", " ")
    inner = (phrases.where(F.size(parts) > 2)
             .select("lang", F.explode(F.array(F.array_join(F.slice(parts, F.lit(1), F.size(parts) - 1), " "),
                                               F.array_join(F.slice(parts, F.lit(2), F.size(parts)), " "))).alias("phrase"), "a")
             .distinct())
    return phrases.join(inner, ["lang", "phrase", "a"], "left_anti")


def collocations(docs: DataFrame, work: str, least: int = 100, keep: int = 2000) -> DataFrame:
    """The `keep` best phrases of every language, with rank, counts and score."""
    words = write_and_read(count_words(docs), f"{work}/words")
    common = bit_filter(words.where(F.col("n") >= least).select("slot"))
    pairs = frequent_runs(docs, 2, common, least)
    triples = frequent_runs(docs, 3, pairs, least)
    suffixes = write_and_read(frequent_suffixes(docs, pairs, triples), f"{work}/suffixes")
    phrases = write_and_read(count_phrases(suffixes, least), f"{work}/phrases")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (without_parts(score_phrases(phrases, words, least)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def corpus_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading collocations of the whole corpus, per language."""
    return collocations(read_table(spark, tables_dir, "documents"), work_area(spark, "corpus_collocations"))
