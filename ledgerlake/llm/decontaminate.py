"""Find and remove benchmark passages in training documents.

A benchmark item stands for its windows of `WINDOW` consecutive words (a shorter item is one
window). Every window of m words that occurs in a document covers one whole block of
b = (m + 1) // 2 words that starts at a multiple of b. So each document is scanned in steps of b
words, its blocks are looked up in a broadcast set of the benchmark's b-word runs, and only around
a hit are whole windows compared, as text. Nothing is missed and few windows are ever built.

Words are runs of ASCII letters and digits and of all characters beyond ASCII, A-Z in lower case.
Defined results: a NULL or empty text has no words; items without words match nothing; items
without an id make words count as hit but are not listed; repeated items count once by id; an
empty benchmark leaves all documents clean; further columns are ignored or kept.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.sinks import write_and_read
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.workspace import work_area

WINDOW = 10
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD_CHARACTERS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
# Benchmark runs up to this number are broadcast; a larger benchmark is joined as Spark sees fit.
MOST_BROADCAST = 5_000_000


def _let(value: Column, use) -> Column:
    """`use(value)` with `value` computed once, however often `use` refers to it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of `text` in order, in their original case."""
    def inner(parts: Column) -> Column:
        lead = F.when(parts[0] == "", 1).otherwise(0)
        trail = F.when((F.size(parts) > 1) & (F.element_at(parts, -1) == ""), 1).otherwise(0)
        return F.slice(parts, lead + 1, F.size(parts) - lead - trail)
    return _let(F.split(F.coalesce(text, F.lit("")), SEPARATORS + "+"), inner)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _run_hash(words: Column) -> Column:
    """Hash of a run of words. Full lower case only merges more runs; hits are compared exactly."""
    return F.xxhash64(F.lower(F.array_join(words, " ")))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each distinct window's text, its number of words m, and the ids of the items that hold it."""
    words = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    m = F.least(F.size("words"), F.lit(window))
    each = words.select("item_id", "words", m.alias("m"),
                        F.explode(F.sequence(F.lit(1), F.size("words") - m + 1)).alias("start"))
    return (each.select("item_id", "m", ascii_lower(F.array_join(F.slice("words", F.col("start"), F.col("m")), " "))
                        .alias("gram"))
            .groupBy("gram", "m").agg(F.collect_set("item_id").alias("item_ids")))


def find_passages(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """doc_id, first word (from 0), length m and item ids of every window that occurs in a document."""
    sizes = [r.m for r in windows.select("m").distinct().collect()]  # at most WINDOW values
    if not sizes:
        return docs.sparkSession.createDataFrame([], docs.select("doc_id").schema).select(
            "doc_id", F.lit(0).alias("start"), F.lit(0).alias("m"),
            F.array().cast(windows.schema["item_ids"].dataType).alias("item_ids"))
    by_block: dict[int, int] = {}  # block length -> longest window that is found by it
    for m in sizes:
        by_block[(m + 1) // 2] = max(m, by_block.get((m + 1) // 2, 0))

    b = F.floor((F.col("m") + 1) / 2).cast("int")
    runs = (windows.select(b.alias("b"), "m", F.split("gram", " ").alias("words"))
            .select("b", F.explode(F.transform(F.sequence(F.lit(1), F.col("m") - F.col("b") + 1),
                                               lambda i: _run_hash(F.slice("words", i, F.col("b"))))).alias("run"))
            .distinct())
    hint = F.broadcast if windows.count() <= MOST_BROADCAST else (lambda df: df)

    def blocks(words: Column, b: int, m: int) -> Column:
        """Whole blocks with their hash and the words in which a window around them can lie."""
        count = F.floor(F.size(words) / b).cast("int")
        return F.transform(
            F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>")),
            lambda i: F.struct(
                F.lit(b).alias("b"), _run_hash(F.slice(words, i * b + 1, b)).alias("run"),
                F.greatest(i * b - (m - b), F.lit(0)).alias("first"),
                F.slice(words, F.greatest(i * b - (m - b), F.lit(0)) + 1,
                        i * b + m - F.greatest(i * b - (m - b), F.lit(0))).alias("around")))

    scanned = _let(words_of(F.col("text")), lambda w: F.concat(*[blocks(w, b, m) for b, m in by_block.items()]))
    near = (docs.select("doc_id", F.explode(scanned).alias("block")).select("doc_id", "block.*")
            .join(hint(runs), ["b", "run"], "left_semi"))
    lengths = F.explode(F.array(*[F.lit(m) for m in sizes])).alias("m")
    grams = (near.select("doc_id", "b", "first", "around", lengths)
             .where((F.floor((F.col("m") + 1) / 2) == F.col("b")) & (F.size("around") >= F.col("m")))
             .select("doc_id", "first", "around", "m",
                     F.explode(F.sequence(F.lit(0), F.size("around") - F.col("m"))).alias("at"))
             .select("doc_id", (F.col("first") + F.col("at")).alias("start"), "m",
                     ascii_lower(F.array_join(F.slice("around", F.col("at") + 1, F.col("m")), " ")).alias("gram")))
    return grams.join(hint(windows), ["gram", "m"]).select("doc_id", "start", "m", "item_ids")


def contamination(docs: DataFrame, benchmark: DataFrame, work: str, window: int = WINDOW) -> DataFrame:
    """Per document with benchmark passages: the word positions they cover and their item ids."""
    windows = write_and_read(benchmark_windows(benchmark, window), f"{work}/windows")
    covered = F.array_sort(F.array_distinct(F.flatten(F.transform(
        F.collect_set(F.struct("start", "m")), lambda s: F.sequence(s["start"], s["start"] + s["m"] - 1)))))
    return (find_passages(docs, windows).groupBy("doc_id")
            .agg(covered.alias("hit_words"), F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids")))


def _row_key() -> Column:
    """Tells rows apart that have no id, or the same id and different texts."""
    return F.struct("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256"))


def _found_in_rows(docs: DataFrame, benchmark: DataFrame, work: str) -> DataFrame:
    """`contamination` by row key, as `found_key`."""
    keyed = docs.select(_row_key().alias("doc_id"), "text")
    return write_and_read(contamination(keyed, benchmark, work), f"{work}/found").withColumnRenamed("doc_id", "found_key")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, work: str) -> DataFrame:
    """`docs` without the documents that hold a benchmark passage."""
    found = _found_in_rows(docs, benchmark, work).select("found_key")
    return docs.join(found, _row_key().eqNullSafe(found["found_key"]), "left_anti")


def remove_passages(docs: DataFrame, benchmark: DataFrame, work: str) -> DataFrame:
    """`docs` with the hit words, and the separators before them, cut out of their texts."""
    found = _found_in_rows(docs, benchmark, work).select("found_key", "hit_words")
    pieces = F.regexp_extract_all("text", F.lit(f"{SEPARATORS}*{WORD_CHARACTERS}+|{SEPARATORS}+$"), F.lit(0))
    rest = F.array_join(F.filter(pieces, lambda piece, i: ~F.array_contains(found["hit_words"], i)), "")
    text = F.when(found["hit_words"].isNull(), F.col("text")).otherwise(rest).alias("text")
    return (docs.join(found, _row_key().eqNullSafe(found["found_key"]), "left")
            .select(*[text if name == "text" else docs[name] for name in docs.columns]))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report for every document how many of its words lie in benchmark passages, and whose."""
    docs = read_table(spark, tables_dir, "documents")
    found = contamination(docs, read_table(spark, tables_dir, "benchmark"), work_area(spark, "benchmark_leaks"))
    counts = docs.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    ids = F.coalesce("item_ids", F.array().cast("array<bigint>"))
    listed = F.array_join(F.array_sort(F.transform(ids, lambda i: i.cast("string"))), ",")
    n_hit = F.coalesce(F.size("hit_words"), F.lit(0)).cast("long")
    return counts.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.when(F.col("hit_words").isNull(), 0).otherwise(n_hit).cast("long").alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"), F.sha2(listed.cast("binary"), 256).alias("items_sha256"),
        F.col("hit_words").isNotNull().alias("contaminated"))
