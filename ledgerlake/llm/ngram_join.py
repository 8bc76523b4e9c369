"""Similarity join of documents on their word shingles, with the components its links form.

Two documents link when the Jaccard similarity of their sets of five-word shingles is at least 0.75.
The join is exact and never builds all pairs of a group:

1. Every batch of documents sends each of its distinct shingles once to that shingle's bucket, with
   the number of its documents that have it. The bucket answers how many documents of the corpus
   have a shingle, if more than one has. A shingle that a third of the corpus has thus costs one
   entry per batch.
2. A document of which fewer than three quarters of the shingles are shared can't link and is done.
   The others keep their shared shingles, and as prefix the rarest ones, of which any two linked
   documents have one in common. Documents with equal sets continue as one.
3. Documents with a common prefix shingle meet in blocks of bounded size, where a T-occurrence search
   finds the links: each document's inverted lists are divided into short ones, merged with a heap,
   and long ones, probed by binary search, until the required overlap is reached or out of reach.
4. Where a prefix shingle's documents don't all belong to one component after that, the documents
   outside the largest component are searched against all others of a similar number of shingles.
   Nothing else can be missing.

Words are separated by ASCII white space; A-Z count as a-z. A text of fewer than five words is one
shingle. Defined results: documents without words, or with a NULL text, have no shingles and no
links; rows that repeat an id count as one document; rows without an id are left out; an empty table
gives an empty result; further columns are ignored. `docs` must be a stored table, so that a
repeated task reads the same batches.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from heapq import merge
from itertools import groupby
from math import log, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.batches import small_batches
from ledgerlake.sources.sinks import write_and_read
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.workspace import work_area

WORDS = 5
BUCKET_SHINGLES = 1_500_000  # about 100 MB while a bucket is counted
BLOCK_DOCUMENTS = 250
BATCH_BYTES = 12_000_000  # text that a task hashes at once
SEPARATOR = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
SLICE = 1 << 18
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
FACTORS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)
_BYTES = np.random.default_rng(0).integers(1, 1 << 63, 256, np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_BYTES[SEPARATOR] = 0


def _mix(h: np.ndarray) -> np.ndarray:
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps)
    return powers(BASE), powers(INVERSE)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of every word in a buffer of bytes that ends with a separator."""
    starts, hashes, at = [], [], 0
    while at < len(data):
        size = SLICE
        while at + size < len(data) and not SEPARATOR[data[at + size - 1]]:
            back = np.flatnonzero(SEPARATOR[data[at:at + size]])
            size = int(back[-1]) + 1 if len(back) else 2 * size  # one word longer than the slice
        part = data[at:at + size]
        up, down = _powers(max(SLICE, 1 << (len(part) - 1).bit_length()))
        gap = np.concatenate([[True], SEPARATOR[part], [True]])
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        first, last = edges[::2], edges[1::2]
        total = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[part] * up[:len(part)])])
        hashes.append(_mix((total[last] - total[first]) * down[first]))
        starts.append(first + at)
        at += size
    return (np.concatenate(starts), np.concatenate(hashes)) if starts else (np.empty(0, np.int64), np.empty(0, np.uint64))


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, one text after the other, and their number per text."""
    encoded = [(text or "").encode() + b" " for text in texts]
    ends = np.cumsum([len(text) for text in encoded])
    joined = np.frombuffer(b"".join(encoded), np.uint8)
    del encoded, texts
    starts, words = word_hashes(joined)
    stops = np.searchsorted(starts, ends)
    del joined, starts
    runs = np.zeros(len(words), np.uint64)
    for i, factor in enumerate(FACTORS[:len(words)]):
        runs[:len(words) - i] += words[i:] * factor
    sets, begin = [], 0
    for stop in stops.tolist():
        if stop - begin >= WORDS:
            sets.append(np.unique(_mix(runs[begin:stop - WORDS + 1])))
        elif stop > begin:
            sets.append(_mix((words[begin:stop] * FACTORS[:stop - begin]).sum(keepdims=True) + np.uint64(stop - begin)))
        else:
            sets.append(words[:0])
        begin = stop
    return (np.concatenate(sets) if sets else words), np.array([len(s) for s in sets], np.int64)


MESSAGE = "to bigint, batch bigint, docs binary, keys binary, counts binary, about binary"
MESSAGE_TYPES = pa.schema([("to", pa.int64()), ("batch", pa.int64()), ("docs", pa.binary()), ("keys", pa.binary()),
                           ("counts", pa.binary()), ("about", pa.binary())])
# Documents of a batch: id, number of shingles, two sums that stand for the set.
ABOUT = np.dtype([("doc_id", "<i8"), ("n", "<i8"), ("a", "<i8"), ("b", "<i8")])


def _messages(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["to", "batch", "docs", "keys", "counts", "about"])


def _shingle_messages(ids: np.ndarray, texts: pa.Array, buckets: int) -> pa.RecordBatch:
    """A message with the distinct shingles of a batch to each bucket, and one that passes on the documents
    and those of their shingles that several of them have."""
    hashes, sizes = shingle_sets(texts.to_pylist())
    owner = np.repeat(np.arange(len(ids), dtype=np.uint32), sizes)
    about = np.zeros(len(ids), ABOUT)
    about["doc_id"], about["n"] = ids, sizes
    ends = np.cumsum(sizes)
    for name, salt in zip("ab", (None, np.uint64(BASE)), strict=True):
        total = np.concatenate([[np.uint64(0)], np.cumsum(hashes if salt is None else _mix(hashes ^ salt))])
        about[name] = (total[ends] - total[ends - sizes]).view(np.int64)
        del total
    order = np.argsort(hashes)
    hashes, owner = hashes[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else order
    counts = np.diff(np.append(first, len(hashes)))
    bucket = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    keys = ((bucket & np.uint64(0x7FFF)) << np.uint64(48) | hashes & np.uint64((1 << 48) - 1)).view(np.int64)
    several = np.repeat(counts > 1, counts)
    batch = int(ids[0]) * 1_000_003 + int(about["a"].sum() & 0xFFFFFFFF)
    batch = (batch + (1 << 63)) % (1 << 64) - (1 << 63)
    out = [(batch % buckets, batch, owner[several].tobytes(), keys[several].tobytes(), None, about.tobytes())]
    # One entry per distinct shingle; its document matters only if it is the only one here.
    own = bucket[first]
    cuts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1], [True]])) if len(own) else np.zeros(1, np.int64)
    low = (hashes[first] & np.uint64((1 << 48) - 1))
    short = np.uint16 if len(ids) < 1 << 16 else np.uint32
    for i, j in zip(cuts[:-1], cuts[1:], strict=True):
        packed = (low[i:j] >> np.uint64(32)).astype("<u2").tobytes() + low[i:j].astype("<u4").tobytes()
        many = np.flatnonzero(counts[i:j] > 1).astype("<u4")
        extra = many.tobytes() + counts[i:j][many].astype("<u4").tobytes()
        out.append((int(own[i]), batch, owner[first[i:j]].astype(short).tobytes(), packed, extra, None))
    return pa.RecordBatch.from_pylist([dict(zip(MESSAGE_TYPES.names, row, strict=True)) for row in out], MESSAGE_TYPES)


def _send_shingles(buckets: int):
    """The messages of every batch. Each batch is a call of its own, so that its arrays are freed before the next."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(batches, BATCH_BYTES):
            yield _shingle_messages(part.column("doc_id").to_numpy(zero_copy_only=False), part.column("text"), buckets)
    return send


def _count_bucket(key: tuple, messages: pd.DataFrame) -> pd.DataFrame:
    """Answer each batch which of its shingles in this bucket several documents have, and how many."""
    done = messages[messages["about"].notna()]
    asked = messages[messages["about"].isna()]
    if not len(asked):
        return done.assign(to=done["batch"])
    sizes = np.array([len(k) // 6 for k in asked["keys"]])
    low = np.concatenate([np.frombuffer(k, "<u2", n).astype(np.int64) << 32 | np.frombuffer(k, "<u4", n, 2 * n)
                          for k, n in zip(asked["keys"], sizes, strict=True)])
    local = np.ones(len(low), np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    for start, extra in zip(starts, asked["counts"], strict=False):
        half = len(extra) // 8
        local[start + np.frombuffer(extra, "<u4", half)] = np.frombuffer(extra, "<u4", half, 4 * half)
    order = np.argsort(low, kind="stable")
    ordered = low[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    total = np.empty(len(low), np.int64)
    total[order] = np.repeat(np.add.reduceat(local[order], first), np.diff(np.append(first, len(low))))
    keys = (int(key[0]) & 0x7FFF) << 48 | low
    out = []
    for i, (batch, docs) in enumerate(zip(asked["batch"], asked["docs"], strict=True)):
        part = slice(starts[i], starts[i + 1])
        shared = total[part] > 1
        if shared.any():
            docs = np.frombuffer(docs, f"<u{len(docs) // sizes[i]}").astype("<i4")
            docs = np.where(local[part] > 1, -1, docs)[shared].astype("<i4")
            out.append((batch, batch, docs.tobytes(), keys[part][shared].tobytes(), np.minimum(total[part][shared], 1 << 30).astype("<i4").tobytes(), None))
    return pd.concat([done.assign(to=done["batch"]), _messages(out)], ignore_index=True)


def least_overlap(n: int, m: int) -> int:
    """Shingles that sets of n and m must have in common for a Jaccard similarity of 0.75."""
    return -(-3 * (n + m) // 7)


SETS = "doc_id bigint, n bigint, a bigint, b bigint, keys array<bigint>, prefix array<bigint>"


def _gather(messages: pd.DataFrame) -> pd.DataFrame:
    """The documents of a batch; those that may link with their shared shingles and prefix."""
    own, answers = messages[messages["about"].notna()].iloc[0], messages[messages["about"].isna()]
    about = np.frombuffer(own["about"], ABOUT)
    join = lambda column, kind: np.concatenate([np.frombuffer(x, kind) for x in answers[column]] or [np.empty(0, kind)])
    docs, keys, counts = join("docs", "<i4"), join("keys", "<i8"), join("counts", "<i4")
    here = docs < 0  # of shingles that several documents of this batch have
    by_key = np.argsort(keys[here])
    known, frequency = keys[here][by_key], counts[here][by_key]
    local_docs, local_keys = np.frombuffer(own["docs"], "<u4").astype(np.int64), np.frombuffer(own["keys"], "<i8")
    docs = np.concatenate([docs[~here], local_docs])
    keys, counts = np.concatenate([keys[~here], local_keys]), np.concatenate([counts[~here], frequency[np.searchsorted(known, local_keys)]])
    shared = np.bincount(docs, minlength=len(about))
    may_link = (4 * shared >= 3 * about["n"]) & (about["n"] > 0)
    picked = may_link[docs]
    docs, keys, counts = docs[picked], keys[picked], counts[picked]
    order = np.lexsort((keys, counts, docs))
    keys, ends = keys[order], np.cumsum(np.where(may_link, shared, 0))
    sets, prefixes = [None] * len(about), [None] * len(about)
    for i in np.flatnonzero(may_link).tolist():
        n, own_keys = int(about["n"][i]), keys[ends[i] - shared[i]:ends[i]]
        rarest = n - -(-3 * n // 4) + 1 - (n - len(own_keys))
        sets[i], prefixes[i] = own_keys, own_keys[:rarest]
    return pd.DataFrame({**{c: about[c] for c in ABOUT.names}, "keys": sets, "prefix": prefixes})


def shared_sets(docs: DataFrame) -> DataFrame:
    """doc_id, number of shingles and set checksums of all documents; with `keys` and `prefix` where
    enough shingles occur elsewhere."""
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(4, -(-size // 6 // BUCKET_SHINGLES))
    counted = docs.mapInArrow(_send_shingles(buckets), MESSAGE).groupBy("to").applyInPandas(_count_bucket, MESSAGE)
    return counted.groupBy("batch").applyInPandas(_gather, SETS)


def search(keys: list[int], n: int, lists: dict[int, list[int]], sizes: list[int], skip) -> Iterator[int]:
    """T-occurrence search: positions whose sets reach the required overlap with `keys`.

    lists: ascending positions by shingle; sizes: set sizes by position; skip(position): not wanted.
    """
    least = -(-3 * n // 4)  # the smallest overlap that any partner needs
    found = sorted((lists[key] for key in keys if key in lists), key=len)
    if len(found) < least:
        return
    many = min(least - 1, int(least / (0.0085 * log2(len(found[-1]) + 1) + 1)))
    short, long = found[:len(found) - many], found[len(found) - many:]
    for at, same in groupby(merge(*short)):
        count = sum(1 for _ in same)
        if count < least - many or skip(at) or 4 * min(n, sizes[at]) < 3 * max(n, sizes[at]):
            continue
        missing = least_overlap(n, sizes[at]) - count
        for left, positions in zip(range(len(long), 0, -1), long, strict=True):
            if missing <= 0 or missing > left:
                break
            i = bisect_left(positions, at)
            missing -= i < len(positions) and positions[i] == at
        if missing <= 0:
            yield at


def _search_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that connect the documents of each block as all its links would.

    Documents with `indexed` are in the block's inverted lists, those with `asks` are searched for."""
    links = []
    for _, block in rows.groupby(["block", "chunk"], sort=False):
        if len(block) < 2:
            continue
        ids, sizes = block["doc_id"].tolist(), block["n"].tolist()
        position = {}
        root = [position.setdefault(label, i) for i, label in enumerate(block["label"].tolist())]

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        lists: dict[int, list[int]] = {}
        both = bool((block["asks"] & block["indexed"]).all())
        keys = [k.tolist() for k in block["keys"]]
        put = lambda i: [lists.setdefault(key, []).append(i) for key in keys[i]]
        if not both:
            for i in np.flatnonzero(block["indexed"]).tolist():
                put(i)
        for i in np.flatnonzero(block["asks"]).tolist():
            for j in search(keys[i], sizes[i], lists, sizes, lambda j: top(i) == top(j)):
                root[top(i)] = top(j)
                links.append((ids[i], ids[j]))
            if both:
                put(i)
    return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)


def _links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Search the blocks of `members` (block, chunk, doc_id, label, asks, indexed)."""
    groups = max(1, members.count() // 2_000)
    return (members.join(sets.select("doc_id", "n", "keys"), "doc_id")
            .withColumn("group", F.pmod(F.xxhash64("block", "chunk"), F.lit(groups)))
            .groupBy("group").applyInPandas(lambda rows: _search_blocks(rows.sort_values(["n", "doc_id"])), "a bigint, b bigint"))


def components(links: DataFrame, work: str) -> DataFrame:
    """node and the smallest node it is connected with, for all nodes of `links` (a, b).

    Alternates between linking all neighbours of a node, then its smaller ones, to the smallest."""
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before, turn = write_and_read(edges, f"{work}/edges-0"), None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, turn = state, turn + 1
        ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = ways.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        edges = small.select("a", F.col("least").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = write_and_read(edges.where("a <> b").distinct(), f"{work}/edges-{turn}")


def _labelled(frame: DataFrame, labels: DataFrame) -> DataFrame:
    return frame.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "label", F.coalesce("component", "doc_id")).drop("component")


def _spread(blocks: DataFrame, size: int, *keys: str) -> DataFrame:
    """Number of chunks of each block, so that none has many more than `size` documents."""
    return blocks.groupBy("block", *keys).agg(F.ceil(F.count("*") / size).alias("chunks"), F.count("*").alias("members"))


def _size_class(n: Column) -> Column:
    """Documents whose classes are more than one apart differ too much in size to link."""
    return F.floor(F.log(n) / log(4 / 3) + 1e-9).cast("long")


def _alike(linkable: DataFrame, work: str) -> DataFrame:
    """doc_id and first_id of documents with as many shingles and the same shared ones as a document with
    a smaller id, and whether they link with it. They link with the same other documents as it does."""
    same = ["n", "k", "h", "i"]
    keyed = linkable.select("doc_id", "n", F.size("keys").alias("k"), F.xxhash64("keys").alias("h"), F.hash("keys").alias("i"))
    groups = keyed.groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    groups = write_and_read(groups, f"{work}/groups")  # so that Spark can split a large group in the join
    linked = (7 * F.col("k") >= 6 * F.col("n")).alias("linked")
    return write_and_read(keyed.join(groups, same).where("doc_id <> first_id").select("doc_id", "first_id", linked), f"{work}/alike")


def link_documents(docs: DataFrame, work: str, block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest id reachable by links, of every document."""
    sets = write_and_read(shared_sets(docs), f"{work}/sets")
    linkable = sets.where(F.col("prefix").isNotNull())
    alike = _alike(linkable, work)
    linkable = write_and_read(linkable.join(alike, "doc_id", "left_anti"), f"{work}/linkable")

    # A prefix shingle's documents meet at its hub: the first of them in an arbitrary fixed order.
    tokens = linkable.select("doc_id", "n", F.explode("prefix").alias("key"))
    order = F.struct(F.xxhash64("doc_id").alias("order"), F.col("doc_id").alias("hub"))
    hubs = tokens.groupBy("key").agg(F.min(order).alias("first"), F.count("*").alias("docs")).where("docs > 1")
    met = write_and_read(tokens.join(hubs.select("key", "first"), "key").select("key", "doc_id", "n", "first"), f"{work}/met")

    # First every document joins one block, that of its first hub, and is searched within a chunk.
    home = met.groupBy("doc_id").agg(F.min("first").alias("first")).select("doc_id", F.col("first.hub").alias("block"))
    members = (home.join(_spread(home, block_documents).where("members > 1"), "block")
               .select("doc_id", "block", F.pmod(F.xxhash64("doc_id"), F.col("chunks")).alias("chunk"),
                       F.col("doc_id").alias("label"), F.lit(True).alias("asks"), F.lit(True).alias("indexed")))
    links = write_and_read(_links(members, linkable), f"{work}/links")
    labels = components(links, f"{work}/first")

    # Then what is left: shingles whose documents are in several components.
    labelled = _labelled(met, labels)
    open_keys = labelled.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least <> most").select("key")
    blocks = write_and_read(labelled.join(open_keys, "key").select(F.col("first.hub").alias("block"), "doc_id", "label",
                                                                   _size_class(F.col("n")).alias("size")).distinct(), f"{work}/open")
    largest = (blocks.groupBy("block", "label").count().groupBy("block")
               .agg(F.max(F.struct("count", "label"))["label"].alias("largest")))
    spread = write_and_read(_spread(blocks, block_documents, "size"), f"{work}/spread")
    chunk = lambda number: (F.col("size") * (1 << 40) + number).alias("chunk")
    indexed = blocks.join(spread, ["block", "size"]).select(
        "doc_id", "block", chunk(F.pmod(F.xxhash64("doc_id"), F.col("chunks"))), "label", F.lit(False).alias("asks"), F.lit(True).alias("indexed"))
    asking = (blocks.join(largest, "block").where("label <> largest")
              .select("doc_id", "block", "label", F.explode(F.array(*[F.col("size") + i for i in (-1, 0, 1)])).alias("size"))
              .join(spread, ["block", "size"])
              .select("doc_id", "block", "label", "size", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("number"))
              .select("doc_id", "block", chunk(F.col("number")), "label", F.lit(True).alias("asks"), F.lit(False).alias("indexed")))
    rest = write_and_read(_links(indexed.unionByName(asking), linkable), f"{work}/rest")

    links = links.unionByName(rest)
    linked = links.select(F.explode(F.array("a", "b")).alias("first_id")).distinct()
    joined = alike.where("linked").unionByName(alike.where("not linked").join(linked, "first_id", "left_semi"))
    labels = components(links.unionByName(joined.select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))), f"{work}/last")
    return (_labelled(sets.select("doc_id", F.col("n").alias("n_shingles")).distinct(), labels)
            .withColumnRenamed("label", "component_id"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group every document of the corpus with its near copies."""
    return link_documents(read_table(spark, tables_dir, "documents"), work_area(spark, "near_copies"))


def drop_near_copies(docs: DataFrame, work: str) -> DataFrame:
    """`docs` with one document, that of the smallest id, of each group of near copies."""
    copies = link_documents(docs, work).where("doc_id <> component_id").select(F.col("doc_id").alias("copy_id"))
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")
