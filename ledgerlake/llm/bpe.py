"""Byte-level byte-pair encoding and decoding with a given tokenizer file.

The merges of a word are found with a segment tree over the ranks of its adjacent pairs: the root
names the leftmost pair of lowest rank, and a merge changes three leaves, each in logarithmic time,
so that a single "word" of a megabyte is no problem either. The few ranks of a short word are searched
in full instead. Encoded pieces are remembered per worker in a cache of a bounded number of bytes.

Texts are cut before a blank that a visible character follows. The pre-tokenizer always has a
boundary there, so pieces can be encoded (and remembered) one by one.

Defined results: a NULL text counts as empty; an empty text has no tokens; rows are independent,
so repeated ids, further columns and empty tables need no special care.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise
from struct import pack

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.batches import small_batches
from ledgerlake.sources.tables import read_table

# The byte-level pre-tokenizer's pattern: contractions, letters, numbers, other signs, white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
BLANK_BEFORE_WHITE_SPACE = re.compile(r" (?=\s|$)")
PIECE_START = re.compile(r"(?= \S)")
LONGEST_REMEMBERED = 64
SHORT = 40  # bytes of a word
# Bytes that each half of a cache may take, and what an entry takes besides its text and code.
REMEMBERED_BYTES = 24_000_000
ENTRY_BYTES = 190
BATCH_BYTES = 4_000_000
NO_PAIR = 1 << 62
LOW = (1 << 32) - 1


def byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in byte-level vocabularies: the byte's own
    character where that is visible, else the next free one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def merge_pairs(ids: list[int], ranks: dict[int, int], merged: list[int]) -> list[int]:
    """Merge adjacent symbols of `ids`, always the leftmost pair of lowest rank, until none is left.

    ranks: rank by `left << 32 | right`; merged: the symbol that a rank's pair becomes.
    """
    n = len(ids)
    leaves = n - 1
    if leaves < 1:
        return ids
    rank = ranks.get
    tree = [NO_PAIR] * (2 * leaves)
    for i in range(leaves):
        r = rank(ids[i] << 32 | ids[i + 1])
        if r is not None:
            tree[leaves + i] = r << 32 | i
    for i in range(leaves - 1, 0, -1):
        a, b = tree[2 * i], tree[2 * i + 1]
        tree[i] = a if a < b else b
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    while (best := tree[1]) != NO_PAIR:
        at = best & LOW
        ids[at] = symbol = merged[best >> 32]
        gone = after[at]
        following = after[at] = after[gone]
        ids[gone] = -1
        changed = [(at, NO_PAIR)]
        if following < n:
            before[following] = at
            if (r := rank(symbol << 32 | ids[following])) is not None:
                changed = [(at, r << 32 | at)]
        if gone < leaves:
            changed.append((gone, NO_PAIR))
        if (previous := before[at]) >= 0:
            r = rank(ids[previous] << 32 | symbol)
            changed.append((previous, NO_PAIR if r is None else r << 32 | previous))
        for leaf, value in changed:
            i = leaf + leaves
            if tree[i] == value:
                continue
            tree[i] = value
            while i > 1:
                other = tree[i ^ 1]
                if other < value:
                    value = other
                i >>= 1
                if tree[i] == value:
                    break
                tree[i] = value
    return [i for i in ids if i >= 0]


def merge_few(ids: list[int], ranks: dict[int, int], merged: list[int]) -> list[int]:
    """`merge_pairs` for short words, where looking through all ranks costs less than a tree of them."""
    rank = ranks.get
    waiting = [rank(a << 32 | b, NO_PAIR) for a, b in pairwise(ids)]
    while waiting and (best := min(waiting)) != NO_PAIR:
        at = waiting.index(best)
        ids[at] = symbol = merged[best]
        del ids[at + 1], waiting[at]
        if at:
            waiting[at - 1] = rank(ids[at - 1] << 32 | symbol, NO_PAIR)
        if at < len(waiting):
            waiting[at] = rank(symbol << 32 | ids[at + 1], NO_PAIR)
    return ids


class Remembered(dict):
    """The results of `encode` for short strings. When the newer half is full it becomes the older one,
    whose entries stay as long as they are asked for again."""

    def __init__(self, encode: Callable[[str], bytes], half_bytes: int = REMEMBERED_BYTES):
        super().__init__()
        self.encode, self.half_bytes, self.size, self.older = encode, half_bytes, 0, {}

    def __missing__(self, text: str) -> bytes:
        code = self.older.get(text)
        if code is None:
            code = self.encode(text)
        if len(text) <= LONGEST_REMEMBERED:
            self.remember(text, code)
        return code

    def remember(self, text: str, code: bytes) -> None:
        if self.size > self.half_bytes:
            self.older, self.size = dict(self), 0
            self.clear()
        self[text] = code
        self.size += ENTRY_BYTES + len(text) + len(code)


def cut(text: str) -> tuple[str, list[str]]:
    """The first piece of `text`, and the others, each with the blank it starts with."""
    if BLANK_BEFORE_WHITE_SPACE.search(text):
        first, *rest = PIECE_START.split(text)
        return first, rest
    first, *rest = text.split(" ")
    return first, [" " + piece for piece in rest]


class BytePairCoder:
    """Encodes and decodes with the vocabulary and merges of a byte-level tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        before = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or spec["normalizer"]:
            raise ValueError("A byte-level BPE tokenizer without normalizer and prefix space is needed.")
        signs, vocab = byte_signs(), spec["model"]["vocab"]
        self.byte_ids = [0] * 256
        for sign, byte in signs.items():
            self.byte_ids[byte] = vocab[sign]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {vocab[a] << 32 | vocab[b]: r for r, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.special else None
        self.token_bytes = {i: bytes(map(signs.__getitem__, token)) for token, i in vocab.items() if token not in self.special}
        self.token_bytes |= {i: token.encode() for token, i in self.special.items()}
        self.known = Remembered(self._encode_piece, 2 * REMEMBERED_BYTES)  # pieces, and the words of those that have several

    def _encode_piece(self, piece: str) -> bytes:
        if not (piece.isascii() and piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha())):
            words = WORDS.findall(piece)
            if len(words) != 1:
                return b"".join(map(self.known.__getitem__, words))
        ids = list(map(self.byte_ids.__getitem__, piece.encode()))
        ids = (merge_few if len(ids) <= SHORT else merge_pairs)(ids, self.ranks, self.merged)
        return pack(f"<{len(ids)}I", *ids)

    def _encode_part(self, text: str) -> bytes:
        first, rest = cut(text)
        return b"".join(map(self.known.__getitem__, chain((first,), rest)))

    def encode(self, text: str) -> bytes:
        """Token ids of the whole text as little-endian unsigned 32-bit integers."""
        if self.special_pattern is None or not self.special_pattern.search(text):
            return self._encode_part(text)
        parts = self.special_pattern.split(text)  # texts and special tokens in turn
        return b"".join(np.array([self.special[part]], "<u4").tobytes() if i % 2 else self._encode_part(part)
                        for i, part in enumerate(parts))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def coder(tokenizer_json: str) -> BytePairCoder:
    """The coder of a tokenizer file, built once per Python worker."""
    return BytePairCoder(tokenizer_json)


def read_tokenizer(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file; by default `name` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """doc_id, number of tokens and token ids of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # a vocabulary file: a few MB

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(shared.value)
        for batch in small_batches(batches, BATCH_BYTES):
            codes = [bpe.encode(text or "") for text in batch.column("text").to_pylist()]
            sizes = np.array([len(code) // 4 for code in codes], np.int64)
            ids = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()),
                                           pa.array(np.frombuffer(b"".join(codes), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), ids], ["doc_id", "n_tokens", "token_ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, n_tokens bigint, token_ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """doc_id and text of encoded documents."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = coder(shared.value)
        for batch in batches:
            texts = [bpe.decode(np.asarray(ids, "<u4").tobytes()) for ids in batch["token_ids"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": texts})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInPandas(decode, f"doc_id {kind}, text string")


def round_trip_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode and decode every document in one pass; return digests of its ids and decoded text."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = coder(shared.value)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = bpe.encode(text or "")
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                             hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return docs.select("doc_id", "text").mapInPandas(
        digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode the whole corpus and report digests of both results per document."""
    return round_trip_digests(read_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), "text"),
                              read_tokenizer())
