"""Token ids of a corpus as flat binary files for training, in ascending document order.

Documents are range-partitioned by id. Each partition becomes one file of unsigned integers (16 bits
where the vocabulary fits, else 32) with a file of 64-bit document starts and one of document ids. A manifest table has a row per
partition that was committed; a prefix sum over it gives each partition its base, so the global
start of a document is the base plus its start in the file. Files are memory-mapped for reading.

Only files that the manifest names count: a task that is repeated writes files of its own.

Defined results: a NULL text counts as empty and has the end token alone; documents without an id
come first and read back without one; repeated ids are separate documents; an empty table gives an
empty manifest; further columns are ignored.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.bpe import BLANK_BEFORE_WHITE_SPACE, LONGEST_REMEMBERED, PIECE_START, Remembered, read_tokenizer
from ledgerlake.llm.files import mapped, written
from ledgerlake.sources.sinks import write_and_read
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.workspace import work_area

NO_ID = -(1 << 63)
REMEMBERED_BYTES = 150_000_000  # of each half of the cache of pieces
MARKS = ".,;:!?)"  # the pre-tokenizer parts them from a letter or digit before them
MANIFEST = "part int, file string, dtype string, n_docs bigint, n_tokens bigint"


class LibraryEncoder:
    """Encodes with the tokenizers library.

    With a byte-level vocabulary a text is cut where the pre-tokenizer has a boundary anyway, and
    the library is given the pieces that this worker does not remember, in one string; tokens are
    dealt back to the pieces by their lengths in bytes. Marks that end a word are encoded apart from it.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(tokenizer_json)
        before = spec["pre_tokenizer"] or {}
        byte_level = before.get("type") == "ByteLevel" and before.get("use_regex", True)
        self.by_piece = byte_level and not before.get("add_prefix_space") and not spec["normalizer"]
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.known = Remembered(self._whole, REMEMBERED_BYTES)  # by piece, without the blank before it
        self.marks = Remembered(self._whole)
        self.lengths = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.lengths[i] = len(token)  # one sign per byte

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() if text else b""

    def _encode_new(self, words: list[str]) -> dict[str, bytes]:
        """Codes of words, each with a blank before it, from one call of the library."""
        ids = self._whole(" " + " ".join(words))
        token_ends = np.cumsum(self.lengths[np.frombuffer(ids, "<u4")])
        word_ends = np.cumsum([len(word.encode()) + 1 for word in words])
        ends = (4 * (np.searchsorted(token_ends, word_ends) + 1)).tolist()
        return {word: ids[start:end] for word, start, end in zip(words, [0, *ends], ends, strict=False)}

    def _learn(self, pieces: list[str]) -> dict[str, bytes]:
        """Codes of pieces that are not among the newer ones remembered."""
        older, known = self.known.older, self.known
        codes, new, marked = {}, {}, []
        for piece in pieces:
            if (code := older.get(piece)) is not None:
                codes[piece] = code
                continue
            word = piece.rstrip(MARKS)
            if word is piece or not word or not word[-1].isalnum():
                new[piece] = None
                continue
            marked.append((piece, word))
            if (code := known.get(word) or older.get(word)) is None:
                new[word] = None
            else:
                codes[word] = code
        if new:
            codes |= self._encode_new(list(new))
        for piece, word in marked:
            codes[piece] = codes[word] + self.marks[piece[len(word):]]
        for piece, code in codes.items():
            if len(piece) <= LONGEST_REMEMBERED and piece not in known:
                known.remember(piece, code)
        return codes

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if not text or not self.by_piece or any(s in text for s in self.special):
            return self._whole(text)
        if BLANK_BEFORE_WHITE_SPACE.search(text):
            first, *rest = PIECE_START.split(text)
            rest = [piece[1:] for piece in rest]
        else:
            first, *rest = text.split(" ")
        codes = list(map(self.known.get, rest))
        if gaps := [i for i, code in enumerate(codes) if code is None]:
            learned = self._learn(list(dict.fromkeys([rest[i] for i in gaps])))
            for i in gaps:
                codes[i] = learned[rest[i]]
        return self._whole(first) + b"".join(codes)


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> LibraryEncoder:
    return LibraryEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int, folder: str) -> DataFrame:
    """Write the token files of `docs` into the shared `folder`; return the manifest with bases."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # a vocabulary file: a few MB

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part = encoder(shared.value), TaskContext.get().partitionId()
        end = end_id.to_bytes(4, "little")
        dtype = "<u2" if max(encode.size - 1, end_id) < 1 << 16 else "<u4"
        name, starts, ids = f"part-{part:05d}-{uuid.uuid4().hex}", [0], []
        batches = (batch for batch in batches if len(batch))
        if (first := next(batches, None)) is None:
            return
        with ExitStack() as stack:
            tokens, offsets, doc_ids = (stack.enter_context(written(folder, f"{name}.{x}")) for x in ("bin", "idx", "doc"))
            while first is not None:
                for doc_id, text in zip(first["doc_id"], first["text"], strict=True):
                    code = np.frombuffer(encode.encode(text or "") + end, "<u4").astype(dtype)
                    tokens.write(code.tobytes())
                    starts.append(starts[-1] + len(code))
                    ids.append(NO_ID if pd.isna(doc_id) else int(doc_id))
                first = next(batches, None)
            offsets.write(np.array(starts, "<i8").tobytes())
            doc_ids.write(np.array(ids, "<i8").tobytes())
        yield pd.DataFrame({"part": [part], "file": [f"{folder}/{name}"], "dtype": [dtype], "n_docs": [len(ids)],
                            "n_tokens": [starts[-1]]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    manifest = write_and_read(ordered.mapInPandas(write, MANIFEST), f"{folder}/manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per partition
    return manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """doc_id, global start, number of ids and their checksum, read back from the files."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                tokens, starts = mapped(f"{row.file}.bin", row.dtype), mapped(f"{row.file}.idx", "<i8")
                ids = mapped(f"{row.file}.doc", "<i8")
                crcs = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(starts[:-1], starts[1:], strict=True)]
                yield pd.DataFrame({"doc_id": pd.array(ids, "Int64").copy(), "start": row.base + starts[:-1],
                                    "n_tokens": np.diff(starts), "ids_crc32": np.array(crcs, np.int64)}
                                   ).assign(doc_id=lambda d: d["doc_id"].mask(ids == NO_ID))

    files = max(1, manifest.count())
    return manifest.repartition(files).mapInPandas(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def corpus_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole corpus as token files and read them back, one row per document."""
    folder = work_area(spark, "token_files")
    docs = read_table(spark, tables_dir, "documents")
    return read_token_files(write_token_files(docs, read_tokenizer(), end_id=2, folder=folder))
