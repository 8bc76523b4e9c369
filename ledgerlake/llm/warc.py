"""WARC archives of web pages, written by Spark in a repeatable way and read back.

Pages are range-sorted by id. Each partition writes gzip archives, one member per record, and
starts a new file once the compressed size reaches a limit. Headers, lengths and digests are made
anew from the page. A payload that occurs more than once is stored with the largest page id; the
other pages get revisit records that refer to it. Which pages those are arrives in the same range
shuffle as the pages themselves, so page bodies move once. A file appears under its final name when
it is complete, and counts when the manifest lists it.

Defined results: a NULL html is an empty payload; a NULL url becomes an empty target; pages without
an id come first and read back without one; an empty table gives an empty manifest; further columns
are ignored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.files import opened, written
from ledgerlake.sources.sinks import write_and_read
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.workspace import work_area

FILE_BYTES = 256 << 20
DATE = "2000-01-01T00:00:00Z"  # when the caller knows no capture time
MANIFEST = "file string, records bigint, bytes bigint, crc32 bigint"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _id(name: str) -> int | None:
    digits = name.removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with `refers_to` a revisit record, which has the payload's headers only."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    kind = "response" if refers_to is None else "revisit"
    fields = {"WARC-Type": kind, "WARC-Record-ID": _name(page_id), "WARC-Date": date,
              "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"), "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}"}
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": _name(refers_to), "WARC-Profile": REVISIT}
    fields |= {"WARC-Block-Digest": f"sha1:{sha1_base32(block)}", "Content-Type": "application/http; msgtype=response",
               "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def revisits(pages: DataFrame, work: str) -> DataFrame:
    """page_id, payload digest and refers_to of every page whose payload a page with a larger id also has."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    digests = write_and_read(pages.select("page_id", F.sha2(html, 256).alias("digest")), f"{work}/digests")
    repeated = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1")
    return (digests.join(repeated, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
            .select("page_id", "digest", "refers_to"))


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, date: str = DATE, level: int = 4) -> DataFrame:
    """Write `pages` as archives into the shared `folder`; return the manifest, a row per file."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number = TaskContext.get().partitionId(), 0
        known, targets = None, {}  # the page that the last `about` rows were about; its revisits by digest
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        row = next(rows, None)
        while row is not None:
            name, records, size, crc = f"pages-{part:05d}-{number:05d}.warc.gz", 0, 0, 0
            with written(folder, name) as out:
                while row is not None and size < file_bytes:
                    page_id = None if pd.isna(row.page_id) else int(row.page_id)
                    if row.about:
                        if page_id != known:
                            known, targets = page_id, {}
                        targets[row.html] = int(row.refers_to)
                    else:
                        payload = (row.html or "").encode()
                        revisit = page_id is not None and page_id == known
                        target = targets.get(hashlib.sha256(payload).hexdigest()) if revisit else None
                        data = gzip.compress(record(page_id, row.url, payload, target, date), level, mtime=0)
                        out.write(data)
                        records, size, crc = records + 1, size + len(data), zlib.crc32(data, crc)
                    row = next(rows, None)
            number += 1
            yield pd.DataFrame({"file": [f"{folder}/{name}"], "records": [records], "bytes": [size], "crc32": [crc]})

    none = F.lit(None)
    bodies = pages.select("page_id", F.lit(False).alias("about"), none.cast("long").alias("refers_to"), "url", "html")
    about = revisits(pages, folder).where(F.col("page_id").isNotNull()).select(
        "page_id", F.lit(True).alias("about"), "refers_to", none.cast("string").alias("url"), F.col("digest").alias("html"))
    ordered = (bodies.unionByName(about).repartitionByRange("page_id")
               .sortWithinPartitions("page_id", F.col("about").desc(), "url"))
    return write_and_read(ordered.mapInPandas(write, MANIFEST), f"{folder}/manifest")


def _fields(lines: io.BufferedIOBase) -> dict[str, str]:
    fields = {}
    while line := lines.readline().rstrip(b"\r\n"):
        key, _, value = line.decode().partition(": ")
        fields[key] = value
    return fields


def parse(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of an archive, with payload digests checked against the payload where it is stored."""
    while version := stream.readline():
        if version.strip() != b"WARC/1.1":
            raise ValueError(f"Not a WARC record: {version[:40]!r}")
        fields = _fields(stream)
        block = io.BytesIO(stream.read(int(fields["Content-Length"])))
        stream.read(4)
        block.readline()
        http = _fields(block)
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if fields["WARC-Type"] == "response" and sha1_base32(block.read()) != digest:
            raise ValueError(f"Damaged payload in {fields['WARC-Record-ID']}")
        target = fields.get("WARC-Refers-To")
        yield (_id(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], int(http["Content-Length"]), digest,
               fields["WARC-Type"], _id(target) if target else None)


def read_archives(manifest: DataFrame) -> DataFrame:
    """One row per record of the archives that the manifest lists."""
    columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for file in (file for batch in batches for file in batch["file"]):
            with opened(file) as raw, gzip.open(raw) as stream:
                rows = []
                for row in parse(stream):
                    rows.append(row)
                    if len(rows) == 10_000:
                        yield _frame(rows, columns)
                        rows = []
                yield _frame(rows, columns)

    return manifest.select("file").repartition(max(1, manifest.count())).mapInPandas(read, RECORDS)


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all crawled pages as WARC archives and list the records read back from them."""
    manifest = write_archives(read_table(spark, tables_dir, "pages"), work_area(spark, "warc"))
    return read_archives(manifest).drop("url")
