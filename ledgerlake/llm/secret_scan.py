"""Secrets in texts, found once per content and rule version.

A ledger in a shared folder addresses every version of every path by the digest of its text. A scan
reads only the pairs of text and rule version that no earlier scan has covered, appends what it finds,
and joins the findings back to all paths that hold the text. A corpus that is scanned again costs its
new texts only; a changed rule costs that rule alone.

Rules are matched from left to right without overlaps, each on its own; a match that is too short for
its rule is left out afterwards. Positions are code points, ends are exclusive.

Defined results: a NULL text counts as empty and has no secrets; rows that repeat a path and its text
get the same findings; rows without a path are scanned like others; an empty table gives an empty
result; further columns are ignored. A scan that stops before its end is not in the ledger, and its
texts are scanned again.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.sinks import write_and_read
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.workspace import work_area

SPANS = "array<struct<start:int,rule:string,end:int>>"
LEDGER = f"blob string, rules array<string>, spans {SPANS}"
# Matches whose positions are summed up at once; keeps the work in proportion to their number.
STRETCH = 500


@dataclass(frozen=True)
class Rule:
    """A pattern, and the least length of its match or of one of its groups. Every match holds one of
    the words in `holds`, in either case; only texts with such a word are searched."""

    name: str
    pattern: str
    least: int = 1
    group: int = 0
    holds: tuple[str, ...] = ("",)

    @property
    def version(self) -> str:
        return f"{self.name}-{hashlib.sha256(f'{self.pattern}|{self.least}|{self.group}'.encode()).hexdigest()[:16]}"


ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Base rules come first. The bounded repeats of `access` and `hex` match the same runs as unbounded ones.
BASE_RULES = (
    Rule("assign", ASSIGNED, least=6, group=2, holds=("password", "passwd", "secret", "token", "apikey", "api_key")),
    Rule("access", r"AKIA[A-Z0-9]{16,}", holds=("akia",)),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----", holds=("private key-----",)),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", holds=(".eyj",)),
)


def _spans_of(text: Column, rule: Rule) -> Column:
    """Start, rule version and end of the rule's matches in `text`, from the lengths of the matches and of the
    texts between them."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    steps = F.zip_with(F.slice(F.split(text, rule.pattern), 1, F.size(matches)), matches,
                       lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size"), match.alias("match")))
    none = F.array().cast(SPANS)

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        long_enough = F.length(F.regexp_extract(step["match"], rule.pattern, rule.group)) >= rule.least
        span = F.struct(start.alias("start"), F.lit(rule.version).alias("rule"), (start + step["size"]).alias("end"))
        return F.struct((start + step["size"]).alias("at"),
                        F.when(long_enough, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    def add_stretch(done: Column, stretch: Column) -> Column:
        own = F.aggregate(stretch, F.struct(done["at"].alias("at"), none.alias("spans")), add)
        return F.transform(F.array(own), lambda x: F.struct(
            x["at"].alias("at"), F.concat(done["parts"], F.array(x["spans"])).alias("parts")))[0]

    stretches = F.transform(F.sequence(F.lit(0), F.floor((F.size(matches) - 1) / STRETCH).cast("int")),
                            lambda i: F.slice(steps, i * STRETCH + 1, F.lit(STRETCH)))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("parts"))
    return F.when(F.size(matches) > 0, F.flatten(F.aggregate(stretches, start, add_stretch)["parts"])).otherwise(none)


class Ledger:
    """What has been scanned so far, in a shared folder: a sub-folder per finished scan."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _finished(self) -> list[str]:
        """Folders of finished scans; Spark marks a finished write with a _SUCCESS file."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/scans/*/_SUCCESS")
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return sorted(str(status.getPath().getParent()) for status in found or [])

    def entries(self) -> DataFrame:
        """Text digest, rule versions scanned, and spans found; a row per text and scan."""
        done = self._finished()
        return self.spark.read.schema(LEDGER).parquet(*done) if done else self.spark.createDataFrame([], LEDGER)

    def add(self, entries: DataFrame) -> None:
        entries.write.parquet(f"{self.folder}/scans/{uuid.uuid4().hex}")


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def scan_unseen(versions: DataFrame, ledger: Ledger, rules: tuple[Rule, ...], work: str) -> DataFrame:
    """Scan what the ledger lacks of `versions` (path, text); returns path and text digest of all rows."""
    text = F.coalesce("text", F.lit(""))
    paths = write_and_read(versions.select("path", digest(text).alias("blob")), f"{work}/paths")
    wanted = F.array(*[F.lit(rule.version) for rule in rules])
    seen = ledger.entries().groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    # One path stands for all that hold the same text.
    unseen = (paths.groupBy("blob").agg(F.min("path").alias("first_path")).join(seen, "blob", "left")
              .withColumn("rules", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))))
              .where(F.size("rules") > 0).select(F.col("blob").alias("new_blob"), "first_path", "rules"))
    texts = versions.select("path", text.alias("text"), digest(text).alias("blob"))
    new = (texts.join(unseen, (F.col("blob") == F.col("new_blob")) & F.col("path").eqNullSafe(F.col("first_path")))
           .withColumn("lower", F.lower("text")))
    worth = lambda rule: reduce(or_, (F.contains(F.col("lower"), F.lit(word)) for word in rule.holds))
    found = [F.when(F.array_contains("rules", rule.version) & worth(rule), _spans_of(F.col("text"), rule))
             .otherwise(F.array().cast(SPANS)) for rule in rules]
    ledger.add(new.select("blob", "rules", F.concat(*found).alias("spans")))
    return paths


def find_secrets(versions: DataFrame, ledger: Ledger, work: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """path, text digest and spans (start, kind, end; kind is the place in `rules`) of every row of
    `versions` (path, text), from this scan or earlier ones."""
    paths = scan_unseen(versions, ledger, rules, work)
    place = F.array_position(F.array(*[F.lit(rule.version) for rule in rules]), F.col("span.rule")) - 1
    found = (ledger.entries().select("blob", F.explode("spans").alias("span")).where(place >= 0)
             .select("blob", F.struct("span.start", place.cast("int").alias("kind"), "span.end").alias("span")))
    by_blob = write_and_read(found.groupBy("blob").agg(F.array_sort(F.collect_set("span")).alias("spans")), f"{work}/found")
    return paths.join(by_blob, "blob", "left").select(
        "path", "blob", F.coalesce("spans", F.array().cast("array<struct<start:int,kind:int,end:int>>")).alias("spans"))


def _listed(spans: Column, rules: tuple[Rule, ...]) -> Column:
    names = F.array(*[F.lit(rule.name) for rule in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(spans: str, kind: int) -> Column:
    """How many spans are of `kind`. A second parameter of the lambda would be the span's place, not its kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, tables_dir: str, ledger_folder: str | None = None) -> DataFrame:
    """Scan the whole corpus; counts and places of the secrets in every document.

    With `ledger_folder`, a folder that outlives the run, only texts and rules new to it are scanned."""
    work = work_area(spark, "document_secrets")
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    found = find_secrets(docs, Ledger(spark, ledger_folder or f"{work}/ledger"), work)
    base = F.filter("spans", lambda s: s["kind"] < len(BASE_RULES))
    counts = [_count("spans", kind).alias(f"n_{rule.name}") for kind, rule in enumerate(BASE_RULES)]
    return found.select(F.col("path").alias("doc_id"), *counts,
                        F.sha2(_listed(base, RULES).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans"), RULES).alias("spans"))
