"""History on two time axes: which state held when, and from when until when that was known.

Every event splits the versions known so far, so a history can't be told from the final one. Each key's
events are replayed in the order in which they became known. Only neighbours in effect order matter to a
new event, so a replay costs about as much as its events.

A key with many events is cut into cells by effect time, each replayed on its own. What a cell can't settle
are its edges: whether its first version continues the cell before, and where its last one ends. Edges are
passed on as rows with the period in which they are known, and replayed like events for the whole key. While
no other cell of the key has known events, nothing is passed on; so in a feed that arrives in order, a cell
leaves about three rows, and each late event at an edge adds a few.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import write_and_read

# Rows that one call of the replay holds, where no cell is larger.
ROWS_TOGETHER = 100_000
# Instants are microseconds. `sure` rows start a version whatever comes before; those `done` need no version.
ROW = "key string, at bigint, seq bigint, carried string, state string, sure boolean, done boolean, known_from bigint, known_to bigint"
SETTLED = f"{ROW}, ends bigint, settled boolean"
NEVER = 1 << 62


class _Cell:
    """The rows of one cell in effect order, and which of them start a version at the instant reached."""

    def __init__(self, rows: list[dict]):
        self.rows = sorted(rows, key=lambda r: (r["at"] is not None, r["at"] or 0, r["seq"]))
        self.earlier, self.later = (NEVER if rows[0][c] is None else rows[0][c] for c in ("earlier", "later"))
        self.known: list[int] = []
        self.starts: list[int] = []

    def change(self, changes: list[tuple[int, bool]]) -> set[int]:
        """Add or remove rows; returns those whose version may differ now."""
        for i, comes in changes:
            if comes:
                insort(self.known, i)
            else:
                del self.known[bisect_left(self.known, i)]
        touched, check = self.edges(), set()
        for i, _ in changes:
            k = bisect_left(self.known, i)
            check.update([i], self.known[k:k + 2])  # the next row has another one before it now
        for i in check:
            k, s = bisect_left(self.known, i), bisect_left(self.starts, i)
            is_known = k < len(self.known) and self.known[k] == i
            starts = is_known and (k == 0 or self.rows[i]["sure"] or self.rows[i]["state"] != self.rows[self.known[k - 1]]["state"])
            if starts != (s < len(self.starts) and self.starts[s] == i):
                self.starts[s:s + (not starts)] = [i] if starts else []
            touched.update(self.starts[max(0, s - 1):s + 2], [i])
        return touched | self.edges()

    def edges(self) -> set[int]:
        return {*self.starts[:2], *self.starts[-1:]}

    def outcome(self, i: int, now: int) -> tuple | None:
        """For row i: whether its version is settled, its end, and how the row is passed on, if at all."""
        s = bisect_left(self.starts, i)
        if s == len(self.starts) or self.starts[s] != i:
            return None
        row, last = self.rows[i], s == len(self.starts) - 1
        sure = row["sure"] or s > 0 or now < self.earlier
        settled = sure and not (last and now >= self.later)
        passed = s < 2 and now >= self.earlier or last and now >= self.later
        return (settled and not row["done"], None if last else self.rows[self.starts[s + 1]]["at"],
                (sure, row["done"] or settled) if passed else None)

    def replay(self) -> Iterator[dict]:
        changes = [(r["known_from"], i, True) for i, r in enumerate(self.rows)]
        changes += [(r["known_to"], i, False) for i, r in enumerate(self.rows) if r["known_to"] is not None]
        changes += [(t, -1, False) for t in (self.earlier, self.later) if t < NEVER]
        current: dict[int, tuple] = {}
        for now, group in groupby(sorted(changes), key=lambda c: c[0]):
            for i in self.change([(i, comes) for _, i, comes in group if i >= 0]):
                outcome, (before, since) = self.outcome(i, now), current.get(i, (None, now))
                if outcome != before:
                    yield from self.told(i, before, since, now)
                    current[i] = outcome, now
        for i, (outcome, since) in current.items():
            yield from self.told(i, outcome, since, None)

    def told(self, i: int, outcome: tuple | None, since: int, until: int | None) -> Iterator[dict]:
        if outcome is None:
            return
        settled, ends, passed = outcome
        row = self.rows[i] | {"known_from": since, "known_to": until}
        if settled:
            yield row | {"ends": ends, "settled": True}
        if passed:
            yield row | {"sure": passed[0], "done": passed[1], "ends": None, "settled": False}


def _replay_cells(schema: pa.Schema):
    def replay(table: pa.Table) -> pa.Table:
        cells: dict[tuple, list[dict]] = {}
        for row in table.to_pylist():
            cells.setdefault((row["key"], row["cell"]), []).append(row)
        told = [{c: row[c] for c in schema.names} for rows in cells.values() for row in _Cell(rows).replay()]
        return pa.Table.from_pylist(told, schema)
    return replay


def _settle(rows: DataFrame, cell: Column) -> DataFrame:
    """Versions that each cell (key, `cell`) can settle, and the rows that it passes on."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    rows = rows.withColumn("cell", cell).withColumn("place", F.struct("key", "cell"))
    others = Window.partitionBy("place.key").orderBy("place.cell")
    first = rows.groupBy("place").agg(F.min("known_from").alias("first"))
    first = first.select("place", F.min("first").over(others.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
                         F.min("first").over(others.rowsBetween(1, Window.unboundedFollowing)).alias("later"))
    together = max(1, rows.count() // ROWS_TOGETHER, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (rows.join(first, "place").withColumn("part", F.pmod(F.xxhash64("place"), F.lit(together))).drop("place")
            .groupBy("part").applyInArrow(_replay_cells(to_arrow_schema(StructType.fromDDL(SETTLED))), SETTLED))


def known_history(events: DataFrame, cell: Column, work: str) -> DataFrame:
    """key, carried, state, valid_from, valid_to, known_from, known_to: one row per version and unbroken
    period in which it was known.

    events: key, at (effect time), seq (breaks ties), carried, state, known (when the event became known).
    `cell` cuts the events of a key by `at`, as a bigint that never falls in effect order. Events with equal
    states in a row make one version, with what its first event carries. Versions that hold at no instant
    are left out: those without a start, and those that end where they start. A NULL key is a key of its
    own. Intermediate tables go to the folder `work`.
    """
    micros = lambda c: F.unix_micros(c).alias(c)
    rows = events.select("key", micros("at"), "seq", "carried", "state", F.lit(False).alias("sure"), F.lit(False).alias("done"),
                         F.unix_micros("known").alias("known_from"), F.lit(None).cast("long").alias("known_to"), cell.alias("cell"))
    cells = write_and_read(_settle(rows, F.col("cell")), f"{work}/cells")
    edges = _settle(cells.where("NOT settled").drop("ends", "settled"), F.lit(0).cast("long"))
    version = ["key", "carried", "state", "at", "ends"]
    periods = cells.unionByName(edges).where("settled AND at IS NOT NULL AND (ends IS NULL OR ends > at)")
    # A replayed event can take over a version without changing it: join periods that follow each other.
    ordered = Window.partitionBy(*version).orderBy("known_from")
    begins = F.coalesce(F.lag("known_to").over(ordered) != F.col("known_from"), F.lit(True))
    return (periods.withColumn("begins", begins).withColumn("period", F.count_if("begins").over(ordered))
            .groupBy(*version, "period").agg(F.min("known_from").alias("known_from"), F.max_by("known_to", "known_from").alias("known_to"))
            .select("key", "carried", "state", *[F.timestamp_micros(c).alias(name) for c, name in (
                ("at", "valid_from"), ("ends", "valid_to"), ("known_from", "known_from"), ("known_to", "known_to"))]))
