"""Type 2 slowly changing dimensions and point-in-time (as-of) joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import state_hash
from ..functions.time import utc_date
from .sequence import carry_forward, next_row, previous_row


def _changed(tracked: Sequence[str], previous: str) -> Column:
    same = None
    for c in tracked:
        eq = F.col(c).eqNullSafe(F.col(f"{previous}.{c}"))
        same = eq if same is None else (same & eq)
    return F.col(previous).isNull() | ~same


def build_scd2(events: DataFrame, keys: Sequence[str], ts: str, order: Sequence[str | Column],
               tracked: Sequence[str], carried: Sequence[str] = (), keep: Sequence[str] = (),
               bucket: Column | None = None) -> DataFrame:
    """Build versions from full-state events.

    Events of a key are ordered by `order` (ascending, NULLs first; it should start with `ts`
    and end with a tie-breaker). An event is kept when it is the key's first or when any
    `tracked` column differs from the previous event's (NULL equals NULL). `valid_from` is the
    kept event's `ts`, `valid_to` the next kept event's `ts` (NULL for the last), and
    `current_flag` is `valid_to IS NULL`. `state_hash` hashes the tracked columns. Columns in
    `keep` (for example the order columns) are returned for later ordering.
    """
    bucket = utc_date(ts) if bucket is None else bucket
    prev = previous_row(events, keys, order, bucket, list(tracked), "__prev_state")
    kept = prev.where(_changed(tracked, "__prev_state")).drop("__prev_state")
    nxt = next_row(kept, keys, order, bucket, [ts], "__next_kept")
    return nxt.select(
        *[F.col(k) for k in keys], *[F.col(c) for c in carried], *[F.col(c) for c in tracked],
        F.col(ts).alias("valid_from"),
        F.col(f"__next_kept.{ts}").alias("valid_to"),
        F.col(f"__next_kept.{ts}").isNull().alias("current_flag"),
        state_hash(tracked).alias("state_hash"),
        *[F.col(c) for c in keep if c not in (*keys, *carried, *tracked)],
    )


def as_of(dim: DataFrame, t: Column) -> DataFrame:
    """Versions in force at instant t: valid_from <= t < valid_to, a NULL valid_to being open."""
    return dim.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))


def current(dim: DataFrame) -> DataFrame:
    """The open versions."""
    return dim.where(F.col("current_flag"))


def join_as_of(facts: DataFrame, dim: DataFrame, keys: Sequence[str], fact_ts: str,
               attributes: Sequence[str], bucket=utc_date) -> DataFrame:
    """Left point-in-time join: each fact gets the version with equal keys and
    valid_from <= fact_ts < valid_to (NULL valid_to open), or NULL attributes.

    The fact count never changes. NULL keys or times match nothing, and zero-length versions or
    versions without a start are never in force. Instead of testing each fact against every
    version of its key (cost facts x versions for a long history), facts and versions are
    merged into one sequence per key ordered by time, versions ahead of facts at the same
    instant, and the last version is carried forward to each fact (see `sequence`). Because
    the versions of a key tile time, the carried version is the only candidate; its valid_to
    is rechecked.
    """
    version_cols = [*attributes, "valid_from", "valid_to"]
    key_ok = None
    for k in keys:
        cond = F.col(k).isNotNull()
        key_ok = cond if key_ok is None else key_ok & cond
    live = dim.where(key_ok & F.col("valid_from").isNotNull()
                     & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))
    can_match = key_ok & F.col(fact_ts).isNotNull()
    fact_cols = facts.columns
    versions = live.select(
        *[F.col(k) for k in keys],
        F.col("valid_from").alias("__t"), F.lit(0).alias("__kind"), F.lit(True).alias("__can"),
        F.struct(*[F.col(c) for c in version_cols]).alias("__version"),
    )
    tagged = facts.select(*[F.col(c) for c in fact_cols], F.col(fact_ts).alias("__t"),
                          F.lit(1).alias("__kind"), can_match.alias("__can"))
    merged = tagged.unionByName(versions, allowMissingColumns=True)
    # Facts that cannot match (NULL key or time) still pass through the same single pass, in
    # cells spread by a hash of the row so that many NULL keys do not meet in one task.
    spread = F.date_from_unix_date(-1 - F.pmod(F.xxhash64(*[F.col(c) for c in fact_cols]), F.lit(SPREAD)).cast("int"))
    cell = F.when(F.col("__can"), bucket(F.col("__t"))).otherwise(spread)
    filled = carry_forward(merged, keys, ["__t", "__kind"], cell, "__version", "__in_force")
    in_force = F.col("__in_force")
    ok = (F.col("__can") & in_force.isNotNull()
          & (in_force["valid_to"].isNull() | (F.col(fact_ts) < in_force["valid_to"])))
    return filled.where(F.col("__kind") == 1).select(
        *[F.col(c) for c in fact_cols],
        *[F.when(ok, in_force[c]).alias(c) for c in version_cols],
    )


# Number of cells that facts which cannot match are spread over.
SPREAD = 1024
