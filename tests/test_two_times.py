"""Known history against a dimension that is built anew for every instant at which something became known."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerlake.operators.two_times import known_history

START = dt.datetime(2026, 3, 1)
SCHEMA = "key string, at timestamp, seq long, carried string, state string, known timestamp"


def versions(events):
    """The versions of some events that hold at an instant."""
    kept = []
    for key in {e[0] for e in events}:
        own, before = sorted((e for e in events if e[0] == key), key=lambda e: (e[1] is not None, e[1] or START, e[2])), None
        starts = [e for i, e in enumerate(own) if i == 0 or e[4] != own[i - 1][4]]
        for e, following in zip(starts, [*starts[1:], None], strict=True):
            end = following and following[1]
            if e[1] is not None and e[1] != end:
                kept.append((key, e[3], e[4], e[1], end))
    return set(kept)


def rebuilt(events):
    found, since = set(), {}
    for now in sorted({e[5] for e in events}):
        known = versions([e for e in events if e[5] <= now])
        found |= {(*v, since.pop(v), now) for v in set(since) - known}
        since |= {v: now for v in known - set(since)}
    return found | {(*v, begun, None) for v, begun in since.items()}


def told(spark, events, cell, folder):
    rows = [tuple(r) for r in known_history(spark.createDataFrame(events, SCHEMA), cell, str(folder)).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_equals_a_rebuild_at_every_instant(spark, tmp_path):
    rnd, events = random.Random(3), []
    for i in range(420):
        key = rnd.choice(["house"] * 5 + ["a", "b", None])
        hour = rnd.choice([i // 4, i // 4, rnd.randrange(0, 100)])  # two of three arrive in order
        at = None if rnd.random() < 0.03 else START + dt.timedelta(hours=hour, minutes=rnd.choice([0, 0, 20, 40]))
        events.append((key, at, i if rnd.random() < 0.7 else 1000 - i, rnd.choice("xy"), rnd.choice(["open", "open", "held", None]),
                       START + dt.timedelta(hours=i // 3)))
    events += rnd.sample(events, 30)  # whole copies
    events += [(*e[:2], e[2] + 5000, *e[3:5], e[5] + dt.timedelta(hours=9)) for e in rnd.sample(events, 30)]  # sent again later
    expected = rebuilt(events)
    hours = F.coalesce(F.floor(F.unix_micros("at") / 3_600_000_000 / 5), F.lit(-1)).cast("long")
    assert told(spark, events, hours, tmp_path / "cut") == expected
    assert told(spark, events, F.lit(0).cast("long"), tmp_path / "whole") == expected


def test_no_events(spark, tmp_path):
    assert told(spark, [], F.lit(0).cast("long"), tmp_path) == set()
