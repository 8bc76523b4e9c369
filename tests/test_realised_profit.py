"""First in, first out, against a walk that closes one share at a time."""

import datetime as dt
import random
from collections import Counter, deque

from ledgerlake.plans import realised_profit
from ledgerlake.plans.realised_profit import closed_trades, matched_shares, open_trades

SCHEMA = ("trade_id string, account_id string, symbol string, side string, quantity long, price decimal(18,4), "
          "trade_ts timestamp, currency string, validation_status string")


def walk(trades):
    """Pairs with their shares, and open shares per trade."""
    pairs, left = Counter(), Counter()
    waiting = {}
    for t in sorted(trades, key=lambda t: (t[6], t[0])):
        sells = t[3] != "BUY"
        holding = waiting.setdefault((t[1], t[2], t[7] or "USD"), (deque(), deque()))
        for _ in range(t[4]):
            if holding[not sells]:
                other = holding[not sells].popleft()
                pairs[(other, t[0]) if sells else (t[0], other)] += 1
            else:
                holding[sells].append(t[0])
    for buys, sales in waiting.values():
        left.update(buys)
        left.update(sales)
    return pairs, left


def test_matches_share_by_share_with_one_large_holding(spark, monkeypatch):
    monkeypatch.setattr(realised_profit, "CELL_SHARES", 50)  # so that the large holding spans many cells
    rnd, start = random.Random(5), dt.datetime(2026, 3, 1)
    rows = []
    for i in range(500):
        account = "HOUSE" if rnd.random() < 0.6 else rnd.choice("abc")
        when = start + dt.timedelta(hours=rnd.randrange(0, 240, 6))  # many trades share their instant
        rows.append((f"t{i:03}", account, "WEB" if account == "HOUSE" else rnd.choice(["WEB", None]), rnd.choice(["BUY", "SELL", None]),
                     rnd.randint(1, 9), None, when, rnd.choice([None, "USD", "CHF"]), "VALID"))
    refused = [("x1", None, "WEB", "BUY", 5, None, start, None, "VALID"), ("x2", "a", "WEB", "BUY", 5, None, None, None, "VALID"),
               ("x3", "a", "WEB", "BUY", None, None, start, None, "VALID"), ("x4", "a", "WEB", "BUY", 5, None, start, None, "INVALID_PRICE")]
    runs = matched_shares(spark.createDataFrame(rows + refused, SCHEMA)).persist()
    pairs, left = walk(rows)
    assert {(r.buy_trade_id, r.sell_trade_id): r.quantity for r in closed_trades(runs).collect()} == dict(pairs)
    assert {r.trade_id: r.open_quantity for r in open_trades(runs).collect()} == dict(left)
    runs.unpersist()
    assert matched_shares(spark.createDataFrame([], SCHEMA)).count() == 0
