"""Register readings from a stream equal those worked out in one pass, whatever arrives when."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from ledgerframe.sources.schemas import EVENTS
from ledgerframe.streaming import registers


def _expected(events):
    """Readings by plain loops over all distinct sales."""
    sales = sorted({e for e in events if e[3] == "purchase" and None not in (e[1], e[2], e[4]) and abs(e[4]) < float("inf")}, key=lambda e: e[1])
    out, by_register = {}, defaultdict(list)
    for sale in sales:
        by_register[sale[2]].append(sale)
    for register, own in by_register.items():
        for kind, length in (("X", dt.timedelta(hours=1)), ("Z", dt.timedelta(days=1))):
            cut = {"minute": 0, "second": 0, "microsecond": 0} | ({"hour": 0} if kind == "Z" else {})
            ends = sorted({s[1].replace(**cut) + length for s in own})
            for number, end in enumerate(ends, 1):
                day = (end - dt.timedelta(microseconds=1)).date()
                before = [s for s in own if s[1] < end]
                today = [s for s in before if s[1].date() == day]
                money = lambda rows: float(sum(Decimal(str(s[4])) for s in rows))
                out[register, kind, end] = (number if kind == "Z" else None, len(today), money(today), money(before))
    return out


def test_late_sales_copies_and_a_restart_give_the_same_readings(spark, tmp_path):
    chance = random.Random(1)
    start = dt.datetime(2024, 3, 30, 22)
    events = [(n, start + dt.timedelta(minutes=chance.randrange(4_000)), chance.randrange(3), chance.choice(["purchase", "purchase", "view"]),
               chance.choice([0.1, 0.2, 19.99, -3.0])) for n in range(400)]
    events += [(900, None, 1, "purchase", 1.0), (901, start, None, "purchase", 1.0), (902, start, 1, "purchase", None),
               (903, start, 1, "purchase", float("inf")), (904, start, 1, None, 1.0)]
    rows = [(*e, None) for e in events] + [(*e, None) for e in events[:50]]  # some are delivered again
    chance.shuffle(rows)
    arrivals, hours, checkpoint = (str(tmp_path / name) for name in ("arrivals", "hours", "checkpoint"))
    for part in range(4):
        spark.createDataFrame(rows[part::4], EVENTS).coalesce(1).write.mode("append").parquet(arrivals)
        if part % 2:  # stops after two files each time, then goes on from the checkpoint
            registers.stream_sales(registers.read_events(spark, arrivals, files_per_batch=1), hours, checkpoint)
    found = {(r.register, r.reading_type, r.reading_at): (r.z_no, r.sales, r.total, r.grand_total) for r in registers.read_readings(spark, hours).collect()}
    assert found == _expected(events)
