"""Queued requests with different options run side by side."""

from __future__ import annotations

import threading
import time

from ledgerframe.plans import batch
from ledgerframe.sources.tables import Tables


def test_plans_run_side_by_side(spark, odd, tmp_path, monkeypatch):
    lock, running, most = threading.Lock(), [], []

    def lines(*_):
        with lock:
            running.append(1)
            most.append(len(running))
        time.sleep(2)
        with lock:
            running.pop()
        return spark.createDataFrame([], batch.RESULT)

    monkeypatch.setattr(batch, "requested_lines", lines)
    status = batch.report_request_batch(spark, Tables.read(spark, odd), str(tmp_path)).collect()
    assert max(most) > 1
    assert sum(r["status"] == "Completed" for r in status) >= len(most)
