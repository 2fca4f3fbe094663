"""The per-run update report against a sequential, symbol-by-symbol simulation."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from barsignals import jobs
from barsignals.sources.landed import read_table


def _decode(payload):
    """Bar times with a close, or 'failed' / None (no data), for one payload."""
    try:
        p = json.loads(payload)
    except (TypeError, ValueError):
        return "failed"
    if not isinstance(p, dict):
        return "failed"
    t = p.get("t")
    if p.get("s") != "ok" or not isinstance(t, list) or not t:
        return None
    arrays = [p.get(k) for k in ("o", "h", "l", "c", "v")]
    if any(not isinstance(a, list) for a in arrays):
        return "failed"
    if any(len(a) != len(t) for a in arrays):
        return "failed"
    return [ti for ti, ci in zip(t, p["c"]) if ti is not None and ci is not None]


def _expected(spark, data_dir):
    universe = {r.symbol for r in read_table(spark, data_dir, "universe").collect()}
    lines = jobs.scan_csv_lenient_job(spark, data_dir).where("ts IS NOT NULL").collect()
    stored = {}
    for r in lines:
        stored.setdefault(r.symbol, []).append(r.ts)
    runs = {}
    seen = set()
    for r in read_table(spark, data_dir, "candle_responses").collect():
        if r.response_id in seen or r.symbol not in universe:
            continue
        seen.add(r.response_id)
        out = "failed" if r.error is not None else (_decode(r.payload) if r.payload is not None else None)
        runs.setdefault((r.symbol, r.batch_id), []).append(out)
    expected = {}
    for sym in sorted({s for s, _ in runs}):
        rows = len(stored.get(sym, []))
        times = set(stored.get(sym, []))
        merged = False
        for batch in sorted(b for s, b in runs if s == sym):
            outs = runs[(sym, batch)]
            if any(o == "failed" for o in outs):
                expected[(sym, batch)] = (None, None, True)
                continue
            new = [
                dt.datetime.fromtimestamp(t, dt.timezone.utc).replace(tzinfo=None)
                for o in outs if isinstance(o, list) for t in o
            ]
            if not new:
                expected[(sym, batch)] = (0, rows, False)
                continue
            times |= set(new)
            merged = True
            after = len(times) if merged else rows
            expected[(sym, batch)] = (after - rows, after, False)
            rows = after
    return expected


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_update_report_matches_simulation(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    got = {(r.symbol, r.batch_id): (r.added, r.kept, r.failed) for r in jobs.update_report_job(spark, d).collect()}
    assert got == _expected(spark, d)
