"""Plain-Python statements of the reports, row by row, for small inputs.

These restate each report's definition without Spark, so the Spark plans
can be compared with them on small tables.
"""

from __future__ import annotations

import collections
import datetime as dt
import json
import re

import pyarrow.parquet as pq

UTC = dt.timezone.utc
TS_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]{3})?")


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def distinct_records(log: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in log:
        k = (r["topic"], r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def text_of(b):
    return None if b is None else b.decode("utf-8", "replace")


def _jtext(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parse(value):
    """(good, id, msg, timestamp) of a payload."""
    t = text_of(value)
    if t is None:
        return False, None, None, None
    try:
        o = json.loads(t)
    except ValueError:
        return False, None, None, None
    if not isinstance(o, dict):
        return False, None, None, None
    return True, _jtext(o.get("id")), _jtext(o.get("msg")), _jtext(o.get("timestamp"))


def status(value):
    t = text_of(value)
    if t is None:
        return "null"
    if t.strip(" \t\n\r\f\v") == "":
        return "empty"
    try:
        o = json.loads(t)
    except ValueError:
        return "not_json"
    return "ok" if isinstance(o, dict) else "not_object"


def message_time(ts):
    if ts is None or not TS_RE.fullmatch(ts):
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if len(ts) == 23 else "%Y-%m-%d %H:%M:%S"
    try:
        return dt.datetime.strptime(ts, fmt).replace(tzinfo=UTC)
    except ValueError:
        return None


def micros(t: dt.datetime) -> int:
    return (t - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(microseconds=1)


def count_per_minute(log):
    c = collections.Counter()
    for r in distinct_records(log):
        good, _, _, ts = parse(r["value"])
        if good and message_time(ts) is not None:
            c[ts[:16]] += 1
    return dict(c)


def count_by_timestamp(log):
    c = collections.Counter()
    for r in distinct_records(log):
        good, _, _, ts = parse(r["value"])
        if good:
            c[ts] += 1
    return dict(c)


def windowed_counts(log):
    c = collections.Counter()
    for r in distinct_records(log):
        good, _, _, ts = parse(r["value"])
        if good:
            ms = micros(r["arrival_ts"]) // 1000
            for k in range(1, 7):
                c[((ms // 10000 + k) * 10000, ts)] += 1
    return dict(c)


def log_offset_gaps(log):
    per = collections.defaultdict(set)
    for r in log:
        per[(r["topic"], r["partition"])].add(r["offset"])
    out = {}
    for (t, p), offs in per.items():
        s = sorted(offs)
        for a, b in zip(s, s[1:]):
            if b > a + 1:
                out[(t, p, a)] = (b, b - a - 1)
    return out


def arrival_order_violations(log):
    per = collections.defaultdict(list)
    for r in distinct_records(log):
        per[(r["topic"], r["partition"])].append((r["offset"], r["arrival_ts"]))
    out = {}
    for (t, p), rows in per.items():
        rows.sort()
        for (_, a0), (o1, a1) in zip(rows, rows[1:]):
            if a1 < a0:
                out[(t, p, o1)] = (a1, a0)
    return out


def timed(log):
    for r in distinct_records(log):
        good, i, m, ts = parse(r["value"])
        mt = message_time(ts) if good else None
        if mt is not None:
            yield r, i, m, ts, mt


def key_sessions(log, gap=dt.timedelta(minutes=30)):
    per = collections.defaultdict(list)
    for r, _, _, _, mt in timed(log):
        if r["key"] is not None:
            per[(r["topic"], r["key"])].append(mt)
    out = {}
    for (t, k), times in per.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for x in times:
            if x - prev > gap:
                out[(t, k, start)] = (prev, n)
                start, n = x, 0
            prev = x
            n += 1
        out[(t, k, start)] = (prev, n)
    return out


def watermark_late_records(log, delay=dt.timedelta(minutes=10)):
    per = collections.defaultdict(list)
    for r, _, _, _, mt in timed(log):
        per[r["topic"]].append((r["arrival_ts"], r["partition"], r["offset"], mt))
    out = {}
    for t, rows in per.items():
        rows.sort()
        best = None
        for a, p, o, mt in rows:
            if best is not None and mt < best - delay:
                out[(t, p, o)] = (mt, best - delay)
            best = mt if best is None else max(best, mt)
    return out


def ledger_rows(commits, seeds=True):
    best = {}
    for c in commits:
        k = (c["group_id"], c["run_id"], c["batch_id"], c["topic"], c["partition"])
        rank = (c["committed_at"] is not None, c["committed_at"] or dt.datetime.min.replace(tzinfo=UTC),
                c["until_offset"], c["from_offset"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, c)
    rows = [c for _, c in best.values()]
    return rows if seeds else [c for c in rows if c["batch_id"] != -1]


def latest(commits):
    best = {}
    for c in commits:
        k = (c["group_id"], c["topic"], c["partition"])
        rank = (c["run_id"], c["batch_id"], c["committed_at"] is not None,
                c["committed_at"] or dt.datetime.min.replace(tzinfo=UTC), c["until_offset"], c["from_offset"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, c)
    return {k: c for k, (_, c) in best.items()}


def configured(subs, config):
    conf = {c["topic"]: c["partition_num"] for c in config}
    out = set()
    for s in subs:
        if s["ended_at"] is None and s["topic"] in conf:
            for p in range(conf[s["topic"]]):
                out.add((s["group_id"], s["topic"], p))
    return out


def delivery_reconciliation(log, commits, subs, config):
    parts = configured(subs, config)
    ranges = collections.defaultdict(list)
    for c in ledger_rows(commits, seeds=False):
        ranges[(c["group_id"], c["topic"], c["partition"])].append((c["from_offset"], c["until_offset"]))
    offs = collections.defaultdict(set)
    for r in log:
        offs[(r["topic"], r["partition"])].add(r["offset"])
    out = {}
    cover = {}
    for g, t, p in parts:
        rs = ranges[(g, t, p)]
        counts = [0, 0, 0]
        for o in offs[(t, p)]:
            n = sum(1 for a, b in rs if a <= o < b)
            cover[(g, t, p, o)] = n
            counts[min(n, 2)] += 1
        out[(g, t, p)] = (len(offs[(t, p)]), *counts)
    return out, cover


def contiguous_committed_prefix(log, commits, subs, config):
    parts = configured(subs, config)
    ranges = collections.defaultdict(list)
    for c in ledger_rows(commits, seeds=False):
        if c["until_offset"] > c["from_offset"]:
            ranges[(c["group_id"], c["topic"], c["partition"])].append((c["from_offset"], c["until_offset"]))
    offs = collections.defaultdict(set)
    for r in log:
        offs[(r["topic"], r["partition"])].add(r["offset"])
    out = {}
    for g, t, p in parts:
        if not offs[(t, p)]:
            continue
        start = min(offs[(t, p)])
        x = start
        changed = True
        while changed:
            changed = False
            for a, b in ranges[(g, t, p)]:
                if a <= x < b:
                    x = b
                    changed = True
        out[(g, t, p)] = (start, x, sum(1 for o in offs[(t, p)] if start <= o < x))
    return out


def audit_minute_counts(log, config):
    cad = {c["topic"]: c["cadence_ms"] for c in config if c["cadence_ms"] is not None}
    per = collections.defaultdict(lambda: collections.defaultdict(list))
    for r, i, _, ts, mt in timed(log):
        if r["topic"] in cad and i is not None:
            w = max(60000, cad[r["topic"]]) * 1000
            per[(r["topic"], i)][micros(mt) // w].append(ts)
    out = {}
    for (t, i), wins in per.items():
        w = max(60000, cad[t])
        lo, hi = min(wins), max(wins)
        for x in range(lo + 1, hi):
            tss = wins.get(x, [])
            d = len(set(tss))
            exp = w // cad[t]
            lost, dup = max(0, exp - d), len(tss) - d
            if lost or dup:
                out[(t, i, x * w * 1000)] = (len(tss), d, exp, lost, dup)
    return out


def ledger_compaction(commits):
    per = collections.defaultdict(list)
    for c in ledger_rows(commits, seeds=False):
        if c["until_offset"] > c["from_offset"]:
            per[(c["group_id"], c["topic"], c["partition"])].append((c["from_offset"], c["until_offset"]))
    out = {}
    for k, rs in per.items():
        rs.sort()
        lo, hi, n = rs[0][0], rs[0][1], 1
        for a, b in rs[1:]:
            if a <= hi:
                hi, n = max(hi, b), n + 1
            else:
                out[(*k, lo)] = (hi, n)
                lo, hi, n = a, b, 1
        out[(*k, lo)] = (hi, n)
    return out


def catchup_plan(log, commits, subs, config, size=1000):
    parts = configured(subs, config)
    last = latest(commits)
    offs = collections.defaultdict(set)
    for r in log:
        offs[(r["topic"], r["partition"])].add(r["offset"])
    out = {}
    for g, t, p in parts:
        if not offs[(t, p)]:
            continue
        nxt = last[(g, t, p)]["until_offset"] if (g, t, p) in last else 0
        start, end = max(nxt, min(offs[(t, p)])), max(offs[(t, p)]) + 1
        k = 0
        while start + size * k < end:
            a, b = start + size * k, min(start + size * (k + 1), end)
            out[(g, t, p, k)] = (a, b, sum(1 for o in offs[(t, p)] if a <= o < b))
            k += 1
    return out
