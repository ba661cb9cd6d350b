"""Plain-Python versions of the decode-dependent queries, used as test oracles.

They read the Parquet tables with pyarrow and loop over rows, so they are only
meant for the small test tables.
"""

from __future__ import annotations

import collections
import os

import pyarrow.parquet as pq
from reference_decoder import collapse, decode

ENVELOPE_TOPICS = ("web.access", "search.query", "crm.student", "app.error")
ORIGIN_MS = 1709510400000


def table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, name + ".parquet")).to_pylist()


def log(data_dir):
    return table(data_dir, "log_records")


def distinct_records(rows, topics):
    seen = {}
    for r in rows:
        if r["topic"] in topics:
            seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return seen


def utf8(b):
    return None if b is None else b.decode("utf-8", "replace")


def decode_events(data_dir):
    out = []
    for key, r in distinct_records(log(data_dir), ENVELOPE_TOPICS).items():
        h, b, reason = decode(r["value"])
        out.append((*key, h, b, reason is None))
    return out


def decode_messages(data_dir):
    out = []
    for key, r in distinct_records(log(data_dir), ("web.access", "crm.student", "app.error")).items():
        _, b, _ = decode(r["value"])
        out.append((*key, collapse(utf8(b))))
    return out


def malformed_envelopes(data_dir):
    out = []
    for key, r in distinct_records(log(data_dir), ENVELOPE_TOPICS).items():
        _, _, reason = decode(r["value"])
        if reason is not None:
            out.append((*key, r["value"], reason))
    return out


def messages(data_dir, topic="web.access", charset="utf-8"):
    """Every well-formed delivery of ``topic`` as (row, message)."""
    out = []
    for r in log(data_dir):
        if r["topic"] != topic:
            continue
        _, b, reason = decode(r["value"])
        if reason is None:
            out.append((r, b.decode(charset, "replace")))
    return out


def count_messages(data_dir):
    c = collections.Counter((r["batch_id"], m) for r, m in messages(data_dir))
    return [(b, m, n) for (b, m), n in c.items()]


def cell_view(counts):
    latest = {}
    for b, m, n in counts:
        if m not in latest or latest[m][0] < b:
            latest[m] = (b, n)
    return {m: (n, b) for m, (b, n) in latest.items()}


def write_cells(data_dir):
    view = cell_view(count_messages(data_dir))
    return [(m, "cf", "pv", n, ORIGIN_MS + 10000 * b, b) for m, (n, b) in view.items()]


def header_key_stats(data_dir):
    n = collections.Counter()
    vals = collections.defaultdict(set)
    for (topic, _, _), r in distinct_records(log(data_dir), ENVELOPE_TOPICS).items():
        h, _, reason = decode(r["value"])
        if reason is None:
            for k, v in h.items():
                n[(topic, k)] += 1
                vals[(topic, k)].add(v)
    return [(t, k, c, len(vals[(t, k)])) for (t, k), c in n.items()]


def host_volume(data_dir):
    n = collections.Counter()
    size = collections.Counter()
    for (topic, _, _), r in distinct_records(log(data_dir), ENVELOPE_TOPICS).items():
        h, b, reason = decode(r["value"])
        host = None if reason is not None else h.get("host")
        n[(topic, host)] += 1
        size[(topic, host)] += 0 if b is None else len(b)
    return [(t, h, c, size[(t, h)]) for (t, h), c in n.items()]


def lengths(data_dir):
    out = collections.defaultdict(list)
    for (topic, _, _), r in distinct_records(log(data_dir), ENVELOPE_TOPICS + ("raw.metrics",)).items():
        if topic == "raw.metrics":
            if r["value"] is not None:
                out[topic].append(len(r["value"]))
        else:
            _, b, reason = decode(r["value"])
            if reason is None:
                out[topic].append(len(b))
    return out


def body_length_stats(data_dir):
    return [
        (t, len(v), min(v), max(v), sum(v), sum(v) / len(v), sum(1 for x in v if x == 0))
        for t, v in lengths(data_dir).items()
    ]


def parse_delimited(data_dir):
    out = []
    for key, r in distinct_records(log(data_dir), ("crm.student",)).items():
        _, b, reason = decode(r["value"])
        if reason is not None:
            continue
        fields = utf8(b).rstrip("\t").split("\t")
        ok = len(fields) >= 2 and utf8(b).rstrip("\t") != ""
        out.append((*key, fields[0] if ok else None, fields[1] if ok else None, ok))
    return out


def delimited_rejects(data_dir):
    out = []
    for key, r in distinct_records(log(data_dir), ("crm.student",)).items():
        _, b, reason = decode(r["value"])
        if reason is not None:
            out.append((*key, None, "malformed_envelope"))
            continue
        msg = utf8(b)
        stripped = msg.rstrip("\t")
        if stripped == "":
            out.append((*key, msg, "empty"))
        elif "\t" not in stripped:
            out.append((*key, msg, "one_field"))
    return out


def student_rows(data_dir):
    out = []
    for r, m in messages(data_dir, "crm.student"):
        stripped = m.rstrip("\t")
        if "\t" in stripped:
            f = stripped.split("\t")
            out.append((f[0], f[1]))
    return out


def echo_lines(data_dir, topic="app.error"):
    return [("process: " + collapse(m),) for _, m in messages(data_dir, topic)]


def positions(data_dir, group):
    latest = {}
    for c in table(data_dir, "offset_commits"):
        if c["group_id"] != group:
            continue
        k = (c["topic"], c["partition"])
        if k not in latest or latest[k]["znode_version"] < c["znode_version"]:
            latest[k] = c
    out = {}
    for k, c in latest.items():
        t = (c["next_offset"] or "").strip()
        if t.isdigit() and t.isascii():
            out[k] = int(t)
    return out


def pv_job(data_dir, app="pv-counter", topic="web.access", charset="utf-8", last_slot=None):
    pos = positions(data_dir, app)
    counts = collections.Counter()
    for r in log(data_dir):
        if r["topic"] != topic or r["offset"] < pos.get((r["topic"], r["partition"]), 0):
            continue
        if last_slot is not None and r["batch_id"] > last_slot:
            continue
        _, b, reason = decode(r["value"])
        if reason is None:
            counts[(r["batch_id"], collapse(b.decode(charset, "replace")))] += 1
    view = cell_view([(b, m, n) for (b, m), n in counts.items()])
    return [(m, "cf", "pv", n, b, ORIGIN_MS + 10000 * b) for m, (n, b) in view.items()]


def first_seen(data_dir):
    best = {}
    for r, m in messages(data_dir):
        k = (r["batch_id"], r["partition"], r["offset"])
        if m not in best or k < best[m]:
            best[m] = k
    return [(m, *k) for m, k in best.items()]


def lifetime(data_dir):
    agg = {}
    for r, m in messages(data_dir):
        total, batches = agg.get(m, (0, set()))
        batches.add(r["batch_id"])
        agg[m] = (total + 1, batches)
    return [(m, t, len(b), min(b), max(b)) for m, (t, b) in agg.items()]


def per_minute(data_dir, delay_s=600):
    import datetime as dt

    rows = messages(data_dir)
    slot_max = {}
    for r, _ in rows:
        b = r["batch_id"]
        if b not in slot_max or r["timestamp"] > slot_max[b]:
            slot_max[b] = r["timestamp"]
    marks = {}
    running = None
    for b in sorted(slot_max):
        marks[b] = None if running is None else running - dt.timedelta(seconds=delay_s)
        running = slot_max[b] if running is None else max(running, slot_max[b])
    counts = collections.Counter()
    for r, m in rows:
        w = marks[r["batch_id"]]
        if w is not None and r["timestamp"] < w:
            continue
        ts = r["timestamp"]
        minute = ts.replace(second=0, microsecond=0)
        counts[(minute, m)] += 1
    return [(w, m, n) for (w, m), n in counts.items()]


def process_batches(data_dir, topic="web.access"):
    c = collections.Counter(r["batch_id"] for r in log(data_dir) if r["topic"] == topic)
    return list(c.items())


def invalid_log_records(data_dir):
    known = {(p["topic"], p["partition"]) for p in table(data_dir, "topic_partitions")}
    out = []
    for r in log(data_dir):
        v = r["value"]
        if (r["topic"], r["partition"]) not in known:
            check = "unknown_partition"
        elif v is None:
            check = "null_value"
        elif len(v) == 0:
            check = "empty_value"
        elif r["timestamp_type"] == -1:
            check = "no_timestamp"
        elif r["topic"] != "raw.metrics" and decode(v)[2] is not None:
            check = "bad_envelope"
        else:
            continue
        out.append((r["topic"], r["partition"], r["offset"], r["batch_id"], check))
    return out


def replacement_char_counts(data_dir):
    stats = {}
    for (topic, _, _), r in distinct_records(log(data_dir), ENVELOPE_TOPICS).items():
        _, body, reason = decode(r["value"])
        if reason is not None:
            continue
        for cs in ("UTF-8", "GBK"):
            n, bad, empty = stats.get((topic, cs), (0, 0, 0))
            try:
                body.decode(cs.lower(), "strict")
                clean = True
            except UnicodeDecodeError:
                clean = False
            stats[(topic, cs)] = (n + 1, bad + (not clean), empty + (len(body) == 0))
    return [(t, cs, n, b, e) for (t, cs), (n, b, e) in stats.items()]


def split_topics(text):
    out = []
    for item in text.split(","):
        item = item.strip()
        if item and item not in out:
            out.append(item)
    return out


def decode_for_job(data_dir):
    records = distinct_records(log(data_dir), {r["topic"] for r in log(data_dir)})
    out = []
    for s in table(data_dir, "job_settings"):
        cs = (s["charset"] or "UTF-8").lower()
        for topic in split_topics(s["topics"]):
            for key, r in records.items():
                if key[0] != topic:
                    continue
                if s["decoder"] == "raw":
                    msg = utf8(r["value"])
                    headers = {}
                else:
                    h, b, reason = decode(r["value"])
                    msg = None if reason else b.decode(cs, "replace")
                    headers = h if s["decoder"] == "event" else None
                out.append((s["app_name"], *key, collapse(msg), headers))
    return out


def merge_cells(data_dir):
    cells = {}
    for c in table(data_dir, "cell_store"):
        k = (c["row_key"], c["family"], c["qualifier"])
        cand = (c["version_ms"], 0, c["value"], "store")
        if k not in cells or cand[:2] > cells[k][:2]:
            cells[k] = cand
    for b, m, n in count_messages(data_dir):
        k = (m, "cf", "pv")
        cand = (ORIGIN_MS + 10000 * b, 1, n.to_bytes(8, "big", signed=True), "new")
        if k not in cells or cand[:2] > cells[k][:2]:
            cells[k] = cand
    return [
        (*k, v, int.from_bytes(val, "big", signed=True) if len(val) == 8 else None, src)
        for k, (v, _, val, src) in cells.items()
    ]


def jdbc_rows_once(data_dir):
    seen = {}
    for r, m in messages(data_dir, "crm.student"):
        stripped = m.rstrip("\t")
        if "\t" in stripped:
            f = stripped.split("\t")
            seen[(r["topic"], r["partition"], r["offset"])] = (f[0], f[1])
    return [(*k, *v) for k, v in seen.items()]


def from_positions(data_dir, group, topic):
    pos = positions(data_dir, group)
    return [r for r in log(data_dir) if r["topic"] == topic and r["offset"] >= pos.get((topic, r["partition"]), 0)]


def raw_lines(data_dir):
    return [("process: " + collapse(utf8(r["value"])),)
            for r in from_positions(data_dir, "raw-archiver", "raw.metrics") if r["value"] is not None]


def student_job_rows(data_dir):
    out = []
    for r in from_positions(data_dir, "student-loader", "crm.student"):
        _, b, reason = decode(r["value"])
        if reason is None:
            stripped = utf8(b).rstrip("\t")
            if "\t" in stripped:
                f = stripped.split("\t")
                out.append((f[0], f[1]))
    return out


def quarantine_summary(data_dir):
    import datetime as dt

    first = {}
    for r in log(data_dir):
        if r["topic"] not in ENVELOPE_TOPICS:
            continue
        k = (r["topic"], r["partition"], r["offset"])
        if k not in first or r["batch_id"] < first[k]["batch_id"]:
            first[k] = r
    agg = {}
    for (topic, _, _), r in first.items():
        reason = decode(r["value"])[2]
        if reason is None:
            continue
        ms = ORIGIN_MS + 10000 * r["batch_id"]
        hour = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms // 3_600_000 * 3_600_000)
        n, size = agg.get((topic, hour, reason), (0, 0))
        agg[(topic, hour, reason)] = (n + 1, size + len(r["value"] or b""))
    return [(*k, n, b) for k, (n, b) in agg.items()]


def valid_log_records(data_dir):
    bad = {(t, p, o, b) for t, p, o, b, _ in invalid_log_records(data_dir)}
    return [tuple(r.values()) for r in log(data_dir) if (r["topic"], r["partition"], r["offset"], r["batch_id"]) not in bad]
