"""Reports on producers and searches, compared with plain Python over the test tables."""

import collections
import datetime as dt
import unicodedata

import brute_force as bf
import pytest
from reference_decoder import decode
from test_decoded_queries import dirs, same

from logweir.functions.queries import plain_query
from logweir.plans import traffic


def first_deliveries(data_dir, topics):
    """Each record's delivery with the smallest slot, with its headers and body if well-formed."""
    rows = sorted(bf.log(data_dir), key=lambda r: r["batch_id"])
    for r in bf.distinct_records(rows, topics).values():
        headers, body, reason = decode(r["value"])
        yield r, (headers if reason is None else None), body


@pytest.mark.parametrize("data_dir", dirs())
def test_host_error_rates(spark, data_dir):
    counts = collections.defaultdict(lambda: [0, 0])
    for r, headers, _ in first_deliveries(data_dir, ("web.access", "app.error")):
        if r["timestamp_type"] != -1 and headers is not None and headers.get("host") is not None:
            ts = r["timestamp"].replace(tzinfo=None)
            start = ts.replace(minute=ts.minute // 10 * 10, second=0, microsecond=0)
            counts[start, headers["host"]][r["topic"] == "app.error"] += 1
    expected = []
    for (start, host), (requests, errors) in counts.items():
        hour = [counts.get((start - dt.timedelta(minutes=10 * i), host), (0, 0)) for i in range(1, 7)]
        before, failed = (sum(c[i] for c in hour) for i in (0, 1))
        expected.append((start, host, requests, errors, errors / requests if requests else None,
                         failed / before if before else None))
    same(traffic.host_error_rates(spark, data_dir), expected)


def spelling(body):
    for charset in ("utf-8", "gbk"):
        try:
            text = unicodedata.normalize("NFKC", body.decode(charset))
        except UnicodeDecodeError:
            continue
        return " ".join("".join(c.lower() if "A" <= c <= "Z" else c for c in text).split())
    return ""


@pytest.mark.parametrize("data_dir", dirs())
def test_trending_queries(spark, data_dir):
    hours = collections.defaultdict(collections.Counter)
    for r, headers, body in first_deliveries(data_dir, ("search.query",)):
        if headers is not None and spelling(body):
            hours[r["batch_id"] // 360][spelling(body)] += 1
    expected = []
    for hour in [h for h in hours if h >= 1]:
        before = hours.get(hour - 1, {})
        gains = sorted((before.get(q, 0) - n, -n, q) for q, n in hours[hour].items())
        expected += [(hour, i, q, -n, -gain_n, gain) for i, (q, n, gain_n, gain) in enumerate(
            ((q, n, -before.get(q, 0), -g) for g, n, q in gains[:100]), start=1)]
    same(traffic.trending_queries(spark, data_dir), expected)


def test_spellings_of_one_query_are_equal():
    typed = [s.encode(c) for s in ("Spark 流", "ｓｐａｒｋ　流 ", "\tSPARK  流") for c in ("utf-8", "gbk")]
    assert {plain_query(b) for b in typed} == {"spark 流"}
    assert plain_query(b"\xff\xff") is None and plain_query(b" ") is None and plain_query(None) is None
