"""Decode-dependent queries compared with plain-Python versions on the test tables."""

import collections
import os

import brute_force as bf
import pytest
from comparison import normalized_rows
from conftest import data_root

from logweir.functions.charsets import collapse_replacements
from logweir.operators import counting as counting_ops
from logweir.plans import counting


def dirs():
    return [os.path.join(data_root(), "sf0.01"), os.path.join(data_root(), "odd")]


def same(got_df, expected, collapse_cols=()):
    df = got_df
    for c in collapse_cols:
        df = df.withColumn(c, collapse_replacements(c))
    got = normalized_rows(df.collect())
    exp = normalized_rows(expected)
    assert len(got) == len(exp)
    assert got == exp


@pytest.mark.parametrize("data_dir", dirs())
def test_count_messages(spark, data_dir):
    same(counting.count_messages(spark, data_dir), bf.count_messages(data_dir), ["message"])


@pytest.mark.parametrize("data_dir", dirs())
def test_write_cells(spark, data_dir):
    got = counting.write_cells(spark, data_dir).select("row_key", "family", "qualifier", "pv", "version_ms", "last_batch_id")
    same(got, bf.write_cells(data_dir), ["row_key"])


def test_counts_sum_to_well_formed_rows(spark, sf001):
    counts = counting.count_messages(spark, sf001)
    assert counts.groupBy().sum("pv").first()[0] == len(bf.messages(sf001))


def test_top_messages_per_batch(spark, sf001):
    counts = bf.count_messages(sf001)
    per_batch = {}
    for b, m, n in counts:
        per_batch.setdefault(b, []).append((m, n))
    expected = []
    for b, items in per_batch.items():
        items.sort(key=lambda x: (-x[1], x[0].encode("utf-8")))
        expected += [(b, i + 1, m, n) for i, (m, n) in enumerate(items[:10])]
    same(counting.top_messages_per_batch(spark, sf001), expected)


def test_top_current_messages(spark, sf001):
    view = bf.cell_view(bf.count_messages(sf001))
    items = sorted(view.items(), key=lambda kv: (-kv[1][0], -kv[1][1], kv[0].encode("utf-8")))[:100]
    expected = [(i + 1, m, n, b) for i, (m, (n, b)) in enumerate(items)]
    same(counting.top_current_messages(spark, sf001), expected)


def test_current_view_by_batch(spark, sf001):
    counts = bf.count_messages(sf001)
    batches = sorted({b for b, _, _ in counts})
    expected = []
    view = {}
    for b in batches:
        here = {m: n for bb, m, n in counts if bb == b}
        new = sum(1 for m in here if m not in view)
        view.update(here)
        expected.append((b, len(view), sum(view.values()), len(here), new))
    same(counting.current_view_by_batch(spark, sf001), expected)


def test_heavy_hitters(spark, sf001):
    msgs = [m for _, m in bf.messages(sf001)]
    total = len(msgs)
    counts = {}
    for m in msgs:
        counts[m] = counts.get(m, 0) + 1
    got = {r.message: r.est_count for r in counting.approx_heavy_hitters(spark, sf001).collect()}
    for m, n in counts.items():
        if n > 0.005 * total:
            assert m in got
        if n < 0.004 * total:
            assert m not in got
    for m, est in got.items():
        assert abs(est - counts[m]) <= 0.001 * total


def test_sketches_saved_apart_answer_together(spark, scratch):
    """A third of all rows is one message, and nearly all others differ."""
    rows = spark.range(60_000).selectExpr(
        "id % 7 as hour", "case when id % 3 = 0 then 'a' when id % 100 = 1 then 'b' else cast(id as string) end as message"
    )
    counting_ops.message_sketches(rows, "hour").write.parquet(f"{scratch}/sketches")
    saved = spark.read.parquet(f"{scratch}/sketches")
    for hours in ("true", "hour < 3"):
        counts = collections.Counter(r.message for r in rows.where(hours).collect())
        got = counting_ops.heavy_hitters(saved.where(hours)).collect()
        assert {r.message for r in got} == {"a", "b"}
        assert all(0 <= r.est_count - counts[r.message] <= 0.001 * counts.total() for r in got)
    assert counting_ops.heavy_hitters(saved.where("false")).collect() == []
    assert counting_ops.heavy_hitters(counting_ops.message_sketches(rows.where("false"))).collect() == []


def test_approx_distinct(spark, sf001):
    exact = {}
    for r in bf.log(sf001):
        if r["topic"] in ("web.access", "search.query"):
            _, body, reason = bf.decode(r["value"])
            if reason is None:
                exact.setdefault((r["batch_id"], r["topic"]), []).append(body)
    got = counting.approx_distinct_messages_per_batch(spark, sf001).collect()
    assert len(got) == len(exact)
    for row in got:
        bodies = exact[(row.batch_id, row.topic)]
        assert row.n_rows == len(bodies)
        d = len(set(bodies))
        assert abs(row.approx_distinct - d) <= (1 if d < 20 else 0.05 * d)


@pytest.mark.parametrize("data_dir", dirs())
def test_invalid_log_records(spark, data_dir):
    from logweir.plans import log_health

    same(log_health.invalid_log_records(spark, data_dir), bf.invalid_log_records(data_dir))


@pytest.mark.parametrize("data_dir", dirs())
def test_merge_cells_into_store(spark, data_dir):
    same(counting.merge_cells_into_store(spark, data_dir), bf.merge_cells(data_dir), ["row_key"])


@pytest.mark.parametrize("data_dir", dirs())
def test_quarantine_summary(spark, data_dir):
    from logweir.plans import monitoring

    same(monitoring.quarantine_summary(spark, data_dir), bf.quarantine_summary(data_dir))


@pytest.mark.parametrize("data_dir", dirs())
def test_valid_log_records(spark, data_dir):
    from logweir.plans import log_health

    same(log_health.valid_log_records(spark, data_dir), bf.valid_log_records(data_dir))
