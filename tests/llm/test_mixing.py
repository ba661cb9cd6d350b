"""Weights, budgets and evenness of the source mix, on invented documents."""

import math
from collections import Counter, defaultdict

from logweir.llm.mixing import mix_sources, temperature

SCHEMA = "doc_id long, text string, source string, pass int, _source int"


def documents():
    sizes = {"web": 1200, "books": 300, "code": 150, None: 60, "empty": 2}
    data = [(s, i) for s, n in sizes.items() for i in range(n)]
    return [(k, f"word{i} " * (1 + i % 7) if s != "empty" else None, s, 9, 9) for k, (s, i) in enumerate(data)]


def test_passes_follow_the_repetition_limit(rows):
    docs = documents()
    mix = mix_sources(rows(docs, SCHEMA), ["doc_id", "source", "pass"], max_passes=3.0, mix_blocks=8).collect()
    total, mixed = Counter(), Counter()
    for _, text, source, *_ in docs:
        total[source] += len((text or "").split())
    for r in mix:
        mixed[r.source] += r.n_tokens
    assert {r.doc_id for r in mix} == {d[0] for d in docs}
    assert mixed["web"] == total["web"]
    assert 2.7 < mixed[None] / total[None] <= 3.0
    assert mixed["web"] / total["web"] < mixed["books"] / total["books"] < mixed["code"] / total["code"] <= 3.0
    for source in ("web", "books"):
        blocks = Counter()
        for r in mix:
            blocks[r.mix_block] += r.n_tokens * (r.source == source)
        assert len(blocks) == 8 and max(blocks.values()) < 1.6 * min(blocks.values())
    passes = defaultdict(list)
    for r in mix:
        passes[r.doc_id].append(r["pass"])
    assert all(sorted(p) == list(range(len(p))) for p in passes.values())


def test_budget_is_kept(rows):
    mix = mix_sources(rows(documents(), SCHEMA), ["doc_id", "source"], max_passes=None, budget_tokens=2000).collect()
    assert 1500 < sum(r.n_tokens for r in mix) <= 2000


def test_exponent_meets_entropy(rows):
    tokens = rows([("a", 1000), ("b", 100), ("c", 10), ("d", 0)], "source string, tokens long")
    exponent = temperature(tokens, None, 0.8)
    weights = [n**exponent for n in (1000, 100, 10)]
    shares = [w / sum(weights) for w in weights]
    assert abs(-sum(s * math.log(s) for s in shares) - 0.8) < 1e-4
    assert temperature(tokens, None, 9.0) == 0
    assert temperature(tokens, None, 0.01) == 1


def test_empty_mix(rows):
    assert mix_sources(rows([], SCHEMA), ["doc_id"]).collect() == []
