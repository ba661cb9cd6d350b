"""The trie against one built turn by turn. All conversations are made up for the test."""

import hashlib
import random

import pytest

from logweir.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, parent string"


def brute_force(turns, members):
    talks = {c: [] for c in members} | {c: [] for c, *_ in turns if c is not None}
    for c, turn, role, text in turns:
        if c is not None:
            talks[c].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(talk)) for c, talk in talks.items()}
    paths = {t[:d] for t in talks.values() for d in range(len(t) + 1)}
    having = {p: sorted(c for c, t in talks.items() if t[: len(p)] == p) for p in paths}
    expected = []
    for p in paths:
        below = [q for q in paths if q[: len(p)] == p]
        leaves = [q for q in below if not any(len(r) == len(q) + 1 and r[:-1] == q for r in below)]
        ends = ",".join(str(c) for c in having[p] if talks[c] == p)
        saved = sum((len(having[q]) - 1) * len(q[-1][1].encode()) for q in below if q)
        children = sum(len(q) == len(p) + 1 for q in below)
        parent = having[p[:-1]][0] if p else None
        expected.append((having[p][0], len(p), parent, len(having[p]), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(expected, key=str)


def trie(rows, turns, members=None, **settings):
    members = rows([(c,) for c in members], "conv_id long") if members else None
    return sorted(map(tuple, prefix_trie(rows([(*t, 0, "") for t in turns], SCHEMA), members=members, **settings).collect()), key=str)


@pytest.mark.parametrize("shard_rows", [7, 40, 1000])
def test_equals_brute_force(rows, shard_rows):
    draw = random.Random(shard_rows)
    turns = [(c, n, draw.choice(["user", None]), draw.choice(["a", "bb", "é"])) for c in range(120) for n in range(draw.randint(0, 6))]
    turns += [(c, n, "user", "same") for c in range(200, 260) for n in range(3)]  # copies over several shards
    turns += [(c, n, "user", "long") for c in (300, 301, 302) for n in range(70 + c % 3)] + [(303, None, "user", "long"), (303, 0, "", None)]
    members = [*range(0, 130), 400]
    draw.shuffle(turns)
    assert trie(rows, turns, members, shard_rows=shard_rows) == brute_force(turns, members)


def test_few_or_no_conversations(rows):
    assert trie(rows, []) == []
    assert trie(rows, [(None, 1, "user", "x")]) == []
    for turns, members in (([], [3, 4]), ([(1, 0, None, None)], []), ([(1, 0, "user", "x"), (1, 0, "user", "x")], [])):
        assert trie(rows, turns, members) == brute_force(turns, members)
