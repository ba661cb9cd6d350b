"""Exact and near duplicates against brute force, on invented texts."""

import hashlib
import random
import re

import pytest
import xxhash

from logweir.llm.components import connected_components
from logweir.llm.exact_dedup import exact_groups
from logweir.llm.simhash import fingerprint, linked_fingerprints, near_duplicates

DOCS = "doc_id long, text string, kept string, fingerprint int, depth int"


def odd_texts(seed):
    """Invented texts: copies, white space only, empty, null, long, repeated rows and keys."""
    rng = random.Random(seed)
    words = ["a", "bb", "ccc", "é", "漢字", "😀", "D"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 30))) for _ in range(25)]
    texts += [t.replace(" ", rng.choice(["  ", "\n", ""])) for t in texts[:12]] + [None, "", " \t\n\x0b\x0c\r", " "]
    texts += ["ab" * 400, "ab" * 399 + "a", "ab" * 399 + "ac", "a b" * 400, "ab" * 400]
    data = [(i, t) for i, t in enumerate(texts)]
    rng.shuffle(data)
    return data + data[:4] + [(data[5][0], "another text under the same key"), (None, texts[0]), (None, None)]


@pytest.mark.parametrize("block_chars", [3, 4096])
def test_exact_groups_match_brute_force(rows, block_chars):
    data = odd_texts(1)
    got = exact_groups(rows([(i, t, "x", 1, 2) for i, t in data], DOCS), "doc_id", block_chars=block_chars).collect()
    groups = {}
    for i, t in data:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is None, i or 0, i))
    expected = [
        (m[3], min(members)[3], len(members), hashlib.sha256(text.encode()).hexdigest())
        for text, members in groups.items()
        for m in members
    ]
    assert sorted(((r.doc_id, r.keep_key, r.group_size, r.text_sha256) for r in got), key=repr) == sorted(expected, key=repr)
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_key for r in got if r.kept)


def test_exact_groups_of_nothing(rows):
    assert exact_groups(rows([], DOCS), "doc_id").collect() == []


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint():
    for _, text in odd_texts(2):
        assert fingerprint(text and text.encode(), 3) % (1 << 64) == slow_fingerprint(text)


def components(prints, max_bits):
    """By brute force, the smallest key that each row reaches."""
    group = list(range(len(prints)))
    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= max_bits and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((k for (k, _), h in zip(prints, group) if h == g and k is not None), default=None) for g in set(group)}
    return [smallest[g] for g in group]


def test_near_duplicates_match_brute_force(rows):
    data = odd_texts(3)
    long = [f"w{i}" for i in range(400)]
    data += [(100 + i, " ".join([*long[:i], "new", *long[i + 1 :]])) for i in range(0, 400, 20)]
    got = near_duplicates(rows([(i, t, "x", 1, 2) for i, t in data], DOCS), "doc_id", 3, 2).collect()
    prints = [(i, slow_fingerprint(t)) for i, t in data]
    expected = [(i, f, c) for (i, f), c in zip(prints, components(prints, 2), strict=True)]
    assert sorted(((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got), key=repr) == sorted(expected, key=repr)
    assert near_duplicates(rows([], DOCS), "doc_id", 3, 2).collect() == []


@pytest.mark.parametrize(("max_bits", "segments"), [(1, 3), (2, 5), (2, 9)])
def test_links_connect_what_is_near(rows, max_bits, segments):
    """Crowded buckets (flips of few bits) and random fingerprints give the components of all near pairs."""
    rng = random.Random(segments)
    centre = rng.getrandbits(64)
    values = {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(60)}
    values |= {v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3))) for v in [rng.getrandbits(64) for _ in range(40)] for _ in range(3)}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    edges = linked_fingerprints(rows(signed, "fingerprint long"), max_bits, segments)
    assert all(((r.a ^ r.b) % (1 << 64)).bit_count() <= max_bits for r in edges.collect())
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    prints = [(v, v % (1 << 64)) for (v,) in signed]
    assert [roots.get(v, v) for v, _ in prints] == components(prints, max_bits)


def test_components_of_a_long_path_and_a_star(rows):
    path = [(i, i + 1) for i in range(40)] + [(41, 41)]
    star = [(100, i) for i in range(101, 160)]
    random.Random(0).shuffle(path)
    roots = {r.node: r.root for r in connected_components(rows(path + star + star[:3], "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
