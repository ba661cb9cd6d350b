"""Shared passages against brute force, on invented texts over few words."""

import random

import pytest

from logweir.llm import passages
from logweir.llm.passages import repeated_suffixes, without_shared_passages


def by_hand(data, window):
    first = {}
    texts = [(i, (t or "").split()) for i, t in data]
    for i, words in texts:
        for at in range(len(words) - window + 1):
            if i is not None:
                key = tuple(words[at : at + window])
                first[key] = min(first.get(key, i), i)
    out = []
    for i, words in texts:
        gone = set()
        for at in range(len(words) - window + 1):
            if i is not None and first[tuple(words[at : at + window])] < i:
                gone.update(range(at, at + window))
        out.append((i, len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone)))
    return out


@pytest.mark.parametrize("largest_subtree", [1000, 2])
@pytest.mark.parametrize("window", [50, 12, 3])
def test_removed_words_match_brute_force(rows, monkeypatch, window, largest_subtree):
    """With a small limit, nearly every prefix is lengthened to the whole window."""
    monkeypatch.setattr(passages, "SUBTREE_CONTEXTS", largest_subtree)
    rng = random.Random(window)
    vocabulary = [f"w{i}" for i in range(300)] + ["é", "漢"]
    passage = [[rng.choice(vocabulary) for _ in range(rng.randint(window - 1, 3 * window))] for _ in range(6)]
    data = []
    for i in range(60):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += [rng.choice(vocabulary) for _ in range(rng.randint(0, 40))]
            begin = rng.randint(0, 5)
            words += passage[rng.randrange(6)][begin:] if rng.random() < 0.8 else ["same"] * rng.randint(1, 80)
        data.append((i, rng.choice([" ", "\n"]).join(words)))
    data += [(99, data[7][1]), (98, data[7][1]), (7, data[7][1]), (97, None), (96, ""), (None, data[7][1])]
    schema = "doc_id long, text string, doc int, digest int, prefix int"
    got = without_shared_passages(rows([(i, t, 1, 2, 3) for i, t in data], schema), window_words=window).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in got), key=repr) == sorted(by_hand(data, window), key=repr)


def test_nodes_of_a_subtree():
    contexts = [(5, 2, list("abcd")), (3, 1, list("abc")), (5, 1, list("bcd")), (4, 1, list("bcx"))]
    assert sorted(repeated_suffixes(contexts, 3)) == [(0, 0)]
    assert sorted(repeated_suffixes(contexts, 2)) == [(0, 0), (0, 1), (2, 0)]


def test_no_documents(rows):
    assert without_shared_passages(rows([], "doc_id long, text string")).collect() == []
