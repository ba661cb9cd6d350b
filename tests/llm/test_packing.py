"""Packing against best fit one piece at a time, and the layout of sequences."""

import os
import random
import zlib

import numpy as np
import pytest

from logweir.llm.packing import best_fit_decreasing, pack_documents


def one_by_one(lengths, capacity):
    """The room left in each sequence if every piece is placed alone."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - n)
    return sorted(rooms)


@pytest.mark.parametrize("seed", range(30))
def test_runs_fill_sequences_like_single_pieces(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 2, 7, 50, 97])
    lengths = [rng.randint(1, rng.choice([capacity, max(1, capacity // 5)])) for _ in range(rng.randint(0, 300))]
    counts = np.bincount(lengths, minlength=capacity + 1)
    filled = {}
    for p in best_fit_decreasing(counts, capacity):
        for i in range(p.count):
            sequence = p.sequence + i // p.per_sequence
            assert filled.get(sequence, 0) == p.offset + i % p.per_sequence * p.length
            filled[sequence] = filled.get(sequence, 0) + p.length
    assert sorted(capacity - n for n in filled.values()) == one_by_one(lengths, capacity)
    assert sorted(filled) == list(range(len(filled)))


def test_documents_become_gapless_sequences(rows):
    from tokenizers import Tokenizer

    rng = random.Random(5)
    words = ["The", "loweischaft,", "it's", "99", "...", "É", "éa.", "<|endoftext|>", "A b", "x" * 90, "word.", "́a", "YENİ,", "ज\u095c,"]
    texts = [None, "", " \n", " ".join(rng.choice(words) for _ in range(900))]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    data = [(i, t, 0) for i, t in enumerate(texts)] + [(3, texts[3], 0), (None, "no key", 0)]
    got = pack_documents(rows(data, "doc_id long, text string, offset int"), "doc_id", 128, 1).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = []
    for i, text, _ in data:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = [ids[at : at + 128] for at in range(0, len(ids), 128)]
        expected += [(i or -1, n, n * 128, len(p), zlib.crc32(np.array(p, "<u4").tobytes())) for n, p in enumerate(pieces)]
    assert sorted((r.doc_id or -1, r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(expected)
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 128
    assert len(ends) == len(one_by_one([r.length for r in got], 128))


def test_nothing_to_pack(rows):
    assert pack_documents(rows([], "doc_id long, text string"), "doc_id", 16, 1).collect() == []
