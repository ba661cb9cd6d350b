"""Token counts against the tokenizer itself."""

import os
import random

import pytest
from tokenizers import Tokenizer

from logweir.llm.token_counts import with_token_counts

LETTERS = "aAbZzé'sİŞßΣς जड़ ़中文日 ́ ̈0١²½,.!?-<|>ﬁǅ’“😀\x00\x1c\x85　﻿​\t\n"


def path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts_equal_the_tokenizers(rows):
    draw = random.Random(3)
    texts = ["".join(draw.choice(LETTERS) for _ in range(draw.randint(0, 40))) for _ in range(2000)]
    texts += ["it's WE'LL don't", "a<|endoftext|>b <|startoftext|>", "<|ENDOFTEXT|>", "x" * 5000, "word " * 30000, "a 　 b　c", "same", "same"]
    texts += ["", " \n ", None]
    found = with_token_counts(rows([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, n_bytes string")).collect()
    exact = Tokenizer.from_file(path())
    assert len(found) == len(texts) and {r.n_bytes for r in found} == {"kept"}
    for r in found:
        assert r.n_tokens == len(exact.encode(texts[r.doc_id] or "", add_special_tokens=False).ids), repr(r.text)


def test_no_rows_and_a_tokenizer_that_keeps_white_space(rows):
    assert with_token_counts(rows([], "text string")).collect() == []
    with pytest.raises(Exception, match="keeps white space"):
        with_token_counts(rows([("a b",)], "text string"), tokenizer=path("byte_bpe_50k.json")).collect()
