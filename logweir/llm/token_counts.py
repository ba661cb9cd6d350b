"""Token counts of texts, mostly without running the tokenizer's merges."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.staging import slices, utf8
from logweir.session import ship_package

# Different words after which a worker forgets their counts, and the longest it remembers, in bytes.
WORDS_KEPT, WORD_BYTES = 500_000, 64


def whole_tokens(tokenizer) -> frozenset[str]:  # type: ignore[no-untyped-def]
    """The pre-tokens that the tokenizer turns into one token.

    An entry of the vocabulary is no proof: merges may never lead to it. So each
    entry that can be a whole pre-token is tokenised alone, once, before any text.
    """
    suffix = tokenizer.model.end_of_word_suffix or ""
    entries = (entry.removesuffix(suffix) for entry in tokenizer.get_vocab(with_added_tokens=False) if entry.endswith(suffix))
    return frozenset(entry for entry in entries if entry and len(tokenizer.model.tokenize(entry)) == 1)


class TokenCounter:
    """Counts tokens word by word, words being what white space parts."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if len(self._encoded("a \n a")) != 2 * len(self._encoded("a")):
            raise ValueError(f"{path} keeps white space, so words can't be counted apart")
        self.whole = whole_tokens(self.tokenizer)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.odd = re.compile("|".join([r"[^\S ]", *special]))  # white space inside words, and special strings
        self.known: dict[bytes, int] = {}

    def _encoded(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, words: list[bytes]) -> None:
        """Counts new words: the pre-tokens that are whole tokens as one each, the rest by their merges."""
        texts = [word.decode() for word in words]
        joined = " ".join(texts)
        normal = self.tokenizer.normalizer.normalize_str(joined) if self.tokenizer.normalizer else joined
        ends, end = [], -1
        for word in normal.split(" "):
            end += len(word) + 1
            ends.append(end)
        if len(ends) != len(words) or self.odd.search(joined):  # rare, so left to the tokenizer
            self.known.update((word, len(self._encoded(text))) for word, text in zip(words, texts, strict=True))
            return
        counts, at = [0] * len(words), 0
        for part, (begin, _) in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal):
            while begin >= ends[at]:
                at += 1
            counts[at] += 1 if part in self.whole else len(self.tokenizer.model.tokenize(part))
        self.known.update(zip(words, counts, strict=True))

    def counts(self, texts: list[bytes]) -> list[int]:
        """The number of tokens of each text in UTF-8."""
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        split = [text.split() for text in texts]
        new = list(set().union(*split).difference(self.known))
        for begin in range(0, len(new), 1000):
            self._learn(new[begin : begin + 1000])
        found = [sum(map(self.known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > WORD_BYTES:
                del self.known[word]
        return found


@lru_cache(1)
def _counter(path: str) -> TokenCounter:
    """One counter per Python worker, kept from task to task."""
    return TokenCounter(path)


def token_count(text: Column, tokenizer: str | None = None) -> Column:
    """The number of tokens of a text, as the ``tokenizers`` library gives it, without added special tokens.

    ``tokenizer`` is a file of that library that is on every machine; by default
    ``word_bpe_49k.json`` in the folder that the environment variable TOKENIZER_DIR
    names. It must drop white space; others raise an error. A null text counts 0, as
    an empty one does. Special strings inside a text are one token each.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(path)
        for texts in batches:
            parts = slices([pa.RecordBatch.from_arrays([texts], ["text"])])
            counted = [n for part in parts for n in counter.counts([t or b"" for t in utf8(part.column(0))])]
            yield pa.array(counted, pa.int64())

    return count(text.cast("string"))


def with_token_counts(docs: DataFrame, column: str = "n_tokens", tokenizer: str | None = None) -> DataFrame:
    """``docs`` with the number of tokens of ``text`` in ``column``, which takes the place of one with that name.

    See ``token_count``. All other columns, and rows that are equal, stay as they are.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn(column, token_count(F.col("text"), tokenizer))
