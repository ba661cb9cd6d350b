"""Toxicity by compression distance: text that a dictionary of toxic text shortens more than one of ordinary text."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.staging import slices, utf8
from logweir.session import ship_package

# Labelled documents of each class that the classifier is fitted on, and the longest that may be among them.
FIT_DOCUMENTS, FIT_MAX_CHARS = 4000, 20_000
WINDOW_WORDS = 16
# Windows with the largest gains that are cut into words, and words whose gains make up a document's distance.
TOP_WINDOWS, TOP_WORDS = 8, 4
TOXIC_BYTES, COMMON_BYTES = 2000, 11_000
# Put around each window and at the end of both dictionaries: zstandard stores what it can't shorten as it
# is, and seeks no match in the last bytes.
BEFORE, AFTER = b"zqxjkvzqwxkjqvzxwqjk ", b" vkzqjwxqkz"
PUNCTUATION = b".,;:!?\"'()"


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        window_log=16, hash_log=15, chain_log=14, search_log=4, min_match=4, target_length=32,
        strategy=zstandard.STRATEGY_LAZY, write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _segments(text: bytes) -> set[bytes]:
    """Words and beginnings of words: what may go into a dictionary."""
    words = {w.strip(PUNCTUATION) for w in set(text.lower().split())}
    whole = {b" " + w + b" " for w in words if len(w) > 2}
    return whole.union(b" " + w[:n] for w in words for n in range(3, min(len(w), 9) + 1))


def _toxic_content(toxic: Sequence[bytes], ordinary: Sequence[bytes]) -> bytes:
    """Segments that cover the toxic texts and are rare in ordinary ones, the best last.

    As in zstandard's own trainer, the next segment is the one that covers most of
    what is not covered yet; a text counts half as much each time it is covered.
    """
    found = defaultdict(list)
    for i, text in enumerate(toxic):
        for segment in _segments(text):
            found[segment].append(i)
    least = max(3, len(toxic) // 500)
    found = {s: np.array(texts) for s, texts in found.items() if len(texts) >= least}
    usual = Counter(s for text in ordinary for s in _segments(text) if s in found)
    odds = 20 * len(toxic) / max(1, len(ordinary))
    found = {s: texts for s, texts in found.items() if len(texts) > odds * (usual[s] + 1)}
    left, chosen, size = np.ones(len(toxic)), [], 0
    while found and size < TOXIC_BYTES:
        gains = {s: left[texts].sum() * (1 - usual[s] / len(texts)) for s, texts in found.items()}
        best = max(found, key=lambda s: (gains[s], len(s), s))
        if gains[best] < max(least, len(toxic) / 200):
            break
        left[found[best]] /= 2
        found = {s: texts for s, texts in found.items() if not (s.startswith(best.strip(), 1) or best.startswith(s.strip(), 1))}
        chosen.append(best)
        size += len(best)
    return b"".join(reversed(chosen))


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries of one size, and the calibrated score of each distance from 0."""

    toxic: bytes
    ordinary: bytes
    scores: tuple[float, ...]

    def distances(self, texts: Iterable[bytes]) -> Iterator[int]:
        """For each text, how many bytes the toxic dictionary saves over the ordinary one on its most telling words.

        Windows of some words are compared over the whole text first; those with the
        largest gains are compared again word by word.
        """
        toxic, ordinary = _compressor(self.toxic), _compressor(self.ordinary)

        def gains(windows: list[bytes]) -> list[tuple[int, bytes]]:
            if not windows:
                return []
            framed = [BEFORE + w + AFTER for w in windows]
            sizes = zip(ordinary.multi_compress_to_buffer(framed), toxic.multi_compress_to_buffer(framed), windows)
            return [(len(o) - len(t), w) for o, t, w in sizes]

        for text in texts:
            words, best = text.lower().split(), []
            for begin in range(0, len(words), WINDOW_WORDS << 12):
                part = words[begin : begin + (WINDOW_WORDS << 12)]
                windows = [b" ".join(part[i : i + WINDOW_WORDS]) for i in range(0, len(part), WINDOW_WORDS)]
                best = sorted([*best, *gains(windows)])[-TOP_WINDOWS:]
            telling = sorted(gain for gain, _ in gains([w for gain, window in best if gain > 0 for w in window.split()]))
            yield max(0, sum(telling[-TOP_WORDS:]))

    def score(self, distance: int) -> float:
        return self.scores[min(distance, len(self.scores) - 1)]


def _calibrated(toxic: Sequence[int], ordinary: Sequence[int], toxic_share: float) -> tuple[float, ...]:
    """The share of toxic texts at each distance, made to rise with it by pooling neighbours that fall."""
    n = max([0, *toxic, *ordinary]) + 1
    weights = np.array([np.bincount(ordinary, minlength=n), np.bincount(toxic, minlength=n)], float).T
    weights = weights / np.maximum(weights.sum(0), 1) * [1 - toxic_share, toxic_share]
    smooth = 1e-4
    pools: list[list[float]] = []
    for ordinary_weight, toxic_weight in weights:
        pools.append([ordinary_weight + smooth * (1 - toxic_share), toxic_weight + smooth * toxic_share, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return tuple(t / (o + t) for o, t, size in pools for _ in range(int(size)))


def fit(toxic: Sequence[bytes], ordinary: Sequence[bytes], toxic_share: float) -> ToxicityModel:
    """Trains both dictionaries on two thirds of the texts and calibrates scores on the rest.

    Both dictionaries share the frequent words of ordinary text, so that only what
    sets toxic text apart changes a window's length.
    """
    if not toxic or not ordinary:
        return ToxicityModel(BEFORE, BEFORE, (toxic_share if toxic or ordinary else 0.0,))
    t, o = math.ceil(len(toxic) * 2 / 3), math.ceil(len(ordinary) * 2 / 3)
    special = _toxic_content(toxic[:t], ordinary[:o])
    usual = Counter(w for text in ordinary[:o] for w in text.lower().split() if len(w) > 2)
    common = b" ".join(w for w, _ in sorted(usual.items(), key=lambda x: (-x[1], x[0]))[:COMMON_BYTES])[:COMMON_BYTES]
    shared = common + AFTER + BEFORE
    model = ToxicityModel(special + shared, b" " * len(special) + shared, (0.0,))
    held = [list(model.distances(texts)) for texts in (toxic[t:] or toxic, ordinary[o:] or ordinary)]
    return ToxicityModel(model.toxic, model.ordinary, _calibrated(*held, toxic_share))


def fit_on(docs: DataFrame, labels: DataFrame, key: str, usable: Column) -> ToxicityModel:
    """Fits on labelled documents of ``docs`` where ``usable`` (over ``key``) holds.

    ``labels`` has ``key`` and ``toxic`` (0 or 1; other values are left out). At most
    ``FIT_DOCUMENTS`` of each class take part, chosen by a hash of the key, none with
    over ``FIT_MAX_CHARS`` code points; the share of toxic labels is that of all
    usable ones.
    """
    known = labels.select(F.col(key).cast("bigint").alias(key), F.col("toxic").cast("int")).where(usable)
    known = known.where(f"toxic in (0, 1) and {key} is not null")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    texts: list[list[bytes]] = []
    for label in (1, 0):
        chosen = known.where(F.col("toxic") == label).orderBy(F.xxhash64(key), key).limit(FIT_DOCUMENTS)
        rows = (
            docs.select(F.col(key).cast("bigint").alias(key), F.col("text").cast("string"))
            .where(F.char_length("text") <= FIT_MAX_CHARS)
            .join(F.broadcast(chosen), key, "left_semi")
            .orderBy(F.xxhash64(key), key, "text")
            .limit(FIT_DOCUMENTS)
            .select("text")
            .toLocalIterator()
        )
        texts.append([r["text"].encode() for r in rows])
    return fit(*texts, counts.get(1, 0) / max(1, sum(counts.values())))


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 in ``column``: the estimated chance that a person marks the text as toxic.

    Every window of the whole text is compressed with both dictionaries. A null or
    empty text has no windows and gets the score of distance 0. The score takes the
    place of a column that has its name already.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts):  # type: ignore[no-untyped-def]
        import pandas as pd

        found = model.distances((t or "").encode("utf-8", "surrogatepass") for t in texts)
        return pd.Series([model.score(d) for d in found], dtype="float64")

    return docs.withColumn(column, score(F.col("text").cast("string")))
