"""Best-fit packing of tokenised documents into training sequences of one length."""

from __future__ import annotations

import itertools
import os
import string
import unicodedata
import zlib
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logweir.llm.staging import slices, staged, utf8
from logweir.session import ship_package

TOKEN = "<u4"
# Signs that are tokenised apart from letters before them.
SIGNS = string.punctuation.replace("'", "")
# Different words after which a worker forgets their token ids and starts anew.
WORDS_KEPT, SEEN_SLOTS = 600_000, 1 << 24


class Placement(NamedTuple):
    """``count`` pieces of one ``length``, from number ``rank`` among their equals on:
    ``per_sequence`` go side by side from ``offset`` in each sequence from ``sequence`` on."""

    length: int
    rank: int
    count: int
    per_sequence: int
    sequence: int
    offset: int


class _Capacities:
    """A segment tree over remaining capacities that tells which of them have open sequences."""

    def __init__(self, largest: int):
        self.leaves = 1 << largest.bit_length()
        self.open = [False] * (2 * self.leaves)

    def mark(self, capacity: int, is_open: bool) -> None:
        i = capacity + self.leaves
        self.open[i] = is_open
        while i > 1:
            i //= 2
            self.open[i] = self.open[2 * i] or self.open[2 * i + 1]

    def tightest(self, least: int) -> int | None:
        """The smallest capacity of an open sequence that is at least ``least``."""
        i = least + self.leaves
        while not self.open[i]:
            while i & 1:  # a right child: what follows is right of the parent
                i //= 2
            if i == 0:
                return None
            i += 1
        while i < self.leaves:
            i = 2 * i if self.open[2 * i] else 2 * i + 1
        return i - self.leaves


def best_fit_decreasing(counts: Sequence[int], capacity: int) -> list[Placement]:
    """Packs ``counts[n]`` pieces of each length ``n`` up to ``capacity`` by best fit decreasing.

    Pieces go from long to short, each into the open sequence with the least room
    that still takes it, found in a segment tree over capacities. Equal pieces and
    equally filled sequences are interchangeable, so they are placed in runs: the
    work depends on the number of lengths, not of pieces, and the sequences are
    filled as if each piece had been placed alone.
    """
    capacities = _Capacities(capacity)
    runs: dict[int, deque[tuple[int, int]]] = defaultdict(deque)  # by room left: first sequence, number of sequences
    placements, sequences = [], 0

    def add(room: int, first: int, n: int) -> None:
        if n and room:
            runs[room].append((first, n))
            capacities.mark(room, True)

    for length in range(capacity, 0, -1):
        rank, left = 0, int(counts[length])
        while left:
            room = capacities.tightest(length)
            if room is None:
                room = capacity
                first, n = sequences, -(-left // (capacity // length))
                sequences += n
            else:
                first, n = runs[room].popleft()
                if not runs[room]:
                    capacities.mark(room, False)
            each = room // length
            placed = min(left, n * each)
            placements.append(Placement(length, rank, placed, each, first, capacity - room))
            full, rest = divmod(placed, each)
            add(room - each * length, first, full)
            add(room - rest * length, first + full, int(rest > 0))
            used = full + (rest > 0)
            add(room, first + used, n - used)
            rank += placed
            left -= placed
    return placements


class _Words:
    """Token ids, as bytes, of words in UTF-8. Words are tokenised alone, and most are seen again."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.seen = bytearray(SEEN_SLOTS)  # by hash: whether a word has come up before

    def _learn(self, words: list[str]) -> None:
        """Tokenises words of letters in one text; one by one where the tokenizer splits them in another way."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(found.ids, TOKEN)
        begins = np.flatnonzero(np.diff(np.array(found.word_ids, np.int64), prepend=-1))
        if len(begins) == len(words):
            parts = [ids[i:j].tobytes() for i, j in zip(begins.tolist(), [*begins[1:].tolist(), len(ids)], strict=True)]
        else:
            parts = [np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, TOKEN).tobytes() for w in words]
        self.known.update(zip(map(str.encode, words), parts, strict=True))

    def ids_of(self, texts: list[list[bytes]], kept: int = WORDS_KEPT) -> list[bytes]:
        """The ids of each text, given as its words.

        A word is remembered from the second call on that has it, since most new
        words never come back.
        """
        if len(self.known) > kept:
            self.known.clear()
        known, before = self.known, len(self.known)
        # Letters and the signs after them, and letters in either case, have the same tokens apart as together.
        letters, parts = set(), {}
        for word in set().union(*texts).difference(known):
            text = word.decode()
            stem = text.rstrip(SIGNS)
            # Normal form or lower case may end a word in a mark, which the tokenizer joins with the signs.
            if stem.isalpha() and (stem.isascii() or unicodedata.normalize("NFC", stem).lower().isalpha()):
                plain = stem[0].lower() + stem[1:] if "A" <= stem[0] <= "Z" else stem
                parts[word] = plain.encode(), text[len(stem) :]
                if parts[word][0] not in known:
                    letters.add(plain)
            else:
                known[word] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, TOKEN).tobytes()
        new = list(letters)
        for begin in range(0, len(new), 500):
            self._learn(new[begin : begin + 500])
        for word, (stem, signs) in parts.items():
            if signs and (last := signs.encode()) not in known:
                known[last] = np.array(self.tokenizer.encode(signs, add_special_tokens=False).ids, TOKEN).tobytes()
            known[word] = known[stem] + (known[last] if signs else b"")
        ids = [b"".join(map(known.__getitem__, words)) for words in texts]
        for word in list(itertools.islice(reversed(known), len(known) - before)):
            slot = hash(word) % SEEN_SLOTS
            if not self.seen[slot]:
                self.seen[slot] = 1
                del known[word]
        return ids


@lru_cache(1)
def _words(path: str) -> _Words:
    """One vocabulary per Python worker, kept from task to task."""
    return _Words(path)


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int, with_ids: bool, kept: int) -> Iterator[pa.RecordBatch]:
    words, end, task = _words(tokenizer), np.array([end_id], TOKEN).tobytes(), TaskContext.get().partitionId()
    seen, width = [0] * (capacity + 1), capacity * len(np.zeros(1, TOKEN).tobytes())
    for part in slices(batches):
        out, cuts = [], []
        texts = [(text or b"").split() for text in utf8(part.column(1))]
        for key, ids in zip(part.column(0).to_pylist(), words.ids_of(texts, kept), strict=True):
            ids += end
            for piece, begin in enumerate(range(0, len(ids), width)):
                cut = ids[begin : begin + width]
                n = len(cut) * capacity // width
                out.append((key, piece, piece * capacity, n, zlib.crc32(cut), task, seen[n]))
                seen[n] += 1
                if with_ids:
                    cuts.append(cut)
        columns = [pa.array(c) if i else pa.array(c, pa.int64()) for i, c in enumerate(zip(*out, strict=True))]
        if with_ids:
            ends = np.cumsum([0, *(row[3] for row in out)], dtype=np.int32)
            columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(cuts), "<i4")))
        yield pa.RecordBatch.from_arrays(columns, PIECE_NAMES[: len(columns)])


PIECE_NAMES = ["key", "piece", "start", "length", "ids_crc32", "task", "rank_in_task", "ids"]
PIECE_SCHEMA = "key bigint, piece bigint, start bigint, length bigint, ids_crc32 bigint, task bigint, rank_in_task bigint"


def _placed(batches: Iterator[pa.RecordBatch], plan: np.ndarray) -> Iterator[pa.RecordBatch]:
    begins = plan[:, 0] << 48 | plan[:, 1]  # sorted by length and rank
    for batch in batches:
        length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "rank"))
        run = plan[np.searchsorted(begins, length << 48 | rank, "right") - 1]
        nth = rank - run[:, 1]
        columns = [*batch.columns[:-1], pa.array(run[:, 4] + nth // run[:, 3]), pa.array(run[:, 5] + nth % run[:, 3] * length)]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])


def pack_documents(
    docs: DataFrame, key: str, capacity: int, end_id: int, tokenizer: str | None = None, with_ids: bool = False,
    words_kept: int = WORDS_KEPT,
) -> DataFrame:
    """Packs all documents into as few sequences of at most ``capacity`` tokens as best fit finds.

    ``docs`` needs the columns ``key`` (long) and ``text``; others are ignored. A
    document's ids are those of its text without special tokens, then ``end_id``; a
    null text is an empty one. Only longer documents are cut, into pieces of
    ``capacity``. ``tokenizer`` is a file for the ``tokenizers`` library that is on
    every machine; by default ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names. It must drop white space and
    tokenise each word for itself, in any case of letters. Returns per piece:
    ``key``, ``piece`` (from 0), ``start`` (ids before it), ``length``,
    ``ids_crc32`` (of its little-endian 32-bit ids), ``sequence_id`` and
    ``offset`` (its place there; sequences have no gaps); ``with_ids`` adds the token
    ``ids`` themselves. A worker remembers the ids of up to ``words_kept`` words, at
    some 200 bytes each.

    Rows with equal keys are packed as documents of their own. The driver sees only how many pieces there are of each length;
    which piece goes where follows from its number among those of its length.
    """
    ship_package(docs.sparkSession)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids, ids_schema = (["ids"], ", ids array<int>") if with_ids else ([], "")
    pieces = staged(
        docs.select(F.col(key).cast("bigint").alias("key"), F.col("text").cast("string")).mapInArrow(
            partial(_pieces, tokenizer=path, end_id=end_id, capacity=capacity, with_ids=with_ids, kept=words_kept),
            PIECE_SCHEMA + ids_schema,
        ),
        "pieces",
    )
    per_task = staged(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    counts = [0] * (capacity + 1)
    for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    plan = np.array(sorted(itertools.chain(best_fit_decreasing(counts, capacity))), np.int64).reshape(-1, 6)

    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    firsts = staged(per_task.select("length", "task", earlier.alias("first")), "piece-ranks")
    ranked = pieces.join(firsts, ["length", "task"]).select(
        "key", "piece", "start", "length", "ids_crc32", *ids, (F.col("first") + F.col("rank_in_task")).alias("rank")
    )
    placed = ranked.mapInArrow(
        partial(_placed, plan=plan),
        f"key bigint, piece bigint, start bigint, length bigint, ids_crc32 bigint{ids_schema}, sequence_id bigint, offset bigint",
    )
    return placed.select(F.col("key").alias(key), F.col("piece").cast("int"), *placed.columns[2:])
