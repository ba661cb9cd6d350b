"""Exact duplicates without trusting hashes: every text gets one integer name, shared by its copies only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.staging import numbered, staged

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BLOCK_CHARS = 4096


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), WHITE_SPACE, "")


def _blocks(text: Column, block_chars: int) -> Column:
    found = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.lit("")))


def _named(parts: DataFrame, columns: list[str], name: str) -> DataFrame:
    """The distinct rows of ``parts`` in sorted order, each with a different integer ``name``."""
    ordered = parts.select(*columns).distinct().repartitionByRange(*columns).sortWithinPartitions(*columns)
    return numbered(ordered, name, "names")


def _block_names(docs: DataFrame, block_chars: int) -> tuple[int, DataFrame]:
    """A seed, and the ``name`` of every block by its ``block_key`` under that seed.

    The key is a 64-bit hash that stands for the block in later shuffles. All
    distinct blocks are gathered to prove that no two of them share a key; if
    two do, the next seed is tried. So a name belongs to one block text only.
    """
    seed = 0
    while True:
        blocks = docs.select(F.explode(_blocks(normalised(F.col("text")), block_chars)).alias("block"))
        distinct = blocks.select(F.xxhash64(F.lit(seed), "block").alias("block_key"), "block").distinct()
        keys = staged(distinct.groupBy("block_key").agg(F.count(F.lit(1)).alias("texts")), "block-keys")
        if keys.where("texts > 1").isEmpty():
            return seed, _named(keys, ["block_key"], "name")
        seed += 1


def exact_groups(docs: DataFrame, key: str, row: str | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Which rows hold equal texts, and which row of each group to keep.

    ``docs`` needs the columns ``key`` (long) and ``text``; others are ignored.
    Texts are equal when identical without ASCII white space; null counts as
    empty. Returns one row per row of ``docs``:

    * ``key``, and ``keep_key``: the key of the row to keep. That is the one with
      the most code points in its original text, then the smallest key; a null
      key comes last.
    * ``group_size`` and ``kept``: exactly one row of a group is kept, also when
      whole rows are repeated.
    * ``text_sha256``: lower-case hex, of the text without white space in UTF-8.
    * ``row``, if a column of unique row numbers is named by ``row``.

    Texts are cut into blocks of ``block_chars`` code points. The distinct blocks
    are sorted and numbered; then adjacent pairs of names are named in the same
    way, over and over, until one name per document is left. Two documents with
    equally many blocks have the same name exactly if all their blocks agree.
    Copies are merged before each shuffle of texts or names, and names are
    joined back from tables, where Spark can split a frequent one.
    """
    number = row or "_row"
    seed, names = _block_names(docs, block_chars)
    text = normalised(F.col("text"))
    wide = docs.select(
        *([F.col(row)] if row else []),
        F.col(key).cast("bigint").alias(key),
        F.coalesce(F.char_length(F.col("text").cast("string")), F.lit(0)).alias("chars"),
        F.sha2(text.cast("binary"), 256).alias("text_sha256"),
        F.transform(_blocks(text, block_chars), lambda b: F.xxhash64(F.lit(seed), b)).alias("block_keys"),
    )
    rows = staged(wide, "documents") if row else numbered(wide, number, "documents")

    level = staged(
        rows.select(number, F.size("block_keys").alias("names_left"), F.posexplode("block_keys").alias("pos", "block_key"))
        .join(names, "block_key")
        .select(number, "names_left", "pos", "name"),
        "names-0",
    )
    done, depth = [], 0
    while True:
        done.append(level.where("names_left = 1").select(number, F.lit(depth).alias("depth"), "name"))
        rest = level.where("names_left > 1")
        if rest.isEmpty():
            break
        depth += 1
        first = F.col("pos") % 2 == 0
        pairs = staged(
            rest.groupBy(number, F.floor(F.col("pos") / 2).cast("int").alias("pos")).agg(
                F.max(F.when(first, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(~first, F.col("name"))), F.lit(-1)).alias("right"),
                F.ceil(F.max("names_left") / 2).cast("int").alias("names_left"),
            ),
            "pairs",
        )
        names = _named(pairs, ["left", "right"], "name")
        level = staged(pairs.join(names, ["left", "right"]).select(number, "names_left", "pos", "name"), f"names-{depth}")
    identity = done[0]
    for more in done[1:]:
        identity = identity.unionByName(more)

    known = staged(rows.drop("block_keys").join(identity, number), "named-documents")
    rank = F.struct((-F.col("chars")).alias("chars"), F.col(key).isNull().alias("no_key"), key, number)
    groups = staged(
        known.groupBy("depth", "name").agg(F.min(rank).alias("best"), F.count(F.lit(1)).alias("group_size")), "groups"
    )
    return known.join(groups, ["depth", "name"]).select(
        *([row] if row else []),
        key,
        F.col(f"best.{key}").alias("keep_key"),
        "group_size",
        (F.col(number) == F.col(f"best.{number}")).alias("kept"),
        "text_sha256",
    )
