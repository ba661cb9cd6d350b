"""Mixing sources to target weights: how often each document is passed, and where in the mix."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logweir.llm.staging import staged
from logweir.operators.joins import bounded_broadcast

# Blocks that each source is dealt into: a power of two, as the permutations need.
BLOCKS = 1024
# Sources whose weights are sent to every task; more of them are joined by a shuffle.
BROADCAST_SOURCES = 10_000
# Values of the exponent tried at once, and how often the bracket is narrowed to one step between them.
GRID, ROUNDS = 64, 4


def _source_key(source: Column) -> Column:
    """A null source is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("null"))


def _tokens(text: Column) -> Column:
    """Words of the text: runs of anything but ASCII white space."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def temperature(tokens: DataFrame, max_passes: float | None, target_entropy: float | None) -> float:
    """The smallest exponent from 0 to 1 whose weights respect the limits; 1 if none does.

    ``tokens`` has one row per source. Source shares to the power of the exponent,
    divided by their sum, are the weights: 1 keeps the sources as they are, 0
    makes them equal. ``max_passes`` limits how often one source is repeated
    while another is passed once; ``target_entropy`` (nats) limits how even the
    weights get. Both fall as the exponent grows, so a bracket around the answer
    is narrowed, by evaluating a grid of exponents in one job.
    """
    total = tokens.agg(F.sum("tokens")).first()[0] or 0
    if not total:
        return 1.0
    share = F.log(F.col("tokens") / F.lit(total))
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        grid = [low + (high - low) * i / GRID for i in range(GRID + 1)]
        rows = (
            tokens.where("tokens > 0")
            .select(share.alias("s"), F.explode(F.array(*map(F.lit, grid))).alias("exponent"))
            .groupBy("exponent")
            .agg(
                F.sum(F.exp(F.col("exponent") * F.col("s"))).alias("z"),
                F.sum(F.exp(F.col("exponent") * F.col("s")) * F.col("exponent") * F.col("s")).alias("zs"),
                (F.max("s") - F.min("s")).alias("spread"),
            )
            .collect()
        )
        fits = [
            r["exponent"]
            for r in rows
            if (max_passes is None or (1 - r["exponent"]) * r["spread"] <= math.log(max_passes))
            and (target_entropy is None or math.log(r["z"]) - r["zs"] / r["z"] <= target_entropy)
        ]
        if not fits:
            return 1.0
        high = min(fits)
        low = max([x for x in grid if x < high], default=high)
        if low == high:
            break
    return high


def _place(block: Column, passes_before: Column, seed: int) -> Column:
    """The place of a block in one pass's permutation: odd multiples permute 0 to BLOCKS - 1."""
    h = F.xxhash64(F.lit(seed), passes_before.cast("bigint"))
    odd = F.pmod(h, F.lit(BLOCKS // 2)) * 2 + 1
    return F.pmod(block * odd + F.pmod(F.shiftrightunsigned(h, 32), F.lit(BLOCKS)), F.lit(BLOCKS)).cast("int")


def mix_sources(
    docs: DataFrame,
    columns: Sequence[str],
    max_passes: float | None = 2.0,
    target_entropy: float | None = None,
    budget_tokens: int | None = None,
    mix_blocks: int = 256,
    seed: int = 17,
) -> DataFrame:
    """The training mix: ``columns`` of each document once per pass over it, with its place.

    ``docs`` needs the columns ``text`` and ``source``. See ``temperature`` for the
    weights. Without ``budget_tokens`` the least repeated source is passed exactly
    once, so that every document appears; with it, the mix has at most about that
    many words in total, and a source may be passed in part.

    Each source is dealt into blocks. A pass is a permutation of them, another one
    each time, and the last pass stops at the block that would exceed the source's
    budget. Adds these columns, in place of any of ``columns`` with the same name:

    * ``n_tokens``: words in the text, ``pass``: from 0.
    * ``mix_block``: from 0 to ``mix_blocks`` - 1. Each holds every source by its
      weight, so reading them in order keeps the mix even.
    * ``mix_order``: a random order within the mix block.

    A null text has no words; a null source is a source of its own. A source
    without words is passed once. Equal rows are passed equally often. An empty
    input gives an empty mix.
    """
    text = F.col("text").cast("string")
    words = _tokens(F.col("text"))
    block = F.pmod(F.xxhash64(F.lit(seed), text), F.lit(BLOCKS)).cast("int")
    blocks = staged(
        docs.select(_source_key(F.col("source")).alias("_source"), block.alias("_block"), words.alias("tokens"))
        .groupBy("_source", "_block")
        .agg(F.sum("tokens").alias("tokens")),
        "source-blocks",
    )
    sources = staged(blocks.groupBy("_source").agg(F.sum("tokens").alias("tokens")), "source-tokens")
    exponent = temperature(sources, max_passes, target_entropy)

    # Passes over a source are its weight by its share, which is the share to the power of exponent - 1.
    relative = F.when(F.col("tokens") > 0, F.pow(F.col("tokens").cast("double"), F.lit(exponent - 1)))
    scale = sources.agg(F.min(relative), F.sum(relative * F.col("tokens"))).first()
    unit = scale[0] if budget_tokens is None else (scale[1] or 1) / budget_tokens
    passes = F.coalesce(F.round(relative / F.lit(unit or 1.0), 9), F.lit(1.0))
    plan = sources.select("_source", F.col("tokens").alias("_total"), passes.alias("_passes")).withColumn(
        "_full", F.floor("_passes").cast("int")
    )
    # How many blocks of the last pass fit into what is left of the budget.
    so_far = F.sum("tokens").over(
        Window.partitionBy("_source").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    )
    last = (
        blocks.join(plan, "_source")
        .withColumn("_place", _place(F.col("_block"), F.col("_full"), seed))
        .withColumn("_fits", so_far <= (F.col("_passes") - F.col("_full")) * F.col("_total"))
        .groupBy("_source", "_passes", "_full")
        .agg(F.coalesce(F.min(F.when(~F.col("_fits"), F.col("_place"))), F.lit(BLOCKS)).alias("_cut"))
        .withColumn("_cut", F.when(F.col("_passes") > F.col("_full"), F.col("_cut")).otherwise(0))
    )
    weights = bounded_broadcast(staged(last, "source-passes"), BROADCAST_SOURCES)

    added = {"n_tokens", "pass", "mix_block", "mix_order"}
    kept = [F.col(c).alias(f"_c{i}") for i, c in enumerate(columns) if c not in added]
    names = [c for c in columns if c not in added]
    count = F.col("_full") + (_place(F.col("_block"), F.col("_full"), seed) < F.col("_cut")).cast("int")
    stretch = F.col("_full") + F.col("_cut") / F.lit(BLOCKS)
    progress = (F.col("_pass") + _place(F.col("_block"), F.col("_pass"), seed) / F.lit(BLOCKS)) / stretch
    return (
        docs.select(
            *kept,
            _source_key(F.col("source")).alias("_source"),
            block.alias("_block"),
            words.alias("_tokens"),
            F.xxhash64(F.lit(seed + 1), text).alias("_random"),
        )
        .join(weights, "_source")
        .withColumn("_count", count)
        .where("_count > 0")
        .withColumn("_pass", F.explode(F.sequence(F.lit(0), F.col("_count") - 1)))
        .select(
            *(F.col(f"_c{i}").alias(c) for i, c in enumerate(names)),
            F.col("_tokens").alias("n_tokens"),
            F.col("_pass").alias("pass"),
            F.least(F.floor(progress * mix_blocks), F.lit(mix_blocks - 1)).cast("int").alias("mix_block"),
            F.xxhash64("_random", "_pass").alias("mix_order"),
        )
    )
