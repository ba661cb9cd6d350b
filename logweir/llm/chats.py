"""Chat logs as training text: snapshots of one conversation collapse into the longest, which is rendered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logweir.llm.staging import staged

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _turns(chats: DataFrame) -> DataFrame:
    return chats.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).where("conv_id is not null")


def prefixes(chats: DataFrame) -> DataFrame:
    """For each turn, hashes of the conversation up to it: ``conv_id``, ``turns``, ``h1``, ``h2`` and ``is_last``.

    Each turn's two hashes cover its place, role and text; the prefix's are their
    exclusive ors so far. Only hashes and numbers are shuffled.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    turns = (
        _turns(chats)
        .select("conv_id", "turn", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b"))
        .distinct()
        .withColumn("turns", F.row_number().over(order))
    )
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return turns.select(
        "conv_id",
        "turns",
        F.bit_xor(F.xxhash64("turns", "a", "b")).over(so_far).alias("h1"),
        F.bit_xor(F.xxhash64("b", "a", "turns")).over(so_far).alias("h2"),
        F.lead("turns").over(order).isNull().alias("is_last"),
    )


def maximal_conversations(chats: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_snapshots`` of the conversations that no longer one begins with.

    Of equal conversations the one with the smallest id stays; ``n_snapshots``
    counts them all.
    """
    known = staged(prefixes(chats), "prefixes")
    key = ["turns", "h1", "h2"]
    whole = staged(
        known.where("is_last").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_snapshots")),
        "conversations",
    )
    begun = staged(known.where("not is_last").select(*key).distinct(), "shorter-prefixes")
    return whole.join(begun, key, "left_anti").select("conv_id", "n_snapshots")


def _rendered(turn: Column) -> Column:
    safe = F.regexp_replace(turn["text"], r"<\|(im_start|im_end)\|>", "< |$1| >")
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"), safe, F.lit(TURN_END + "\n"))


def format_conversations(chats: DataFrame) -> DataFrame:
    """One training text per distinct conversation: ``conv_id``, ``n_turns``, ``n_snapshots`` and ``text``.

    ``chats`` has a row per turn (``conv_id``, ``turn``, ``role``, ``text``; other
    columns are ignored). Chat services log a conversation again after each turn;
    only snapshots that no longer one continues are rendered. Turns follow each
    other by ``turn``; several with one number by a hash of their content. Rows repeated whole count once. A null
    role is ``unknown``, a null text is empty, rows without ``conv_id`` are left
    out. Marks of the chat format inside a text are broken up, so that no text can
    end its own turn.
    """
    kept = staged(maximal_conversations(chats), "maximal-conversations")
    turn = F.struct("turn", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b"), "role", "text")
    return (
        _turns(chats)
        .join(kept, "conv_id")
        .groupBy("conv_id", "n_snapshots")
        .agg(F.array_sort(F.collect_set(turn)).alias("turns"))
        .select(
            "conv_id",
            F.size("turns").alias("n_turns"),
            "n_snapshots",
            F.array_join(F.transform("turns", _rendered), "").alias("text"),
        )
    )
