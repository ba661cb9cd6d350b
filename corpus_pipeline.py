"""From raw documents to packed training sequences, in stages that each read what the last one wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm.exact_dedup import exact_groups
from logweir.llm.mixing import mix_sources
from logweir.llm.packing import pack_documents
from logweir.llm.queries import END_OF_TEXT, MAX_BITS, MAX_PASSES, SEQUENCE_TOKENS, SHINGLE_WORDS, TOXIC_SCORE, held_out
from logweir.llm.simhash import near_duplicates
from logweir.llm.staging import numbered, staged, table
from logweir.llm.toxicity import fit_on, with_toxicity

# Less than packing alone would take: the executors' memory has grown by the earlier stages.
WORDS_KEPT = 200_000


def _new_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that a model fitted on the labelled ones takes for toxic.

    Null and empty texts have nothing toxic and stay. Without labels nothing is dropped.
    """
    score = _new_name(docs, "toxicity")
    model = fit_on(docs, table(spark, folder, "labels"), "doc_id", ~held_out())
    return with_toxicity(docs, model, score).where(F.col(score) < TOXIC_SCORE).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group with equal texts but for white space: the longest, then the smallest ``doc_id``.

    A null text counts as empty. Of rows that are equal in everything, one stays.
    """
    row = _new_name(docs, "row")
    rows = numbered(docs, row, "documents")
    copies = exact_groups(rows, "doc_id", row=row).where("not kept").select(row)
    return rows.join(staged(copies, "copies"), row, "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies: the one with the smallest ``doc_id``.

    Documents without words are near copies of each other. Of rows with the same
    ``doc_id``, any may stay; one without is kept only if all of its group are.
    """
    row = _new_name(docs, "row")
    rows = numbered(docs, row, "documents")
    groups = near_duplicates(rows, row, SHINGLE_WORDS, MAX_BITS).select(row, "component_id")
    members = staged(groups.join(rows.select(row, F.col("doc_id").alias("_doc")), row), "near-copies")
    first = F.min(F.struct(F.col("_doc").isNull(), "_doc", row))[row]
    kept = members.groupBy("component_id").agg(first.alias(row)).select(row)
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats documents of small sources until the mix has its target weights; every document stays.

    Documents without a source are a source of their own.
    """
    whole = docs.select("text", "source", F.struct(*docs.columns).alias("document"))
    return mix_sources(whole, ["document"], max_passes=MAX_PASSES).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the tokenised documents into training sequences: each piece with its token ids and place.

    A null or empty text is an end token. Rows with equal ``doc_id`` are packed one by one.
    """
    return pack_documents(docs, "doc_id", SEQUENCE_TOKENS, END_OF_TEXT, with_ids=True, words_kept=WORDS_KEPT)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``; the result is the last stage's."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
