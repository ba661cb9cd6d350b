"""The operators of this package applied to whole tables, with production settings.

Each function takes the session and the folder of the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm.chats import format_conversations
from logweir.llm.exact_dedup import exact_groups
from logweir.llm.main_text import extract_main_text
from logweir.llm.mixing import mix_sources
from logweir.llm.neighbours import nearest_neighbours
from logweir.llm.packing import pack_documents
from logweir.llm.passages import without_shared_passages
from logweir.llm.simhash import near_duplicates
from logweir.llm.staging import table
from logweir.llm.token_counts import with_token_counts
from logweir.llm.toxicity import fit_on, with_toxicity
from logweir.llm.warc import read_archives, write_archives
from logweir.llm.whitening import whiten

TOXIC_SCORE = 0.3
SHINGLE_WORDS, MAX_BITS = 3, 2
SEQUENCE_TOKENS, END_OF_TEXT = 4096, 1
MAX_PASSES = 2.0
TOKEN_LIMIT = 2048


def held_out(key: str = "doc_id") -> Column:
    """A quarter of the documents, whose labels the toxicity model never sees."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of all documents: each pass over each document with its place."""
    return mix_sources(table(spark, folder, "documents"), ["doc_id", "source"], max_passes=MAX_PASSES)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash, and the group of near copies that it belongs to."""
    groups = near_duplicates(table(spark, folder, "documents"), "doc_id", SHINGLE_WORDS, MAX_BITS)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    return pack_documents(table(spark, folder, "documents"), "doc_id", SEQUENCE_TOKENS, END_OF_TEXT)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a model that was fitted on labels outside the held-out quarter."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, fit_on(docs, table(spark, folder, "labels"), "doc_id", ~held_out()), "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to compressed web archives and read back from them."""
    records = read_archives(write_archives(table(spark, folder, "pages")), payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "error")


def documents_without_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    left = without_shared_passages(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All distinct conversations as training texts, without snapshots that a longer one continues."""
    return format_conversations(table(spark, folder, "conversations"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of its text to keep."""
    groups = exact_groups(table(spark, folder, "documents"), "doc_id")
    return groups.select("doc_id", F.col("keep_key").alias("keep_id"), "group_size", "kept", "text_sha256")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 16 main components of all, each with variance 1."""
    return whiten(table(spark, folder, "embeddings"), "vec_id", "embedding", components=16)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's length in bytes and tokens, and whether it exceeds the token limit."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    counted = with_token_counts(table(spark, folder, "documents").select("doc_id", "text"))
    return counted.select("doc_id", size, "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
