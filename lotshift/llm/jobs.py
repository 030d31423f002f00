"""Corpus jobs over a folder of Parquet tables; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotshift.llm.chat_format import format_conversations, learned_text, read_turns
from lotshift.llm.decontamination import find_passages
from lotshift.llm.hard_negatives import mine_hard_negatives
from lotshift.llm.jaccard_join import link_documents
from lotshift.llm.language_id import identify_languages, learn_profiles
from lotshift.llm.length_buckets import pack_by_length
from lotshift.llm.license_scan import find_notices
from lotshift.llm.line_dedup import remove_repeated_lines
from lotshift.llm.main_text import extract_main_text
from lotshift.llm.repeated_text import remove_repeated_passages
from lotshift.llm.token_counts import count_tokens
from lotshift.llm.whitening import complete_vectors, identity_error, learn_whitening, whiten

TOKENIZER = "word_bpe_49k.json"
#: Phrases whose every place is counted; other notices only add labels.
COUNTED_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without the 50-byte passages of earlier ones."""
    return remove_repeated_passages(_table(spark, tables_dir, "documents"), with_text=False)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from learning."""
    documents = _table(spark, tables_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    profiles = learn_profiles(documents.where(~F.col("held_out")))
    return identify_languages(documents.select("doc_id", "held_out", "text"), profiles).drop("text")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark, and of which items."""
    found = find_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2048."""
    return count_tokens(_table(spark, tables_dir, "documents"), tokenizer_path())


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return link_documents(_table(spark, tables_dir, "documents"))


def document_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training batches of all documents by length in tokens."""
    return pack_by_length(document_tokens(spark, tables_dir), F.col("n_tokens"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without later copies of repeated runs of lines."""
    return remove_repeated_lines(_table(spark, tables_dir, "documents")).select("doc_id", "text", "n_removed_lines")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document, and where the counted phrases stand."""
    found = find_notices(_table(spark, tables_dir, "documents"))
    counted = F.filter("places", lambda p: p.phrase.isin(*COUNTED_PHRASES))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")
    return found.withColumn("counted", counted).select(
        "doc_id", "n_words", F.size("counted").cast("long").alias("n_base"), F.array_min("counted.word").alias("first_word"), F.array_max("counted.word").alias("last_word"),
        labels(F.col("counted")).alias("base_labels"), labels(F.col("places")).alias("labels"), F.coalesce(F.array_max("places.score"), F.lit(0.0)).alias("score"))


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Digests of each conversation's turns and learned text, read back from its training format."""
    found = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted"))).withColumn("learned", learned_text(F.col("segments")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"), "valid")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the eight leading components of all embeddings, and how far it lies from their mean.

    Entries are rounded down to whole 1024ths first, which makes their sums exact.
    ``deviation`` is NULL where it exceeds 64 bits.
    """
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    vectors = complete_vectors(_table(spark, tables_dir, "embeddings"), "embedding").select("vec_id", whole.alias("x"))
    model = learn_whitening(vectors, "x")
    found = whiten(vectors, "x", model)
    off = F.zip_with("x", F.array(*map(F.lit, model.sums.tolist())), lambda x, s: F.try_subtract(F.try_multiply(F.lit(model.n), x), s))
    squares = F.aggregate(off, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    shares = F.array(*map(F.lit, (model.variances / model.total).tolist())) if len(model.variances) else F.lit(None).cast("array<double>")
    return (
        found.withColumn("deviation", squares)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened"))
        .select("vec_id", (F.col("k") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                F.get(shares, F.col("k")).alias("explained"), F.lit(identity_error(found)).alias("identity_error")))


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, by inner products in whole 256ths.

    A seventh of the labels is moved on by one, as noise for the search to meet.
    """
    rows = _table(spark, tables_dir, "embeddings").select(
        "vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"), "embedding")
    rows = complete_vectors(rows, "embedding").withColumn("embedding", F.transform("embedding", lambda c: F.floor(c.cast("double") * 256)))
    return mine_hard_negatives(rows, F.col("vec_id") % 100 == 0)


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, and its length."""
    found = extract_main_text(_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
