"""Prepare a table of documents for training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that it
keeps; :func:`run` writes them as Parquet and hands them to the next stage.  The
last stage returns the batches to train on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotshift.llm.decontamination import WINDOW, find_passages
from lotshift.llm.jaccard_join import link_documents
from lotshift.llm.jobs import tokenizer_path
from lotshift.llm.language_id import UNDETERMINED, identify_languages, learn_profiles, reaches_language
from lotshift.llm.length_buckets import pack_by_length
from lotshift.llm.line_dedup import remove_repeated_lines
from lotshift.llm.token_counts import count_tokens
from lotshift.llm.workspace import Workspace

#: A document that lost more than the rest of its text to earlier ones is a copy.
SCRAP_SHARE = 0.2
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a known language; NULL texts, texts without a letter and those unlike every language go."""
    profiles = learn_profiles(docs)
    found = identify_languages(docs, profiles).where(~F.col("lang_pred").eqNullSafe(UNDETERMINED))
    return found.where(reaches_language(docs, profiles)).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without later copies of repeated runs of lines.

    Those left without text go, and so do near copies of earlier documents, of
    which less than a fifth would be left.  A document that repeated itself stays.
    """
    found = remove_repeated_lines(docs.withColumn("n_chars", F.length("text")))
    left = F.length("text") >= SCRAP_SHARE * F.col("n_chars")
    kept = found.where((F.col("n_removed_lines") == 0) | (F.col("text").rlike(r"\S") & (left | F.col("repeats_itself"))))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, and those without an id."""
    later = link_documents(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark.

    Items of fewer than ten words, such as "Yes", prove nothing and are left out.
    """
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    items = benchmark.where(F.regexp_count("text", F.lit(WORD)) >= WINDOW)
    found = find_passages(docs.select(F.struct("*").alias("row"), "text"), items, id_column="row")
    return found.where("n_hit = 0").select("row.*")


def pack_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A place in a training batch for every document."""
    return pack_by_length(count_tokens(docs, tokenizer_path()), F.col("n_tokens"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches of all clean documents of ``documents.parquet`` in ``tables_dir``.

    What a stage keeps is deleted once the next stage has read it.
    """
    space = Workspace(spark)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        read = list(space.made)
        docs = space.save(name, stage(spark, docs, tables_dir))
        space.remove(*read)
    return docs
