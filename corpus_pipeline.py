"""From raw documents to token counts: identify, de-duplicate, decontaminate, mask and encode a corpus.

Each stage takes (spark, docs, folder), where docs has the columns of the documents table, and
returns what the next one reads.  ``run`` applies them to the documents of a landing folder and
writes each stage's result before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from congregate.llm import bpe, decontaminate, language, secret_scan, simhash
from congregate.llm.queries import table, token_digests
from congregate.llm.stored import written

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised; texts without a letter go."""
    docs = docs.select(COLUMNS)
    model = language.train(docs.select("text", "lang", "doc_id"))
    return language.identify(docs, model).where("accepted").select(COLUMNS)


def by_text(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` with the address of their text as doc_id, so that a verdict on a text meets all rows that hold it."""
    return docs.select(secret_scan.blob().alias("doc_id"), "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest doc_id, or without one if none has any."""
    docs = docs.select(*COLUMNS, secret_scan.blob().alias("blob"))
    groups = simhash.near_duplicates(by_text(docs), shingle_words=3, max_bits=2)
    groups = groups.select(F.col("doc_id").alias("blob"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "blob")).alias("first")
    kept = docs.select("doc_id", "blob").join(groups, "blob").groupBy("component_id").agg(first)
    kept = kept.select(F.col("first.doc_id").alias("kept_id"), F.col("first.blob").alias("kept_blob"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("blob") == F.col("kept_blob"))
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "blob"]).select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text holds no benchmark item."""
    docs = docs.select(*COLUMNS, secret_scan.blob().alias("blob"))
    leaks = decontaminate.contaminated(by_text(docs), table(spark, folder, "benchmark"))
    return docs.join(leaks.select(F.col("doc_id").alias("blob")).distinct(), "blob", "left_anti").select(COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of every secret; n_chars follows the new text."""
    masked = secret_scan.mask_documents(docs.select(*COLUMNS, F.col("text").alias("before")))
    changed = ~F.col("text").eqNullSafe(F.col("before"))
    return masked.withColumn("n_chars", F.when(changed, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token counts of the documents left, with digests of their ids and of the text these decode to."""
    return token_digests(bpe.encode_and_decode(docs))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret masking", mask_secrets),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder), "corpus")
    return docs
