"""The operators applied to the tables of a landing folder.

Each function takes (spark, folder), reads whole tables and returns the operator's full result,
reduced to counts and digests where the result itself is text, ids or files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from congregate.llm import (
    alignment, bpe, decontaminate, infilling, language, licences, mixing, secret_scan, sharding, simhash, token_store, vectors,
)
from congregate.session import configure, run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, copies of a text together."""
    placed = sharding.shard_documents(table(spark, folder, "documents"), shards=40)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to token files and looked up in them again: place, length and checksum of each one's ids."""
    store = run_folder(spark, "token-store")
    token_store.write_store(table(spark, folder, "documents"), store)
    return token_store.read_store(spark, store)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind and the spans, with a digest."""
    found, _ = secret_scan.scan_documents(table(spark, folder, "documents"))
    spans = F.array_join(F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, r.kind)) for r in secret_scan.RULES]
    counts = [(F.size("found") - n).cast("long").alias(f"n_{r.kind}") for n, r in zip(counts, secret_scan.RULES, strict=True)]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return token_digests(bpe.encode_and_decode(table(spark, folder, "documents")))


def token_digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, copied or edited, with the share of the item found."""
    return decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors_ = table(spark, folder, "embeddings")
    return vectors.nearest(vectors_, vectors_.where(F.col("vec_id") % 100 == 0))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document is or states."""
    return licences.scan_licences(table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    docs = docs.withColumn("held_out", F.coalesce(third == 1, F.lit(False)))
    model = language.train(docs.where(~F.col("held_out")).select("text", "lang", "doc_id"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for infilling: its cuts, and digests of the output and of the text restored from it."""
    found = infilling.fill_in_middle(table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        F.col("n_chars").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored(), 256).alias("restored_sha256"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of two tokenizers aligned in every document: counts, how common the links are, and a digest of the groups."""
    found = alignment.align_tokens(table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources, weighted 1, 2 and 3 in turn, takes from every document."""
    docs = table(spark, folder, "documents")
    planned = mixing.plan_mix(docs, mixing.cycled_weights(docs))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
