"""Benchmark decontamination: rare n-gram seeds, then Smith-Waterman alignment.

A document is suspected of holding a test item where the two share a seed: a run of words that few
items have.  Where an item has only runs that many items share, one in each stretch of them is its seed.
Seeds are chosen by the items alone, so neither copies in the corpus nor its size change what is found.
A suspected passage that has too few of the item's words to reach the score is passed over; in the
others the words are aligned with the item's, which scores edited copies too: a match counts 2, a
changed, missing or added word -1, and the best local alignment is divided by what the whole item
would score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from congregate.llm.stored import written

WORD = re.compile(r"\w+")
#: Words per run, and runs per stretch that yields one seed where all are common.
SEED_WORDS, STRETCH = 3, 4
#: A run is rare if at most so many items have it.
FEW_ITEMS = 16
#: Least share of the item's full score.
LEAST_SCORE = 0.5
MATCH, OTHER = 2, -1
#: Size of the table of flags that tells which runs of a document can be in an item.
FLAG_BITS = 27
GRAMS = "array<struct<place:int,gram:long>>"


class WordHashes(dict):
    """64-bit hash of each word, kept for words seen before (up to a million)."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def word_hashes(text: str | None, known: WordHashes) -> np.ndarray:
    words = WORD.findall((text or "").lower())
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def runs(words: np.ndarray) -> np.ndarray:
    """Hash of each run of SEED_WORDS consecutive words."""
    n = len(words) - SEED_WORDS + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    value = np.zeros(n, np.uint64)
    for k in range(SEED_WORDS):
        value = (value ^ words[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
    return value


def align(doc: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """Best local alignment score, and where in ``doc`` it ends (exclusive)."""
    steps = np.arange(len(doc) + 1, dtype=np.int64) * -OTHER
    above, best, end = np.zeros(len(doc) + 1, np.int64), 0, 0
    for word in item:
        row = np.zeros(len(doc) + 1, np.int64)
        row[1:] = np.maximum(np.maximum(above[:-1] + np.where(doc == word, MATCH, OTHER), above[1:] + OTHER), 0)
        # A word skipped in the document costs one step: carry the best earlier cell along the row.
        above = np.maximum.accumulate(row + steps) - steps
        top = int(above.argmax())
        if above[top] > best:
            best, end = int(above[top]), top
    return best, end


def benchmark_words(benchmark: DataFrame) -> DataFrame:
    """item (a number of its own), item_id, words (hashes) and grams (place and hash of each run) of every item."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = word_hashes(text, known)
                grams = [{"place": i, "gram": g} for i, g in enumerate(runs(words).view(np.int64).tolist())]
                yield pa.RecordBatch.from_pylist(
                    [{"item_id": item, "words": words.view(np.int64), "grams": grams}],
                    schema=pa.schema([
                        ("item_id", pa.int64()),
                        ("words", pa.list_(pa.int64())),
                        ("grams", pa.list_(pa.struct([("place", pa.int32()), ("gram", pa.int64())]))),
                    ]),
                )

    rows = benchmark.select(F.col("item_id").cast("long"), "text")
    items = rows.mapInArrow(hashed, f"item_id long, words array<long>, grams {GRAMS}")
    return written(items.withColumn("item", F.monotonically_increasing_id()), "benchmark-words")


def gram_flags(grams: DataFrame) -> np.ndarray:
    """A table of 2**FLAG_BITS flags, set for the items' runs; its size doesn't depend on the benchmark's."""
    flag = F.shiftrightunsigned("gram", 64 - FLAG_BITS)
    cells = grams.groupBy(F.shiftright(flag, 5).cast("int").alias("cell")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(gram, {64 - FLAG_BITS}) & 31 as int))")).alias("flags")
    )
    found = cells.toPandas()
    flags = np.zeros(1 << (FLAG_BITS - 5), np.uint32)
    flags[found["cell"].to_numpy(np.int64)] = found["flags"].to_numpy(np.int64).astype(np.uint32)
    return flags


def suspect_passages(docs: DataFrame, flags: np.ndarray, margin: int) -> DataFrame:
    """Passages of documents around runs that may be an item's: doc_id, passage, start, words, grams.

    A passage reaches ``margin`` words beyond its outer runs; runs closer than that share one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(flags)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flagged, known = shared.value, WordHashes()
        for batch in batches:
            out = []
            for at, text in enumerate(batch.column("text")):
                words = word_hashes(text.as_py(), known)
                grams = runs(words)
                flag = (grams >> np.uint64(64 - FLAG_BITS)).astype(np.int64)
                places = np.flatnonzero(flagged[flag >> 5] >> (flag & 31).astype(np.uint32) & np.uint32(1))
                for near in np.split(places, np.flatnonzero(np.diff(places) > margin) + 1) if len(places) else []:
                    start, end = max(0, near[0] - margin), near[-1] + SEED_WORDS + margin
                    found = [{"place": int(p - start), "gram": g} for p, g in zip(near, grams[near].view(np.int64).tolist(), strict=True)]
                    out.append((at, int(start), words[start:end].view(np.int64), found))
            if out:
                rows, starts, words, grams = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(rows)),
                        pa.array(starts, pa.int64()),
                        pa.array(words, pa.list_(pa.int64())),
                        pa.array(grams, pa.list_(pa.struct([("place", pa.int32()), ("gram", pa.int64())]))),
                    ],
                    ["doc_id", "start", "words", "grams"],
                )

    found = docs.select("doc_id", "text").mapInArrow(look, f"doc_id {id_type}, start long, words array<long>, grams {GRAMS}")
    return written(found.withColumn("passage", F.monotonically_increasing_id()), "suspect-passages")


def seeds(grams: DataFrame) -> DataFrame:
    """item and gram: the runs that are looked for in documents."""
    shared = grams.groupBy("gram").agg(F.count_distinct("item").alias("items"))
    rare = F.col("items") <= FEW_ITEMS
    stretch = Window.partitionBy("item").orderBy("place").rangeBetween(0, STRETCH - 1)
    common = F.when(~F.max(rare).over(stretch), F.min(F.struct("items", "gram")).over(stretch)["gram"])
    chosen = F.array_compact(F.array(F.when(rare, F.col("gram")), common))
    return grams.join(shared, "gram").select("item", chosen.alias("chosen")).select("item", F.explode("chosen").alias("gram")).distinct()


def contaminated(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Documents that hold a test item, copied or edited: doc_id, item_id, score and end_word.

    ``score`` is the item's best alignment as a share of its full score and is at least
    ``least_score``; ``end_word`` is where in the document it ends.  There is one row per document and
    item.  A copy is sure to be found if it reaches that score and keeps SEED_WORDS words in a row that at
    most FEW_ITEMS items have, or SEED_WORDS + STRETCH - 1 words of any kind; one with every third word
    changed keeps neither.  Items of fewer than SEED_WORDS words can't be told from chance and are never
    reported; null and empty texts hold nothing.  Documents that share a doc_id, null included, count as one,
    and so do items that share an item_id.
    """
    items = benchmark_words(benchmark)
    grams = items.select("item", F.explode("grams").alias("g")).select("item", "g.place", "g.gram")
    margin = items.agg(F.max(F.size("words"))).first()[0] or 0
    passages = suspect_passages(docs, gram_flags(grams), margin)
    hits = passages.select("passage", F.explode("grams").alias("g")).select("passage", "g.gram")
    pairs = hits.join(seeds(grams), "gram").select("passage", "item").distinct()
    pairs = pairs.join(passages.select("passage", "doc_id", "start", "words"), "passage")
    pairs = pairs.join(items.select("item", "item_id", F.col("words").alias("item_words")), "item")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, ends = [], []
            for start, words, item in zip(*(batch.column(c) for c in ("start", "words", "item_words")), strict=True):
                words, item = words.values.to_numpy(), item.values.to_numpy()
                best, end = align(words, item) if np.isin(item, words).mean() >= least_score else (0, 0)
                scores.append(best / (MATCH * len(item)))
                ends.append(start.as_py() + end)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("item_id"), pa.array(scores, pa.float64()), pa.array(ends, pa.int64())],
                ["doc_id", "item_id", "score", "end_word"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = pairs.mapInArrow(score, f"doc_id {id_type}, item_id long, score double, end_word long").where(F.col("score") >= least_score)
    best = scored.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", "end_word")).alias("best"))
    return best.select("doc_id", "item_id", "best.score", "best.end_word")
