"""Language identification: averaged hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its byte 2- and 3-grams, hashed to buckets; white space
takes part, so grams at word edges differ from those inside.  Embeddings and the softmax are trained
together by stochastic gradient descent on a bounded sample of labelled documents.  A part of the sample
is kept out of training: it sets the temperature that makes scores match how often they are right.

Softmax scores only compare the learned languages, so a text in none of them can score high.  A
prediction is therefore accepted by how usual the text's grams are in the learned language most like it.  The
least that is asked for is what all but ERROR_RATE of the sample's texts reach, whole and cut to several
lengths, each held against frequencies counted without it; it depends on the length, so that short texts
of known languages stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from congregate.llm.stored import unused_name

BUCKETS, DIMENSIONS = 1 << 13, 16
#: Labelled documents per language to learn from, at most.
SAMPLE_PER_LANGUAGE = 500
EPOCHS, BATCH, RATE = 15, 64, 8.0
#: Share of texts in learned languages that may be rejected.
ERROR_RATE = 0.002
#: Numbers of grams from which on a text is held against longer ones; texts with fewer than the first are accepted.
LENGTHS = 4 ** np.arange(1, 7)
#: Grams of one text that count at most towards what is usual in its language.
USUAL_GRAMS = 4096
UNKNOWN = "und"


def gram_counts(text: str) -> np.ndarray:
    """How many of the text's grams fall in each bucket."""
    data = np.frombuffer(b" " + text.lower().encode() + b" ", np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(data) - 1, 1 << 20):
        part = data[at : at + (1 << 20) + 2].astype(np.uint32)
        pairs = part[:-1] | part[1:] << np.uint32(8)
        for grams in (pairs[: 1 << 20], pairs[:-1] | part[2:] << np.uint32(16)):
            counts += np.bincount((grams + np.uint32(1)) * np.uint32(2654435761) >> np.uint32(32 - 13), minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Weights (temperature included) and log frequency per bucket and language, and the least likeness accepted by length."""

    languages: tuple[str, ...]
    weights: np.ndarray
    usual: np.ndarray
    least: np.ndarray

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Probability of each language, for rows of gram counts."""
        return softmax(counts @ self.weights / np.maximum(counts.sum(axis=-1, keepdims=True), 1))

    def likeness(self, counts: np.ndarray) -> float:
        """Mean log frequency of the text's grams in the language where it is highest."""
        return float((counts @ self.usual).max() / max(counts.sum(), 1))

    def accepts(self, counts: np.ndarray) -> bool:
        return self.likeness(counts) >= self.least[length_class(counts)]


def length_class(counts: np.ndarray) -> int:
    return int(np.searchsorted(LENGTHS, counts.sum(), side="right"))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(counts: np.ndarray, labels: np.ndarray, languages: tuple[str, ...], starts: list[str], seed: int = 7) -> LanguageModel:
    """Train on rows of gram counts; every fifth row is kept to calibrate scores.  ``starts`` are the rows' texts or their starts."""
    rng = np.random.default_rng(seed)
    sizes = counts.sum(axis=1)
    x = (counts / np.maximum(sizes[:, None], 1)).astype(np.float32)
    kept = np.arange(len(x)) % 5 == 4
    train = np.flatnonzero(~kept)
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    out = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for rows in np.array_split(rng.permutation(train), -(-len(train) // BATCH)):
            hidden = x[rows] @ embed
            error = softmax(hidden @ out)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            step = x[rows].T @ (error @ out.T)
            out -= rate * 0.1 * (hidden.T @ error)
            embed -= rate * 10 * step
    weights = (embed @ out).astype(np.float64)

    def frequencies(rows: np.ndarray) -> np.ndarray:
        usual = np.full((BUCKETS, len(languages)), 0.5)
        for i in range(len(languages)):
            own = rows[labels[rows] == i]
            usual[:, i] += np.minimum(sizes[own], USUAL_GRAMS) @ x[own]
        return np.log(usual / usual.sum(axis=0))

    every = np.arange(len(x))
    usual = frequencies(every)
    least = np.full(len(LENGTHS) + 1, -np.inf)
    if not kept.any():
        return LanguageModel(languages, weights, usual, least)
    logits, right = x[kept] @ weights, labels[kept]
    scaled = {t: softmax(logits / t)[np.arange(len(right)), right] for t in np.geomspace(0.05, 5, 41)}
    temperature = min(scaled, key=lambda t: -np.log(np.maximum(scaled[t], 1e-9)).mean())
    reached: list[list[float]] = [[] for _ in least]
    for fold in range(5):
        others = LanguageModel(languages, weights, frequencies(every[every % 5 != fold]), least)
        for row in every[fold::5]:
            parts = [starts[row][: n // 2] for n in LENGTHS if n // 2 < len(starts[row])]
            for part in (counts[row], *(gram_counts(p) for p in parts if any(map(str.isalpha, p)))):
                reached[length_class(part)].append(others.likeness(part))
    for size in range(1, len(least)):
        least[size] = np.quantile(reached[size], ERROR_RATE) if reached[size] else least[size - 1]
    return LanguageModel(languages, weights / temperature, usual, least)


def train(labelled: DataFrame) -> LanguageModel | None:
    """Learn from rows of ``labelled`` (text, lang and any others); None if no row has both and a letter.

    At most SAMPLE_PER_LANGUAGE rows of each language are used, picked by a hash of the whole row.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("pick"))
    sample = usable.select("lang", "text", F.xxhash64(*labelled.columns).alias("pick")).withColumn("place", place)
    sample = sample.where(F.col("place") <= SAMPLE_PER_LANGUAGE).select("lang", "text", "pick")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text, pick in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts = gram_counts(text)
                full = np.flatnonzero(counts)
                yield pa.RecordBatch.from_pydict({"lang": [lang], "pick": [pick], "start": [text[: LENGTHS[-1]]], "bucket": [full.astype(np.int32)], "n": [counts[full]]})

    rows = sample.mapInArrow(count, "lang string, pick long, start string, bucket array<int>, n array<long>").toPandas().sort_values(["pick", "lang"])
    if not len(rows):
        return None
    languages = tuple(sorted(set(rows["lang"])))
    counts = np.zeros((len(rows), BUCKETS), np.float32)
    for i, (bucket, n) in enumerate(zip(rows["bucket"], rows["n"], strict=True)):
        counts[i, bucket] = n
    return fit(counts, np.array([languages.index(x) for x in rows["lang"]]), languages, list(rows["start"]))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with lang_pred, score (0 to 1) and accepted for the whole text of every row.

    A text that is null or has no letter is ``und`` with score 0 and not accepted; so is every text
    if there is no model.  Columns of ``docs`` with these names are replaced.
    """
    added = ["lang_pred", "score", "accepted"]
    docs = docs.drop(*added)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, lettered in zip(batch.column("text"), batch.column(batch.num_columns - 1).to_pylist(), strict=True):
                if model is None or not lettered:
                    found.append((UNKNOWN, 0.0, False))
                    continue
                counts = gram_counts(text.as_py())
                scores = model.scores(counts)
                best = int(scores.argmax())
                found.append((model.languages[best], float(scores[best]), bool(model.accepts(counts))))
            columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.string(), pa.float64(), pa.bool_()), strict=True)] if found else []
            if columns:
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*batch.schema.names[:-1], *added])

    types = (T.StringType(), T.DoubleType(), T.BooleanType())
    schema = T.StructType([*docs.schema.fields, *[T.StructField(n, t) for n, t in zip(added, types, strict=True)]])
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(*docs.columns, lettered.alias(unused_name(docs, "has_letter"))).mapInArrow(predict, schema)
