"""SimHash near-duplicates: fingerprints within a few bits of each other, found by a trie self-join.

The distinct fingerprints form a binary trie.  A pair of its nodes can hold similar fingerprints
only if the bits on their two paths differ in no more than the allowed number; starting from the
root paired with itself, pairs of children are followed and dropped once they exceed it.  The first
levels are walked by Spark: each pair of nodes at a fixed depth that is within the budget becomes one
task's work, and the task walks the two subtrees in numpy.  A task returns a spanning forest of the
links it found, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from congregate.operators.components import component_roots
from congregate.llm.stored import written

SEED = 42
#: Fingerprints under one node where tasks take over, on average.
NODE_FINGERPRINTS = 8192
#: Node pairs walked at once within a task.
WALKED = 1 << 18


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of the text's word shingles, as a signed integer; 0 for a text without words.

    A-Z are lower-cased, words are what ASCII white space separates, repeats count.  A bit is set if
    more than half of the shingles' XXH64 values have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    if len(words) > shingle_words:
        ends, starts = ends[shingle_words - 1 :], starts[: len(words) - shingle_words + 1]
    else:
        ends, starts = ends[-1:], starts[:1]
    pieces = map(joined.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), np.uint64, len(starts))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint of every row of ``docs``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {id_type}, fingerprint long")


def split(values: np.ndarray, low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
    """Where, in each node's run of sorted ``values``, the fingerprints with ``bit`` set begin."""
    above = np.uint64((1 << 64) - (1 << (bit + 1)) if bit < 63 else 0)
    return np.clip(np.searchsorted(values, (values[low] & above) | np.uint64(1 << bit)), low, high)


def trie_links(left: np.ndarray, right: np.ndarray, first_bit: int, used: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs of fingerprints that differ in at most ``budget`` bits.

    ``left`` and ``right`` are sorted and distinct; ``used`` bits above ``first_bit`` are known to
    differ.  If both are the same array, each pair comes once and none of a fingerprint with itself.
    """
    same = left is right
    root = [np.array([x], np.int64) for x in (0, len(left), 0, len(right), used)]
    stack = [(first_bit, root)] if len(left) and len(right) else []
    while stack:
        bit, pairs = stack.pop()
        if len(pairs[0]) > WALKED:
            stack += [(bit, [p[at : at + WALKED] for p in pairs]) for at in range(0, len(pairs[0]), WALKED)]
            continue
        a, a_end, b, b_end, errors = pairs
        single = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[single], b[single]
        near = np.bitwise_count(left[x] ^ right[y]) <= budget
        if same:
            near &= x != y
        if near.any():
            yield x[near], y[near]
        if bit < 0 or single.all():
            continue
        a, a_end, b, b_end, errors = (p[~single] for p in pairs)
        a_mid, b_mid = split(left, a, a_end, bit), split(right, b, b_end, bit)
        children = [
            np.concatenate(p)
            for p in zip(
                (a, a_mid, b, b_mid, errors),
                (a_mid, a_end, b_mid, b_end, errors),
                (a, a_mid, b_mid, b_end, errors + 1),
                (a_mid, a_end, b, b_mid, errors + 1),
                strict=True,
            )
        ]
        alive = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= budget)
        if same:
            alive &= children[0] <= children[2]
        if alive.any():
            stack.append((bit - 1, [p[alive] for p in children]))


def join_smaller(labels: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Bring the groups of ``x`` and ``y`` together in ``labels``, where each node points to a smaller one or itself."""
    while True:
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]
        a, b = labels[x], labels[y]
        apart = a != b
        if not apart.any():
            return
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])


def similar_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links a, b that connect all fingerprints within ``max_bits`` of each other.

    ``distinct`` has a column fingerprint without repeats.  The links form the same components as
    all similar pairs do.
    """
    depth = max(0, min(16, (distinct.count() // NODE_FINGERPRINTS).bit_length()))
    masks = [sum(1 << b for b in bits) for n in range(max_bits + 1) for bits in combinations(range(depth), n)]
    node = F.shiftrightunsigned("fingerprint", 64 - depth) if depth else F.lit(0).cast("long")
    met = distinct.select("fingerprint", node.alias("node")).withColumn("mask", F.explode(F.array(*[F.lit(m).cast("long") for m in masks])))
    other = F.col("node").bitwiseXOR(F.col("mask"))
    met = met.select(
        F.least("node", other).alias("low"), F.greatest("node", other).alias("high"), (F.col("node") > other).alias("upper"), "fingerprint"
    )

    def walk(group: pa.Table) -> pa.Table:
        values = group["fingerprint"].to_numpy().view(np.uint64)
        upper = group["upper"].to_numpy()
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        left = np.sort(values[~upper])
        right = left if low == high else np.sort(values[upper])
        shift = 0 if left is right else len(left)
        labels = np.arange(len(left) + (shift and len(right)))
        for x, y in trie_links(left, right, 63 - depth, (low ^ high).bit_count(), max_bits):
            join_smaller(labels, x, y + shift)
        nodes = left if left is right else np.concatenate([left, right])
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.table({"a": nodes[linked].view(np.int64), "b": nodes[labels[linked]].view(np.int64)})

    return met.groupBy("low", "high").applyInArrow(walk, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and component of every row of ``docs`` (doc_id, text).

    Returns doc_id, fingerprint (signed 64-bit) and component_id, the smallest doc_id that can be
    reached over links of at most ``max_bits`` differing bits.  Texts without words share fingerprint
    0.  Rows with a null doc_id take part; a component of only such rows has a null component_id.
    """
    rows = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = component_roots(similar_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
