"""Mixing sources to target weights by repeating and thinning documents.

The words of each source are counted, and every source gets a target in proportion to its weight,
up to a number of repeats; what a small source can't take is shared among the others by weight.
Target over size is the source's repetition rate: each document is taken as often as the rate's whole
part says, and once more with a probability equal to the fraction.  That draw is a hash of the
document and a seed, so the same mix comes out however often tasks run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from congregate.llm.stored import in_order, part_offsets, written

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Hash values are cut to as many bits as a double holds exactly.
DRAW_BITS = 53


def cycled_weights(docs: DataFrame, cycle: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Source and weight: the sources in order of code points, null last, take the weights of ``cycle`` in turn."""
    sources = docs.groupBy("source").agg(F.count("*").alias("rows")).withColumn("unnamed", F.col("source").isNull())
    ordered = in_order(sources, ["unnamed", "source"], "mix-sources")
    before = part_offsets(ordered, F.lit(1))
    place = (F.col("seq") + F.col("before")) % len(cycle)
    return ordered.join(F.broadcast(before), "part").select("source", F.get(F.lit([*cycle]), place.cast("int")).alias("weight"))


def share_targets(sources: DataFrame, most: int) -> DataFrame:
    """``sources`` (source_size, weight) with ``target``: its share of all sizes, at most ``most`` times its own size.

    A target is the weight times a level common to all sources that stay under their limit.  The level
    rises as sources reach theirs, until no more do; each step reads two sums over the sources.
    """
    limit = F.col("source_size") * most
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, last = 0.0, None
    while level != last:
        full = limit <= F.col("weight") * level
        taken, open_weight = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        level, last = (total - (taken or 0)) / open_weight if open_weight else level, level
    return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * level))


def _planned(docs: DataFrame, weights: DataFrame, most: int, seed: int) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with its size, its source's size and target, and its number of copies."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = docs.groupBy("source").agg(F.sum(size).alias("source_size"))
    weighed = sizes.join(weights.withColumnRenamed("source", "weighed"), F.col("source").eqNullSafe(F.col("weighed")), "left")
    sources = written(weighed.select("source", "source_size", F.coalesce("weight", F.lit(0)).alias("weight")), "mix-weights")
    rates = share_targets(sources, most).select(
        F.col("source").alias("mixed"), "source_size", "target", F.try_divide("target", "source_size").alias("rate")
    )
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text"), F.lit(1 << DRAW_BITS)) / float(1 << DRAW_BITS)
    whole = F.floor("rate")
    copies = F.coalesce(whole + (draw < F.col("rate") - whole).cast("long"), F.lit(0))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), size.alias("size"))
    return rows.join(rates, F.col("doc.source").eqNullSafe(F.col("mixed")), "left").select(
        "doc", "size", "source_size", "target", copies.alias("copies")
    )


def plan_mix(docs: DataFrame, weights: DataFrame, most: int = 3, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: doc_id, size (words), source_size, target, copies.

    ``weights`` has source and weight, each source once; null names the documents without a source, and
    a source it lacks is left out of the mix.  A null text has no words.  Sources without words have the
    target 0 and give no copies.  Rows with equal doc_id and text are taken equally often.
    """
    return _planned(docs, weights, most, seed).select("doc.doc_id", "size", "source_size", "target", "copies")


def mix(docs: DataFrame, weights: DataFrame, most: int = 3, seed: int = 0) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as :func:`plan_mix` says."""
    copies = _planned(docs, weights, most, seed).where("copies > 0")
    return copies.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
