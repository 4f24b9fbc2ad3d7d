"""Pointer chains: map every row to the end of its chain of "replaced by" pointers.

Pointer doubling: each round, every unresolved row jumps to where its target
points, so a chain of length ``n`` resolves in ``ceil(log2 n)`` rounds.  Each
round is one join and is checkpointed to the shared checkpoint folder, so
lineage stays short and a lost executor recomputes one round, not all of them.
Only two counters return to the driver per round.

A row whose chain meets a missing id (dangling) or loops (cycle) never
resolves; it maps to itself with zero hops.  The loop stops after the first
round that resolves nothing new: chains are suffix-closed (if a row is ``d``
steps from its end, a row ``d-1`` steps away exists), so a round that resolves
nothing means no longer chain is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from congregate.session import checkpoint_root


def resolve_chains(nodes: DataFrame, id_col: str, next_col: str) -> DataFrame:
    """``(id, current_id, hops)`` for every distinct ``id`` in ``nodes``.

    ``nodes`` must have one row per id; ``next_col`` is NULL at the end of a chain.
    """
    checkpoint_root(nodes.sparkSession)
    state = nodes.select(
        F.col(id_col).alias("_id"),
        F.coalesce(F.col(next_col), F.col(id_col)).alias("_target"),
        F.when(F.col(next_col).isNull(), 0).otherwise(1).cast("bigint").alias("_hops"),
        F.col(next_col).isNull().alias("_done"),
        F.lit(False).alias("_dead"),
    ).checkpoint()

    resolved = state.filter("_done").count()
    while True:
        pending = state.filter(~F.col("_done") & ~F.col("_dead")).alias("u")
        target = state.alias("t")
        stepped = pending.join(target, F.col("u._target") == F.col("t._id"), "left").select(
            F.col("u._id").alias("_id"),
            F.coalesce(F.col("t._target"), F.col("u._target")).alias("_target"),
            (F.col("u._hops") + F.coalesce(F.col("t._hops"), F.lit(0))).alias("_hops"),
            F.coalesce(F.col("t._done"), F.lit(False)).alias("_done"),
            (F.col("t._id").isNull() | F.coalesce(F.col("t._dead"), F.lit(False))).alias("_dead"),
        )
        state = state.filter(F.col("_done") | F.col("_dead")).unionByName(stepped).checkpoint()
        counts = state.agg(
            F.count_if("_done").alias("done"), F.count_if(~F.col("_done") & ~F.col("_dead")).alias("pending")
        ).first()
        if counts["done"] == resolved or counts["pending"] == 0:
            break
        resolved = counts["done"]

    return state.select(
        F.col("_id").alias(id_col),
        F.when(F.col("_done"), F.col("_target")).otherwise(F.col("_id")).alias("current_id"),
        F.when(F.col("_done"), F.col("_hops")).otherwise(F.lit(0)).cast("bigint").alias("hops"),
    )
