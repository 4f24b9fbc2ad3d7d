"""Secret scans with a ledger of blobs: no text is scanned twice by the same version of a rule.

Every version of every document is addressed by the digest of its text.  A ledger table keeps, per
blob and rule version, the spans found.  A scan looks only at pairs that the ledger lacks, adds
them to it, and joins the findings back to every document that ever held the blob.

Only blobs in which a rule's hint occurs are handed to the scanner; a text without the hint can't
match the rule.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from congregate.llm.stored import unused_name, written


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, the group whose length counts, its least length, and a hint that every match holds."""

    kind: str
    pattern: str
    group: int
    least: int
    hint: str

    @property
    def version(self) -> str:
        """Changes whenever the rule does."""
        return f"{self.kind}-{sha256(repr(self).encode()).hexdigest()[:12]}"


RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        6,
        r"(?i)password|passwd|secret|token|api_?key",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20, r"AKIA[A-Z0-9]{16}"),
    Rule("hex", r"[0-9a-f]+", 0, 24, r"[0-9a-f]{24}"),
)
#: What a masked secret reads as.
MARK = "[SECRET]"
SPANS = "array<struct<start:int,end:int>>"


def find_spans(rule: Rule, text: str) -> list[dict[str, int]]:
    """The rule's leftmost matches that don't overlap, without those that are too short (in characters)."""
    found = re.finditer(rule.pattern, text, re.ASCII)
    return [{"start": m.start(), "end": m.end()} for m in found if m.end(rule.group) - m.start(rule.group) >= rule.least]


def update_ledger(versions: DataFrame, ledger: DataFrame | None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the pairs of blob and rule version that ``ledger`` lacks.

    ``versions`` has blob and text.  Returns the new ledger rows: blob, rule, spans.
    """
    hinted = F.array_compact(F.array(*[F.when(F.col("text").rlike(r.hint), F.lit(r.version)) for r in rules]))
    pairs = versions.select("blob", "text", hinted.alias("hinted"))
    every = F.array(*[F.lit(r.version) for r in rules])
    if ledger is None:
        open_pairs = pairs.withColumn("rules", every)
    else:
        known = ledger.groupBy("blob").agg(F.collect_set("rule").alias("known"))
        missing = F.array_except(every, F.coalesce("known", F.array().cast("array<string>")))
        open_pairs = pairs.join(known, "blob", "left").select("blob", "text", "hinted", missing.alias("rules"))
    by_version = {r.version: r for r in rules}

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(b, v, find_spans(by_version[v], t)) for b, t, vs in batch.itertuples(index=False) for v in vs]
            yield pd.DataFrame(rows, columns=["blob", "rule", "spans"])

    worth = F.array_intersect("rules", "hinted")
    texts = open_pairs.where(F.size(worth) > 0).groupBy("blob").agg(F.first("text").alias("text"), F.first(worth).alias("rules"))
    scanned = texts.mapInPandas(scan, f"blob string, rule string, spans {SPANS}")
    idle = open_pairs.select("blob", F.explode(F.array_except("rules", "hinted")).alias("rule")).distinct()
    return scanned.unionByName(idle.withColumn("spans", F.array().cast(SPANS)))


def scan_texts(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """Findings per distinct text of ``docs`` that holds any, and the ledger with what this scan added.

    Findings have blob (see :func:`blob`) and found, an array of (start, rank, kind, end) in ascending
    order, where rank is the rule's place in ``rules``; positions are in characters, ends exclusive.
    """
    added = written(update_ledger(docs.select(blob().alias("blob"), F.coalesce("text", F.lit("")).alias("text")), ledger, rules), "secret-ledger")
    ledger = added if ledger is None else ledger.unionByName(added)
    ranks = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.version, i)])
    kinds = F.create_map(*[F.lit(x) for r in rules for x in (r.version, r.kind)])
    hits = ledger.where(F.size("spans") > 0).where(F.col("rule").isin([r.version for r in rules]))
    hits = hits.select("blob", F.explode("spans").alias("span"), ranks[F.col("rule")].alias("rank"), kinds[F.col("rule")].alias("kind"))
    hit = F.struct("span.start", "rank", "kind", "span.end")
    return hits.groupBy("blob").agg(F.array_sort(F.collect_list(hit)).alias("found")), ledger


def blob() -> Column:
    """Address of a row's text; a null text counts as an empty one."""
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def scan_documents(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """doc_id and found (see :func:`scan_texts`; empty if none) of every row of ``docs``, and the new ledger.

    Rows come out as often as they go in; columns other than doc_id and text are left out.
    """
    per_blob, ledger = scan_texts(docs, ledger, rules)
    empty = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    found = docs.select("doc_id", blob().alias("blob")).join(per_blob, "blob", "left")
    return found.select("doc_id", F.coalesce("found", empty).alias("found")), ledger


def masked(text: str, found: str) -> Column:
    """Column ``text`` with a mark in place of every span of column ``found``; overlapping spans share one."""
    text = F.col(text)
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def add(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        apart = F.struct(F.concat(state["done"], kept, F.lit(MARK)).alias("done"), span["end"].alias("at"))
        return F.when(span["start"] >= state["at"], apart).otherwise(
            F.struct(state["done"].alias("done"), F.greatest(state["at"], span["end"]).alias("at"))
        )

    return F.aggregate(found, start, add, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.char_length(text))))


def mask_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with all secrets in column text masked, other columns and rows as they are."""
    found, _ = scan_texts(docs)
    key, spans = unused_name(docs, "blob"), unused_name(docs, "found")
    named = docs.withColumn(key, blob()).join(found.select(F.col("blob").alias(key), F.col("found").alias(spans)), key, "left")
    text = F.when(F.col(spans).isNull(), F.col("text")).otherwise(masked("text", spans))
    return named.withColumn("text", text).select(docs.columns)
