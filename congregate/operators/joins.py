"""Join shapes that Spark has no single operator for, written as equi-joins.

Every operator here reduces a theta join (OR of conditions, substring
membership, interval containment, list membership) to an equi-join on a
derived key, so that Catalyst can plan a hash or sort-merge join instead of a
nested loop, and adaptive execution can split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows of one side per salt bucket when a hot key is split across tasks.
ROWS_PER_SALT = 4096

# Tasks per core where few rows make many pairs, so that uneven tasks even out.
TASKS_PER_CORE = 4


def salted_pair_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: str,
    right_id: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner equi-join on ``keys`` where one key value may hold a large share of either side.

    A key's rows are split into ``ceil(rows / rows_per_salt)`` buckets on each side, by a hash of the
    row's id, and every left bucket meets every right bucket in a task of its own.  The output is that
    of a plain join; the copies made are fewer than the pairs put out.
    """
    spread_left, spread_right = _spread(left, right, list(keys), left_id, right_id, rows_per_salt)
    return spread_left.join(spread_right, [*keys, "_l", "_r"], "inner").drop("_l", "_r")


def _spread(
    left: DataFrame, right: DataFrame, keys: list[str], left_id: str, right_id: str, rows_per_salt: int
) -> tuple[DataFrame, DataFrame]:
    """Both sides with the left bucket ``_l`` and right bucket ``_r`` in which their rows meet."""

    def buckets(count: str):
        return F.ceil(F.col(count) / F.lit(rows_per_salt)).cast("int")

    def bucket_of(row_id: str, count: str):
        return F.pmod(F.xxhash64(row_id), buckets(count).cast("long")).cast("int")

    def each_bucket(count: str):
        return F.explode(F.sequence(F.lit(0), buckets(count) - 1))

    sizes = (
        left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_left"))
        .join(right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_right")), keys, "inner")
    )
    spread_left = left.join(sizes, keys, "inner").withColumn("_l", bucket_of(left_id, "_left")).withColumn("_r", each_bucket("_right"))
    spread_right = right.join(sizes, keys, "inner").withColumn("_r", bucket_of(right_id, "_right")).withColumn("_l", each_bucket("_left"))
    return spread_left.drop("_left", "_right"), spread_right.drop("_left", "_right")


def folded_pair_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: str,
    right_id: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """The pairs of :func:`salted_pair_join`, with rows that differ only in their id folded into one.

    ``left_id`` and ``right_id`` hold lists, and every id of the one pairs with every id of the other, so what
    depends on the other columns is worked out once per row.  :func:`unfold_pairs` then puts out the pairs.
    The few bytes joined say nothing of how many pairs they make, so the number of tasks follows the cores.
    """
    unit = [*keys, "_l", "_r"]
    tasks = TASKS_PER_CORE * left.sparkSession.sparkContext.defaultParallelism

    def folded(side: DataFrame, row_id: str) -> DataFrame:
        same = [c for c in side.columns if c not in (*unit, row_id)]
        return side.repartition(tasks, *unit).groupBy(*unit, *same).agg(F.collect_list(F.struct(row_id)).alias(row_id))

    spread_left, spread_right = _spread(left, right, list(keys), left_id, right_id, rows_per_salt)
    return folded(spread_left, left_id).join(folded(spread_right, right_id), unit, "inner").drop("_l", "_r")


def folded_ids(table: DataFrame) -> list[str]:
    """The columns that hold lists of ids, as in the result of :func:`folded_pair_join`; other tables have none."""
    kinds = {f.name: f.dataType for f in table.schema}
    return [c for c, kind in kinds.items() if isinstance(kind, T.ArrayType) and getattr(kind.elementType, "names", None) == [c]]


def unfold_pairs(folded: DataFrame, *row_ids: str) -> DataFrame:
    """One row per pair of :func:`folded_pair_join`; a table without lists of ids stays as it is."""
    pairs = folded
    for row_id in row_ids or folded_ids(folded):
        pairs = pairs.select(*[c for c in pairs.columns if c != row_id], F.inline(row_id))
    return pairs.select(folded.columns)


def pair_count(folded: DataFrame) -> Column:
    """Aggregate: how many rows :func:`unfold_pairs` gives, from the lengths of the lists."""
    rows = F.lit(1).cast("long")
    for row_id in folded_ids(folded):
        rows = rows * F.size(row_id)
    return F.coalesce(F.sum(rows), F.lit(0).cast("long"))


def pairs_without_id(folded: DataFrame, left_id: str, right_id: str) -> DataFrame:
    """The pairs of :func:`unfold_pairs` in which an id is null, without forming the others."""

    def only(side: str, null: bool) -> Column:
        return F.filter(side, lambda item: item[side].isNull() == F.lit(null))

    either = F.array(
        F.struct(only(left_id, True).alias(left_id), F.col(right_id)),
        F.struct(only(left_id, False).alias(left_id), only(right_id, True).alias(right_id)),
    )
    others = [c for c in folded.columns if c not in (left_id, right_id)]
    return unfold_pairs(folded.select(*others, F.inline(either)), left_id, right_id)


def containing(texts: DataFrame, text: str, words: DataFrame, word: str) -> DataFrame:
    """Distinct (text, word) pairs where the text contains the word; empty words match nothing.

    Only substrings as long as some word are formed, so the join is on equality.
    """
    lengths = words.select(F.length(word).alias("_n")).distinct()
    sized = (
        texts.filter(F.col(text) != "").select(text).distinct()
        .select(text, F.explode(F.sequence(F.lit(1), F.length(text))).alias("_n"))
        .join(lengths, "_n")
    )
    starts = F.sequence(F.lit(1), F.length(text) - F.col("_n") + 1)
    pieces = sized.select(text, F.explode(F.transform(starts, lambda at: F.substring(text, at, F.col("_n")))).alias(word))
    return pieces.distinct().join(words.select(word).distinct(), word).select(text, word)


def join_like(texts: DataFrame, text: str, names: DataFrame, name: str) -> DataFrame:
    """Distinct (text, name) pairs where the comma list ``text`` is ``LIKE '%name%'``, wildcards in the name included.

    A match holds the name's longest part without comma or wildcard inside one item (or, for a name without
    such a part, its commas), so pairs are found by equality of substrings of distinct items and only these
    are compared as patterns.  Names of nothing but wildcards have no such part and are left out.
    """
    literal = F.array_sort(F.split(name, "[,%_]"), lambda a, b: F.length(b) - F.length(a))[0]
    part = F.when(literal != "", literal).otherwise(F.regexp_substr(name, F.lit(",+")))
    parts = names.select(name, part.alias("_part")).distinct()
    items = F.array_union(F.split(text, ","), F.regexp_extract_all(text, F.lit(",+"), 0))
    listed = texts.filter(F.col(text).isNotNull()).select(text).distinct().select(text, F.explode(items).alias("_item"))
    found = containing(listed, "_item", parts, "_part").join(listed, "_item").select(text, "_part").distinct()
    whole = F.col(name) == F.col("_part")
    pattern = F.concat(F.lit("%"), escape_like(F.col(name)), F.lit("%"))
    return found.join(parts, "_part").filter(whole | F.like(F.col(text), pattern)).select(text, name)


def join_in_window(
    points: DataFrame,
    windows: DataFrame,
    keys: Sequence[str],
    date: str,
    start: str,
    end: str,
    point_id: str,
    window_id: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Pairs of a point and a window with equal ``keys`` where ``start <= date <= end``.

    A null end is open; a null start or date matches nothing.  Windows are laid out over the months in which
    their key has points, and joined on key and month: what is formed beyond the pairs put out are those of
    a window's first and last month.
    """
    keys = list(keys)
    known = points.groupBy(*keys).agg(F.min(date).alias("_first"), F.max(date).alias("_last"))
    first, last = F.greatest(start, "_first"), F.least(end, "_last")
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month"))
    spread = windows.join(known, keys).filter(F.col(start).isNotNull() & (first <= last)).withColumn("_month", F.explode(months))
    dated = points.withColumn("_month", F.trunc(date, "month"))
    pairs = salted_pair_join(spread.drop("_first", "_last"), dated, [*keys, "_month"], window_id, point_id, rows_per_salt)
    inside = (F.col(start) <= F.col(date)) & (F.col(end).isNull() | (F.col(date) <= F.col(end)))
    return pairs.filter(inside).drop("_month")


def split_list(text: Column, sep: str = ",") -> Column:
    """A comma list as an array of trimmed items."""
    return F.transform(F.split(text, sep), lambda item: F.trim(item))


def first_list_item(text: Column, sep: str = ",") -> Column:
    """Trimmed first item of a comma list (later items are never tried)."""
    return F.trim(F.get(F.split(text, sep), 0))


def escape_like(pattern: Column) -> Column:
    """Escape backslashes so that a name is a LIKE pattern whose only wildcards are ``%`` and ``_``."""
    return F.regexp_replace(pattern, r"\\", r"\\\\")
