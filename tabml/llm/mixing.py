"""Mixing documents from several sources in given proportions.

Every source gets a target number of words by its weight, at most a few times
what it holds.  Each document is first taken as often as the target covers the
whole source.  The rest of the target is filled by Pareto order sampling:
documents are ranked by random odds divided by inclusion odds, and taken in
that order until their words fill it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.llm.storage import saved
from tabml.operators.cumulative import running_sums

WORD = r"[^\x20\x09-\x0D]+"
#: Passes that fill what is left of a target; each later one takes only documents that fit.
FILLS = 3
#: Sources up to which their table is broadcast to the documents; more are joined.
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float = 3.0, share: float = 1.0) -> DataFrame:
    """Target words of each source from a table of ``source`` and ``source_size``.

    Sources in order of their code points, null last, weigh ``weights`` in turn
    and divide ``share`` of all words.  No target exceeds ``most`` times its
    source; what is above goes to the other sources by weight.  Adds ``target``.

    With sources sorted by the level (words per unit of weight) at which they
    are full, the common level is the highest that any of them would give if
    all sources before it were full.
    """
    order = Window.orderBy(F.col("source").cast("binary").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighed = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    full = F.col("source_size") * F.lit(float(most))
    by_level = Window.orderBy(full / F.col("_weight"), F.col("source").cast("binary"))
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    level = (everything - F.coalesce(F.sum(full).over(before), F.lit(0.0))) / F.sum("_weight").over(onwards)
    levelled = weighed.withColumn("_level", level).withColumn("_level", F.max("_level").over(Window.partitionBy()))
    return levelled.select(*sizes.columns, F.least(full, F.col("_level") * F.col("_weight")).alias("target"))


def _rank(id_col: str, text_col: str, size: Column, seed: int) -> Column:
    """Random odds over inclusion odds; the latter grow with the square root of a document's words.

    The random number comes from the id and the text, so a rerun draws the same.
    A source's overall share would multiply all its ranks alike and is left out.
    """
    drawn = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    uniform = (F.shiftrightunsigned(drawn, 11).cast("double") + 0.5) / float(1 << 53)
    return uniform / (1 - uniform) / F.sqrt(F.greatest(size, F.lit(1)).cast("double"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    most: float = 3.0,
    share: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add to every row of ``docs`` the ``copies`` that the mix takes of it, from 0 to ``most`` rounded up.

    Also adds ``size`` (words cut at ASCII white space, 0 for null texts),
    ``source_size`` and ``target`` (words of its source and how many the mix aims
    at).  These names replace columns of ``docs`` so called.  Null sources form
    one source.  Texts without words never fill a gap.  Rows with equal id and text are taken alike.  Reruns over the
    same rows take the same documents.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    rank = _rank(id_col, text_col, size, seed)
    drawn = saved(
        docs.select(F.col(source_col).alias("source"), size.alias("size"), rank.alias("rank"))
        .groupBy("source", "size", "rank")
        .agg(F.sum("size").alias("words"))
    )
    totals = drawn.groupBy("source").agg(F.sum("words").alias("source_size"))
    held = F.col("source_size")
    whole = F.when(held > 0, F.floor(F.col("target") / held)).otherwise(0).cast("int")
    plan = source_targets(totals, weights, most, share).withColumn("whole", whole)
    plan = saved(plan.withColumn("gap0", F.col("target") - F.col("whole") * held).withColumn("upto0", F.lit(0.0)))
    for n in range(FILLS):
        plan = saved(_fill(drawn, plan, n))

    plan = plan.select([F.col(c).alias(f"_mix_{c}") for c in plan.columns])
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    measured = docs.withColumns({"size": size, "_mix_rank": rank})
    extra = reduce(Column.__or__, (_taken(n, "size", "_mix_rank", "_mix_") for n in range(FILLS)))
    return (
        measured.join(plan, measured[source_col].eqNullSafe(F.col("_mix_source")))
        .withColumns(
            {
                "source_size": F.col("_mix_source_size"),
                "target": F.col("_mix_target"),
                "copies": F.col("_mix_whole") + extra.cast("int"),
            }
        )
        .select(*dict.fromkeys([*docs.columns, "size", "source_size", "target", "copies"]))
    )


def _taken(n: int, size: str, rank: str, prefix: str = "") -> Column:
    """Whether pass ``n`` took a document: it fits the gap, and lies between two cuts of the order."""
    after, upto, gap = (F.col(f"{prefix}{c}") for c in (f"upto{n}", f"upto{n + 1}", f"gap{n}"))
    return (F.col(rank) > after) & (F.col(rank) <= upto) & F.col(size).between(1, gap)


def _fill(drawn: DataFrame, plan: DataFrame, n: int) -> DataFrame:
    """Add to the plan how far down the order pass ``n`` goes, and the gap it leaves."""
    left = plan.select(F.col("source").alias("of"), f"gap{n}", f"upto{n}")
    fitting = drawn.join(left, F.col("source").eqNullSafe(F.col("of"))).where(
        (F.col("rank") > F.col(f"upto{n}")) & F.col("size").between(1, F.col(f"gap{n}"))
    )
    ranked = fitting.groupBy("source", "rank").agg(F.sum("words").alias("words"), F.first(f"gap{n}").alias("gap"))
    filled = (
        running_sums(ranked, ["source"], "rank", ["words"])
        .where("words_cum <= gap")
        .groupBy(F.col("source").alias("of"))
        .agg(F.max("rank").alias("last"), F.max("words_cum").alias("used"))
    )
    return plan.join(filled, F.col("source").eqNullSafe(F.col("of")), "left").select(
        *plan.columns,
        F.coalesce("last", f"upto{n}").alias(f"upto{n + 1}"),
        (F.col(f"gap{n}") - F.coalesce("used", F.lit(0))).alias(f"gap{n + 1}"),
    )
