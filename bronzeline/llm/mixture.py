"""Mixing of sources to target weights by fitting documents to word budgets.

Every source gets a budget of words.  Whole repeats of the source fill most of
it; the rest is filled by documents chosen by their length alone: lengths and
their counts are all that the fit looks at.  It takes the same share of every
length, then solves the small remainder as a bounded knapsack, and last picks
that many documents of each length in a seeded order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bronzeline.llm.tables import saved
from bronzeline.session import ship_package

_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixRule:
    weights: tuple[float, ...] = (1, 2, 3)  # of the sources in order, repeating
    most_repeats: int = 3  # no source or document is taken more often
    seed: int = 17
    exact_words: int = 1 << 14  # budget left to the knapsack


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("bigint")


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int, exact_words: int = 1 << 14) -> np.ndarray:
    """How many documents of each length to take so that their words come to ``budget`` or just below.

    ``lengths`` are distinct and positive, with ``counts`` documents each.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    # The same share of every length leaves a remainder of less than one document of each.
    take = counts * budget // total if total < 2**31 else (counts * (budget / total)).astype(np.int64)
    rest = budget - int((lengths * take).sum())
    for i in np.argsort(-lengths):
        more = min(counts[i] - take[i], max(0, rest - exact_words) // lengths[i])
        take[i] += more
        rest -= int(more * lengths[i])
    # Bounded knapsack: each count is split into powers of two, each used once.
    items = []
    for i in np.flatnonzero((lengths <= rest) & (counts > take)):
        left, size = min(int(counts[i] - take[i]), rest // int(lengths[i])), 1
        while left > 0:
            items.append((i, min(size, left)))
            left -= size
            size *= 2
    by = np.full(rest + 1, -1)  # the first item that reaches each sum
    reached = np.zeros(rest + 1, bool)
    reached[0] = True
    for number, (i, n) in enumerate(items):
        step = int(lengths[i]) * n
        if step <= rest:
            new = np.flatnonzero(reached[: rest + 1 - step] & ~reached[step:]) + step
            reached[new] = True
            by[new] = number
            if reached[rest]:
                break
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, n = items[by[at]]
        take[i] += n
        at -= int(lengths[i]) * n
    return take


def source_targets(sizes: DataFrame, rule: MixRule) -> DataFrame:
    """(source, source_size, target) from (source, source_size): the words of all sources, shared by weight.

    No target exceeds ``most_repeats`` times its source; what such a source
    leaves is shared among the others by weight.  One row per source.
    """
    everything = Window.partitionBy()
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in rule.weights])
    full = F.col("source_size") * F.lit(float(rule.most_repeats))
    weighed = (sizes.withColumn("weight", F.element_at(weights, F.pmod(F.row_number().over(ordered) - 1, F.lit(len(rule.weights))) + 1))
               .withColumn("full", full).withColumn("ratio", F.col("full") / F.col("weight")))
    # Sources fill up in the order of their ratio; the first that does not fill sets the level for the rest.
    before = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levelled = weighed.withColumn("level", level)
    free = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))).over(everything)["level"]
    return levelled.select("source", "source_size", F.coalesce(F.least(free * F.col("weight"), "full"), "full").alias("target"))


def mix_sources(docs: DataFrame, rule: MixRule = MixRule()) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for each row of ``docs`` (doc_id, text, source).

    ``size`` counts the text's words (null: 0), ``target`` is the source's
    budget in words and ``taken`` the words that the mix takes of the document,
    repeats counted.  Sources are ordered by code point, null last, and weighed
    by the rule's repeating weights.  The same input gives the same mix.
    """
    ship_package(docs.sparkSession)
    order = F.xxhash64(F.lit(rule.seed), "doc_id")
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    lengths = saved(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "lengths")
    targets = source_targets(lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), rule)
    targets = targets.withColumn("whole", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)))
    targets = saved(targets.withColumn("rest", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("bigint")), "targets")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group[group["size"] > 0].sort_values("size")
        take = fit_lengths(group["size"].to_numpy(), group["n"].to_numpy(), int(group["rest"].iloc[0]), rule.exact_words) if len(group) else []
        return group.assign(take=take)[["source", "size", "take"]]

    def by_source(left: DataFrame, right: DataFrame, *more: str) -> DataFrame:
        """Left join on source, where null equals null, and ``more``."""
        other = right.select(*[F.col(c).alias(f"_{c}") if c in ("source", *more) else F.col(c) for c in right.columns])
        on = left["source"].eqNullSafe(other["_source"])
        for c in more:
            on &= left[c] == other[f"_{c}"]
        return left.join(other, on, "left").drop("_source", *[f"_{c}" for c in more])

    fitted = by_source(lengths, targets).groupBy("source").applyInPandas(fit, "source string, size bigint, take bigint")
    plan = saved(by_source(by_source(lengths, targets), fitted, "size"), "plan")
    # The first ``take`` documents of each length in seeded order.  A length may hold a large
    # share of all documents, so places are counted over slices of the order.
    sliced = sized.withColumn("slice", F.pmod(F.shiftrightunsigned(order, 20), F.lit(4096)))
    placed = by_source(sliced, plan, "size")
    part = placed.where("take > 0 and take < n")
    before = Window.partitionBy("source", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (part.groupBy("source", "size", "slice").agg(F.count("*").alias("here"))
              .withColumn("before", F.coalesce(F.sum("here").over(before), F.lit(0))).drop("here"))
    inside = Window.partitionBy("source", "size", "slice").orderBy(order, "doc_id")
    ranked = by_source(part.withColumn("place", F.row_number().over(inside)), starts, "size", "slice")
    some = ranked.withColumn("extra", (F.col("before") + F.col("place") <= F.col("take")).cast("int"))
    rest = placed.where("take is null or take = 0 or take = n").withColumn("extra", (F.coalesce("take", F.lit(0)) > 0).cast("int"))
    columns = ["doc_id", "size", "source_size", "target", (F.col("size") * (F.col("whole") + F.col("extra"))).cast("bigint").alias("taken")]
    return some.select(*columns).unionByName(rest.select(*columns))
