"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. A document's expected copies are
its source's target over its source's size. The whole part of that is
certain. The rest is an inclusion probability p, which differs by source:
each document draws a random number u, documents are ranked by the odds of u
over the odds of p, and the first ones are taken until the words still wanted
are reached. The size of the sample is thus fixed, and the draws follow from
document ids, so a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridestats.session import materialize

#: No source's target exceeds this times its size, so no document is taken more often.
MOST_COPIES = 3

#: Ranks have RANK_BITS binary digits. The cut is found by sums over ranges of
#: ranks, DIGITS digits narrower in each of STEPS steps, then row by row.
RANK_BITS, DIGITS, STEPS = 48, 12, 2


def word_count(text: str = "text") -> Column:
    """Words of a text: runs of characters other than ASCII white space; null counts as none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most_copies: float = MOST_COPIES) -> DataFrame:
    """Word targets of the sources in ``sizes`` (source, source_size): source, source_size, target.

    In code point order, null last, the sources weigh 1, 2, 3, 1, 2, 3 and so
    on, and share the sum of all sizes by weight. A target stops at
    ``most_copies`` times its source's size; what it leaves over goes to the
    others by weight. All sources below their limit then have the same words
    per unit of weight. With the sources in the order in which they meet
    their limits, that level is the highest of the levels that follow if all
    sources before a given one stop at their limits.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.sum("limit").over(by_limit) + F.col("limit")
    weights_left = F.sum("weight").over(everything) - F.sum("weight").over(by_limit) + F.col("weight")
    return (
        sizes.withColumn("weight", (F.row_number().over(in_order) - 1) % 3 + 1)
        .withColumn("limit", F.lit(float(most_copies)) * F.col("source_size"))
        .withColumn("level", left / weights_left)
        .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def _ranked(docs: DataFrame, targets: DataFrame, size: str) -> DataFrame:
    """``docs`` with source_size, target, whole (certain copies) and rank (null: no chance of one more)."""
    draw = (F.pmod(F.xxhash64(F.lit("mix"), "doc_id", "source", size), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    chance = F.col("target") / F.col("source_size") - F.col("whole")
    odds = draw / (1 - draw) * (1 - chance) / chance
    return (
        docs.join(targets.withColumnRenamed("source", "its_source"), F.col("source").eqNullSafe(F.col("its_source")))
        .withColumn("whole", F.when(F.col(size) > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn(
            "rank",
            F.when((F.col(size) > 0) & (chance > 1e-9), F.floor(odds / (1 + odds) * F.lit(float(1 << RANK_BITS)))),
        )
        .drop("its_source")
    )


def _cuts(ranked: DataFrame) -> DataFrame:
    """The rank up to which each source's documents are taken: cut_source, cut.

    Words are summed by ranges of ranks, narrower in each step, so a source
    with a third of all rows is added up before the shuffle. Only the last
    range, a tiny share of a source, is ordered row by row.
    """
    found = ranked.groupBy(F.col("source").alias("cut_source")).agg(
        (F.first("target") - F.sum(F.col("whole") * F.col("size"))).alias("missing"),
        F.lit(0).cast("long").alias("range"),
    )
    rows = ranked.filter(F.col("rank").isNotNull()).select("source", "rank", "size")
    for step in range(STEPS + 1):
        above = RANK_BITS - DIGITS * step
        below = above - DIGITS if step < STEPS else 0
        here = F.col("source").eqNullSafe(F.col("cut_source")) & (F.shiftright("rank", above) == F.col("range"))
        sums = (
            rows.join(found, here)
            .groupBy("cut_source", F.shiftright("rank", below).alias("range"))
            .agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
        )
        upto = F.sum("words").over(Window.partitionBy("cut_source").orderBy("range"))
        sums = sums.withColumn("before", upto - F.col("words"))
        if step < STEPS:
            at = F.max_by(F.struct(F.col("missing") - F.col("before"), "range"), "range")
            at = sums.filter(F.col("before") <= F.greatest("missing", F.lit(0))).groupBy("cut_source").agg(at.alias("at"))
            found = materialize(at.select("cut_source", F.col("at.col1").alias("missing"), "at.range"))
    # The document that crosses the target is taken if that comes nearer to it.
    taken = F.col("before") + F.col("words") / 2 <= F.col("missing")
    cut = F.coalesce(F.max(F.when(taken, F.col("range"))), F.min("range") - 1)
    return sums.groupBy("cut_source").agg(cut.alias("cut"))


def _take(ranked: DataFrame, cuts: DataFrame) -> DataFrame:
    """``ranked`` with ``copies`` in place of whole and rank."""
    extra = F.coalesce((F.col("rank") <= F.col("cut")).cast("int"), F.lit(0))
    return (
        ranked.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
        .withColumn("copies", (F.col("whole") + extra).cast("int"))
        .drop("cut_source", "cut", "whole", "rank")
    )


def _plan(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sizes of the documents, targets of the sources, and the sources' cuts."""
    sized = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    targets = materialize(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))
    return sized, targets, materialize(_cuts(_ranked(sized, targets, "size")))


def mix_plan(docs: DataFrame) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, source, text).

    Returns doc_id, source, size (words), source_size, target and copies. A
    null source is a source of its own; a document without words is not
    taken; rows that repeat each other are taken together. An empty table
    gives an empty plan.
    """
    sized, targets, cuts = _plan(docs)
    return _take(_ranked(sized, targets, "size"), cuts)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with the columns of ``docs``.

    Only the small tables of the sources meet the texts, so the texts are not
    shuffled while those tables are small.
    """
    _, targets, cuts = _plan(docs)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    ranked = _ranked(docs.select("doc_id", "source", word_count().alias("size"), row), targets, "size")
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return _take(ranked, cuts).filter("copies > 0").withColumn("copy", copies).select("row.*")
