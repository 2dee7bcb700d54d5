"""Mix documents of several sources to target weights, in words.

Sources get their target by weight, but never more than a set number of
epochs.  Within a source, documents are ordered by exponential keys divided by
their quality weight, so better documents tend to come first.  Whole epochs
are taken first; the rest of the target goes to the first documents in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from barlake.llm.tables import staged

#: Slices of the key range.  Only sums of a slice are shuffled, and a source's cut is sought in one of them.
SLICES = 4096


def _words(text: Column) -> Column:
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+"))


def measured(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
             seed: int = 17) -> DataFrame:
    """``doc_id, source, size, key`` of every row.

    ``size`` counts words; a null text has none.  The quality weight is the
    share of different words.  The key depends only on the id, the weight and
    the seed, so reruns agree and repeated rows go together.
    """
    shape = F.transform(F.array(_words(F.col(text))), lambda w: F.struct(
        F.coalesce(F.size(w), F.lit(0)).cast("long").alias("size"),
        F.size(F.array_distinct(w)).alias("different")))[0]
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), shape.alias("shape"))
    size = F.when(F.col("shape.different").isNull() | (F.col("shape.size") < 0), 0).otherwise(F.col("shape.size"))
    quality = F.greatest(F.col("shape.different") / F.greatest(size, F.lit(1)), F.lit(0.05))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 1) / F.lit(float(1 << 53))
    return rows.select("doc_id", "source", size.cast("long").alias("size"),
                       (-F.log(uniform) / F.coalesce(quality, F.lit(0.05))).alias("key"))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, epochs: int) -> DataFrame:
    """``source, source_size, target`` for ``sizes(source, source_size)``, one row per source.

    Sources in code point order, null last, take the weights in turn.  No
    target exceeds ``epochs`` times its source; what is above is shared among
    the others by weight.  Sorting sources by how soon they fill up gives the
    common level at once.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    whole = Window.partitionBy()
    return sizes.withColumns({
        "weight": F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(turn, F.lit(len(weights)))),
        "most": F.col("source_size") * float(epochs),
        "wanted": F.sum("source_size").over(whole) * float(share),
    }).withColumn("fills_at", F.col("most") / F.col("weight")).withColumn(
        "level", (F.col("wanted") - before) / after).withColumn(
        "level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(whole)).select(
        "source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def mixing_plan(rows: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                epochs: int = 2) -> DataFrame:
    """One row per source: ``source, source_size, target, whole, last_key``.

    Every document is taken ``whole`` times, and once more if its key is at
    most ``last_key``.  ``rows`` is the result of ``measured``.
    """
    sliced = rows.withColumn("slice", F.floor(F.col("key") / (F.col("key") + 1) * SLICES))
    slices = sliced.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = targets.withColumn("whole", whole).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size"))
    order = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = slices.withColumn("before", F.coalesce(F.sum("words").over(order), F.lit(0)))
    cuts = staged(_per_source(sums, targets.select("source", "rest")).where(
        "before < rest and before + words >= rest"), "cuts")
    near = _per_source(sliced, cuts.select("source", F.col("slice").alias("cut_slice"), "before", "rest")).where(
        "slice = cut_slice").groupBy("source", "key", "before", "rest").agg(F.sum("size").alias("size"))
    so_far = F.coalesce(F.sum("size").over(Window.partitionBy("source").orderBy("key").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    taken = near.withColumn("middle", F.col("before") + so_far + F.col("size") / 2).groupBy("source").agg(
        F.max(F.when(F.col("middle") < F.col("rest"), F.col("key"))).alias("cut"), F.min("key").alias("start"))
    # Where the slice's first document is already too much, the cut lies just before it.
    last = F.coalesce("cut", F.col("start") * (1 - 1e-15), F.lit(-1.0))
    return _per_source(targets, taken, "left").select("source", "source_size", "target", "whole",
                                                      last.alias("last_key"))


def _per_source(rows: DataFrame, by_source: DataFrame, how: str = "inner") -> DataFrame:
    """Add the columns of ``by_source`` to the rows of the same source; null is a source too."""
    other = by_source.withColumnRenamed("source", "same_source")
    return rows.join(other, F.col("source").eqNullSafe(F.col("same_source")), how).drop("same_source")


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each row's ``source_size``, ``target`` and ``copies``, how often the mix takes it.

    The plan is written out first.  Its file size tells Spark whether it can be
    sent to every task, so that a large source is not gathered in one.
    """
    again = (F.col("key") <= F.col("last_key")).cast("long")
    return _per_source(rows, staged(plan, "mix-plan")).withColumn("copies", F.col("whole") + again).drop("whole", "last_key")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, epochs: int = 2,
                doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` of every row.

    ``share`` times all words are spread over the sources.  Sources without
    words get a target of 0.
    """
    rows = staged(measured(docs, doc_id, source, text), "sizes")
    return with_copies(rows, mixing_plan(rows, weights, share, epochs)).drop("key")
