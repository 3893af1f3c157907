"""Mix documents of several sources to target sizes by weighted sampling without replacement.

A source that should give more than it holds is taken whole as often as it
fits; what remains of its target is filled with documents in the order of
exponential sampling keys, so that a document of twice the quality weight
comes first twice as often.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewire.llm.storage import free_name, placed, saved

#: Slices that each source's key range is cut into; only the slice where a target ends is ever sorted.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def prose_weight(text: Column, size: Column) -> Column:
    """Quality weight from 0.1 to 1: falls as symbols take the place of words."""
    symbols = F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^#*$%&|<>]+", ""))
    return F.greatest(F.lit(0.1), 1 - symbols / F.greatest(size, F.lit(1)))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Give each source its target size.

    ``sizes`` has ``source, source_size``.  Sources in code point order, null
    last, take the weights in turn and split ``share`` times the total size by
    them.  No target exceeds ``most`` times its source's size; the excess goes
    to the other sources by weight until none is above.  All limited sources
    are those with the least room for their weight, so one pass over the
    sources in that order settles them.  One row per source takes part.
    """
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    after = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    turn = F.pmod(F.row_number().over(in_turn) - 1, F.lit(len(weights)))
    capped = (
        sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("room", F.col("cap") / F.col("weight"))
    )
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    everyone = Window.partitionBy()
    return (
        capped.withColumn("level", level)
        .withColumn("shared", F.min(F.when(F.col("room") > F.col("level"), F.struct("room", "level"))).over(everyone))
        .select(
            "source",
            "source_size",
            F.coalesce(F.least("cap", F.col("shared.level") * F.col("weight")), F.col("cap")).alias("target"),
        )
    )


def mixed(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    quality: Column | None = None,
    seed: int = 7,
) -> DataFrame:
    """Decide how often the mix takes each document.

    Returns one row per row of ``docs``: the id, ``source``, ``size`` (the
    text's words; null: none), ``source_size``, ``target``, ``copies`` (how
    often the mix takes the document) and ``taken`` (the words that gives).
    Whole documents are taken, so a source misses its target by half a
    document at most, that one which crosses it.  Documents without words are
    taken once per complete epoch.  ``quality`` is a positive weight per row
    (default: fewer symbols, more weight).  Keys depend on the seed, id and
    text alone, so reruns agree; rows equal in both are alike and follow each
    other.
    """
    return _decided(docs, F.lit(None), weights, share, most, id, text, source, quality, seed).drop("place")


def _decided(docs, place, weights, share, most, id, text, source, quality, seed) -> DataFrame:
    size = word_count(F.col(text))
    sized = docs.select(
        place.alias("place"),
        F.col(id).alias("id"),
        F.col(source).alias("source"),
        size.alias("size"),
        (prose_weight(F.col(text), size) if quality is None else quality).alias("weight"),
        F.xxhash64(F.lit(seed), F.col(id), F.col(text)).alias("draw"),
    )
    uniform = (F.shiftrightunsigned("draw", 11) + 0.5) / float(1 << 53)
    key = -F.log(uniform) / F.col("weight")
    # 1 - exp(-key) spreads the keys over [0, 1) and keeps their order.
    slice_ = F.least(F.lit(SLICES - 1), F.floor((1 - F.exp(-F.col("key"))) * SLICES)).cast("int")
    rows = saved(sized.withColumn("key", key).withColumn("slice", slice_).drop("draw", "weight"))

    slices = saved(rows.groupBy("source", "slice").agg(F.sum("size").alias("words")))
    sizes = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    )
    targets = targets.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    so_far = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    # The slice in which the words of a source reach what is left of its target.
    upto = slices.withColumn("upto", F.sum("words").over(so_far)).withColumnRenamed("source", "of")
    ends = (
        upto.join(targets, F.col("of").eqNullSafe(F.col("source")))
        .where(F.col("upto") > F.col("rest"))
        .groupBy("of")
        .agg(F.min(F.struct("slice", (F.col("upto") - F.col("words")).alias("before"))).alias("end"))
    )
    plan = targets.join(ends, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "epochs", "rest", "end"
    )
    # One row per source: small beside the documents, whose rows stay where they are.
    rows = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of")))
    end = F.coalesce(F.col("end.slice"), F.lit(-1))
    settled = rows.where(F.col("slice") != end).withColumn("extra", (F.col("slice") < end).cast("int"))
    in_order = (
        Window.partitionBy("source", "slice").orderBy("key", "id", "size", "place").rowsBetween(Window.unboundedPreceding, 0)
    )
    middle = F.col("end.before") + F.sum("size").over(in_order) - F.col("size") / 2
    split = rows.where(F.col("slice") == end).withColumn("extra", (middle <= F.col("rest")).cast("int"))
    copies = F.col("epochs").cast("int") + F.when(F.col("size") > 0, F.col("extra")).otherwise(0)
    return settled.unionByName(split).select(
        "place",
        F.col("id").alias(id),
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def mixed_documents(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    quality: Column | None = None,
    seed: int = 7,
) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``.

    Rows are told apart by their place in the stored table.
    """
    place, times, copy = free_name(docs, "place"), free_name(docs, "times"), free_name(docs, "copy")
    rows = placed(docs, place)
    decided = _decided(rows, F.col(place), weights, share, most, id, text, source, quality, seed)
    taken = decided.where("copies > 0").select(F.col("place").alias(place), F.col("copies").alias(times))
    repeats = F.explode(F.array_repeat(F.lit(0), F.col(times)))
    return rows.join(taken, place).withColumn(copy, repeats).drop(place, times, copy)
