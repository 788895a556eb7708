"""Mixing sources to target weights by Pareto order sampling.

A source that should fill 2.3 times its size gives every document two certain
copies; the missing 0.3 is drawn among its documents without replacement.
The draw is a Pareto sample: each document gets an inclusion chance and ranks
by its random odds divided by its inclusion odds. Taking the ranking from the
front gives a sample of fixed size whose inclusion chances may differ from
document to document. Random numbers come from a hash of the document, so
reruns and lost executors draw the same sample.

Tables with a few rows per source are written before they are joined. Spark
then knows their size and sends them to the documents, instead of gathering a
source's documents in one task; it would sort both sides if they were large.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.staging import staged

#: Bins of the ranking per refinement; two refinements leave about a millionth
#: of a source to be put in exact order.
_BINS = 1024
#: Documents on each side of a source's cut that may change sides.
_AT_CUT = 100


def fill_to_caps(parts: DataFrame, group: list[str], total: Column, weight: str, cap: str, name: str) -> DataFrame:
    """Add ``name``: shares of ``total`` by weight, none above its cap.

    What caps cut off goes to the others by weight, until none is above. With
    caps that sum to less than the total, every share is its cap. A part whose
    cap is 0 takes nothing and leaves its weight out. Parts of a group are few
    (sources, levels), as one task orders them.
    """
    by_need = Window.partitionBy(*group).orderBy(F.desc_nulls_first(F.try_divide(F.col(weight), F.col(cap))), weight, cap)
    capped = F.coalesce(F.sum(cap).over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum(weight).over(by_need.rowsBetween(0, Window.unboundedFollowing))
    level = F.try_divide(total - capped, open_weight)
    fits = F.when(level * F.col(weight) <= F.col(cap), level)
    first_fit = F.first("_fits", ignorenulls=True).over(by_need.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    share = F.least(F.col(cap).cast("double"), F.coalesce(F.col("_level") * F.col(weight), F.col(cap).cast("double")))
    return parts.withColumn("_fits", fits).withColumn("_level", first_fit).withColumn(name, share).drop("_fits", "_level")


def source_targets(sizes: DataFrame, cycle: tuple[int, ...], most_copies: int) -> DataFrame:
    """Add ``target`` to a table of (source, source_size).

    Sources weigh the values of ``cycle`` in turn, in the order of their names
    with null last, and share the sum of all sizes; no target exceeds
    ``most_copies`` times its source.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, cycle)), F.pmod(place, F.lit(len(cycle))) + 1)
    everything = F.sum("source_size").over(Window.partitionBy())
    weighed = sizes.withColumns({"_weight": weight, "_cap": most_copies * F.col("source_size"), "_all": everything})
    return fill_to_caps(weighed, [], F.col("_all"), "_weight", "_cap", "target").drop("_weight", "_cap", "_all")


def sample_mix(docs: DataFrame, targets: DataFrame, size: Column, preference: Column | None = None, seed: int = 1) -> DataFrame:
    """How often the mix takes each document, so that sources meet their targets.

    ``docs`` needs doc_id, text and source; ``size`` counts a document's
    words. ``targets`` has source, source_size and target, one row per source.
    ``preference`` is a whole number from 1 to about 64: in the draw for a
    part copy, inclusion chances are proportional to it, up to certainty; by
    default it is the bit length of the size, which mildly favours long texts.

    Returns doc_id, source, size, source_size, target and copies. As whole
    documents rarely sum to a target, up to two of those ranked next to the
    cut change sides where that comes closer. Repeated rows are drawn one by
    one; a null source is a source.
    """
    size = size.cast("bigint")
    grade = preference if preference is not None else F.length(F.bin(size))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) + 0.5) / F.lit(float(2**53))
    drawn = staged(docs.select("doc_id", "source", size.alias("size"), grade.cast("int").alias("grade"), uniform.alias("uniform")), "mix")

    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    wanted = targets.withColumn("whole", whole).withColumn("part", F.col("target") - F.col("whole") * F.col("source_size"))
    wanted = staged(wanted.withColumnRenamed("source", "of"), "mix-targets")
    same_source = F.col("source").eqNullSafe(F.col("of"))

    grades = drawn.groupBy("source", "grade").agg(F.sum("size").alias("words")).withColumn("pull", F.col("words") * F.col("grade"))
    grades = fill_to_caps(grades.join(wanted, same_source), ["source"], F.col("part"), "pull", "words", "chosen")
    chances = grades.select(F.col("source").alias("of"), F.col("grade").alias("of_grade"), F.coalesce(F.try_divide("chosen", "words"), F.lit(0.0)).alias("chance"))
    chances = staged(chances, "mix-chances")
    odds = F.col("uniform") / (1 - F.col("uniform")) * (1 - F.col("chance")) / F.col("chance")
    rank = F.when(F.col("chance") > 0, odds / (1 + odds)).otherwise(1.0)  # from 0 to 1, in the order of the odds
    ranked = drawn.join(chances, same_source & (F.col("grade") == F.col("of_grade"))).withColumn("rank", rank).drop("of", "of_grade")
    ranked = ranked.select("doc_id", "source", "size", "rank", F.monotonically_increasing_id().alias("row"))
    ranked = staged(ranked, "mix-ranks").join(wanted, same_source).drop("of")
    result = ["doc_id", "source", "size", "source_size", "target"]
    draws = F.coalesce(F.col("part") > 0, F.lit(False))  # the others take whole copies only, and nothing of them needs an order
    taken = _close_gaps(_take_from_front(ranked.where(draws))).select(*result, (F.col("whole") + F.col("extra")).alias("copies"))
    return taken.unionByName(ranked.where(~draws).select(*result, F.col("whole").alias("copies")))


def _take_from_front(ranked: DataFrame) -> DataFrame:
    """Add ``extra``: 1 for the documents that fill ``part`` in rank order, else 0.

    Word totals of ranking bins show in which bin a source reaches its part;
    that bin is refined once, and only what is left of it is put in order.
    """
    fine = F.least(F.floor(F.col("rank") * _BINS * _BINS), F.lit(_BINS * _BINS - 1)).cast("bigint")
    binned = ranked.withColumns({"fine": fine, "coarse": F.floor(fine / _BINS).cast("bigint")})
    coarse = staged(_crossing(binned, "coarse", F.lit(0)), "mix-bins")
    inside = binned.join(coarse.select("of", F.col("bin").alias("coarse_bin"), F.col("before").alias("coarse_before")), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    exact = staged(_crossing(inside.where("coarse = coarse_bin"), "fine", F.col("coarse_before")), "mix-bins")
    marked = binned.join(exact, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    order = Window.partitionBy("source").orderBy("rank", "row").rowsBetween(Window.unboundedPreceding, -1)
    last = marked.where("fine = bin").withColumn("ahead", F.col("before") + F.coalesce(F.sum("size").over(order), F.lit(0)))
    last = last.withColumn("extra", (F.col("ahead") + F.col("size") <= F.col("part")).cast("bigint"))
    rest = marked.where("bin is null or fine <> bin").withColumn("extra", F.coalesce(F.col("fine") < F.col("bin"), F.lit(False)).cast("bigint"))
    return last.drop("ahead").unionByName(rest)


def _close_gaps(taken: DataFrame) -> DataFrame:
    """Let at most two documents at the cut change sides, to come closest to ``part``."""
    towards_cut = F.when(F.col("extra") == 1, -F.col("rank")).otherwise(F.col("rank"))
    place = F.row_number().over(Window.partitionBy("source", "extra").orderBy(towards_cut, "row"))
    near = taken.where("size > 0").withColumn("place", place).where(F.col("place") <= _AT_CUT)
    gaps = taken.groupBy(F.col("source").alias("of")).agg((F.first("part") - F.sum(F.col("size") * F.col("extra"))).alias("gap"))
    near = near.join(gaps, F.col("source").eqNullSafe(F.col("of"))).select("of", "row", "rank", "size", "extra", "gap")
    moved = staged(near.groupBy("of").applyInPandas(_best_moves, "moved bigint"), "mix-moves")
    changed = taken.join(moved, F.col("row") == F.col("moved"), "left")
    return changed.withColumn("extra", F.when(F.col("moved").isNull(), F.col("extra")).otherwise(1 - F.col("extra")))


def _best_moves(near: pd.DataFrame) -> pd.DataFrame:
    """Rows to move so that the sizes moved in, less those moved out, sum to the gap."""
    near = near.sort_values(["rank", "size", "row"])  # the same order however rows are dealt out
    change = np.append(np.where(near.extra == 1, -near["size"], near["size"]), 0)  # the last one moves nothing
    miss = np.abs(near.gap.iloc[0] - change[:, None] - change[None, :])
    np.fill_diagonal(miss[:-1, :-1], np.inf)
    best = np.unravel_index(np.argmin(miss[::-1, ::-1]), miss.shape)  # among equals the fewest moves
    rows = [len(near) - i for i in best]
    return pd.DataFrame({"moved": [near.row.iloc[i] for i in rows if i < len(near)]}, dtype="int64")


def _crossing(binned: DataFrame, column: str, start: Column) -> DataFrame:
    """(of, bin, before): per source the bin in which the running size reaches ``part``."""
    running = Window.partitionBy("source").orderBy("bin")
    totals = binned.groupBy("source", F.col(column).alias("bin")).agg(F.sum("size").alias("words"), F.first("part").alias("part"), F.first(start).alias("start"))
    upto = totals.withColumn("upto", F.col("start") + F.sum("words").over(running))
    reached = F.struct((F.col("upto") < F.col("part")).alias("short"), F.when(F.col("upto") < F.col("part"), -F.col("bin")).otherwise(F.col("bin")).alias("near"), "bin", (F.col("upto") - F.col("words")).alias("before"))
    return upto.groupBy(F.col("source").alias("of")).agg(F.min(reached).alias("r")).select("of", "r.bin", "r.before")
