"""Running totals and row numbers over groups of any size.

A window over a whole group would put the group into one task. Here each
group is dealt into fixed parts by a hash of the ordering columns, totals are
taken within the parts, and a small table of part totals supplies each part's
start. The order is therefore fixed but arbitrary, which is all that packing
and batching need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 1024


def with_running_total(
    rows: DataFrame, group: list[str], order: list[str], amount: Column, name: str, parts: int = PARTS
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows before this one in its group.

    Rows equal in all of ``order`` may swap places, so ``order`` should name
    every column that tells rows apart. Null group values form a group.
    """
    keys = [*group, "_part"]
    dealt = rows.withColumns({"_part": F.pmod(F.xxhash64(*order), F.lit(parts)), "_amount": amount})
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(*keys)
        .agg(F.sum("_amount").alias("_total"))
        .select(*[F.col(k).alias(f"_start{k}") for k in keys], F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same = [F.col(k).eqNullSafe(F.col(f"_start{k}")) for k in keys]
    return (
        dealt.withColumn("_within", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
        .join(starts, same)
        .withColumn(name, F.col("_start") + F.col("_within"))
        .select(*rows.columns, name)
    )
