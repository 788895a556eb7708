"""Exact duplicates by sorting documents on their content.

Spark samples splitters from the first bytes of the texts and deals the texts
out by range; each task sorts its range, on disk where memory is short, and
equal texts come to lie side by side. Neighbours are then compared whole, byte
by byte. A hash follows the first bytes in the sort key, so texts that merely
begin alike still spread over many ranges.

A text whose copies make up a large part of the corpus would fill one range
on its own. A count of text hashes finds such texts beforehand (there can be
few of them, whatever the corpus), their copies are sorted in several parts,
and the parts' results are put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.staging import staged

#: Leading bytes of a text in the sort key, of which Spark samples splitters.
HEAD = 32
#: A text that makes up more than one in so many rows, and more than so many
#: rows, is sorted in parts of that size. At most ``SHARES`` texts can do so.
SHARES, PART_ROWS = 1000, 100


def exact_duplicates(docs: DataFrame, text: Column | None = None, keep_largest: bool = False) -> DataFrame:
    """Which document stays of those with equal texts.

    ``docs`` needs doc_id and, unless ``text`` gives the normalised text to
    compare, a column text; other columns are ignored. Returns one row per row
    of ``docs``: doc_id, keep_id (the smallest doc_id with the same text, or
    the largest), group_size (rows with that text, this one included), kept
    (whether doc_id is keep_id) and text_sha256 (hex, of the UTF-8 bytes).

    A null text equals an empty one. Repeated rows are counted each and share
    ``kept``. A row without doc_id stays only if no equal text has one.
    """
    best = F.max if keep_largest else F.min
    body = F.coalesce(F.col("text") if text is None else text, F.lit("")).cast("binary")
    bodies = docs.select("doc_id", body.alias("body")).withColumn("hash", F.xxhash64("body"))

    hashes = bodies.groupBy("hash").agg(F.count("*").alias("copies"))
    part_size = bodies.agg(F.greatest(F.ceil(F.count("*") / SHARES), F.lit(PART_ROWS))).scalar()
    common = hashes.where(F.col("copies") > part_size).select("hash", F.ceil(F.col("copies") / part_size).alias("parts"))
    part = F.coalesce(F.pmod(F.xxhash64("doc_id"), "parts"), F.lit(-1))
    dealt = bodies.join(F.broadcast(common), "hash", "left").select("doc_id", "body", F.substring("body", 1, HEAD).alias("head"), "hash", part.alias("part"))

    key = ["head", "hash", "part"]
    alike = Window.partitionBy(*key, "body")
    runs = dealt.repartitionByRange(*key).select(
        "doc_id", "part", F.sha2("body", 256).alias("text_sha256"), best("doc_id").over(alike).alias("keep_id"), F.count("*").over(alike).alias("group_size")
    )
    runs = staged(runs, "content-sort")

    parts = runs.where("part >= 0").groupBy("text_sha256", "part").agg(F.first("keep_id").alias("keep_id"), F.first("group_size").alias("group_size"))
    whole = parts.groupBy("text_sha256").agg(best("keep_id").alias("whole_id"), F.sum("group_size").alias("whole_size"))
    keep_id = F.when(F.col("part") < 0, F.col("keep_id")).otherwise(F.col("whole_id"))
    return (
        runs.join(F.broadcast(whole), "text_sha256", "left")
        .withColumns({"keep_id": keep_id, "group_size": F.coalesce("whole_size", "group_size")})
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )
