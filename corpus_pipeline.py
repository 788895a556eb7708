"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept and returns the
columns of ``documents``; the last returns the packed pieces. ``run`` writes
every stage's result as Parquet before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.line_dedup import drop_repeated_lines
from tallyloom.llm.near_duplicates import near_duplicates
from tallyloom.llm.packing import pack_documents
from tallyloom.llm.queries import mix_by_weight
from tallyloom.llm.staging import staged
from tallyloom.llm.toxicity import toxicity, train


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not likely toxic, by weights learnt from all labelled ones.

    A score of exactly 0.5 means that nothing learnt speaks for or against a
    text; such texts stay. Without usable labels that is every document.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    return docs.where(toxicity(F.col("text"), train(docs, labels)) <= 0.5)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages that earlier documents have; copies that lose every word go."""
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))  # apart from the operator's own columns
    shorter = drop_repeated_lines(rows).where((F.col("words_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    length = F.when(F.col("words_removed") > 0, F.length("text")).otherwise(F.col("row.n_chars")).cast("bigint")
    changed = {"text": F.col("text"), "n_chars": length}
    return shorter.select(*(changed.get(name, F.col("row").getField(name)).alias(name) for name in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    copies = near_duplicates(docs, shingle_words=5, percent=80).where("not kept").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(copies.hint("merge"), "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents left out, kept or repeated so that sources meet their weights.

    Rows are told apart by all their columns, as doc_id may be null or repeat.
    Equal rows are drawn one by one, and one of them stands for all their copies.
    """
    content = [*docs.columns, *(F.col(name).isNull() for name in docs.columns)]
    rows = docs.withColumn("_row", F.array(F.xxhash64(*content), F.xxhash64(F.lit(1), *content)))
    drawn = mix_by_weight(rows.withColumn("doc_id", F.col("_row"))).where("copies > 0")
    copies = drawn.groupBy(F.col("doc_id").alias("_row")).agg(F.sum("copies").alias("_copies"))
    repeats = F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))
    return rows.dropDuplicates(["_row"]).join(copies.hint("merge"), "_row").withColumn("_copy", repeats).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each token of the mix stands in sequences of 2048.

    Python processes still hold memory of the stages before, so they remember fewer words.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), recent_words=150_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
