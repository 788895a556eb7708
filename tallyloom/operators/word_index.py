"""A search index of the corpus: where each letter word stands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.words import dedupe_text_lines, letter_words

#: Folders that words are dealt to; a lookup reads one of them.
BUCKETS = 256


def word_index(lines: DataFrame) -> DataFrame:
    """word, file, cnt (occurrences in the file) and line_nos (ascending), files read twice counted once."""
    words = letter_words(dedupe_text_lines(lines), keep=("file", "line_no"))
    return words.groupBy("word", "file").agg(F.count("*").alias("cnt"), F.sort_array(F.collect_set("line_no")).alias("line_nos"))


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def write_word_index(index: DataFrame, path: str) -> None:
    """Save an index in a folder per bucket of words, sorted by word.

    Ranges of (word, file) go to different tasks, so a word that stands in
    every file fills several files of its folder, not one task.
    """
    order = ["bucket", "word", "file"]
    dealt = index.withColumn("bucket", _bucket(F.col("word"))).repartitionByRange(*order).sortWithinPartitions(*order)
    dealt.write.partitionBy("bucket").parquet(path)


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The files and lines that have a word, from one folder of a saved index."""
    rows = spark.read.parquet(path).where((F.col("bucket") == _bucket(F.lit(word))) & (F.col("word") == word))
    return rows.select("word", "file", "cnt", "line_nos")
