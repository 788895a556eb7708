"""Phrases whose words stand together more often than their parts would.

Texts are read once, into blocks that number their own words. Words that occur
often enough get an id for the whole corpus; a phrase with a rarer word cannot
be frequent itself. Phrases are then counted as triples of ids in counting
quotient filters, which the tasks write by shard and merge by shard. Counts
are exact, and no task needs the vocabulary of the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.numbering import with_running_total
from tallyloom.llm.quotient_filter import NgramFilter
from tallyloom.llm.staging import staged

#: Words after which a task closes its open blocks.
BLOCK_WORDS = 2_000_000
#: Phrase occurrences counted in one shard, on average at most.
SHARD_PHRASES = 4_000_000

#: Parts in which the phrases of a language are ranked before the best of all.
PARTS = 64

_BREAK = b"\xff"  # stands in no UTF-8 text
_LETTERS = bytes(0xFF if byte in b".,;:!?\n\x0b\x0c\r" else byte + 32 if 65 <= byte <= 90 else byte for byte in range(256))
_BLOCKS = "block bigint, lang string, words array<string>, counts array<bigint>, codes binary"


def _encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of texts as numbers of their words; 0 ends a piece of text."""
    task, numbers, size, blocks = TaskContext.get().partitionId(), count(), 0, {}

    def closed() -> pd.DataFrame:
        rows = []
        for lang, (known, codes) in blocks.items():
            codes = np.concatenate(codes)
            words, counts = [w.decode() for w in list(known)[1:]], np.bincount(codes, minlength=len(known))[1:]
            rows.append(((task << 32) + next(numbers), lang, words, counts, codes.tobytes()))
        return pd.DataFrame(rows, columns=["block", "lang", "words", "counts", "codes"])

    for batch in batches:
        for lang, text in zip(batch.lang, batch.text, strict=True):
            if lang not in blocks:
                blocks[lang] = defaultdict(count(1).__next__, {_BREAK: 0}), []
            known, codes = blocks[lang]
            words = text.translate(_LETTERS).replace(_BREAK, b" \xff ").split()
            codes.append(np.fromiter(map(known.__getitem__, [*words, _BREAK]), "<u4", len(words) + 1))
            size += len(words)
            if size >= BLOCK_WORDS:
                yield closed()
                size, blocks = 0, {}
    yield closed()


def _phrases(ids: np.ndarray) -> np.ndarray:
    """All runs of two and three words, as rows of three ids; id 0 parts runs and fills up pairs."""
    two, three = (ids[:-1] > 0) & (ids[1:] > 0), (ids[:-2] > 0) & (ids[1:-1] > 0) & (ids[2:] > 0)
    pairs = np.stack([ids[:-1][two], ids[1:][two], np.zeros(two.sum(), ids.dtype)], axis=1)
    return np.concatenate([pairs, np.stack([ids[:-2][three], ids[1:-1][three], ids[2:][three]], axis=1)])


def _phrase_counts(blocks: DataFrame, ids: DataFrame, layout: NgramFilter, least: int) -> DataFrame:
    """(one, two, three, a): phrases that occur ``least`` times or more; ``three`` is 0 for pairs.

    ``blocks`` has block and codes; ``ids`` has block and coded, an array of code * 2^32 + id.
    """

    def filters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for codes, coded in zip(batch.codes, batch.coded, strict=True):
                codes, coded = np.frombuffer(codes, "<u4"), np.asarray(coded, np.uint64)
                known = np.zeros(int(codes.max()) + 1, np.uint64)
                known[(coded >> np.uint64(32)).astype(np.int64)] = coded & np.uint64(2**32 - 1)
                yield pd.DataFrame(layout.count(_phrases(known[codes])), columns=["shard", "runs", "remainders", "counts"])

    def merged(shard: pd.DataFrame) -> pd.DataFrame:
        rows = shard[["runs", "remainders", "counts"]].itertuples(index=False, name=None)
        phrases, counts = layout.merge(int(shard["shard"].iloc[0]), list(rows))
        often = counts >= least
        return pd.DataFrame(phrases[often].astype(np.int64), columns=["one", "two", "three"]).assign(a=counts[often].astype(np.int64))

    counted = blocks.select("block", "codes").join(ids.hint("merge"), "block").select("codes", "coded")
    counted = counted.mapInPandas(filters, "shard bigint, runs binary, remainders binary, counts binary")
    return counted.groupBy("shard").applyInPandas(merged, "one bigint, two bigint, three bigint, a bigint")


def _score(a: Column, left: Column, right: Column) -> Column:
    """Whole millionths of a^2 / (left * right), exact for counts below 10^15."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * a * a, left * right)


def phrase_collocations(docs: DataFrame, least: int = 10, absorbed_percent: int = 50, top: int = 2000) -> DataFrame:
    """The phrases of two or three words that hold together most, per language.

    ``docs`` needs text and lang; a null lang counts as ``und``. Words are
    compared with A-Z in lower case, and no phrase reaches over ``.,;:!?`` or
    the end of a line. A phrase that occurs ``least`` times or more, a times,
    is scored at its weakest cut into two parts: a * a / (l * r) in
    millionths, where the parts occur l and r times. A pair goes if a phrase
    of three words has it and occurs at least ``absorbed_percent`` as often.

    Returns the first ``top`` phrases of each language: lang, rank, phrase, a,
    l, r, n (all words of the language) and score. Ties go to the phrase with
    more occurrences, then to the smaller one in UTF-8 bytes. Null and empty
    texts have no words; repeated rows count each.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    blocks = staged(texts.mapInPandas(_encoded, _BLOCKS), "word-blocks")
    entries = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w"))
    entries = entries.select("block", "lang", (F.col("at") + 1).cast("bigint").alias("code"), F.col("w.words").alias("word"), F.col("w.counts").alias("count"))

    often = entries.groupBy("lang", "word").agg(F.sum("count").alias("n")).where(F.col("n") >= least)
    words = staged(with_running_total(staged(often, "frequent-words"), [], ["lang", "word"], F.lit(1), "id"), "word-ids")
    words = words.select("lang", "word", "n", (F.col("id") + 1).alias("id"))
    size, occurrences = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    layout = NgramFilter(max(1, size.bit_length()), (2 * occurrences // SHARD_PHRASES).bit_length())
    coded = entries.join(words.hint("merge"), ["lang", "word"]).groupBy("block").agg(F.collect_list(F.shiftleft("code", 32) + F.col("id")).alias("coded"))
    phrases = staged(_phrase_counts(blocks, coded, layout, least), "phrases")

    totals = blocks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda total, n: total + n)).alias("all"))
    ranked = _scored(phrases, words, absorbed_percent)
    order = F.desc("score"), F.desc("a"), "phrase"
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))  # so that a language's phrases don't all meet in one task
    ranked = ranked.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    ranked = ranked.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", F.col("all").alias("n"), "score")


def _scored(phrases: DataFrame, words: DataFrame, absorbed_percent: int) -> DataFrame:
    """(lang, phrase, a, l, r, score) of the phrases that no longer one absorbs."""

    def word(place: str) -> DataFrame:
        names = {"id": place, "word": f"{place}_word", "n": f"{place}_n"}
        return words.select(*(F.col(old).alias(new) for old, new in names.items()), *(["lang"] if place == "one" else [])).hint("merge")

    pairs, triples = phrases.where("three = 0").drop("three"), phrases.where("three > 0")
    inside = triples.select("one", "two", "a").union(triples.select("two", "three", "a"))
    longer = inside.groupBy("one", "two").agg(F.max("a").alias("longer"))
    free = pairs.join(longer.hint("merge"), ["one", "two"], "left").where(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True)))
    free = free.join(word("one"), "one").join(word("two"), "two")
    free = free.select("lang", F.concat_ws(" ", "one_word", "two_word").alias("phrase"), "a", F.col("one_n").alias("l"), F.col("two_n").alias("r"))
    free = free.withColumn("score", _score(F.col("a"), F.col("l"), F.col("r")))

    first = pairs.select("one", "two", F.col("a").alias("first_n")).hint("merge")
    rest = pairs.select(F.col("one").alias("two"), F.col("two").alias("three"), F.col("a").alias("rest_n")).hint("merge")
    long = triples.join(first, ["one", "two"]).join(rest, ["two", "three"]).join(word("one"), "one").join(word("two"), "two").join(word("three"), "three")
    cuts = [F.struct(_score(F.col("a"), left, right).alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")) for k, left, right in ((1, F.col("one_n"), F.col("rest_n")), (2, F.col("first_n"), F.col("three_n")))]
    long = long.select("lang", F.concat_ws(" ", "one_word", "two_word", "three_word").alias("phrase"), "a", F.least(*cuts).alias("cut"))
    return free.unionByName(long.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
