"""Text-quality rules whose cutoffs come with a guarantee.

Fixed base rules reject texts that are too short or repeat themselves. Further
rules compare a ratio of the text (symbols per word, word length, ...) with a
cutoff. Those cutoffs are chosen per stratum on documents labelled good or
bad: a cutoff counts as safe if the exact binomial test shows that it rejects
at most a given share of good documents, with the error chance divided over
all strata and rules. Each rule takes its strictest safe cutoff. A stratum
with too few labels to show anything gets none and rejects nothing there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.binomial import binomial_cdf
from tallyloom.llm.staging import staged
from tallyloom.llm.words import shingle_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
_BLANKS = b" \t\n\v\f\r"

_COUNTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_shouted bigint, n_stuttered bigint"


@dataclass(frozen=True)
class Rule:
    """Reject a text whose ``ratio`` is above the chosen one of ``cutoffs``.

    ``cutoffs`` run from lenient to strict and are tested in that order.
    """

    name: str
    ratio: str
    cutoffs: tuple[float, ...]


#: Ratios are SQL over the counted columns; all are 0 for a text without words.
RULES = (
    Rule("symbols", "n_symbols / greatest(n_words, 1)", (2.0, 1.0, 0.5, 0.3, 0.2, 0.1, 0.05)),
    Rule("shouting", "n_shouted / greatest(n_words, 1)", (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.1)),
    Rule("stuttering", "n_stuttered / greatest(n_words, 1)", (0.9, 0.7, 0.5, 0.3, 0.2, 0.1)),
    Rule("long_words", "word_chars / greatest(n_words, 1)", (40.0, 20.0, 15.0, 12.0, 10.0, 9.0, 8.0)),
    Rule("repeated_words", "n_repeat_words / greatest(n_words, 1)", (0.3, 0.25, 0.2, 0.15, 0.1)),
    Rule("repeated_lines", "n_dup_lines / greatest(n_words, 1)", (0.2, 0.1, 0.05, 0.02, 0.01)),
)


def repeated_words(hashes: np.ndarray, window: int) -> int:
    """Words covered by windows of ``window`` words that occur twice or more."""
    if len(hashes) <= window:
        return 0
    runs = shingle_hashes(hashes, window)
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    edges = np.zeros(len(hashes) + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def count_text(text: bytes | None) -> tuple[int, ...]:
    """The counts of one UTF-8 text, in the order of the result's columns."""
    text = text or b""
    words = text.split()
    letters = text.translate(None, _BLANKS)
    continuation = np.count_nonzero((np.frombuffer(letters, np.uint8) & 0xC0) == 0x80)
    hashes = word_hashes(words)
    lines = [line for line in text.split(b"\n") if line.strip(_BLANKS)]
    return (
        len(words),
        len(letters) - continuation,
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(hashes, REPEAT_WINDOW),
        sum(map(bytes.isupper, words)),
        int(np.count_nonzero(hashes[1:] == hashes[:-1])),
    )


def text_counts(text: Column) -> Column:
    """Struct of the counts that the rules read; all 0 for null and empty texts.

    n_words; word_chars (code points in words); n_symbols; n_dup_lines (lines
    with a word that equal an earlier line); n_repeat_words (words in 8-word
    windows found twice or more, first included); n_shouted (words whose ASCII
    letters are all capitals); n_stuttered (words equal to the one before).
    """

    @F.pandas_udf(_COUNTS)
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(count_text, texts), columns=[c.split()[0] for c in _COUNTS.split(", ")])

    return counts(text.cast("binary"))


def base_failed() -> Column:
    """True for a text of under 20 words or with over 30% of them repeated."""
    return F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")


def choose_cutoffs(
    labelled: DataFrame, stratum: str, good: Column, rules: tuple[Rule, ...] = RULES, risk: float = 0.02, error: float = 0.05
) -> DataFrame:
    """(stratum, rule, cutoff): the strictest safe cutoff per stratum and rule.

    ``risk`` is the share of good documents that all rules together may
    reject, ``error`` the chance that the guarantee fails anywhere. Each rule
    gets an equal part of the risk. Its cutoffs are tested from lenient to
    strict up to the first failure, which needs no further correction; strata
    and rules share the error chance equally.
    """
    tried = F.explode(F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(i).alias("step"), F.lit(c).alias("cutoff"), (F.expr(r.ratio) > c).alias("rejects"))
        for r in rules
        for i, c in enumerate(r.cutoffs)
    ]))
    tallies = (
        labelled.where(good)
        .select(stratum, tried.alias("t"))
        .groupBy(stratum, "t.rule", "t.step", "t.cutoff")
        .agg(F.count("*").alias("n_good"), F.count_if("t.rejects").alias("n_rejected"))
    )
    strata = tallies.select(stratum).distinct().count()
    allowed, level = risk / len(rules), error / max(1, strata * len(rules))

    @F.pandas_udf("boolean")
    def safe(rejected: pd.Series, trials: pd.Series) -> pd.Series:
        return pd.Series([binomial_cdf(k, n, allowed) <= level for k, n in zip(rejected, trials, strict=True)], dtype=bool)

    steps = Window.partitionBy(stratum, "rule").orderBy("step")
    return (
        tallies.withColumn("safe", safe("n_rejected", "n_good"))
        .withColumn("safe_so_far", F.min("safe").over(steps))
        .where("safe_so_far")
        .groupBy(stratum, "rule")
        .agg(F.max_by("cutoff", "step").alias("cutoff"))
    )


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Count, calibrate and judge every document of ``docs``.

    ``docs`` needs doc_id, text and the ``stratum`` column; ``labels`` needs
    doc_id and quality (1 good, 0 bad; null is no label). Returns per document
    doc_id, the counts of ``text_counts``, base_failed and kept.

    A null stratum is a stratum of its own. Without labels only the base
    rules decide. Repeated rows are judged alike.
    """
    counted = staged(docs.select("doc_id", F.col(stratum).alias("stratum"), text_counts(F.col("text")).alias("c")).select("doc_id", "stratum", "c.*"), "quality")
    labelled = counted.where(~base_failed()).join(labels.select("doc_id", "quality"), "doc_id")
    cutoffs = choose_cutoffs(labelled, "stratum", F.col("quality") == 1, rules)
    by_stratum = cutoffs.groupBy(F.col("stratum").alias("of")).pivot("rule", [r.name for r in rules]).agg(F.first("cutoff"))
    rejected = F.lit(False)
    for r in rules:
        rejected = rejected | F.coalesce(F.expr(r.ratio) > F.col(r.name), F.lit(False))
    return (
        counted.join(by_stratum, F.col("stratum").eqNullSafe(F.col("of")), "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & ~rejected)
        .select(*[c for c in counted.columns if c != "stratum"], "base_failed", "kept")
    )
