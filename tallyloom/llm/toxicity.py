"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

Features are words, pairs of neighbours, pairs with one word between them, and
the beginnings of words, so that inflected forms of a word share a weight. All
are hashed into a fixed table. Training is one online pass of FTRL-proximal over
labelled texts: every weight has its own learning rate, and an L1 penalty
keeps a weight at zero until several texts agree on it. What remains are a few
thousand weights, small enough to send to every task that scores documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.words import mix, word_hashes

TABLE_BITS = 22
#: Lengths of the word beginnings, in bytes.
STEMS = (4, 6)

#: Lower case for A-Z; every other ASCII character that is no letter or digit separates words.
_FOLD = bytes(ord(chr(i).lower()) if i > 127 or chr(i).isalnum() else 32 for i in range(128)) + bytes(range(128, 256))
_NEXT, _SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)  # hash multipliers that tell the kinds apart
_BIAS = 0


@dataclass(frozen=True)
class Ftrl:
    """Settings of the online training.

    ``rate`` and ``smoothing`` shape the per-weight learning rates, ``l1`` and
    ``l2`` are the penalties. ``max_rows`` bounds the labelled texts that are
    trained on; beyond it a fixed pseudo-random choice is taken.
    """

    rate: float = 1.0
    smoothing: float = 1.0
    l1: float = 3.0
    l2: float = 0.1
    max_rows: int = 20_000


def features(text: bytes | None) -> np.ndarray:
    """Table slots of a text's n-grams and skip-grams, repeats included."""
    tokens = (text or b"").translate(_FOLD).split()
    words = word_hashes(tokens)
    stems = [mix(word_hashes([t[:n] for t in tokens if len(t) > n]) + np.uint64(n)) for n in STEMS]
    grams = [words, *stems, mix(words[:-1] * _NEXT + words[1:]), mix(words[:-2] * _SKIP + words[2:])]
    return (np.concatenate(grams) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _sigmoid(x: float | np.ndarray) -> float | np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit(examples: Iterator[tuple[bytes | None, int]], settings: Ftrl) -> tuple[np.ndarray, np.ndarray]:
    """Slots and weights that differ from zero after one pass over the examples."""
    pull = np.zeros(1 << TABLE_BITS)
    squares = np.zeros(1 << TABLE_BITS)

    def weights(at: np.ndarray) -> np.ndarray:
        z = pull[at]
        strength = (settings.smoothing + np.sqrt(squares[at])) / settings.rate + settings.l2
        return np.where(np.abs(z) <= settings.l1, 0.0, (np.sign(z) * settings.l1 - z) / strength)

    for text, label in examples:
        at = np.union1d(features(text), [_BIAS])
        now = weights(at)
        gradient = _sigmoid(now.sum()) - label
        root = np.sqrt(squares[at])
        squares[at] += gradient**2
        pull[at] += gradient - (np.sqrt(squares[at]) - root) / settings.rate * now
    slots = np.flatnonzero(pull)  # the others have no weight
    final = weights(slots)
    return slots[final != 0], final[final != 0]


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", settings: Ftrl = Ftrl()) -> pd.DataFrame:
    """Weights (columns slot, weight) learnt from labelled texts.

    ``docs`` needs doc_id and text, ``labels`` doc_id and a 0/1 label; other
    labels, nulls included, are left out. At most ``settings.max_rows`` labels
    are used and sent to all tasks, so the corpus is not shuffled; one task
    then reads their texts as a stream.
    """
    place = F.xxhash64("doc_id")
    usable = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    few = usable.orderBy(place, "doc_id", "label").limit(settings.max_rows)
    chosen = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(few), "doc_id")

    def fit_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots, weights = fit((pair for b in batches for pair in zip(b.text, b.label, strict=True)), settings)
        yield pd.DataFrame({"slot": slots, "weight": weights})

    return chosen.repartition(1).sortWithinPartitions(place, "doc_id", "text").mapInPandas(fit_all, "slot bigint, weight double").toPandas()


def toxicity(text: Column, weights: pd.DataFrame) -> Column:
    """Score from 0 to 1 of a text column; texts without words get the base rate."""
    slots, values = weights.slot.to_numpy(np.int64), weights.weight.to_numpy(np.float64)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = np.zeros(1 << TABLE_BITS)
        table[slots] = values
        base = table[_BIAS]
        table[_BIAS] = 0
        known = table != 0

        def one(text: bytes | None) -> float:
            at = features(text)
            return base + table[np.unique(at[known[at]])].sum()

        for texts in batches:
            yield pd.Series(_sigmoid(np.fromiter(map(one, texts), np.float64, len(texts))))

    return score(text.cast("binary"))


def score_toxicity(docs: DataFrame, labels: DataFrame, settings: Ftrl = Ftrl()) -> DataFrame:
    """Score every document with weights learnt from four fifths of the labels.

    ``docs`` needs doc_id and text, ``labels`` doc_id and toxic. Returns
    doc_id, held_out (its label, if any, was not learnt from), score and
    predicted (1 from a score of 0.5). Null and empty texts are scored too.
    Without labels every score is 0.5.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    weights = train(docs, labels.where(~held_out), "toxic", settings)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
