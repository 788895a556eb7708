"""Removal of passages that repeat words of an earlier document.

Passages are compared word by word, wherever their lines begin or end. Two
searches keep that affordable. The first hashes short runs of words, and
winnowing keeps only the smallest hash of each stretch: two texts that share a
long enough passage are certain to share one of these seeds. The second hashes
every run around the seeds that occur more than once. Each run but the first
of its kind in the corpus is a repeat, and all its words are deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.staging import staged
from tallyloom.llm.words import mix, word_hashes

_RUNS = "doc_id bigint, hash bigint, at int, again boolean"
_FACTOR = 0x9E3779B97F4A7C15  # 2^64 / golden ratio, the usual hash multiplier
_INVERSE = pow(_FACTOR, -1, 2**64)
#: Bytes of text whose words are handled at once; a longer text is taken whole.
_BYTES = 500_000


class _Words:
    """The words of several texts in one row, so that each step handles them all at once.

    ``text`` tells the text of each word, ``first`` where that text begins and
    ``left`` how many words it has from this one on.
    """

    def __init__(self, texts: Iterable[bytes | None]):
        hashes = [word_hashes((text or b"").split()) for text in texts]
        counts = np.array([len(h) for h in hashes])
        ends = np.cumsum(counts)
        self.hashes, self.starts = np.concatenate(hashes), ends - counts
        self.text, self.first = np.repeat(np.arange(len(counts)), counts), np.repeat(self.starts, counts)
        self.left = np.repeat(ends, counts) - np.arange(len(self.hashes))

    def runs(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on; runs may reach into the next text."""
        powers, inverses = (np.cumprod(np.full(len(self.hashes), factor, np.uint64)) for factor in (_FACTOR, _INVERSE))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * powers)])
        runs = sums[size:] - sums[:-size]
        return mix(runs * inverses[: len(runs)])


def seeds(words: _Words, size: int, sure_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first words) of runs of ``size`` words, one or more in any ``sure_words`` words of a text."""
    runs = words.runs(size)
    smallest = _smallest(runs, sure_words - size + 1)
    smallest = smallest[words.left[: len(smallest)] >= sure_words]
    at = smallest[np.flatnonzero(np.diff(smallest, prepend=-1))]
    return runs[at], at


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the first smallest of each ``width`` successive values; these places never go back."""
    at, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        span += step
    return at


def runs_near(words: _Words, places: Sequence[np.ndarray], size: int, before: int, after: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first words) of the runs that begin up to ``before`` words before or ``after`` words after a place.

    ``places`` has those of each text, counted from its start.
    """
    at = np.concatenate(places) + np.repeat(words.starts, [len(p) for p in places])
    near = _covered(np.maximum(at - before, words.first[at]), np.minimum(at + after + 1, at + words.left[at]), len(words.left))
    at = np.flatnonzero(near & (words.left >= size))
    return words.runs(size)[at], at


def _covered(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the ranges."""
    change = np.bincount(np.minimum(starts, size), minlength=size + 1) - np.bincount(np.minimum(stops, size), minlength=size + 1)
    return np.cumsum(change)[:size] > 0


def _again(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Which hashes stand further ahead in the same text already."""
    order = np.argsort(hashes, kind="stable")
    hashes, texts = hashes[order], texts[order]
    again = np.zeros(len(order), bool)
    again[order[1:]] = (hashes[1:] == hashes[:-1]) & (texts[1:] == texts[:-1])
    return again


def _listed(rows: DataFrame, find: Callable[..., tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """One row per run that ``find`` returns for the words of some texts and the columns after text.

    ``again`` tells runs that the same text has further ahead. They are known
    repeats, so a text of many equal lines brings no crowd of rows to a join.
    """

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = np.array([len(text or b"") for text in batch.text], np.int64)
            for _, some in batch.groupby(np.cumsum(sizes) // _BYTES):
                words = _Words(some.text)
                hashes, at = find(words, *(some[name].tolist() for name in some.columns[2:]))
                text = words.text[at]
                places = (at - words.first[at]).astype(np.int32)
                yield pd.DataFrame({"doc_id": some.doc_id.to_numpy()[text], "hash": hashes.view(np.int64), "at": places, "again": _again(hashes, text)})

    return rows.mapInPandas(listed, _RUNS)


def _word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(first bytes, ends) of the words, between an empty one at either end of the text."""
    codes = np.frombuffer(text, np.uint8)
    blank = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    bounds = np.flatnonzero(np.diff(blank, prepend=True, append=True))
    return tuple(np.concatenate([[0], part, [len(text)]]) for part in (bounds[::2], bounds[1::2]))


def cut(text: bytes, starts: np.ndarray, size: int) -> tuple[bytes, int, int]:
    """The text without the runs of ``size`` words from ``starts``, and how many lines and words went.

    What stood before and after a deleted passage stays on different lines if it was.
    """
    begins, ends = _word_bounds(text)
    gone = _covered(starts, starts + size, len(begins) - 2)
    kept, done = [], 0
    for first, last in np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2):
        end, start = ends[first], begins[last + 1]  # of the words around the passage
        before, after = text[end : begins[first + 1]], text[ends[last] : start]
        if last == len(gone):
            gap = after if first else b""
        elif first == 0 or b"\n" in before or b"\n" not in text[end:start]:
            gap = before
        else:
            gap = after if b"\n" in after else b"\n"
        kept += [text[done:end], gap]
        done = start
    left = b"".join([*kept, text[done:]])
    lines_left = 0 if gone.all() else left.count(b"\n") + 1
    return left, text.count(b"\n") + 1 - lines_left, int(gone.sum())


def _cut(text: Column, starts: Column, size: int) -> Column:
    @F.pandas_udf("text binary, lines int, words int")
    def shortened(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = [(None, 0, 0) if s is None else cut(t, s, size) for t, s in zip(texts, starts, strict=True)]
        return pd.DataFrame(rows, columns=["text", "lines", "words"])

    # Called so, a filter on the result does not cut each text a second time.
    return shortened.asNondeterministic()(F.when(starts.isNotNull(), text.cast("binary")), starts)


def drop_repeated_lines(docs: DataFrame, run_words: int = 40, sure_words: int = 50) -> DataFrame:
    """Delete passages that an earlier document, or the same one, has already.

    ``docs`` needs doc_id (integer) and text; the result has all its columns,
    the text without repeated passages, lines_removed (lines that went whole)
    and words_removed, which replace columns of these names. Documents count as earlier by doc_id. Repeated passages
    of ``sure_words`` words are always found, also inside longer lines; shorter
    ones down to ``run_words`` may be. White space is not compared, and
    passages shorter than that stay, however common. Of words that repeat
    over and over, the first round stays.

    A document whose words all repeat keeps an empty text. Null texts and rows
    without doc_id stay as they are; rows that repeat a doc_id with the same text count as one.
    """
    size = sure_words // 2
    before, after = sure_words - size, max(sure_words - run_words, 0)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    found = staged(_listed(texts, lambda words: seeds(words, size, sure_words)), "seeds")
    shared = found.groupBy("hash").agg(F.count("*").alias("found")).where("found > 1").select("hash")
    repeated = found.where("not again").join(shared.hint("merge"), "hash").select(*found.columns).union(found.where("again"))
    places = staged(repeated.groupBy("doc_id").agg(F.collect_list("at").alias("places")), "places")
    near = texts.join(places.hint("merge"), "doc_id")  # grows with the corpus, so never sent whole to a task
    runs = staged(_listed(near, lambda words, places: runs_near(words, places, run_words, before, after)), "runs")
    own = runs.where("not again").select("doc_id", "hash", "at")
    firsts = own.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    firsts = staged(firsts.select("hash", "first"), "first-runs")
    later = own.join(firsts.hint("merge"), "hash").where("doc_id > first").select("doc_id", "at")
    later = later.union(runs.where("again").select("doc_id", "at"))
    removed = staged(later.groupBy("doc_id").agg(F.collect_list("at").alias("_starts")), "repeated-runs")
    return (
        docs.join(removed.hint("merge"), "doc_id", "left")
        .withColumn("_cut", _cut(F.col("text"), F.col("_starts"), run_words))
        .withColumn("text", F.when(F.col("_starts").isNull(), F.col("text")).otherwise(F.col("_cut.text").cast("string")))
        .select(*(c for c in docs.columns if c not in ("lines_removed", "words_removed")), F.col("_cut.lines").alias("lines_removed"), F.col("_cut.words").alias("words_removed"))
    )
