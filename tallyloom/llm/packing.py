"""Packing tokenized documents into training sequences of fixed length.

A document is cut into pieces of a whole sequence and one shorter rest. How to
combine the rests is a cutting-stock problem over the histogram of their
lengths: column generation finds the patterns of lengths that fill sequences
best and how often to use each. Documents are then numbered within their
length class and each number is looked up in the patterns. Only the histogram
reaches the driver; its size does not depend on the corpus.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.numbering import with_running_total
from tallyloom.llm.simplex import whole_patterns
from tallyloom.llm.staging import staged

#: Tokens per length class; a rest is planned as if it filled its class.
STEP = 16
#: Words in the table of recent words, at about 200 bytes each; an older table may be as large.
_RECENT_WORDS = 1_000_000
#: Characters of text after which a group of texts is encoded.
_GROUP = 100_000


class WordEncoder:
    """Token ids of texts for a tokenizer that treats white space as a boundary.

    Such a tokenizer gives a word the same ids wherever it stands, so the ids
    of words seen before are looked up, as bytes of little-endian 32-bit ids.
    When the table of recent words is full it becomes the older one, whose
    words move back as they are met again; words out of use are forgotten.
    """

    def __init__(self, definition: str, most_words: int = _RECENT_WORDS):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.most_words = Tokenizer.from_str(definition), most_words
        self.recent, self.older = {}, {}

    def _learn(self, words: set[str]) -> None:
        """Put words that the recent table lacks into it, or into a new one if it is full."""
        if len(self.recent) + len(words) > self.most_words:
            self.recent, self.older = {}, self.recent
        met = words & self.older.keys()
        self.recent.update((word, self.older[word]) for word in met)
        if new := list(words - met):
            encoded = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(encoded.ids, "<u4").tobytes()
            ends = 4 * np.cumsum(np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(new)))
            self.recent.update((word, ids[start:end]) for word, start, end in zip(new, [0, *ends.tolist()], ends.tolist()))

    def __call__(self, texts: list[str]) -> list[bytes]:
        words = [text.replace("\n", " ").split(" ") for text in texts]
        found = [list(map(self.recent.get, row)) for row in words]
        gaps = [(row, ids, at) for row, ids in zip(words, found, strict=True) for at in _gaps(ids)]
        self._learn({row[at] for row, _, at in gaps})
        for row, ids, at in gaps:
            ids[at] = self.recent[row[at]]
        return [b"".join(ids) for ids in found]


def _gaps(ids: list[bytes | None]) -> Iterator[int]:
    """Where a list has None."""
    at = -1
    for _ in range(ids.count(None)):
        at = ids.index(None, at + 1)
        yield at


@lru_cache(maxsize=1)
def _encoder(definition: str, most_words: int) -> WordEncoder:
    """One encoder per worker process, which keeps its words from task to task."""
    return WordEncoder(definition, most_words)


def _groups(texts: pd.Series) -> Iterator[list[str]]:
    """Successive texts in groups of some length; a text longer than that ends its group."""
    group, size = [], 0
    for body in texts:
        group.append((body or b"").decode("utf-8", "replace"))
        size += len(group[-1])
        if size >= _GROUP:
            yield group
            group, size = [], 0
    yield group


def token_pieces(text: Column, definition: str, end_id: int, capacity: int, with_ids: bool, recent_words: int = _RECENT_WORDS) -> Column:
    """Array of a text's pieces: whole sequences from its start, then the rest."""
    fields = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint" + ", ids array<int>" * with_ids

    @F.pandas_udf(f"array<struct<{fields}>>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode, end = _encoder(definition, recent_words), np.array(end_id, "<u4").tobytes()
        for texts in batches:
            rows = []
            for body in chain.from_iterable(map(encode, _groups(texts))):
                ids = np.frombuffer(body + end, "<u4")
                row = []
                for start in range(0, len(ids), capacity):
                    part = ids[start : start + capacity]
                    piece = {"start": start, "length": len(part), "ids_crc32": zlib.crc32(part.tobytes()), "doc_tokens": len(ids)}
                    row.append(piece | ({"ids": part.astype(np.int32)} if with_ids else {}))
                rows.append(row)
            yield pd.Series(rows)

    return pieces(text.cast("binary"))


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048, with_ids: bool = False, recent_words: int = _RECENT_WORDS
) -> DataFrame:
    """Place every token of ``docs`` (doc_id, text) in a sequence of ``capacity``.

    ``tokenizer`` is the path of a tokenizers JSON file whose model drops white
    space; it is read here and sent to the tasks. Each document's ids end with
    ``end_id``. Returns one row per piece: doc_id, start (ids of the document
    before it), length, ids_crc32 (of the little-endian 32-bit ids),
    doc_tokens, sequence_id, offset (place in the sequence, without gaps) and,
    if asked for, ids.

    Null and empty texts have just the end id. Rows that repeat a doc_id are
    packed each on its own.

    Each Python process remembers the ids of up to twice ``recent_words`` words,
    at about 200 bytes each. Fewer take less memory and more time.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    cut = F.explode(token_pieces(F.col("text"), definition, end_id, capacity, with_ids, recent_words)).alias("p")
    pieces = staged(docs.select("doc_id", cut).select("doc_id", "p.*"), "pieces")
    classed = pieces.withColumn("class", F.ceil(F.col("length") / STEP).cast("int"))
    whole, rest = classed.where(F.col("length") == capacity), classed.where(F.col("length") < capacity)

    demand = np.zeros(-(-capacity // STEP), np.int64)
    for length_class, count in rest.groupBy("class").count().collect():
        demand[length_class - 1] = count
    patterns, uses = whole_patterns(demand, len(demand))

    order = ["doc_id", "start", "ids_crc32", "doc_tokens"]
    ranked = with_running_total(rest, ["class"], order, F.lit(1), "number")
    placed = ranked.withColumn("sequence_id", _sequence_of(patterns, uses)).drop("number")
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), *order).rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
    alone = with_running_total(whole, [], order, F.lit(1), "number")
    alone = alone.select(*classed.columns, (F.col("number") + int(uses.sum())).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    return placed.unionByName(alone).select(*pieces.columns, "sequence_id", "offset")


def _sequence_of(patterns: np.ndarray, uses: np.ndarray) -> Column:
    """Sequence of the n-th piece of a length class.

    The uses of a pattern are successive sequences; a class fills its places
    in the first pattern that has it, then in the next.
    """
    first = np.concatenate([[0], np.cumsum(uses)[:-1]])
    places = []
    for row in patterns:
        has = np.flatnonzero(row)
        places.append((np.concatenate([[0], np.cumsum(row[has] * uses[has])]), row[has], first[has]))

    @F.pandas_udf("bigint")
    def sequence(length_class: pd.Series, number: pd.Series) -> pd.Series:
        out = pd.Series(0, index=number.index, dtype=np.int64)
        for one, numbers in number.groupby(length_class):
            starts, per_use, sequences = places[one - 1]
            n = numbers.to_numpy()
            at = np.searchsorted(starts, n, side="right") - 1
            out[numbers.index] = sequences[at] + (n - starts[at]) // per_use[at]
        return out

    return sequence("class", "number")
