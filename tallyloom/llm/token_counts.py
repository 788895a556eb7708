"""Number of tokens a unigram tokenizer would produce, without producing them.

A unigram tokenizer cuts each word into the vocabulary pieces with the highest
total score. An Aho-Corasick automaton lists all pieces that occur in a word;
dynamic programming over the word's characters keeps the best score up to each
place and the number of pieces it took. No piece is ever cut out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for the space before a word in the vocabulary
#: How far below the worst piece a character outside the vocabulary scores.
UNKNOWN_PENALTY = 10.0
_CACHED_WORDS = 200_000


class PieceCounter:
    """Counts the pieces of single words.

    Ties are settled as the tokenizers library does: of equally good ways to
    reach a place, the one with the longest last piece wins. Neighbouring
    unknown characters count as one piece.
    """

    def __init__(self, scores: dict[str, float]):
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.characters = {piece for piece in scores if len(piece) == 1}
        self.pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()

    def __call__(self, word: str) -> int:
        found = self.pieces.iter(word)  # by last character, the longest piece first
        if not self.characters.issuperset(word):
            alone = [(i, (1, self.unknown)) for i, character in enumerate(word) if character not in self.characters]
            found = sorted([*found, *alone], key=itemgetter(0))
        best, count, last = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1), [0.0] * (len(word) + 1)
        for at, (length, score) in found:
            end = at + 1
            start = end - length
            total = best[start] + score
            if total > best[end]:
                joins_unknown = score == self.unknown == last[start]
                best[end], count[end], last[end] = total, count[start] + (not joins_unknown), score
        return count[-1]


def rank_scores(pieces: list[str]) -> dict[str, float]:
    """Log-probabilities by Zipf's law for pieces listed from frequent to rare."""
    total = math.log(sum(1 / (i + 1) for i in range(len(pieces))))
    scores: dict[str, float] = {}
    for i, piece in enumerate(pieces):
        scores.setdefault(piece, -math.log(i + 1) - total)
    return scores


def token_count(text: Column, scores: dict[str, float]) -> Column:
    """Tokens of a text column; 0 for null, empty and blank texts.

    Words are separated by white space, each led by the space sign. Counts of
    words seen before are looked up; the table is emptied when full.
    """

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces_of, known = PieceCounter(scores), {}

        def tokens(word: str) -> int:
            if word not in known:
                if len(known) >= _CACHED_WORDS:
                    known.clear()
                known[word] = pieces_of(SPACE + word)
            return known[word]

        for texts in batches:
            yield pd.Series([sum(map(tokens, (t or b"").decode("utf-8", "replace").split())) for t in texts], dtype="int64")

    return count(text.cast("binary"))


def count_tokens(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """(doc_id, n_tokens) for every row of ``docs``, repeated ones included."""
    return docs.select("doc_id", token_count(F.col("text"), scores).alias("n_tokens"))
