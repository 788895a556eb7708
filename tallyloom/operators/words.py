"""Word statistics over text lines.

Every operator takes a DataFrame with a ``line`` string column (plus
``file`` and ``line_no`` where a job needs them) and returns a lazy
DataFrame. Tokens come from :func:`tallyloom.functions.text.tokens`; a
letter word is a token whose first UTF-16 unit is a letter. Counting is a
hash aggregation with map-side combining, so a very frequent word costs one
partial row per task, not one shuffled row per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.text import (
    starts_with_letter,
    tokens,
    utf16_key,
    utf16_length,
)
from tallyloom.operators.aggregate import (
    combiner_loss,
    count_by,
    fill_missing_keys,
    merge_partials,
    top_k,
    top_k_per_group,
    truncated_combine,
)


def tokenize(lines: DataFrame, keep: Sequence[str] = (), line: str = "line") -> DataFrame:
    """One ``token`` row per token occurrence, with the ``keep`` columns."""
    return lines.select(*keep, F.explode(tokens(line)).alias("token"))


def tokenize_with_position(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: file, line_no, 1-based position, token
    and its UTF-16 length."""
    exploded = lines.select("file", "line_no", F.posexplode(tokens("line")).alias("pos", "token"))
    return exploded.select(
        "file",
        "line_no",
        (F.col("pos") + 1).cast("int").alias("position"),
        "token",
        utf16_length("token").cast("int").alias("token_length"),
    )


def letter_words(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One ``word`` row per letter-word occurrence."""
    return (
        tokenize(lines, keep)
        .where(starts_with_letter("token"))
        .withColumnRenamed("token", "word")
    )


def letter_word_counts(lines: DataFrame) -> DataFrame:
    """Exact count of every letter word."""
    return count_by(letter_words(lines), "word")


def merge_partial_word_counts(partials: DataFrame) -> DataFrame:
    """Exact corpus counts from stored partial counts (file, word, cnt),
    without rescanning any text: a sum per word."""
    return merge_partials(partials, ["word"], ["cnt"]).select("word", F.col("cnt").cast("bigint").alias("cnt"))


def all_token_counts(lines: DataFrame) -> DataFrame:
    """Exact count of every distinct token, no letter filter."""
    return count_by(tokenize(lines), "token")


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent letter words: word, cnt, rank."""
    return top_k(letter_word_counts(lines), "word", k).select("word", "cnt", "rank")


def words_per_split(lines: DataFrame, split: str = "file") -> DataFrame:
    """Letter-word counts per split: split, word, cnt."""
    return count_by(letter_words(lines, keep=[split]), split, "word")


def top_words_split_combined(lines: DataFrame, k: int = 100, split: str = "file") -> DataFrame:
    """Top k letter words when each split's counts are first cut to that
    split's own top k, as a truncating combiner does."""
    combined = truncated_combine(words_per_split(lines, split), split, "word", k)
    return top_k(combined, "word", k).select("word", "cnt", "rank")


def with_token_length(tok: DataFrame) -> DataFrame:
    return tok.withColumn("token_length", utf16_length("token"))


def token_length_histogram(lines: DataFrame) -> DataFrame:
    """Number of tokens of each UTF-16 length that occurs."""
    lengths = with_token_length(tokenize(lines))
    return count_by(lengths, "token_length").select(
        F.col("token_length").cast("bigint").alias("token_length"), "cnt"
    )


def word_length_counts(lines: DataFrame, lengths: Sequence[int] = (3, 5)) -> DataFrame:
    """Tokens of each of the given lengths, zero-filled, ordered by length."""
    # Counting every length and keeping the wanted ones afterwards computes
    # each token's length once; the histogram has a few hundred rows.
    hist = token_length_histogram(lines).withColumnRenamed("token_length", "word_length")
    return fill_missing_keys(hist, "word_length", "cnt", list(lengths))


def hapax_words(lines: DataFrame) -> DataFrame:
    """Letter words that occur exactly once."""
    return letter_word_counts(lines).where(F.col("cnt") == 1).select("word")


def longest_tokens(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k longest distinct tokens (UTF-16 length), with their counts."""
    counted = with_token_length(all_token_counts(lines))
    top = top_k(counted, "token", k, measure="token_length")
    return top.select("token", F.col("token_length").cast("int").alias("token_length"), "cnt", "rank")


def top_words_per_file(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent letter words of each file."""
    ranked = top_k_per_group(words_per_split(lines, "file"), ["file"], "word", k)
    return ranked.select("file", "word", "cnt", "rank")


def collection_of(file_col: str = "file"):
    """Text between the first and second '/' of a path, '' with fewer than two."""
    parts = F.split(F.col(file_col), "/")
    return F.when(F.size(parts) >= 3, F.get(parts, 1)).otherwise(F.lit(""))


def top_words_by_collection(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent letter words of each collection (folder)."""
    with_coll = lines.select(collection_of().alias("collection"), "line")
    counts = count_by(letter_words(with_coll, keep=["collection"]), "collection", "word")
    return top_k_per_group(counts, ["collection"], "word", k).select("collection", "word", "cnt", "rank")


def corpus_stats_per_file(lines: DataFrame) -> DataFrame:
    """Per file: rows, null lines, empty lines, tokens, letter words,
    distinct letter words and the longest line in UTF-16 units."""
    toks = tokens("line")
    per_line = lines.select(
        "file",
        F.col("line").isNull().alias("is_null"),
        F.coalesce(F.size(toks), F.lit(0)).alias("n_tok"),
        F.coalesce(F.size(F.filter(toks, starts_with_letter)), F.lit(0)).alias("n_letter"),
        utf16_length("line").alias("units"),
    )
    line_stats = per_line.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("is_null").alias("null_lines"),
        F.count_if(~F.col("is_null") & (F.col("n_tok") == 0)).alias("empty_lines"),
        F.sum("n_tok").cast("bigint").alias("tokens"),
        F.sum("n_letter").cast("bigint").alias("letter_words"),
        F.coalesce(F.max("units"), F.lit(0)).cast("bigint").alias("max_line_units"),
    )
    distinct_words = (
        letter_words(lines, keep=["file"])
        .distinct()
        .groupBy("file")
        .agg(F.count(F.lit(1)).alias("distinct_letter_words"))
    )
    return line_stats.join(distinct_words, "file", "left").select(
        "file",
        "n_rows",
        "null_lines",
        "empty_lines",
        "tokens",
        "letter_words",
        F.coalesce("distinct_letter_words", F.lit(0)).cast("bigint").alias("distinct_letter_words"),
        "max_line_units",
    )


def dedupe_text_lines(lines: DataFrame) -> DataFrame:
    """One row per (file, line_no). Rows sharing that key are identical reads
    of one line, so a distinct over the three columns keeps exactly one."""
    return lines.select("file", "line_no", "line").distinct()


def top_words_deduped(lines: DataFrame, k: int = 100) -> DataFrame:
    """Top k letter words over the distinct (file, line_no) lines."""
    return top_words(dedupe_text_lines(lines), k)


def combiner_loss_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """How much each leading word loses to per-file top-k truncation."""
    return combiner_loss(words_per_split(lines, "file"), "file", "word", k)


def keywords_per_file(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k words that set each file apart: file, word, cnt, score, rank.

    A word scores its occurrences in the file times the logarithm of how many
    times more files there are than files that have it; words of every file
    are left out. Files read twice count once.
    """
    once = dedupe_text_lines(lines)
    files = lines.select(F.count_distinct("file")).scalar()
    counts = count_by(letter_words(once, keep=("file",)), "file", "word")
    # Reading cnt here too lets both uses of the counts share one shuffle of the words.
    spread = counts.groupBy("word").agg(F.count_if(F.col("cnt") > 0).alias("found_in")).where(F.col("found_in") < files)
    scored = counts.join(spread, "word").select("file", "word", "cnt", F.round(F.col("cnt") * F.log(files / F.col("found_in")), 6).alias("score"))
    return top_k_per_group(scored, ["file"], "word", k, measure="score")


def word_counts_by_lang(lines: DataFrame, text_files: DataFrame) -> DataFrame:
    """Letter-word counts per collection and language of the files: collection, lang, word, cnt.

    ``text_files`` (file, lang) is the corpus catalogue. Files it lacks, and
    those without a language, are counted under a null lang.
    """
    counts = count_by(letter_words(lines, keep=("file",)), "file", "word")
    placed = counts.join(text_files.select("file", "lang"), "file", "left").withColumn("collection", collection_of())
    return merge_partials(placed, ["collection", "lang", "word"], ["cnt"]).select("collection", "lang", "word", "cnt")


def word_collocations(lines: DataFrame, k: int = 100) -> DataFrame:
    """The k pairs of neighbouring letter words that chance explains least.

    Returns first_word, second_word, cnt, score (log-likelihood ratio, three
    decimals) and rank. Pairs that occur once, or no more often than chance
    would have it, never rank. Lines that were read twice count once.
    """
    words = ["first_word", "second_word"]
    texts = dedupe_text_lines(lines).where("line is not null").select(tokens("line").alias(words[0]))
    neighbours = texts.select(words[0], F.slice(words[0], 2, F.size(words[0])).alias(words[1]))
    pairs = neighbours.select(F.inline(F.arrays_zip(*words))).where(starts_with_letter(words[0]) & starts_with_letter(words[1]))
    counts = pairs.groupBy(*words).agg(F.count("*").alias("cnt"))
    # Totals are counted from the text again: a shuffle holds it in less room than the counts of its pairs.
    first, second = (pairs.groupBy(word).agg(F.count("*").cast("double").alias(total)) for word, total in zip(words, ("a", "b"), strict=True))
    n = first.select(F.sum("a")).scalar()
    joined = counts.where("cnt > 1").join(first, words[0]).join(second, words[1])

    both, a, b = F.col("cnt").cast("double"), F.col("a"), F.col("b")
    cells = [(both, a * b), (a - both, a * (n - b)), (b - both, (n - a) * b), (n - a - b + both, (n - a) * (n - b))]
    ratio = sum((F.when(seen > 0, seen * F.ln(seen * n / expected)).otherwise(0.0) for seen, expected in cells), F.lit(0.0))
    scored = joined.where(both > a * b / n).select(*words, "cnt", F.round(2 * ratio, 3).alias("score"))
    order = [F.desc("score"), *map(utf16_key, words)]
    top = scored.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
