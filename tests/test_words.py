"""Word statistics on small hand-made lines.

All texts here are made up for the tests.
"""

import math
import re

from pyspark.sql import functions as F

from tallyloom.functions.text import starts_with_letter, tokens, utf16_length
from tallyloom.operators import words as W

FIXTURE_LINES = [
    "The the the,",
    " a  b\tc\fd ",
    "a\x0bb c\xa0d",
    '123 "cat" _x été',
    "a\U0001f600 \U0001d400b",
    "",
]


def _tokens(spark, line):
    return spark.createDataFrame([(line,)], "line string").select(tokens("line").alias("t")).first()["t"]


def test_tokens_split_on_space_tab_lf_cr_ff_only(spark):
    assert _tokens(spark, "The the the,") == ["The", "the", "the,"]
    assert _tokens(spark, " a  b\tc\fd ") == ["a", "b", "c", "d"]
    assert _tokens(spark, "a\x0bb c\xa0d") == ["a\x0bb", "c\xa0d"]
    assert _tokens(spark, "x\r\ny\nz") == ["x", "y", "z"]
    assert _tokens(spark, "a​b　c") == ["a​b　c"]
    assert _tokens(spark, "") == []
    assert _tokens(spark, None) is None


def test_letter_start_uses_first_utf16_unit(spark):
    words = ["été", "123", '"cat"', "_x", "a\U0001f600", "\U0001d400b", "Ωμέγα", "Жук"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r["w"]: r["ok"] for r in df.select("w", starts_with_letter("w").alias("ok")).collect()}
    assert got == {
        "été": True, "123": False, '"cat"': False, "_x": False,
        "a\U0001f600": True, "\U0001d400b": False, "Ωμέγα": True, "Жук": True,
    }


def test_utf16_length_counts_surrogates(spark):
    words = ["the,", "a\U0001f600", "été", "\U0001d400b", ""]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r["w"]: r["n"] for r in df.select("w", utf16_length("w").alias("n")).collect()}
    assert got == {"the,": 4, "a\U0001f600": 3, "été": 3, "\U0001d400b": 3, "": 0}


def test_word_length_counts_fixture_and_empty(spark, make_lines):
    got = [tuple(r) for r in W.word_length_counts(make_lines(FIXTURE_LINES)).collect()]
    assert got == [(3, 8), (5, 1)]
    empty = make_lines([]).where(F.lit(False))
    assert [tuple(r) for r in W.word_length_counts(empty).collect()] == [(3, 0), (5, 0)]


def test_top_words_ties_go_to_smaller_utf16_word(spark, make_lines):
    got = [tuple(r) for r in W.top_words(make_lines(["b a Z b a Z c c c"]), k=3).collect()]
    assert got == [("c", 3, 1), ("Z", 2, 2), ("a", 2, 3)]
    # U+FF21 sorts above a surrogate pair in UTF-16 but below it in UTF-8.
    got = [tuple(r) for r in W.top_words(make_lines(["aＡ a\U0001f600"]), k=1).collect()]
    assert got == [("a\U0001f600", 1, 1)]
    got = [tuple(r) for r in W.top_words(make_lines(["b a"]), k=5).collect()]
    assert got == [("a", 1, 1), ("b", 1, 2)]


def test_null_lines_have_no_tokens(spark):
    df = spark.createDataFrame([("f", 1, None), ("f", 2, "x y")], "file string, line_no bigint, line string")
    assert W.tokenize(df).count() == 2
    assert [tuple(r) for r in W.letter_word_counts(df).orderBy("word").collect()] == [("x", 1), ("y", 1)]


def test_truncated_combiner_loses_the_winner(spark):
    a = spark.createDataFrame([("s0", 1, "a a a b b"), ("s1", 1, "c c c b b")], "file string, line_no bigint, line string")
    assert [tuple(r) for r in W.top_words(a, k=1).collect()] == [("b", 4, 1)]
    assert [tuple(r) for r in W.top_words_split_combined(a, k=1).collect()] == [("a", 3, 1)]
    loss = {r["word"]: tuple(r) for r in W.combiner_loss_words(a, k=1).collect()}
    assert loss["b"] == ("b", 4, 0, 4, True, False)
    assert loss["a"] == ("a", 3, 3, 0, False, True)


def test_one_split_equals_exact_top(spark, make_lines):
    lines = make_lines(["x y z x y x", "Zeta zeta x"])
    assert W.top_words_split_combined(lines, k=2).collect() == W.top_words(lines, k=2).collect()


def test_tokenize_with_position(spark, make_lines):
    got = [tuple(r) for r in W.tokenize_with_position(make_lines([" a\U0001f600  bc", "", None])).collect()]
    assert got == [
        ("corpus/c/f-0000001.txt", 1, 1, "a\U0001f600", 3),
        ("corpus/c/f-0000001.txt", 1, 2, "bc", 2),
    ]


def test_corpus_stats_per_file(spark):
    rows = [("d/f1", 1, "a b 1"), ("d/f1", 2, "  "), ("d/f1", 3, None), ("d/f1", 4, "a\U0001f600"), ("d/f2", 1, None)]
    df = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    got = {r["file"]: tuple(r) for r in W.corpus_stats_per_file(df).collect()}
    assert got["d/f1"] == ("d/f1", 4, 1, 1, 4, 3, 3, 5)
    assert got["d/f2"] == ("d/f2", 1, 1, 0, 0, 0, 0, 0)


def test_hapax_longest_and_per_group_tops(spark):
    rows = [("corpus/a/f1", 1, "x x y zzzz"), ("corpus/a/f1", 1, "x x y zzzz"), ("corpus/b/f2", 1, "q w w")]
    df = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    assert sorted(r["word"] for r in W.hapax_words(df).collect()) == ["q"]
    longest = [tuple(r) for r in W.longest_tokens(df, k=2).collect()]
    assert longest == [("zzzz", 4, 2, 1), ("q", 1, 1, 2)]
    per_file = [tuple(r) for r in W.top_words_per_file(df, k=1).orderBy("file").collect()]
    assert per_file == [("corpus/a/f1", "x", 4, 1), ("corpus/b/f2", "w", 2, 1)]
    per_coll = {(r["collection"], r["word"]) for r in W.top_words_by_collection(df, k=1).collect()}
    assert per_coll == {("a", "x"), ("b", "w")}


def test_dedupe_text_lines_keeps_one_copy(spark):
    rows = [("f", 1, "a b"), ("f", 1, "a b"), ("f", 2, "a b"), ("g", 1, None), ("g", 1, None)]
    df = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    assert W.dedupe_text_lines(df).count() == 3
    assert [tuple(r) for r in W.top_words_deduped(df, k=1).collect()] == [("a", 2, 1)]


def test_merge_partial_word_counts_equals_exact(spark):
    rows = [("f1", 1, "a b a"), ("f2", 1, "a c"), ("f3", 1, "B b")]
    df = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    partials = W.words_per_split(df, "file")
    merged = {tuple(r) for r in W.merge_partial_word_counts(partials).collect()}
    exact = {tuple(r) for r in W.letter_word_counts(df).collect()}
    assert merged == exact


def test_keywords_shuffle_the_words_of_files_once(make_lines):
    found = W.keywords_per_file(make_lines(["a b b", "c"]).union(make_lines(["a d"], file="other")))
    assert sorted((r.word, r.cnt) for r in found.collect()) == [("b", 2), ("c", 1), ("d", 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange .* hashpartitioning\(file#\d+, word#", plan)


def test_keywords_of_odd_rows(spark):
    """Made-up rows: no file, no line number, no text, and one line number with two texts."""
    rows = [("f", 1, "a b"), ("f", 1, "a b"), ("f", 1, "a c"), ("f", None, "a"), ("f", None, "a"), (None, 2, "a e"), ("g", 3, None), ("h", 4, "")]
    found = W.keywords_per_file(spark.createDataFrame(rows, "file string, line_no bigint, line string"))
    once, twice = round(math.log(3), 6), round(math.log(3 / 2), 6)
    assert {tuple(r) for r in found.collect()} == {
        ("f", "a", 3, round(3 * math.log(3 / 2), 6), 1), ("f", "b", 1, once, 2), ("f", "c", 1, once, 3), (None, "e", 1, once, 1), (None, "a", 1, twice, 2),
    }


def test_collocations_shuffle_and_read_pairs_once(make_lines):
    found = W.word_collocations(make_lines(["new york is big", "in new york", "is it new", "york is in"]))
    assert [(r.first_word, r.second_word, r.cnt) for r in found.collect()] == [("new", "york", 2), ("york", "is", 2)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange .* hashpartitioning\(first_word#\d+, \d+\)", plan)
    assert not re.search(r"ReusedExchange .* hashpartitioning\(first_word#\d+, second_word#", plan)


def test_collocations_of_odd_rows(spark):
    """Made-up rows: no file, no line number, no text, one word, and one line number with two texts."""
    texts = [("f", 1, "a b c"), ("f", 1, "a b c"), ("f", 1, "a b 1 c"), ("f", None, "c d"), ("f", None, "c d"), (None, 2, "c d a"), ("g", 3, None), ("h", 4, ""), ("h", 5, "a"), ("h", 6, " b\tb  b ")]
    found = W.word_collocations(spark.createDataFrame(texts, "file string, line_no bigint, line string"))
    assert [tuple(r) for r in found.collect()] == [("c", "d", 2, 8.997, 1), ("a", "b", 2, 3.452, 2), ("b", "b", 2, 0.541, 3)]
