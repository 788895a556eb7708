"""The saved word index and what a lookup reads of it."""

from tallyloom.operators import word_index as N


def test_a_lookup_reads_one_folder(spark, make_lines, scratch_dir):
    """Made-up lines: one word in all of them, one in two, and many others."""
    lines = [f"the word{i} the" for i in range(2000)] + ["rare bird", None, "Rare 1rare", "a rare rare"]
    path = f"{scratch_dir}/index"
    both = make_lines(lines).union(make_lines(lines)).union(make_lines(["the end"], file="other"))  # one file read twice
    N.write_word_index(N.word_index(both), path)
    rare = N.look_up(spark, path, "rare")
    assert [tuple(r)[2:] for r in rare.collect()] == [(3, [2001, 2004])]
    assert {r.file: r.cnt for r in N.look_up(spark, path, "the").collect()} == {"corpus/c/f-0000001.txt": 4000, "other": 1}
    assert N.look_up(spark, path, "absent").count() == 0
    plan = rare._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "PushedFilters: [IsNotNull(word), EqualTo(word,rare)]" in plan


def test_odd_rows_of_the_index(spark):
    """Made-up rows: no file, no line number, no text, and one line number with two texts."""
    rows = [("f", 1, "a b a"), ("f", 1, "a b a"), ("f", 1, "a c"), ("f", None, "a"), ("f", None, "a"), (None, 2, "a"), ("f", 3, None), ("f", 4, ""), ("f", 5, " 1 ")]
    index = N.word_index(spark.createDataFrame(rows, "file string, line_no bigint, line string"))
    found = {(r.word, r.file): (r.cnt, r.line_nos) for r in index.collect()}
    assert found == {("a", "f"): (4, [1]), ("b", "f"): (1, [1]), ("c", "f"): (1, [1]), ("a", None): (1, [2])}
    assert index.columns == ["word", "file", "cnt", "line_nos"]
