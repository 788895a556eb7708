"""Properties over generated lines (all made up for the tests)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloom.operators import access_log as A
from tallyloom.operators import billing as B
from tallyloom.operators import words as W

WORD = st.sampled_from(["a", "b", "Z", "été", "the,", "1x", "a\U0001f600", "ω", "_q", "aＡ"])
LINE = st.lists(WORD, max_size=6).map(" ".join) | st.sampled_from(["", "  ", "\t\f"])
FILES = st.lists(st.lists(LINE, min_size=1, max_size=5), min_size=1, max_size=4)

HOST = st.sampled_from(["a.x.org", "b.x.org", "x.org", "localhost", "10.0.0.1", "Y.org", "a..b", " lead"])
SIZE = st.sampled_from(["-", "0", "17", "+3", "-2", "1.5", "x", "2147483648"])
LOGS = st.lists(st.lists(st.tuples(HOST, SIZE), min_size=1, max_size=6), min_size=1, max_size=4)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _text(spark, files):
    rows = [(f"corpus/c/f{i}", n + 1, line) for i, lines in enumerate(files) for n, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def _logs(spark, files):
    rows, log_id = [], 0
    for i, lines in enumerate(files):
        for n, (host, size) in enumerate(lines):
            log_id += 1
            rows.append((log_id, f"edge/f{i}", n + 1, None, f"{host} - - x {size}"))
    return spark.createDataFrame(rows, "log_id bigint, file string, line_no bigint, received_at timestamp, line string")


@SETTINGS
@given(files=FILES, parts=st.integers(1, 5))
def test_word_results_do_not_depend_on_partitioning(spark, files, parts):
    text = _text(spark, files)
    assert W.top_words(text, k=3).collect() == W.top_words(text.repartition(parts), k=3).collect()
    counts = {tuple(r) for r in W.letter_word_counts(text).collect()}
    assert counts == {tuple(r) for r in W.letter_word_counts(text.repartition(parts, "line_no")).collect()}


@SETTINGS
@given(files=FILES)
def test_split_combined_never_overcounts(spark, files):
    text = _text(spark, files)
    exact = {r["word"]: r["cnt"] for r in W.letter_word_counts(text).collect()}
    for r in W.top_words_split_combined(text, k=2).collect():
        assert r["cnt"] <= exact[r["word"]]
    one = text.withColumn("file", F.lit("one"))
    assert W.top_words_split_combined(one, k=2).collect() == W.top_words(one, k=2).collect()


@SETTINGS
@given(files=FILES)
def test_partials_merge_to_exact(spark, files):
    text = _text(spark, files)
    merged = {tuple(r) for r in W.merge_partial_word_counts(W.words_per_split(text, "file")).collect()}
    assert merged == {tuple(r) for r in W.letter_word_counts(text).collect()}


@SETTINGS
@given(files=LOGS, parts=st.integers(1, 4))
def test_usage_laws(spark, files, parts):
    logs = _logs(spark, files)
    bill = B.cdn_bill(logs.repartition(parts)).first()
    well_formed = B.usage_lines(logs).count()
    assert bill["requests"] == well_formed
    per_file = B.usage_by_file(logs).agg(F.sum("bytes"), F.sum("requests"), F.sum("malformed")).first()
    assert (per_file[0], per_file[1]) == (bill["bytes"], bill["requests"])
    assert per_file[1] + per_file[2] == logs.count()
    assert bill["total_cost"] == bill["data_cost"] + bill["request_cost"]
    hosts = logs.where(A.L.host_present("line")).count()
    named = A.domain_request_counts(logs).agg(F.sum("cnt")).first()[0] or 0
    unnamed = A.unnamed_client_requests(logs).agg(F.sum("cnt")).first()[0] or 0
    assert named + unnamed == hosts
    exact = {r["domain"]: r["cnt"] for r in A.domain_request_counts(logs).collect()}
    for r in A.top_domains_split_combined(logs, k=1).collect():
        assert r["cnt"] <= exact[r["domain"]]
