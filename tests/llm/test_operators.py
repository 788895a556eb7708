"""Corpus operators against brute force on small, made-up rows and on sf0.01."""

import glob
import math
import os
import time
import tracemalloc
import zlib

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from tallyloom.llm import queries as Q
from tallyloom.llm.binomial import binomial_cdf
from tallyloom.llm.components import components
from tallyloom.llm.line_dedup import _smallest, _Words, drop_repeated_lines, runs_near, seeds
from tallyloom.llm.mixing import sample_mix, source_targets
from tallyloom.llm.near_duplicates import near_duplicates
from tallyloom.llm.packing import pack_documents
from tallyloom.llm.quality import judge_quality
from tallyloom.llm.sharding import assign_shards, shard_table
from tallyloom.llm.simplex import whole_patterns
from tallyloom.llm.token_counts import PieceCounter, count_tokens
from tallyloom.llm.toxicity import score_toxicity
from tallyloom.llm.url_filter import judge_urls
from tallyloom.llm.vector_search import BestMatches, fixed_point, top_matches
from tallyloom.llm.words import word_count

WORD = regex.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i}" for i in range(20_000))
#: Made up: nulls, empty and blank texts, copies, ties, a very long text, a repeated row.
ODD = [
    (1, None, "a"), (2, "", "a"), (3, " \n\t", None), (4, "one", "b"), (5, "One", "b"),
    (6, LONG, "b"), (7, LONG + " more", None), (8, "x y z " * 30, "c"), (8, "x y z " * 30, "c"), (9, "é ü *", "c"),
]
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*r, "en", 0) for r in ODD], "doc_id bigint, text string, source string, lang string, size int")


@pytest.fixture(scope="module")
def none(odd):
    return odd.limit(0)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (4, None, None), (6, 0, 1)], "doc_id bigint, quality int, toxic int")


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _pairs(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return set(zip(words, words[1:])) or ({tuple(words)} if words else set())


def _brute_components(sets):
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: root(i) for i in ids}


def test_near_duplicates_equal_brute_force(spark, sf_dir, odd, none):
    for docs in (spark.read.parquet(f"{sf_dir}/documents.parquet"), odd):
        sets = {r.doc_id: _pairs(r.text) for r in docs.collect()}
        want = _brute_components(sets)
        got = near_duplicates(docs, 2, 80).collect()
        assert len(got) == docs.count()
        assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {(i, len(s), want[i], want[i] == i) for i, s in sets.items()}
    assert near_duplicates(none).count() == 0


def test_a_crowd_of_near_copies(spark):
    """Made-up copies of one text, changed at up to every third word, some of them like each other only."""
    rng = np.random.default_rng(5)
    base, texts = [f"w{i}" for i in rng.integers(0, 60, 150)], []
    for i in range(240):
        words = list(texts[rng.integers(i - 20, i)]) if i % 3 == 2 and i > 20 else list(base)
        for at in rng.integers(0, 150, rng.integers(0, 25)):
            words[at] = f"x{rng.integers(0, 500)}"
        texts.append(words)
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id bigint, text string")
    want = _brute_components({r.doc_id: _pairs(r.text) for r in docs.collect()})
    assert len(set(want.values())) > 5
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, 2, 80).collect()} == want


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (7, 7)], "a bigint, b bigint")
    assert {tuple(r) for r in components(edges).collect()} == {(i, 1) for i in range(2, 41)} | {(51, 50)}


def test_mix_meets_targets(spark, sf_dir, odd, none):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    got = Q.mix_by_weight(docs).toPandas()
    taken = (got["size"] * got.copies).groupby(got.source).sum()
    assert (abs(taken / got.groupby("source").target.first() - 1) < 0.05).all()
    assert got.copies.max() <= 3
    assert got.target.groupby(got.source).first().sum() == pytest.approx(got["size"].sum())
    again = Q.mix_by_weight(docs.repartition(5)).toPandas()
    assert dict(zip(again.doc_id, again.copies)) == dict(zip(got.doc_id, got.copies))
    sizes = odd.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size"))
    targets = source_targets(sizes, (5, 2, 1), 3)
    assert sample_mix(odd, targets, word_count(F.col("text"))).count() == len(ODD)
    assert sample_mix(none, targets, word_count(F.col("text"))).count() == 0


def test_whole_copies_need_no_draw(spark):
    docs = spark.createDataFrame([(1, "", "a"), (2, "one two", "a"), (3, "three", "a")], "doc_id bigint, text string, source string")
    targets = spark.createDataFrame([("a", 3, 9.0)], "source string, source_size bigint, target double")
    assert {r.copies for r in sample_mix(docs, targets, word_count(F.col("text"))).collect()} == {3}


def test_targets_stop_at_their_cap(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 890)], "source string, source_size bigint")
    got = {r.source: r.target for r in source_targets(sizes, (5, 2, 1), 3).collect()}
    assert got == {"a": 30.0, "b": 300.0, None: 670.0}


def _shared_out(sizes, cycle, most):
    """Targets by a plain loop: cap what is above, share the rest anew."""
    names = sorted(sizes, key=lambda n: (n is None, n))
    weights, capped = {n: cycle[i % len(cycle)] for i, n in enumerate(names)}, set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[n] for n in capped)
        total = sum(w for n, w in weights.items() if n not in capped)
        share = {n: most * sizes[n] if n in capped else left * weights[n] / total for n in names}
        above = {n for n in names if n not in capped and share[n] > most * sizes[n]}
        if not above:
            return share
        capped |= above


def test_targets_equal_a_plain_loop(spark):
    rng = np.random.default_rng(4)
    cases = [{"a": 0, "b": 100, "c": 100}, {"a": 0, "b": 0}, *({f"s{i:02d}": int(n) for i, n in enumerate(rng.geometric(0.002, 9) * rng.integers(0, 2, 9))} | {None: 50} for _ in range(4))]
    for sizes in cases:
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
        assert {r.source: r.target for r in source_targets(table, (5, 2, 1), 3).collect()} == pytest.approx(_shared_out(sizes, (5, 2, 1), 3))


def test_packing_keeps_every_token(odd, none):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = pack_documents(odd, TOKENIZER, with_ids=True).toPandas()
    for doc_id, text, _ in ODD:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = pieces[pieces.doc_id == doc_id].drop_duplicates("start").sort_values("start")
        assert [i for part in own.ids for i in part] == ids
        assert all(zlib.crc32(np.array(p, "<u4").tobytes()) == c for p, c in zip(own.ids, own.ids_crc32))
        assert (own.doc_tokens == len(ids)).all()
    for _, row in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(row.offset) == [0, *np.cumsum(row.length)[:-1]] and row.length.sum() <= 2048
    assert pack_documents(none, TOKENIZER).count() == 0


def test_packing_with_few_words_remembered_gives_the_same_pieces(odd):
    few, many = (pack_documents(odd, TOKENIZER, recent_words=n).select("doc_id", "start", "ids_crc32") for n in (100, 1_000_000))
    assert sorted(few.collect()) == sorted(many.collect())


def test_patterns_pack_the_demand():
    rng = np.random.default_rng(3)
    demand = np.bincount(rng.integers(0, 32, 5000), minlength=32)
    patterns, uses = whole_patterns(demand, 32)
    lengths = np.arange(1, 33)
    assert (patterns @ uses == demand).all() and (lengths @ patterns <= 32).all()
    assert uses.sum() <= 1.02 * math.ceil(lengths @ demand / 32)


def test_repeated_passages_go_and_first_ones_stay(spark, none):
    passage = "\n".join(" ".join(f"p{i}x{j}" for j in range(20)) for i in range(4))
    rows = [(1, "own start\n" + passage), (2, passage + "\nown end"), (3, "short\nlines"), (4, "short\nlines"), (5, passage), (6, None), (7, ""), (8, "t\n" + passage + "\nu\n" + passage)]
    got = {r.doc_id: (r.text, r.lines_removed) for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("own end", 4), 3: ("short\nlines", 0), 4: ("short\nlines", 0), 5: ("", 4), 6: (None, 0), 7: ("", 0), 8: ("t\nu", 8)}
    assert drop_repeated_lines(none).count() == 0


def test_repeated_passages_inside_lines_go(spark):
    passage = " ".join(f"p{j}" for j in range(50))
    rows = [(1, f"a b {passage} c\nd"), (2, f"e\nf {passage} g h"), (3, f"i {passage.replace(' p20 ', chr(10) + 'p20 ')} j"), (4, f"k {passage}\nl"), (5, " ".join(passage.split()[:39]))]
    got = {r.doc_id: (r.text, r.lines_removed, r.words_removed) for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: (rows[0][1], 0, 0), 2: ("e\nf g h", 0, 50), 3: ("i\nj", 0, 50), 4: ("k\nl", 0, 50), 5: (rows[4][1], 0, 0)}


def test_repeated_passages_are_found_without_leaving_shuffle_files(spark):
    def shuffle_files():
        folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
        return {path for folder in folders for path in glob.glob(f"{folder}/*/shuffle_*")}

    before = shuffle_files()
    passage = " ".join(f"w{i}" for i in range(60))
    rows = drop_repeated_lines(spark.createDataFrame([(i, f"{passage} {i}") for i in range(9)], "doc_id bigint, text string"))
    deadline = time.monotonic() + 20  # Spark deletes them in the background
    while shuffle_files() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert {r.doc_id: r.words_removed for r in rows.collect()} == {i: 60 if i else 0 for i in range(9)}


def test_one_line_repeated_many_times_stays_once(spark):
    line = " ".join(f"w{j}" for j in range(10))
    docs = spark.createDataFrame([(1, "\n".join([line] * 70_000)), (2, "own\n" + "\n".join([line] * 10))], "doc_id bigint, text string")
    got = {r.doc_id: (r.text, r.lines_removed) for r in drop_repeated_lines(docs).collect()}
    assert got == {1: (line, 69_999), 2: ("own", 10)}


def test_texts_handled_at_once_have_the_runs_they_have_alone():
    rng = np.random.default_rng(5)
    texts = [None, b"", *(" ".join(map(str, rng.integers(0, 50, n))).encode() for n in (3, 9, 10, 200, 1, 60, 10)), b"a b " * 40, b" "]
    places = [np.arange(0, len((text or b"").split()), 7) for text in texts]

    def found(some, near):
        words = _Words(some)
        for hashes, at in (seeds(words, 5, 10), runs_near(words, near, 8, 3, 1)):
            yield [(words.text[i], i - words.first[i], h) for h, i in zip(hashes, at, strict=True)]

    alone = [tuple(found([text], [near])) for text, near in zip(texts, places, strict=True)]
    for kind, together in enumerate(found(texts, places)):
        assert together == [(i, at, h) for i, one in enumerate(alone) for _, at, h in one[kind]] != []


def test_quality_counts_and_guarantee(spark, odd, none, labels):
    got = {r.doc_id: r for r in judge_quality(odd, labels).collect()}
    assert (got[8].n_words, got[8].n_repeat_words, got[8].base_failed, got[8].kept) == (90, 90, True, False)
    assert (got[9].n_words, got[9].word_chars, got[9].n_symbols) == (2, 4, 1)
    assert got[6].kept and not got[1].kept and got[1].n_words == 0
    assert judge_quality(none, labels).count() == 0
    good = [(i, "plain words of prose " + " ".join(f"w{i}x{j}" for j in range(30)), "en") for i in range(3000)]
    junk = [(i, " ".join(f"b{i}x{j}###" for j in range(30)), "en") for i in range(3000, 3100)]
    docs = spark.createDataFrame(good + junk, "doc_id bigint, text string, lang string")
    marks = docs.select("doc_id", (F.col("doc_id") < 3000).cast("int").alias("quality"))
    assert {r.doc_id for r in judge_quality(docs, marks).where("kept").collect()} == set(range(3000))


def test_binomial_cdf_is_exact():
    for n, k, p in ((10, 3, 0.2), (200, 0, 0.01), (1000, 30, 0.02)):
        assert binomial_cdf(k, n, p) == pytest.approx(sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)), rel=1e-9)


def test_seeds_are_the_first_smallest_hashes_of_their_stretches():
    values = np.random.default_rng(6).integers(0, 9, 200)
    for width in (1, 2, 7, 26, 200):
        assert _smallest(values, width).tolist() == [i + int(values[i : i + width].argmin()) for i in range(201 - width)]


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=20).round(1).tolist()) for i in range(300)] + [(300, None), (301, [math.nan] * 20), (302, [None] * 20), (303, [])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn("embedding", fixed_point(F.col("embedding")))
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v in rows[:300]} | {303: np.zeros(20)}
    want = set()
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert {tuple(r) for r in top_matches(vectors, F.col("vec_id") % 50 == 0, 5, queries_per_pass=4).collect()} == want
    assert top_matches(vectors.limit(0), F.lit(True)).count() == 0


def test_vector_search_memory_does_not_grow_with_the_queries():
    vectors, ids = np.random.default_rng(5).integers(-500, 500, (4000, 32)), np.arange(4000)
    tracemalloc.start()
    best = BestMatches(ids[:1000], vectors[:1000], 5)
    best.add(ids, vectors)
    found, peak = best.found(), tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6  # a score for every pair would take 96 MB
    scores = vectors[:1000] @ vectors.T
    scores[ids[:1000], ids[:1000]] = np.iinfo(np.int64).min
    assert found.groupby("query_id").score.apply(list).tolist() == np.sort(scores)[:, :-6:-1].tolist()


def test_url_rules_and_reputation(spark):
    urls = ["http://A.Example.org/es/1?q", "https://x.org", "no url", None, "http://example.org/en/12", "http://notexample.org/es/", "http://bad.test/1", "http://new.bad.test/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    outcomes = spark.createDataFrame([("http://bad.test/", True)] * 50 + [(f"http://h{i}.net/", False) for i in range(50)] + [(None, None)], "url string, bad boolean")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, outcomes, Q.URL_RULES).collect()}
    assert got[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[1] == ("x.org", "", None, "allow")
    assert got[2] == got[3] == ("", "", None, "allow")
    assert got[4][2:] == ("example.org/en/1", "block") and got[5][2:] == ("org/", "allow")
    assert got[6][3] == "block"
    assert judge_urls(pages.limit(0), outcomes.limit(0), Q.URL_RULES).count() == 0


def test_toxicity_finds_held_out_texts(spark, odd, labels, none):
    # Made up: a text is toxic if it holds one of two invented words.
    rows = [(i, " ".join(f"w{(i * 7 + j * j) % 97}" for j in range(30)) + (" grumbal" if i % 6 == 0 else "") + (" vexorit" if i % 6 == 3 else ""), int(i % 3 == 0)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    got = score_toxicity(docs.drop("toxic"), docs).join(docs.select("doc_id", "toxic"), "doc_id").where("held_out").toPandas()
    assert len(got) > 100 and (got.predicted == got.toxic).mean() > 0.97
    assert score_toxicity(odd, labels).where("score between 0 and 1").count() == len(ODD)
    assert score_toxicity(none, labels.limit(0)).count() == 0


def test_shards_are_even_and_stable(odd):
    names = [f"s{i}" for i in range(10)]
    before, after = shard_table(names, 10_007), shard_table(names[:-1], 10_007)
    sizes = np.bincount(before)
    assert sizes.max() - sizes.min() <= 1
    assert np.mean((before != after) & (before != 9)) < 0.1
    placed = assign_shards(odd, names, F.col("doc_id")).collect()
    assert len(placed) == len(ODD) and len({r.shard for r in placed if r.doc_id == 8}) == 1


def test_token_counts_equal_the_tokenizer(spark, odd, none):
    from tokenizers import Tokenizer, models

    rng = np.random.default_rng(6)
    for _ in range(50):
        scores = {"".join(rng.choice(list("abc▁"), rng.integers(1, 5))): -float(rng.integers(1, 5)) for _ in range(12)}
        exact, counter = Tokenizer(models.Unigram([("<unk>", -5.0), *scores.items()], 0, False)), PieceCounter(scores)
        for word in ("▁" + "".join(rng.choice(list("abcd"), rng.integers(0, 12))) for _ in range(20)):
            assert counter(word) == len(exact.encode(word).ids)
    got = {r.doc_id: r.n_tokens for r in count_tokens(odd, {"▁one": -1.0, "▁": -2.0}).collect()}
    assert (got[1], got[2], got[3], got[4], got[5]) == (0, 0, 0, 1, 2)
    assert count_tokens(none, {"a": -1.0}).count() == 0
