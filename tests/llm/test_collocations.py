"""Phrase mining against a plain count, and filters against a dictionary."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyloom.llm import queries as Q
from tallyloom.llm.collocations import phrase_collocations
from tallyloom.llm.quotient_filter import NgramFilter


def _plain(rows, least=10, percent=50, top=2000):
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts["und" if lang is None else lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        n, found, absorbed = sum(c for p, c in f.items() if len(p) == 1), [], set()
        for phrase, a in f.items():
            if len(phrase) == 3 and a >= least:
                absorbed |= {part for part in (phrase[:2], phrase[1:]) if 100 * a >= percent * f[part]}
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and phrase not in absorbed:
                score, _, left, right = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, n, -score


def test_documents_equal_plain_count(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.01")
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()]
    got = Q.phrase_collocations(spark, sf_dir)
    assert set(map(tuple, got.collect())) == set(_plain(rows)) and got.count() > 1000


def test_odd_rows(spark):
    """Made-up texts: nulls, no words, repeated rows, breaks inside phrases, very common and very long texts."""
    texts = [None, "", " \t\n", "New  York\tCity", "new york, city", "É é x é", "a a a a a", "b\x0bb b", "the " * 30_000, "one"] * 4
    rows = [(lang, text) for lang in ("en", None, "") for text in texts]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, word int, a int")
    got = phrase_collocations(docs, least=3, absorbed_percent=80, top=7)
    assert set(map(tuple, got.collect())) == set(_plain(rows, 3, 80, 7))
    assert phrase_collocations(docs.limit(0)).count() == 0
    assert phrase_collocations(docs.where("text = 'one'")).count() == 0


@pytest.mark.parametrize("id_bits", [1, 7, 20, 25, 32])
@pytest.mark.parametrize("shard_bits", [0, 3])
def test_filters_lose_nothing(id_bits, shard_bits):
    rng = np.random.default_rng(id_bits)
    layout, parts, want = NgramFilter(id_bits, shard_bits), defaultdict(list), Counter()
    for _ in range(3):
        ids = np.minimum(rng.geometric(0.02, (3000, 3)) - 1, 2**id_bits - 1).astype(np.uint64)
        ids[:5] = 2**id_bits - 1
        ids[5:1000] = ids[5]
        want.update(map(tuple, ids.tolist()))
        for shard, *data in layout.count(ids):
            parts[shard].append(tuple(data))
    got = Counter()
    for shard, filters in parts.items():
        phrases, counts = layout.merge(shard, filters)
        got.update(dict(zip(map(tuple, phrases.tolist()), counts.tolist(), strict=True)))
    assert got == want
