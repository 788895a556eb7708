"""Exact duplicates against plain grouping, on sf0.01 and on rows made up for the test."""

import hashlib
import os
from collections import defaultdict

import pytest

from tallyloom.llm import queries as Q
from tallyloom.llm.exact_duplicates import PART_ROWS, exact_duplicates


def _grouped(rows, best):
    groups = defaultdict(list)
    for r in rows:
        groups[r.text or ""].append(r.doc_id)
    for text, ids in groups.items():
        keep = best([i for i in ids if i is not None], default=None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        yield from ((i, keep, len(ids), i == keep, sha) for i in ids)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and very long texts, texts that begin alike, repeated rows and a text with very many copies."""
    long = "word " * 50_000
    rows = [(1, None), (2, ""), (3, " "), (4, "a"), (4, "a"), (5, "A"), (None, "a"), (None, "b"), (6, long), (7, long), (8, long + "x"), (9, "a\u0000")]
    rows += [(100 + i, "again and again") for i in range(5 * PART_ROWS)]
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], "doc_id bigint, text string, hash string, part int, keep_id int")


def test_equal_texts_keep_one_document(odd):
    for largest, best in ((False, min), (True, max)):
        got = [tuple(r) for r in exact_duplicates(odd, keep_largest=largest).collect()]
        assert sorted(got, key=str) == sorted(_grouped(odd.collect(), best), key=str)
    assert exact_duplicates(odd.limit(0)).count() == 0


def test_texts_compare_as_normalised(odd):
    from pyspark.sql import functions as F

    got = {r.doc_id: r.keep_id for r in exact_duplicates(odd.where("doc_id < 6"), F.lower(F.trim("text"))).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4}


def test_query_keeps_the_newest_of_each_text(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, Q.exact_duplicates(spark, sf_dir).collect())) == sorted(_grouped(docs, max))
