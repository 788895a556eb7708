import os
import tracemalloc
from collections import Counter

import corpus_pipeline
from tallyloom.llm.staging import staged
from tallyloom.llm.toxicity import Ftrl, fit


def test_stages_keep_the_columns_and_pack_what_is_left(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), "test")
        assert docs.columns == columns
        if name != "source mix":
            assert 0.5 * before < docs.count() < before
            before = docs.count()
    packed = corpus_pipeline.pack(spark, docs, sf_dir)
    assert packed.where("start = 0").count() == docs.count()


def test_mix_keeps_rows_without_or_with_repeated_ids(spark):
    rows = [(None, "one two", "a"), (None, "three four", "a"), (7, "five six", "a"), (7, "five six", "a"), (8, "w " * 1000, "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = Counter(tuple(r) for r in corpus_pipeline.mix_sources(spark, docs, "").collect())
    assert [got[r] for r in rows[:3]] == [3, 3, 6]


def test_without_labels_no_document_counts_as_toxic(spark, scratch_dir):
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id bigint, text string")
    assert corpus_pipeline.drop_toxic(spark, docs, scratch_dir).count() == 2


def test_columns_named_like_the_operators_own(spark, scratch_dir):
    """Made-up documents with clashing names, and none at all."""
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    extra = "copies int, words_removed int, lines_removed int, row int, rank int, component_id int"
    rows = [(i, f"{w} " * 60, "en", s, 9, 1, 2, 3, 4, 5, 6) for i, (w, s) in enumerate([("one", "a"), ("two", "a"), ("six", None), (None, "b")])]
    for some in (rows, []):
        docs = spark.createDataFrame(some, f"doc_id bigint, text string, lang string, source string, n_chars bigint, {extra}")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = staged(stage(spark, docs, scratch_dir), "test")
        assert bool(some) == (docs.count() > 0) and (docs.count() == docs.where("copies = 1 and words_removed = 2 and row = 4").count())
        assert corpus_pipeline.pack(spark, docs, scratch_dir).where("start = 0").count() == docs.count()


def test_texts_are_cut_once_although_the_result_is_filtered(spark, capsys):
    docs = spark.createDataFrame([(1, "one two " * 40, 320), (2, "one two " * 40, 320)], "doc_id bigint, text string, n_chars bigint")
    kept = corpus_pipeline.drop_repeated_passages(spark, docs, "")
    capsys.readouterr()
    kept.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert [r.doc_id for r in kept.collect()] == [1]


def test_training_takes_no_more_memory_than_its_tables():
    tracemalloc.start()
    slots, weights = fit(iter([(b"bad word", 1), (b"good word", 0)] * 20), Ftrl())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(slots) == len(weights) > 0 and weights.all()
    assert peak < 100e6  # two tables of 34 MB each
