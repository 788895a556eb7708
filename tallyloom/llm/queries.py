"""The operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import near_duplicates as near
from tallyloom.llm.collocations import phrase_collocations as find_collocations
from tallyloom.llm.exact_duplicates import exact_duplicates as find_exact_duplicates
from tallyloom.llm.line_dedup import drop_repeated_lines
from tallyloom.llm.merkle import merkle_proofs, record_digest
from tallyloom.llm.mixing import sample_mix, source_targets
from tallyloom.llm.packing import pack_documents
from tallyloom.llm.quality import judge_quality
from tallyloom.llm.sharding import assign_shards
from tallyloom.llm.token_counts import count_tokens, rank_scores
from tallyloom.llm.toxicity import score_toxicity
from tallyloom.llm.url_filter import judge_urls, page_outcomes
from tallyloom.llm.vector_search import fixed_point, top_matches
from tallyloom.llm.words import word_count

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    docs = _table(spark, sf_dir, "documents")
    return mix_by_weight(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def mix_by_weight(docs: DataFrame) -> DataFrame:
    """Copies of each document in a mix where sources weigh 5, 2 and 1 in turn."""
    sizes = docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size"))
    return sample_mix(docs, source_targets(sizes, cycle=(5, 2, 1), most_copies=3), word_count(F.col("text")))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document, out of 256."""
    docs = _table(spark, sf_dir, "documents").select("doc_id")
    return assign_shards(docs, [f"shard-{i:04d}" for i in range(256)], F.col("doc_id"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents pass the quality rules, cutoffs calibrated per language."""
    return judge_quality(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without passages that earlier documents have."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2048."""
    return pack_documents(_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their word pairs."""
    return near.near_duplicates(_table(spark, sf_dir, "documents"), shingle_words=2, percent=80)


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unigram token count of every document, for the pieces of a public vocabulary."""
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    usable = [i for i in range(len(vocabulary)) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
    return count_tokens(_table(spark, sf_dir, "documents"), rank_scores([vocabulary.id_to_piece(i) for i in usable]))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every crawled page by rule or host reputation."""
    pages = _table(spark, sf_dir, "pages")
    return judge_urls(pages, page_outcomes(pages), URL_RULES)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 best matches of every 50th vector among all others."""
    vectors = _table(spark, sf_dir, "embeddings").select("vec_id", fixed_point(F.col("embedding")).alias("embedding"))
    return top_matches(vectors, F.col("vec_id") % 50 == 0, k=5)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays of those with the very same text: the newest, which has the largest id."""
    return find_exact_duplicates(_table(spark, sf_dir, "documents"), keep_largest=True)


def manifest_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each document against the digest of the whole table, after a change to every seventh or so.

    The change adds 1 to n_chars, which the check must notice.
    """
    docs = _table(spark, sf_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    n_chars = F.col("n_chars") + F.when(changed, 1).otherwise(0)
    before, after = (record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n, F.col("text")) for n in (F.col("n_chars"), n_chars))
    return merkle_proofs(docs, "lang", "doc_id", before, F.when(changed, after).otherwise(before))


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return find_collocations(_table(spark, sf_dir, "documents"))
