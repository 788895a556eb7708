"""Ready-made queries over a data folder.

Each function takes a session and the folder holding the ``log_lines``,
``text_lines`` and ``totals_lines`` datasets, and returns a lazy DataFrame.
They are thin: read the table, hand it to the operator that does the work.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import access_log as A
from tallyloom.operators import approx as X
from tallyloom.operators import billing as B
from tallyloom.operators import distributions as D
from tallyloom.operators import ledger as G
from tallyloom.operators import patterns as T
from tallyloom.operators import sessions as S
from tallyloom.operators import word_index as N
from tallyloom.operators import words as W
from tallyloom.sources.tables import log_lines, log_stream, read_table, text_lines, text_stream, totals_lines
from tallyloom.sources.workspace import fresh_folder
from tallyloom.streaming import running as R
from tallyloom.streaming import upsert as U

# Word statistics -----------------------------------------------------------


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.top_words(text_lines(spark, data_dir))


def top_words_split_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.top_words_split_combined(text_lines(spark, data_dir))


def word_length_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.word_length_counts(text_lines(spark, data_dir))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.tokenize_with_position(text_lines(spark, data_dir))


def letter_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.letter_word_counts(text_lines(spark, data_dir))


def all_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.all_token_counts(text_lines(spark, data_dir))


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.token_length_histogram(text_lines(spark, data_dir))


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.top_words_per_file(text_lines(spark, data_dir))


def corpus_stats_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.corpus_stats_per_file(text_lines(spark, data_dir))


def hapax_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.hapax_words(text_lines(spark, data_dir))


def longest_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.longest_tokens(text_lines(spark, data_dir))


def top_words_by_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.top_words_by_collection(text_lines(spark, data_dir))


def dedupe_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.dedupe_text_lines(text_lines(spark, data_dir))


def top_words_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.top_words_deduped(text_lines(spark, data_dir))


def combiner_loss_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.combiner_loss_words(text_lines(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_top_words(text_lines(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_distinct_words(text_lines(spark, data_dir))


# Client hosts and domains --------------------------------------------------


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.parse_log_lines(log_lines(spark, data_dir))


def domain_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.domain_request_counts(log_lines(spark, data_dir))


def top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_domains(log_lines(spark, data_dir))


def top_domains_split_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_domains_split_combined(log_lines(spark, data_dir))


def combiner_loss_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.combiner_loss_domains(log_lines(spark, data_dir))


def top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_hosts(log_lines(spark, data_dir))


def unnamed_client_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.unnamed_client_requests(log_lines(spark, data_dir))


def top_domains_by_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_domains_by_bytes(log_lines(spark, data_dir))


def top_domains_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_domains_per_day(log_lines(spark, data_dir))


def domain_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.domain_traffic_share(log_lines(spark, data_dir))


def top_domains_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_domains_deduped(log_lines(spark, data_dir))


def approx_top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_top_domains(log_lines(spark, data_dir))


def approx_distinct_hosts_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_distinct_hosts_per_domain(log_lines(spark, data_dir))


# Log quality and deliveries ------------------------------------------------


def validate_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.validate_log_lines(log_lines(spark, data_dir))


def log_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.log_quality_summary(log_lines(spark, data_dir))


def dedupe_log_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.dedupe_log_deliveries(log_lines(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.redelivered_files(log_lines(spark, data_dir))


def late_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.late_log_lines(log_lines(spark, data_dir))


# Usage and bills -----------------------------------------------------------


def cdn_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.cdn_usage(log_lines(spark, data_dir))


def cdn_usage_totals_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.cdn_usage_totals_file(log_lines(spark, data_dir))


def cdn_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.cdn_bill(log_lines(spark, data_dir))


def cdn_bill_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.cdn_bill_deduped(log_lines(spark, data_dir))


def cdn_bill_two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.cdn_bill_two_stage(log_lines(spark, data_dir), fresh_folder(spark, "cdn_totals"))


def bill_by_day_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day bill counting each log line once: redelivered copies of a
    file (same file and line_no, later log_id) are not billed again."""
    return B.bill_by_day_deduped(log_lines(spark, data_dir))


def redelivery_overcharge_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.redelivery_overcharge_by_day(log_lines(spark, data_dir))


def usage_by_domain_and_status_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.usage_by_domain_and_status_class(log_lines(spark, data_dir))


def bill_by_edge_node(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.bill_by_edge_node(log_lines(spark, data_dir))


def bill_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.bill_report_lines(log_lines(spark, data_dir))


def bill_report_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.bill_report_per_domain(log_lines(spark, data_dir))


def usage_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.usage_by_file(log_lines(spark, data_dir))


def usage_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.usage_by_domain(log_lines(spark, data_dir))


def usage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.usage_by_day(log_lines(spark, data_dir))


def usage_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.usage_by_hour(log_lines(spark, data_dir))


def usage_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.usage_by_status(log_lines(spark, data_dir))


def usage_by_edge_node(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.usage_by_edge_node(log_lines(spark, data_dir))


def usage_by_domain_and_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.usage_by_domain_and_day(log_lines(spark, data_dir))


def bill_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.bill_by_domain(log_lines(spark, data_dir))


def bill_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.bill_by_day(log_lines(spark, data_dir))


def bill_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.bill_by_file(log_lines(spark, data_dir))


def daily_totals_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.daily_totals_files(log_lines(spark, data_dir))


def approx_response_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_response_size_quantiles(log_lines(spark, data_dir))


def approx_usage_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_usage_from_sample(log_lines(spark, data_dir))


# Saved totals files --------------------------------------------------------


def parse_totals_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.parse_totals_lines(totals_lines(spark, data_dir))


def validate_totals_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.validate_totals_files(totals_lines(spark, data_dir))


def bill_from_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.bill_from_totals(totals_lines(spark, data_dir))


def bill_report_from_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.bill_report_from_totals(totals_lines(spark, data_dir))


def monthly_bill_per_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.monthly_bill_per_distribution(totals_lines(spark, data_dir))


# Streams and incremental tables --------------------------------------------
# Each run keeps its checkpoints and tables in a fresh folder under the
# session's checkpoint folder, processes all input available now, and
# returns the job's current result read back from what it wrote.


def streaming_cdn_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    state = fresh_folder(spark, "streaming_cdn_usage")
    R.wait_all(R.usage_totals_job(log_stream(spark, data_dir), state))
    return R.usage_totals_view(spark, state)


def streaming_top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    state = fresh_folder(spark, "streaming_top_domains")
    R.wait_all(R.domain_counts_job(log_stream(spark, data_dir), state))
    return R.top_domains_view(spark, state)


def streaming_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    state = fresh_folder(spark, "streaming_word_counts")
    R.wait_all(R.word_counts_job(text_stream(spark, data_dir), state))
    return R.word_counts_view(spark, state)


def streaming_hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    state = fresh_folder(spark, "streaming_hourly_usage")
    R.wait_all(R.hourly_usage_job(log_stream(spark, data_dir), state))
    return R.hourly_usage_view(spark, state)


def streaming_bill_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    state = fresh_folder(spark, "streaming_bill_by_day")
    R.wait_all(R.daily_bill_job(log_stream(spark, data_dir), state))
    return R.daily_bill_view(spark, state)


def daily_usage_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches are the hours of received_at; each adds to its request days."""
    state = fresh_folder(spark, "daily_usage_upsert")
    U.merge_daily_usage(spark, state, log_lines(spark, data_dir))
    table = U.read_current(spark, state)
    if table is None:
        return spark.createDataFrame([], "day date, bytes bigint, requests bigint")
    return table.select("day", "bytes", "requests")


def word_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches are the text files; each adds its words' counts."""
    state = fresh_folder(spark, "word_counts_upsert")
    rows = W.words_per_split(text_lines(spark, data_dir), "file").withColumnRenamed("file", "batch")
    U.merge_all(spark, state, rows, "batch", ["word"], ["cnt"])
    table = U.read_current(spark, state)
    if table is None:
        return spark.createDataFrame([], "word string, cnt bigint")
    return table.select("word", "cnt")


# Clients and distributions --------------------------------------------------


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.client_sessions(log_lines(spark, data_dir))


def distribution_billing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    log_files = read_table(spark, data_dir, "log_files")
    return D.distribution_billing_run(log_lines(spark, data_dir), log_files, fresh_folder(spark, "distribution-bills"))


def peak_bandwidth_by_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.peak_bandwidth(log_lines(spark, data_dir), read_table(spark, data_dir, "log_files"))


def reconcile_distribution_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    log_files, billed = (read_table(spark, data_dir, name) for name in ("log_files", "billed_usage"))
    return D.reconcile_bills(log_lines(spark, data_dir), log_files, billed)


def unusual_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.unusual_hours(D.hourly_usage(log_lines(spark, data_dir), read_table(spark, data_dir, "log_files")))


def bill_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.forecast_bill(D.daily_usage(log_lines(spark, data_dir), read_table(spark, data_dir, "log_files")))


def unbilled_usage_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    log_files = read_table(spark, data_dir, "log_files")
    return D.recover_unbilled_usage(log_lines(spark, data_dir), log_files, fresh_folder(spark, "unreadable-lines"))


def usage_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """All entries up to the run that books the last line."""
    folder = fresh_folder(spark, "usage-ledger")
    G.book_usage(log_lines(spark, data_dir), read_table(spark, data_dir, "log_files"), folder, upto=datetime.date.max)
    return G.read_ledger(spark, folder)


# Corpus search and vocabulary -----------------------------------------------


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_folder(spark, "word-index")
    N.write_word_index(N.word_index(text_lines(spark, data_dir)), path)
    return spark.read.parquet(path).drop("bucket")


def keywords_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.keywords_per_file(text_lines(spark, data_dir))


def word_counts_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.word_counts_by_lang(text_lines(spark, data_dir), read_table(spark, data_dir, "text_files"))


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.word_collocations(text_lines(spark, data_dir))
