"""Plan shape: built-in expressions only, pruned scans, top-k as one
bounded operator."""

import os

import pytest

from tallyloom.plans import queries as Q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

JVM_ONLY = [
    "top_words", "top_words_split_combined", "word_length_counts", "top_domains", "top_domains_split_combined",
    "cdn_usage", "cdn_bill", "bill_report_lines", "bill_from_totals", "usage_by_domain_and_day",
    "combiner_loss_words", "dedupe_log_deliveries", "corpus_stats_per_file", "top_words_per_file",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_plan(spark, sf_dir, name):
    plan = _plan(getattr(Q, name)(spark, sf_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("name", ["top_words", "top_domains", "top_hosts"])
def test_global_top_k_is_take_ordered(spark, sf_dir, name):
    assert "TakeOrderedAndProject" in _plan(getattr(Q, name)(spark, sf_dir))


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(Q.top_words(spark, sf_dir))
    assert "ReadSchema: struct<file:string,line_no:bigint,line:string>" in plan or "ReadSchema: struct<line:string>" in plan
    plan = _plan(Q.cdn_usage(spark, sf_dir))
    assert "received_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_per_file_top_k_limits_groups_before_shuffle(spark, sf_dir):
    plan = _plan(Q.top_words_split_combined(spark, sf_dir))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", ["cdn_bill_deduped", "bill_by_day_deduped", "top_domains_deduped", "redelivery_overcharge_by_day"])
def test_raw_lines_are_parsed_before_the_shuffle(spark, sf_dir, name):
    formatted = getattr(Q, name)(spark, sf_dir)._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    exchanges = [part for part in formatted.split("\n\n") if ") Exchange" in part]
    assert exchanges and not any("line#" in part for part in exchanges)


def test_combiner_loss_broadcasts_only_the_candidates(spark, sf_dir):
    plan = _plan(Q.combiner_loss_words(spark, sf_dir))
    assert "BroadcastHashJoin" in plan
