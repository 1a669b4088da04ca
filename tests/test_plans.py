"""Physical plans keep the properties the jobs rely on at scale."""

from collections import Counter

import pytest

from tests.compare import sf_dir
from tidemark.plans import commerce, weblog

PYTHON_NODES = (
    "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "AggregateInPandas",
    "ArrowAggregatePython",
)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def formatted(df):
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def data():
    return sf_dir("sf0.01")


def test_traffic_report_reads_three_columns_and_broadcasts_the_engines(spark, data):
    text = formatted(weblog.run_traffic_report(spark, data))
    assert "ReadSchema: struct<file_name:string,line_no:bigint,value:string>" in text
    assert "BroadcastHashJoin" in text
    shuffles = [line for line in text.splitlines() if line.startswith("(") and line.endswith(") Exchange")]
    assert len(shuffles) == 2  # line dedup, then the report


def test_slots_of_visits_are_put_in_order_without_their_lines(spark, data):
    by_client = formatted(weblog.run_visit_sessions(spark, data)).split(") Exchange\n")[-1].partition("\n\n")[0]
    assert "hashpartitioning(ip#" in by_client and "exit_page" in by_client
    assert "first#" not in by_client and "file_name" not in by_client


def test_named_mean_merges_bounded_partial_states(spark, data):
    text = formatted(commerce.run_mean_price_by_product(spark, data))
    assert "AggregateInPandas" in text or "ArrowAggregatePython" in text
    scans = [line for line in text.splitlines() if line.startswith("(") and "Scan parquet" in line]
    assert len(scans) == 2  # both aggregations read the small written table of partial states
    assert "order_lines" not in text


def test_parsing_stays_inside_whole_stage_code_generation(spark, data):
    import re

    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the static plan shows codegen stages
    try:
        plan_text = commerce.run_ingest_orders(spark, data)._jdf.queryExecution().executedPlan().toString()
        log_text = weblog.run_traffic_report(spark, data)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert re.search(r"\*\(\d+\) Generate inline", plan_text)
    assert re.search(r"\*\(\d+\) Filter", plan_text)
    assert re.search(r"\*\(\d+\) Generate inline", log_text)
