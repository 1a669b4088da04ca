"""Lines that ingest jobs set aside, strict post parsing, and means of values."""

import pytest

from tidemark.operators import ingest
from tidemark.operators.aggregates import register_partial_mean
from tidemark.plans import commerce, messages, population, weblog
from tidemark.sources.tables import load

TABLES = ("people_lines", "user_lines", "order_lines", "tweet_lines")


def test_a_written_sentinel_is_not_set_aside(spark):
    lines = spark.createDataFrame([("f", 1, "0 C -1"), ("f", 2, " 7 F x"), ("f", 3, ""), ("f", 3, "")], "file_name string, line_no long, value string")
    assert sorted(r.value for r in population.people_rejects(lines).collect()) == ["", " 7 F x"]


@pytest.mark.parametrize(
    ("layout", "good", "stand_in"),
    [
        (population.PEOPLE, "1 F 160", (0, "C", -1)),
        (commerce.USERS, "1 F 20 2011-2-3 R N", (0, "C", -1, None, None, None)),
        (commerce.ORDERS, "1 2011-2-3 P 1.50 7", (0, None, None, None, 0)),
    ],
)
def test_every_ingest_job_has_the_same_choices_for_bad_lines(spark, layout, good, stand_in):
    rows = [("f", 1, good), ("f", 2, "bad line"), ("f", 2, "bad line"), ("f", 3, None)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    kept = ingest.ingest_lines(lines, layout)
    assert [r.line_no for r in kept.rows.collect()] == [1]
    assert sorted((r.line_no, r.value) for r in kept.rejects.collect()) == [(2, "bad line"), (3, "")]
    visible = ingest.ingest_lines(lines, layout, "sentinel")
    assert visible.rows.schema == kept.rows.schema and visible.rejects.count() == 2
    assert {r.line_no: tuple(r)[2:] for r in visible.rows.where("line_no > 1").collect()} == {2: stand_in, 3: stand_in}
    assert ingest.ingest_lines(lines.where("line_no = 1"), layout, "fail").rows.count() == 1
    with pytest.raises(Exception, match="unparseable line f:[23]"):
        ingest.ingest_lines(lines, layout, "fail").rows.collect()
    with pytest.raises(ValueError, match="ignore"):
        ingest.ingest_lines(lines, layout, "ignore")


def test_means_are_of_values_and_exact(spark):
    register_partial_mean(spark, "mean_of_states")
    rows = "SELECT mean_of_states(v, 1) AS m FROM VALUES (2.0D), (NULL), (4.0D) AS t(v)"
    assert spark.sql(rows).first().m == 3.0
    nothing = "SELECT mean_of_states(v, 1) AS m FROM VALUES (CAST(NULL AS DOUBLE)) AS t(v)"
    assert spark.sql(nothing).first().m is None
    orders = [("f", i, i, 10, p) for i, p in enumerate(["1.00", "1.00", "2.01"])]
    frame = spark.createDataFrame(orders, "file_name string, line_no long, order_id long, uid long, price string")
    frame = frame.selectExpr("file_name", "line_no", "order_id", "uid", "'P001' AS product_id", "CAST(price AS DECIMAL(12,2)) AS price")
    users = spark.createDataFrame([(10,)], "uid long")
    assert commerce.user_price_stats(users, frame).first().avg_price == 4.01 / 3


def test_only_wanted_columns_are_read(spark, small_dir):
    plan = messages.message_headers(load(spark, small_dir, "topic_messages"))._jdf.queryExecution().executedPlan().toString()
    scan = plan[plan.index("ReadSchema"):]
    assert "headers" in scan and ",value:binary" not in scan.split("headers")[0]
    log = weblog.pv_by_ip(load(spark, small_dir, "access_lines"))._jdf.queryExecution().executedPlan().toString()
    assert "agent" not in log and "referrer" not in log
