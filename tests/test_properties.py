"""Results that must not depend on partitioning, and the laws the reports obey."""

import pytest
from pyspark.sql import functions as F

from tests.compare import normalized, sf_dir
from tidemark.plans import commerce, population, weblog
from tidemark.sources.tables import load


@pytest.fixture()
def shuffle_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")

    def use(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))

    yield use
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _rows(df):
    return normalized(tuple(r) for r in df.collect())


@pytest.mark.parametrize(
    "table,job",
    [
        ("access_lines", lambda spark, lines, d: weblog.traffic_report(lines, load(spark, d, "search_engines"))),
        ("user_lines", lambda spark, lines, d: commerce.mean_age_by_region(commerce.ingest_users(lines).rows)),
        ("people_lines", lambda spark, lines, d: population.height_report(population.ingest_people(lines))),
        ("order_lines", lambda spark, lines, d: commerce.approx_buyers_per_year(commerce.ingest_orders(lines).rows)),
    ],
    ids=["traffic_report", "mean_age_by_region", "height_report", "approx_buyers_per_year"],
)
def test_results_do_not_depend_on_partitioning(spark, shuffle_partitions, table, job):
    d = sf_dir("odd")
    lines = load(spark, d, table)
    shuffle_partitions(1)
    one = _rows(job(spark, lines.coalesce(1), d))
    shuffle_partitions(13)
    many = _rows(job(spark, lines.repartition(7), d))
    assert one == many


def test_traffic_report_laws(spark):
    d = sf_dir("sf0.01")
    report = {(r.metric, r.key): r.pv for r in weblog.run_traffic_report(spark, d).collect()}
    total = report[("total", None)]
    assert sum(v for (m, _), v in report.items() if m == "device") == total
    log = weblog.attributed_log(load(spark, d, "access_lines"), load(spark, d, "search_engines"))
    with_engine = log.where(F.col("engine").isNotNull()).count()
    assert sum(v for (m, _), v in report.items() if m == "engine") == with_engine
    assert sum(v for (m, _), v in report.items() if m == "ip") == total - log.where(F.col("ip").isNull()).count()


def test_population_counts_every_line_once(spark):
    d = sf_dir("odd")
    lines = load(spark, d, "people_lines")
    people = population.population_by_gender(population.ingest_people(lines))
    assert people.agg(F.sum("people")).first()[0] == lines.select("file_name", "line_no").distinct().count()


def test_hot_buyer_join_keeps_every_pair(spark):
    # made-up orders: one buyer holds a third of them, and has two user lines
    users = spark.createDataFrame(
        [("u", 1, "7 F 30 2011-2-3 ROLE001 REG001"), ("u", 2, "7 F 30 2011-2-3 ROLE002 REG001"), ("u", 3, "8 M 30 2011-2-3 ROLE001 REG002")],
        "file_name string, line_no bigint, value string",
    )
    orders = spark.range(1, 3001).select(
        F.lit("o").alias("file_name"),
        F.col("id").alias("line_no"),
        F.format_string("%d 2015-3-7 P001 10.00 %d", F.col("id"), F.when(F.col("id") % 3 == 0, 7).otherwise(8 + F.col("id") % 50)),
    ).toDF("file_name", "line_no", "value")
    pairs = commerce.orders_with_user_rows(commerce.ingest_users(users).rows, commerce.ingest_orders(orders).rows)
    hot = 1000 * 2
    cold = len([i for i in range(1, 3001) if i % 3 != 0 and 8 + i % 50 == 8])
    assert pairs.count() == hot + cold
    stats = {(r.region, r.role): r for r in commerce.order_stats_by_region_role(
        commerce.ingest_users(users).rows, commerce.ingest_orders(orders).rows).collect()}
    assert stats[("REG001", "ROLE001")].orders == 1000 and stats[("REG001", "ROLE002")].orders == 1000
