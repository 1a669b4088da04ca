"""File sources and sinks, row operators, generic ingest and the sample generators."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tidemark.operators.rows import filter_rows, flat_map_rows, map_rows
from tidemark.plans import commerce, generators
from tidemark.plans.records import conform_schema, ingest_delimited


def test_comma_records_trim_only_the_second_field(spark):
    # made-up sample records
    lines = spark.createDataFrame([("Michael, 29",), ("Andy,30 ",), ("Justin, x",)], "value string")
    got = [tuple(r) for r in ingest_delimited(lines, "name string, age int").collect()]
    assert got == [("Michael", 29), ("Andy", 30), ("Justin", None)]


def test_conform_schema_refuses_missing_columns(spark):
    df = spark.createDataFrame([(1, "a")], "id bigint, name string")
    assert conform_schema(df, "name string, id bigint").columns == ["name", "id"]
    with pytest.raises(ValueError):
        conform_schema(df, "id bigint, age int")


def test_row_operators(spark):
    df = spark.createDataFrame([(1, "a b"), (2, "c")], "id bigint, text string")
    doubled = map_rows(df, lambda p: p.assign(id=p.id * 2), "id bigint, text string")
    assert sorted(r.id for r in doubled.collect()) == [2, 4]
    assert [r.id for r in filter_rows(df, lambda p: p.text.str.contains(" ")).collect()] == [1]
    words = flat_map_rows(
        df, lambda p: p.assign(word=p.text.str.split(" ")).explode("word")[["id", "word"]], "id bigint, word string"
    )
    assert sorted(r.word for r in words.collect()) == ["a", "b", "c"]


def test_generators_do_not_depend_on_partitioning(spark):
    one = generators.generate_orders(spark, 500, 50, seed=7, partitions=1)
    many = generators.generate_orders(spark, 500, 50, seed=7, partitions=8)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    parsed = commerce.ingest_orders(one.select(F.lit("g").alias("file_name"), F.col("order_id").alias("line_no"), "value"))
    assert parsed.rejects.count() == 0
    assert parsed.rows.agg(F.min("price"), F.max("price")).first() == (5, 95)
    people = generators.generate_people(spark, 300, seed=1)
    heights = people.agg(F.min("height"), F.max("height")).first()
    assert 50 <= heights[0] and heights[1] <= 269
    users = commerce.ingest_users(
        generators.generate_users(spark, 200, seed=2).select(F.lit("g").alias("file_name"), F.col("uid").alias("line_no"), "value")
    )
    assert users.rejects.count() == 0 and users.rows.count() == 200


def test_orders_join_users_stored_in_the_catalog(spark):
    # made-up users and orders for the test
    users = "file_name string, line_no bigint, uid bigint, gender string, age int, register_date date, role string, region string"
    orders = "file_name string, line_no bigint, order_id bigint, deal_date date, product_id string, price decimal(12,2), uid bigint"
    table = f"stored_users_{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([("u", 1, 7, "F", 30, None, "R", "N"), ("u", 2, 8, "M", 31, None, "R", "S")], users).write.saveAsTable(table)
    try:
        bought = spark.createDataFrame([("o", 1, 100, None, "P", None, 7), ("o", 2, 101, None, "P", None, 9)], orders)
        joined = commerce.orders_with_user_rows(spark.table(table), bought).collect()
        assert [(r.order_id, r.uid, r.region) for r in joined] == [(100, 7, "N")]
    finally:
        spark.sql(f"DROP TABLE {table}")
