"""Sample person, user and order tables, generated as distributed jobs.

Every column is a hash of the row id, a seed and a column tag, so the output
depends only on ``(n, seed)`` -- never on partitioning or task order -- and
any slice can be regenerated independently.  Each table also carries its
whitespace-separated text line (``value``) for the ingest jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Prices of the products P001, P002 and so on.
PRODUCT_PRICES = tuple(range(5, 100, 10))
ROLES = 5
REGIONS = 5


def _pick(seed: int, tag: str, n: int) -> Column:
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(tag)), F.lit(n))


def _unpadded_date(seed: int, first_year: int, years: int) -> Column:
    year = F.lit(first_year) + _pick(seed, "year", years)
    month = F.lit(1) + _pick(seed, "month", 12)
    day = F.lit(1) + _pick(seed, "day", 28)
    return F.concat_ws("-", year.cast("string"), month.cast("string"), day.cast("string"))


def generate_people(spark: SparkSession, n: int, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """Ids from 1, gender F or M, height 50-269 cm."""
    base = spark.range(1, n + 1, numPartitions=partitions)
    gender = F.when(_pick(seed, "gender", 2) == 0, F.lit("F")).otherwise(F.lit("M"))
    height = (F.lit(50) + _pick(seed, "height", 220)).cast("int")
    people = base.select(F.col("id"), gender.alias("gender"), height.alias("height"))
    return people.withColumn("value", F.concat_ws(" ", F.col("id").cast("string"), "gender", F.col("height").cast("string")))


def generate_users(spark: SparkSession, n: int, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """Uids from 1, age 16-59, registered 2000-2015 (unpadded dates), 5 roles and 5 regions."""
    base = spark.range(1, n + 1, numPartitions=partitions)
    users = base.select(
        F.col("id").alias("uid"),
        F.when(_pick(seed, "gender", 2) == 0, F.lit("F")).otherwise(F.lit("M")).alias("gender"),
        (F.lit(16) + _pick(seed, "age", 44)).cast("int").alias("age"),
        _unpadded_date(seed, 2000, 16).alias("register_date"),
        F.format_string("ROLE%03d", F.lit(1) + _pick(seed, "role", ROLES)).alias("role"),
        F.format_string("REG%03d", F.lit(1) + _pick(seed, "region", REGIONS)).alias("region"),
    )
    return users.withColumn(
        "value",
        F.concat_ws(" ", F.col("uid").cast("string"), "gender", F.col("age").cast("string"), "register_date", "role", "region"),
    )


def generate_orders(
    spark: SparkSession, n: int, n_users: int, seed: int = 0, partitions: int | None = None, prices: Sequence[int] = PRODUCT_PRICES
) -> DataFrame:
    """Order ids from 1, dated 2000-2016, one product for each of ``prices``, buyers among ``n_users`` uids."""
    base = spark.range(1, n + 1, numPartitions=partitions)
    product = F.lit(1) + _pick(seed, "product", len(prices))
    price = F.element_at(F.array(*[F.lit(p) for p in prices]), product.cast("int"))
    orders = base.select(
        F.col("id").alias("order_id"),
        _unpadded_date(seed, 2000, 17).alias("deal_date"),
        F.format_string("P%03d", product).alias("product_id"),
        price.cast("decimal(12,2)").alias("price"),
        (F.lit(1) + _pick(seed, "uid", n_users)).alias("uid"),
    )
    return orders.withColumn(
        "value",
        F.concat_ws(
            " ", F.col("order_id").cast("string"), "deal_date", "product_id", F.col("price").cast("string"),
            F.col("uid").cast("string"),
        ),
    )
