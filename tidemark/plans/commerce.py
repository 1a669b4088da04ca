"""User and order records: typed ingest with a quarantine, and the order reports.

Users are ``uid gender age register_date role region`` and orders are
``order_id deal_date product_id price uid``, whitespace-separated.  A line
parses when it has at least the required fields, its integer fields are
integers, its date is a real calendar date (``yyyy-M-d``, padding optional)
and, for orders, the price has at most two decimals.  Other lines go to a
quarantine table, fail the job or become a fixed row, as the caller chooses.

Dates filter as ranges, prices are ``DECIMAL(12,2)`` compared numerically,
and ids are ``BIGINT``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import year_range, ymd_date
from tidemark.functions.text import blank_fields, field, integer_or_null
from tidemark.operators.aggregates import mergeable_aggregate, register_partial_mean
from tidemark.operators.dedup import first_row_per, one_row_per
from tidemark.operators.ingest import QUARANTINE, Ingested, Layout, ingest_lines, tagged_lines
from tidemark.session import scratch_path
from tidemark.sources.tables import load

PRICE_TEXT = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"
USER_NAMES = ("uid", "gender", "age", "register_date", "role", "region")


USERS = Layout(
    columns={
        "uid": lambda f: integer_or_null(field(f, 1), "bigint"),
        "gender": lambda f: field(f, 2),
        "age": lambda f: integer_or_null(field(f, 3), "int"),
        "register_date": lambda f: ymd_date(field(f, 4)),
        "role": lambda f: field(f, 5),
        "region": lambda f: field(f, 6),
    },
    required=("uid", "age", "register_date"),
    least_fields=6,
    sentinel={"uid": 0, "gender": "C", "age": -1},
)
ORDERS = Layout(
    columns={
        "order_id": lambda f: integer_or_null(field(f, 1), "bigint"),
        "deal_date": lambda f: ymd_date(field(f, 2)),
        "product_id": lambda f: field(f, 3),
        "price": lambda f: F.when(field(f, 4).rlike(PRICE_TEXT), field(f, 4).try_cast("decimal(12,2)")),
        "uid": lambda f: integer_or_null(field(f, 5), "bigint"),
    },
    required=("order_id", "deal_date", "price", "uid"),
    least_fields=5,
    sentinel={"order_id": 0, "uid": 0},
)


def ingest_users(lines: DataFrame, on_error: str = QUARANTINE) -> Ingested:
    """Typed users, and the lines that are none; see :mod:`tidemark.operators.ingest`."""
    return ingest_lines(lines, USERS, on_error)


def ingest_orders(lines: DataFrame, on_error: str = QUARANTINE) -> Ingested:
    """Typed orders, and the lines that are none; see :mod:`tidemark.operators.ingest`."""
    return ingest_lines(lines, ORDERS, on_error)


def user_fields_as_strings(lines: DataFrame, names: Sequence[str] = USER_NAMES) -> DataFrame:
    """Split each line into run-time named string columns, with no validation."""
    fields = blank_fields(F.col("value"))
    parsed = lines.select(
        "file_name", "line_no", *[field(fields, i + 1).alias(n) for i, n in enumerate(names)]
    )
    return one_row_per(parsed)


def _known(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders whose uid appears in users (a semi-join: a uid on two user lines matches once)."""
    return orders.join(users.select("uid"), "uid", "left_semi")


def buyers_in_year(users: DataFrame, orders: DataFrame, year: int = 2015) -> DataFrame:
    known = _known(orders.where(year_range("deal_date", year)), users)
    return known.agg(
        F.lit(year).alias("year"),
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("uid").alias("buyer_count"),
    )


def orders_in_year(orders: DataFrame, year: int = 2014) -> DataFrame:
    return orders.where(year_range("deal_date", year)).agg(
        F.lit(year).alias("year"), F.count_distinct("order_id").alias("order_count")
    )


def first_line_per_order(orders: DataFrame) -> DataFrame:
    """One row per order_id: the one parsed from the smallest ``(file_name, line_no)``."""
    return first_row_per(orders, ["order_id"], ["file_name", "line_no"])


def user_orders(users: DataFrame, orders: DataFrame, uid: int = 1) -> DataFrame:
    """Orders of one known user, one row per order_id."""
    mine = _known(orders.where(F.col("uid") == uid), users.where(F.col("uid") == uid))
    return first_line_per_order(mine).select("order_id", "product_id", "price", "uid")


def _mean_price():
    """The mean as a double; the average of a decimal would keep six places only."""
    return F.try_divide(F.sum("price").cast("double"), F.count("price")).alias("avg_price")


def user_price_stats(users: DataFrame, orders: DataFrame, uid: int = 10) -> DataFrame:
    """Greatest, least and mean price of one known user; no row when the user has no orders."""
    return (
        user_orders(users, orders, uid)
        .groupBy("uid")
        .agg(
            F.max("price").alias("max_price"),
            F.min("price").alias("min_price"),
            _mean_price(),
        )
    )


def orders_with_user_rows(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Every (order line, user line) pair with the same uid.

    A shuffled equi-join; adaptive execution splits the partition of a hot
    buyer and replicates the few matching user rows for each split.
    """
    o = orders.select(
        F.col("file_name").alias("order_file"),
        F.col("line_no").alias("order_line"),
        "order_id",
        "deal_date",
        "product_id",
        "price",
        "uid",
    )
    u = users.select(
        F.col("file_name").alias("user_file"),
        F.col("line_no").alias("user_line"),
        "uid",
        "gender",
        "age",
        "role",
        "region",
    )
    joined = o.join(u, "uid", "inner")
    return joined.select(
        "order_file", "order_line", "user_file", "user_line", "order_id", "deal_date",
        "product_id", "price", "uid", "gender", "age", "role", "region",
    )


def order_stats_by_region_role(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, buyers and price range per user region and role, from one pass over the order-user pairs.

    Pairs are first reduced to one row per (order_id, user line), carrying the
    price of its smallest order line (summed into ``total_price``) and the
    least and greatest price over all its order lines (for the range); then
    a single aggregation per (region, role) finishes every column.
    """
    from pyspark.sql import Window

    pairs = orders_with_user_rows(users, orders)
    key = ["order_id", "user_file", "user_line"]
    ordered = Window.partitionBy(*key).orderBy("order_file", "order_line")
    whole = Window.partitionBy(*key)
    per_pair = (
        pairs.select(
            *key, "uid", "region", "role", "price",
            F.row_number().over(ordered).alias("_pick"),
            F.min("price").over(whole).alias("pair_min"),
            F.max("price").over(whole).alias("pair_max"),
        )
        .where("_pick = 1")
    )
    return per_pair.groupBy("region", "role").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("uid").alias("buyers"),
        F.min("pair_min").alias("min_price"),
        F.max("pair_max").alias("max_price"),
        F.sum("price").cast("decimal(22,2)").alias("total_price"),
    )


def approx_buyers_per_year(orders: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Exact distinct orders and estimated distinct buyers per deal year.

    Buyers are counted with a mergeable HyperLogLog sketch (``2**lg_config_k``
    buckets; about 1.6% standard error at 12).  The two counts run as
    separate aggregations joined on the year: in one aggregation, Spark's
    rewrite for the exact distinct count would carry a sketch buffer per
    (year, order) group.  Both read the same ingest, whose shuffle Spark reuses.
    """
    year = F.year("deal_date").alias("year")
    exact = orders.groupBy(year).agg(F.count_distinct("order_id").alias("orders"))
    estimate = orders.groupBy(year).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("uid", lg_config_k)).alias("buyers")
    )
    return exact.join(estimate, "year").select("year", "orders", "buyers")


def products_bought_together(orders: DataFrame, scratch: str) -> DataFrame:
    """For every pair of products: buyers of each and of both, and how far both exceed chance (``lift``).

    Buyers with the same set of products are counted together in a table
    written to ``scratch``, so pairs are made once per distinct set.
    """
    baskets = orders.select("uid", "product_id").distinct().groupBy("uid").agg(
        F.sort_array(F.collect_list("product_id")).alias("products")
    )
    baskets.groupBy("products").agg(F.count(F.lit(1)).alias("buyers")).write.mode("errorifexists").parquet(scratch)
    stored = orders.sparkSession.read.parquet(scratch)
    singles = stored.select(F.explode("products").alias("product"), "buyers").groupBy("product").agg(F.sum("buyers").alias("buyers"))
    later = F.slice("products", F.col("place") + 2, F.size("products"))
    pairs = (
        stored.select("products", "buyers", F.posexplode("products").alias("place", "product_a"))
        .select("product_a", F.explode(later).alias("product_b"), "buyers")
        .groupBy("product_a", "product_b").agg(F.sum("buyers").alias("buyers_both"))
    )
    first = singles.select(F.col("product").alias("product_a"), F.col("buyers").alias("buyers_a"))
    second = singles.select(F.col("product").alias("product_b"), F.col("buyers").alias("buyers_b"))
    everyone = stored.agg(F.sum("buyers")).scalar().cast("double")
    by_chance = F.col("buyers_a").cast("double") * F.col("buyers_b")
    return pairs.join(first, "product_a").join(second, "product_b").select(
        "product_a", "product_b", "buyers_a", "buyers_b", "buyers_both",
        (F.col("buyers_both") * everyone / by_chance).alias("lift"),
    )


def cohort_revenue(users: DataFrame, orders: DataFrame, table: str) -> DataFrame:
    """Buyers, orders and revenue by registration year and order year.

    Users are stored in the catalog table ``table``, one row per ``uid`` with
    its earliest registration; the table is created if absent and replaced by
    each run.  Orders join it by name.  Order lines are added up per buyer,
    order and year first, and orders of unknown users are left out.
    """
    session = orders.sparkSession
    session.sql(f"CREATE TABLE IF NOT EXISTS {table} (uid BIGINT, register_date DATE) USING parquet")
    users.groupBy("uid").agg(F.min("register_date").alias("register_date")).write.insertInto(table, overwrite=True)
    stored = session.table(table).select("uid", F.year("register_date").alias("register_year"))
    sums = orders.groupBy("uid", "order_id", F.year("deal_date").alias("order_year")).agg(F.sum("price").alias("price"))
    bought = sums.join(stored, "uid").groupBy("register_year", "order_year").agg(
        F.count_distinct("uid").alias("buyers"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").cast("decimal(22,2)").alias("revenue"),
    )
    cohorts = stored.groupBy("register_year").agg(F.count(F.lit(1)).alias("cohort_users"))
    return bought.join(cohorts, "register_year").select(
        "register_year", "order_year", "cohort_users", "buyers", "orders", "revenue",
        (F.col("buyers") / F.col("cohort_users")).alias("buyer_share"),
    )


def mean_age_by_region(users: DataFrame) -> DataFrame:
    """Mean age per region from mergeable ``(sum, count)`` states."""
    return mergeable_aggregate(
        users,
        ["region"],
        partials={"users": F.count(F.lit(1)), "age_sum": F.sum("age"), "age_count": F.count("age")},
        finish={"mean_age": lambda s: F.try_divide(s["age_sum"].cast("double"), s["age_count"])},
        keep=["users"],
    )


MEAN_PRICE_BY_PRODUCT_QUERY = """
WITH means AS (
    SELECT product_id, mean(part_sum, part_count) AS mean_price FROM order_price_partials GROUP BY product_id
), counts AS (
    SELECT product_id, CAST(sum(part_orders) AS BIGINT) AS orders FROM order_price_partials GROUP BY product_id
)
SELECT m.product_id, m.mean_price, c.orders
FROM means m JOIN counts c ON m.product_id <=> c.product_id
"""


def mean_price_by_product(orders: DataFrame, scratch: str, buckets: int = 64) -> DataFrame:
    """Mean price per product through the SQL-registered aggregate ``mean``.

    Each order_id counts once.  One pass over the orders reduces every product
    to at most ``buckets`` partial ``(sum, count)`` states with built-in
    aggregates (combined map-side) and writes them to ``scratch``; SQL then
    merges them with the named aggregate, so a hot product never lands whole
    in one task.  Call it on a session of its own (see
    ``run_mean_price_by_product``) when the caller's SQL relies on the
    built-in ``mean``.
    """
    session = orders.sparkSession
    once = first_line_per_order(orders)
    partials = once.groupBy("product_id", F.pmod(F.xxhash64("order_id"), F.lit(buckets)).alias("bucket")).agg(
        F.sum("price").alias("part_sum"),
        F.count("price").alias("part_count"),
        F.count("order_id").alias("part_orders"),
    )
    partials.write.mode("errorifexists").parquet(scratch)
    session.read.parquet(scratch).createOrReplaceTempView("order_price_partials")
    register_partial_mean(session, "mean")
    return session.sql(MEAN_PRICE_BY_PRODUCT_QUERY)


def observed_order_total(orders: DataFrame, sink_dir: str) -> DataFrame:
    """Write the parsed orders once while observing their count and price total.

    The metrics are gathered by the same scan that writes ``sink_dir``; the
    returned one-row table holds them.
    """
    obs = Observation("order_total")
    observed = orders.observe(
        obs,
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(22,2)").alias("price_total"),
    )
    observed.write.mode("errorifexists").parquet(sink_dir)
    metrics = obs.get
    return orders.sparkSession.createDataFrame(
        [(metrics["orders"], metrics["price_total"])], "orders bigint, price_total decimal(22,2)"
    )


def _ingest_once(spark: SparkSession, tagged: DataFrame, path: str) -> Ingested:
    """Write a tagged ingest once, split by status; read the two halves back."""
    tagged.write.mode("errorifexists").partitionBy("accepted").parquet(path)
    stored = spark.read.parquet(path)
    accepted = F.col("accepted").cast("string") == "true"  # folder names read back as text
    return Ingested(
        stored.where(accepted).drop("accepted", "value"),
        stored.where(~accepted).select("file_name", "line_no", "value"),
    )


def user_order_report(
    spark: SparkSession,
    user_lines: DataFrame,
    order_lines: DataFrame,
    out_dir: str,
    buyer_year: int = 2015,
    count_year: int = 2014,
    list_uid: int = 1,
    stats_uid: int = 10,
    on_error: str = QUARANTINE,
) -> DataFrame:
    """The user and order job.

    Users and orders are parsed once into written tables below ``out_dir``
    (``users``/``orders``, each split into accepted rows and quarantined
    lines by an ``accepted=`` folder).  All reports read those tables; the
    orders of ``list_uid`` are written to ``out_dir/user_orders``.  Returns
    one row: a year's known orders and buyers, another year's order count and
    one user's price statistics.
    """
    users = _ingest_once(spark, tagged_lines(user_lines, USERS, on_error), f"{out_dir}/users").rows
    orders = _ingest_once(spark, tagged_lines(order_lines, ORDERS, on_error), f"{out_dir}/orders").rows
    user_orders(users, orders, list_uid).write.mode("errorifexists").parquet(f"{out_dir}/user_orders")

    buyers = buyers_in_year(users, orders, buyer_year)
    counted = orders_in_year(orders, count_year)
    stats = user_orders(users, orders, stats_uid).agg(
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        _mean_price(),
    )
    # one scalar subquery per aggregate, each returning all of its fields
    b = buyers.select(F.struct("order_count", "buyer_count")).scalar()
    c = counted.select("order_count").scalar()
    st = stats.select(F.struct("max_price", "min_price", "avg_price")).scalar()
    return spark.range(1).select(
        F.lit(buyer_year).cast("int").alias("buyer_year"),
        b["order_count"].alias("known_orders"),
        b["buyer_count"].alias("buyers"),
        F.lit(count_year).cast("int").alias("count_year"),
        c.alias("orders_in_year"),
        F.lit(stats_uid).cast("bigint").alias("stats_uid"),
        st["max_price"].alias("max_price"),
        st["min_price"].alias("min_price"),
        st["avg_price"].alias("avg_price"),
    )


# Jobs over a data folder holding ``user_lines`` and ``order_lines``.


def _users(spark, data_dir):
    return ingest_users(load(spark, data_dir, "user_lines")).rows


def _orders(spark, data_dir):
    return ingest_orders(load(spark, data_dir, "order_lines")).rows


def run_ingest_users(spark, data_dir):
    return _users(spark, data_dir)


def run_ingest_orders(spark, data_dir):
    return _orders(spark, data_dir)


def run_user_fields_as_strings(spark, data_dir):
    return user_fields_as_strings(load(spark, data_dir, "user_lines"))


def run_buyers_in_year(spark, data_dir):
    return buyers_in_year(_users(spark, data_dir), _orders(spark, data_dir))


def run_orders_in_year(spark, data_dir):
    return orders_in_year(_orders(spark, data_dir))


def run_user_orders(spark, data_dir):
    return user_orders(_users(spark, data_dir), _orders(spark, data_dir))


def run_user_price_stats(spark, data_dir):
    return user_price_stats(_users(spark, data_dir), _orders(spark, data_dir))


def run_orders_with_user_rows(spark, data_dir):
    return orders_with_user_rows(_users(spark, data_dir), _orders(spark, data_dir))


def run_order_stats_by_region_role(spark, data_dir):
    return order_stats_by_region_role(_users(spark, data_dir), _orders(spark, data_dir))


def run_approx_buyers_per_year(spark, data_dir):
    return approx_buyers_per_year(_orders(spark, data_dir))


def run_products_bought_together(spark, data_dir):
    return products_bought_together(_orders(spark, data_dir), scratch_path(spark, "baskets"))


def run_cohort_revenue(spark, data_dir):
    table = "registered_users_" + scratch_path(spark, "t").rsplit("-", 1)[-1]  # other runs may be reading theirs
    return cohort_revenue(_users(spark, data_dir), _orders(spark, data_dir), table)


def run_mean_age_by_region(spark, data_dir):
    return mean_age_by_region(_users(spark, data_dir))


def run_mean_price_by_product(spark, data_dir):
    own = spark.newSession()  # keeps the registered ``mean`` out of the caller's session
    return mean_price_by_product(_orders(own, data_dir), scratch_path(spark, "order_price_partials"))


def run_observed_order_total(spark, data_dir):
    return observed_order_total(_orders(spark, data_dir), scratch_path(spark, "orders"))


def run_user_order_report(spark, data_dir):
    return user_order_report(
        spark, load(spark, data_dir, "user_lines"), load(spark, data_dir, "order_lines"), scratch_path(spark, "commerce")
    )
