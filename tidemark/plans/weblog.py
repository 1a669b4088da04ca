"""Access-log reports: page views by client, page, search engine, keyword and device.

A page view is one log line.  Lines are identified by ``(file_name,
line_no)``; a line stored twice counts once.  The parse is a single projection
of column expressions followed by one dedup on the line key, so every report
reads only the columns it needs and shuffles the parsed fields, not raw lines.

The search-engine list is a small dimension table joined by exact host; Spark
broadcasts it as long as its stored size is below the session's threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import codec
from tidemark.functions import weblog as W
from tidemark.operators.dedup import one_row_per
from tidemark.operators.once import computed_once
from tidemark.operators.topk import top_k_per_group
from tidemark.sources.tables import load

LATE_AFTER_MICROS = 10 * 60 * 1_000_000
PEAK_SPAN_MICROS = 60_000_000
PEAK_BLOCK_SPANS = 60
VISIT_PAUSE_MICROS = 30 * 60 * 1_000_000


def access_log_table(lines: DataFrame, fields: Sequence[str] = ("ip", "page", "referrer", "agent")) -> DataFrame:
    """One row per line with the wanted ``fields`` cut from the raw text; only those are shuffled."""
    cut = {"ip": W.client_ip, "page": W.page, "referrer": W.referrer, "agent": W.agent}
    parsed = computed_once(lines, ["file_name", "line_no"], {f: cut[f](F.col("value")) for f in fields})
    return one_row_per(parsed)


ATTRIBUTES = ("ip", "page", "engine", "keyword", "device")  # fields traffic_report needs


def attributed_log(
    lines: DataFrame, engines: DataFrame, extra: Sequence[str] = (), fields: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """One row per line with the requested ``fields`` of ``ip, page, engine, keyword, device``.

    ``engine`` is the referrer host when it equals a known engine host exactly;
    ``keyword`` is that engine's query parameter value.  Only the requested
    fields are parsed and carried through the copy-collapsing shuffle.
    """
    value = F.col("value")
    ref = W.referrer(value)
    wants_engine = "engine" in fields or "keyword" in fields
    parsed_cols = {
        "ip": W.client_ip(value),
        "page": W.page(value),
        "device": W.device_class(W.agent(value)),
        "request_time": W.request_time(value),
    }
    cols = {f: parsed_cols[f] for f in fields if f in parsed_cols}
    if wants_engine:
        cols["_host"] = W.referrer_host(ref)
        if "keyword" in fields:
            cols["_referrer"] = ref
    parsed = computed_once(lines, ["file_name", "line_no", *extra], cols)
    if wants_engine:
        dim = engines.select(F.col("host").alias("_engine_host"), F.col("param").alias("_param"))
        parsed = parsed.join(dim, parsed["_host"] == dim["_engine_host"], "left")
    out = []
    for f in fields:
        if f == "engine":
            out.append(F.col("_engine_host").alias("engine"))
        elif f == "keyword":
            out.append(
                F.when(
                    F.col("_engine_host").isNotNull(), W.query_parameter(F.col("_referrer"), F.col("_param"))
                ).alias("keyword")
            )
        else:
            out.append(F.col(f))
    return one_row_per(parsed.select("file_name", "line_no", *extra, *out))


def search_attribution(lines: DataFrame, engines: DataFrame) -> DataFrame:
    return attributed_log(lines, engines, fields=("engine", "keyword"))


def device_class(lines: DataFrame) -> DataFrame:
    parsed = computed_once(lines, ["file_name", "line_no"], {"device": W.device_class(W.agent(F.col("value")))})
    return one_row_per(parsed)


def _count_by(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("pv"))


REPORT_METRICS = ("ip", "page", "engine", "keyword", "device")


def traffic_report(lines: DataFrame, engines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """All page-view reports as one long ``metric, key, pv`` table from one scan.

    Each line fans out into one ``(metric, key)`` pair per report plus a
    ``total`` pair, and a single aggregation counts them; partial aggregation
    collapses hot keys (a crawler's address) before the shuffle.  ``by`` adds
    grouping columns, e.g. the landing file for per-batch reports.  Without
    ``by``, a zero-weight ``total`` row guarantees the total on empty input.
    """
    log = attributed_log(lines, engines, extra=by)
    pairs = F.array(
        F.struct(F.lit("total").alias("metric"), F.lit(None).cast("string").alias("key")),
        *[F.struct(F.lit(m).alias("metric"), F.col(m).alias("key")) for m in REPORT_METRICS],
    )
    fanned = (
        log.select(*by, F.inline(pairs))
        .where((F.col("metric") == "total") | F.col("key").isNotNull())
        .withColumn("w", F.lit(1).cast("bigint"))
    )
    if not by:
        spark = lines.sparkSession
        zero = spark.range(1).select(
            F.lit("total").alias("metric"),
            F.lit(None).cast("string").alias("key"),
            F.lit(0).cast("bigint").alias("w"),
        )
        fanned = fanned.unionByName(zero)
    return fanned.groupBy(*by, "metric", "key").agg(F.sum("w").cast("bigint").alias("pv"))


def pv_total(lines: DataFrame) -> DataFrame:
    """Total page views; one row, 0 on empty input."""
    return one_row_per(lines.select("file_name", "line_no")).agg(F.count(F.lit(1)).alias("pv"))


def pv_by_ip(lines: DataFrame) -> DataFrame:
    """Page views per client address, highest first, ties by address."""
    return _count_by(access_log_table(lines, ["ip"]), "ip").orderBy(F.desc("pv"), F.asc("ip"))


def pv_by_page(lines: DataFrame) -> DataFrame:
    return _count_by(access_log_table(lines, ["page"]), "page")


def pv_by_search_engine(lines: DataFrame, engines: DataFrame) -> DataFrame:
    return _count_by(attributed_log(lines, engines, fields=("engine",)), "engine")


def pv_by_keyword(lines: DataFrame, engines: DataFrame) -> DataFrame:
    return _count_by(attributed_log(lines, engines, fields=("engine", "keyword")), "keyword")


def pv_by_device(lines: DataFrame) -> DataFrame:
    return _count_by(device_class(lines), "device")


def _timed_log(lines: DataFrame, *extra) -> DataFrame:
    """One row per line with its request time and the ``extra`` columns (``arrived_at``, ``device``)."""
    value = F.col("value")
    derived = {"device": W.device_class(W.agent(value))}
    parsed = computed_once(
        lines,
        ["file_name", "line_no", *[c for c in extra if c not in derived]],
        {"request_time": W.request_time(value), **{c: derived[c] for c in extra if c in derived}},
    )
    return one_row_per(parsed)


def hourly_pv_by_device(lines: DataFrame) -> DataFrame:
    """Page views per UTC hour of request time and device class."""
    timed = _timed_log(lines, "device").where(F.col("request_time").isNotNull())
    return timed.groupBy(
        codec.utc_floor(F.col("request_time"), codec.HOUR_MICROS).alias("hour_start"), "device"
    ).agg(F.count(F.lit(1)).alias("pv"))


def hourly_pv_by_engine(lines: DataFrame, engines: DataFrame) -> DataFrame:
    """Page views per UTC hour of request time and search engine (lines with both only)."""
    log = attributed_log(lines, engines, fields=("engine", "request_time")).where(
        F.col("engine").isNotNull() & F.col("request_time").isNotNull()
    )
    return log.groupBy(
        codec.utc_floor(F.col("request_time"), codec.HOUR_MICROS).alias("hour_start"), "engine"
    ).agg(F.count(F.lit(1)).alias("pv"))


def keyword_top_per_engine(lines: DataFrame, engines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent keywords of each engine (ties by keyword, binary order)."""
    counts = (
        attributed_log(lines, engines, fields=("engine", "keyword"))
        .where(F.col("engine").isNotNull() & F.col("keyword").isNotNull())
        .groupBy("engine", "keyword")
        .agg(F.count(F.lit(1)).alias("pv"))
    )
    ranked = top_k_per_group(counts, ["engine"], [F.desc("pv"), F.asc("keyword")], k)
    return ranked.select("engine", "rank", "keyword", "pv")


def approx_unique_clients_by_page(lines: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct client addresses per page, with exact page views.

    A HyperLogLog sketch per page (``2**lg_config_k`` buckets; about 1.6%
    standard error at 12) merges partially on each executor, so a page
    requested by millions of clients never gathers its addresses in one task.
    Sketches of pages with few clients stay small and count them almost
    exactly.
    """
    log = access_log_table(lines, ["ip", "page"]).where(F.col("ip").isNotNull() & F.col("page").isNotNull())
    return log.groupBy("page").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("ip", lg_config_k)).alias("clients"),
        F.count(F.lit(1)).alias("pv"),
    )


def access_arrival_lag(lines: DataFrame, late_after_micros: int = LATE_AFTER_MICROS) -> DataFrame:
    """Per landing file: lines, lines with a readable request time, late lines and the worst lag."""
    timed = _timed_log(lines, "arrived_at")
    lag_micros = F.unix_micros(F.col("arrived_at")) - F.unix_micros(F.col("request_time"))
    lag_seconds = F.unix_seconds(F.col("arrived_at")) - F.unix_seconds(F.col("request_time"))
    return timed.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count("request_time").alias("timed"),
        F.count_if(lag_micros > F.lit(late_after_micros)).alias("late"),
        F.max(lag_seconds).cast("bigint").alias("max_lag_seconds"),
    )


def daily_traffic(lines: DataFrame, engines: DataFrame) -> DataFrame:
    """The traffic report of every UTC day of request time; lines without a readable one have day NULL."""
    dated = lines.withColumn("day", codec.utc_day(W.request_time(F.col("value"))))
    return traffic_report(dated, engines, by=("day",))


def broken_pages(lines: DataFrame) -> DataFrame:
    """Paths with failed requests: how many of their views fail, and the referrer behind most failures.

    Referrers are counted per path before the best one is taken, so a path that
    fails for everybody sends one row per referrer to its task.
    """
    value = F.col("value")
    cut = {"path": W.path(W.page(value)), "failed": W.has_failed(value), "referrer": W.referrer(value)}
    parsed = computed_once(lines, ["file_name", "line_no"], cut).where(F.col("path").isNotNull())
    blamed = F.when(F.col("failed") & (F.col("referrer") != "-"), F.col("referrer"))
    requests = one_row_per(parsed.withColumn("referrer", blamed))
    counted = requests.groupBy("path", "referrer").agg(
        F.count(F.lit(1)).alias("views"), F.count_if("failed").alias("failures")
    )
    first = F.min(F.when(F.col("referrer").isNotNull(), F.struct((-F.col("failures")).alias("order"), "referrer")))
    pages = counted.groupBy("path").agg(
        F.sum("views").alias("views"), F.sum("failures").alias("failures"), first["referrer"].alias("top_referrer")
    )
    share = F.col("failures") / F.col("views")
    return pages.where("failures > 0").select("path", "views", "failures", share.alias("failure_share"), "top_referrer")


def visit_sessions(lines: DataFrame, engines: DataFrame, pause_micros: int = VISIT_PAUSE_MICROS) -> DataFrame:
    """Visits of every client address: its lines with no pause of more than ``pause_micros`` between them.

    Lines in one slot of that length always belong to one visit, so each
    client's lines are first reduced to one row per slot.  Only those rows are put in order, and a
    crawler that sends a large part of all lines costs no more than a steady visitor.  File and line
    order lines of equal time, which share a slot, so they stay behind when slots are put in order.
    """
    log = attributed_log(lines, engines, fields=("ip", "page", "engine", "keyword", "request_time"))
    line = F.struct("request_time", "file_name", "line_no", "page", "engine", "keyword")
    slots = (
        log.where(F.col("ip").isNotNull() & F.col("request_time").isNotNull())
        .groupBy("ip", codec.utc_floor(F.col("request_time"), pause_micros).alias("slot"))
        .agg(F.min(line).alias("first"), F.max(line).alias("last"), F.count(F.lit(1)).alias("lines"))
        .select(
            "ip",
            "lines",
            F.col("first.request_time").alias("start"),
            F.col("first.page").alias("entry_page"),
            F.col("first.engine").alias("engine"),
            F.col("first.keyword").alias("keyword"),
            F.col("last.request_time").alias("end"),
            F.col("last.page").alias("exit_page"),
        )
    )
    in_order = Window.partitionBy("ip").orderBy("start")
    pause = F.unix_micros("start") - F.unix_micros(F.lag("end").over(in_order))
    opened = slots.withColumn("opens", F.when(pause <= pause_micros, 0).otherwise(1))
    visits = opened.withColumn("visit", F.sum("opens").over(in_order)).groupBy("ip", "visit").agg(
        F.min(F.struct("start", "entry_page", "engine", "keyword")).alias("first"),
        F.max(F.struct("end", "exit_page")).alias("last"),
        F.sum("lines").alias("page_views"),
    )
    return visits.select(
        "ip",
        F.col("first.start").alias("visit_start"),
        F.col("last.end").alias("visit_end"),
        "page_views",
        F.col("first.entry_page").alias("entry_page"),
        F.col("last.exit_page").alias("exit_page"),
        F.col("first.engine").alias("entry_engine"),
        F.col("first.keyword").alias("entry_keyword"),
    )


def peak_request_rates(lines: DataFrame, span_micros: int = PEAK_SPAN_MICROS) -> DataFrame:
    """The most requests of each client address within any ``span_micros``, and when such a span first starts.

    Requests are counted per client and request time before any are put in order.  Order is then kept within
    blocks of time only, each with the first moments of the next one, so a crawler's rows go to many tasks.
    """
    log = attributed_log(lines, None, fields=("ip", "request_time"))
    timed = log.where(F.col("ip").isNotNull() & F.col("request_time").isNotNull())
    moments = timed.groupBy("ip", F.unix_micros("request_time").alias("start")).agg(F.count(F.lit(1)).alias("requests"))
    block = lambda micros: F.floor(micros / F.lit(PEAK_BLOCK_SPANS * span_micros))
    own = block(F.col("start"))
    placed = moments.select("*", F.explode(F.array_distinct(F.array(own, block(F.col("start") - span_micros)))).alias("block"))
    ahead = Window.partitionBy("ip", "block").orderBy("start").rangeBetween(0, span_micros - 1)
    spans = placed.withColumn("in_span", F.sum("requests").over(ahead)).where(F.col("block") == own)
    fullest = F.max(F.struct("in_span", (-F.col("start")).alias("order")))  # of equal spans the earliest
    clients = spans.groupBy("ip").agg(F.sum("requests").alias("requests"), fullest.alias("peak"))
    return clients.select("ip", "requests", F.col("peak.in_span").alias("peak_requests"), F.timestamp_micros(-F.col("peak.order")).alias("peak_start"))


# Jobs over a data folder holding ``access_lines`` and ``search_engines``.


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "access_lines")


def _engines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "search_engines")


def run_access_log_table(spark, data_dir):
    return access_log_table(_log(spark, data_dir))


def run_search_attribution(spark, data_dir):
    return search_attribution(_log(spark, data_dir), _engines(spark, data_dir))


def run_device_class(spark, data_dir):
    return device_class(_log(spark, data_dir))


def run_traffic_report(spark, data_dir):
    return traffic_report(_log(spark, data_dir), _engines(spark, data_dir))


def run_pv_total(spark, data_dir):
    return pv_total(_log(spark, data_dir))


def run_pv_by_ip(spark, data_dir):
    return pv_by_ip(_log(spark, data_dir))


def run_pv_by_page(spark, data_dir):
    return pv_by_page(_log(spark, data_dir))


def run_pv_by_search_engine(spark, data_dir):
    return pv_by_search_engine(_log(spark, data_dir), _engines(spark, data_dir))


def run_pv_by_keyword(spark, data_dir):
    return pv_by_keyword(_log(spark, data_dir), _engines(spark, data_dir))


def run_pv_by_device(spark, data_dir):
    return pv_by_device(_log(spark, data_dir))


def run_hourly_pv_by_device(spark, data_dir):
    return hourly_pv_by_device(_log(spark, data_dir))


def run_hourly_pv_by_engine(spark, data_dir):
    return hourly_pv_by_engine(_log(spark, data_dir), _engines(spark, data_dir))


def run_keyword_top_per_engine(spark, data_dir):
    return keyword_top_per_engine(_log(spark, data_dir), _engines(spark, data_dir))


def run_approx_unique_clients_by_page(spark, data_dir):
    return approx_unique_clients_by_page(_log(spark, data_dir))


def run_broken_pages(spark, data_dir):
    return broken_pages(_log(spark, data_dir))


def run_visit_sessions(spark, data_dir):
    return visit_sessions(_log(spark, data_dir), _engines(spark, data_dir))


def run_peak_request_rates(spark, data_dir):
    return peak_request_rates(_log(spark, data_dir))


def run_access_arrival_lag(spark, data_dir):
    return access_arrival_lag(_log(spark, data_dir))
