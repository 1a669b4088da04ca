"""Hand-built rows for the parsing rules, empty inputs and NULL handling."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions.text import space_tokens
from tidemark.operators.aggregates import mergeable_aggregate, register_partial_mean
from tidemark.plans import agent, commerce, messages, population, weblog

LINES = "file_name string, line_no bigint, value string"


def lines(spark, *values):
    return spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)], LINES)


def test_space_tokens_follow_single_space_rule(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("  ",), ("a\tb c",), (None,)], "value string")
    got = [r[0] for r in df.select(space_tokens(F.col("value"))).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["a\tb", "c"], None]


def test_people_sentinel_rules(spark):
    df = lines(spark, "499999864 M 252", "1 M 180 ", "1\tM  180", " 1 M 180", "1 M", "1 M 180 x", "1 M tall", "1 M 172.5", "")
    got = [tuple(r) for r in population.ingest_people(df).orderBy("line_no").select("id", "gender", "height").collect()]
    sentinel = (0, "C", -1)
    assert got == [(499999864, "M", 252), (1, "M", 180), (1, "M", 180)] + [sentinel] * 6


def test_people_copies_count_once(spark):
    df = spark.createDataFrame([("f", 1, "1 F 160"), ("f", 1, "1 F 160"), ("f", 2, "2 F 150")], LINES)
    assert population.population_by_gender(population.ingest_people(df)).collect()[0].people == 2


def test_height_band_floors_negative_heights(spark):
    df = lines(spark, "1 F -172", "2 F 175")
    got = sorted(tuple(r) for r in population.height_distribution(population.ingest_people(df)).collect())
    assert got == [("F", -180, 1), ("F", 170, 1)]


def test_average_and_max_height_of_absent_gender(spark):
    people = population.ingest_people(lines(spark, "1 F 160"))
    assert population.average_height(people, "M").collect()[0].avg_height is None
    assert population.max_height(people, "M").collect()[0].max_height is None
    assert [tuple(r) for r in population.count_taller_than(people).collect()] == [("M", 180, 0), ("F", 170, 0)]


def test_order_with_missing_price_is_quarantined(spark):
    df = lines(spark, "1 2015-3-7 P001  42", "2 2015-03-07 P002 25 7", "3 2015-3-7 P003 1.555 7", "4 2015-3-7 P004 N/A 7")
    result = commerce.ingest_orders(df)
    rows = result.rows.collect()
    assert [(r.order_id, r.price, r.deal_date) for r in rows] == [(2, Decimal("25.00"), dt.date(2015, 3, 7))]
    assert sorted(r.line_no for r in result.rejects.collect()) == [1, 3, 4]


def test_strict_ingest_fails_on_first_bad_line(spark):
    df = lines(spark, "1 2015-3-7 P001 10.00 7", "2 2015-3-7 P001  42")
    with pytest.raises(Exception, match="unparseable line"):
        commerce.ingest_orders(df, on_error="fail").rows.collect()


def test_users_reject_impossible_dates_and_keep_extra_fields(spark):
    df = lines(spark, "1 F 20 2011-2-30 ROLE001 REG001", "2 M 30 2011-2-3 ROLE002 REG002 extra", "3 M 30 2011-2-3 ROLE002")
    result = commerce.ingest_users(df)
    assert [(r.uid, r.region) for r in result.rows.collect()] == [(2, "REG002")]
    assert sorted(r.line_no for r in result.rejects.collect()) == [1, 3]


def test_price_stats_compare_numerically(spark):
    users = commerce.ingest_users(lines(spark, "10 F 20 2011-2-3 ROLE001 REG001")).rows
    orders = commerce.ingest_orders(lines(spark, "1 2015-3-7 P001 500.00 10", "2 2015-3-7 P002 1999.00 10")).rows
    row = commerce.user_price_stats(users, orders, 10).collect()[0]
    assert (row.max_price, row.min_price) == (Decimal("1999.00"), Decimal("500.00"))
    assert commerce.user_price_stats(users, orders, 11).count() == 0


def test_buyers_count_each_order_once_for_duplicate_user_lines(spark):
    users = commerce.ingest_users(
        lines(spark, "7 F 20 2011-2-3 ROLE001 REG001", "7 F 20 2011-2-3 ROLE002 REG001")
    ).rows
    orders = commerce.ingest_orders(lines(spark, "1 2015-3-7 P001 5.00 7", "2 2015-4-7 P001 5.00 8")).rows
    row = commerce.buyers_in_year(users, orders, 2015).collect()[0]
    assert (row.order_count, row.buyer_count) == (1, 1)
    assert commerce.orders_with_user_rows(users, orders).count() == 2


def test_user_defined_means_are_null_without_values(spark):
    empty = spark.createDataFrame([("r", None)], "region string, age int")
    out = mergeable_aggregate(
        empty, ["region"], {"s": F.sum("age"), "n": F.count("age")}, {"m": lambda s: F.try_divide(s["s"], s["n"])}
    ).collect()
    assert out[0].m is None
    own = spark.newSession()
    register_partial_mean(own, "mean")
    own.createDataFrame([("p", None, 0)], "k string, s decimal(22,2), n bigint").createOrReplaceTempView("parts")
    assert own.sql("SELECT k, mean(s, n) AS m FROM parts GROUP BY k").collect()[0].m is None


def test_access_fields_never_fail(spark):
    df = lines(
        spark,
        "junk-without-quotes",
        "",
        '1.2.3.4 - - [04/Mar/2026:14:15:29 +0800] "GET /a?x=1 HTTP/1.1" 200 5 "http://cn.bing.com/search?q=a=b&q=c#f" "Android like iPhone"',
        '1.2.3.4 - - [04/Mar/2026:14:15:29 +0800] "GET / HTTP/1.1" 200 5 "http://CN.BING.COM/search?q=x" "iphone"',
        '1.2.3.4 - - [x] "GET / HTTP/1.1" 200 5 "http://www.baidu.com:80/s?wd=x" "-"',
        '1.2.3.4 - - [x] "GET / HTTP/1.1" 200 5 "http://www.baidu.com/s?wd=" "Android"',
    )
    engines = spark.createDataFrame([("cn.bing.com", "q"), ("www.baidu.com", "wd")], "host string, param string")
    log = {r.line_no: r for r in weblog.attributed_log(df, engines).collect()}
    assert (log[1].ip, log[1].page, log[1].engine, log[1].device) == ("junk-without-quotes", None, None, "Default")
    assert (log[2].ip, log[2].device) == (None, "Default")
    assert (log[3].page, log[3].engine, log[3].keyword, log[3].device) == ("/a?x=1", "cn.bing.com", "a", "iPhone")
    assert (log[4].engine, log[4].device) == (None, "Default")
    assert log[5].engine is None
    assert (log[6].engine, log[6].keyword, log[6].device) == ("www.baidu.com", None, "Android")


def test_traffic_report_on_empty_log_has_zero_total(spark):
    empty = spark.createDataFrame([], LINES)
    engines = spark.createDataFrame([], "host string, param string")
    assert [tuple(r) for r in weblog.traffic_report(empty, engines).collect()] == [("total", None, 0)]
    assert weblog.pv_total(empty).collect()[0].pv == 0


def test_request_time_applies_offset(spark):
    df = spark.createDataFrame(
        [("f", 1, dt.datetime(2026, 3, 4, 7, 0), '1.2.3.4 - - [04/Mar/2026:14:15:29 +0800] "GET / HTTP/1.1" 200 5 "-" "-"')],
        "file_name string, line_no bigint, arrived_at timestamp, value string",
    )
    hour = weblog.hourly_pv_by_device(df).collect()[0]
    assert hour.hour_start == dt.datetime(2026, 3, 4, 6, 0)
    lag = weblog.access_arrival_lag(df).collect()[0]
    assert (lag.timed, lag.late, lag.max_lag_seconds) == (1, 1, 2671)


def test_decode_replaces_invalid_utf8(spark):
    env = spark.createDataFrame(
        [(bytearray(b"\xffa"), None, "t", 0, 0, dt.datetime(2026, 3, 2), 0, None)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int, headers array<struct<key: string, value: binary>>",
    )
    row = messages.decode_messages(env).collect()[0]
    assert (row.key, row.value) == ("�a", None)
    assert messages.message_headers(env).count() == 0


def test_offset_range_uses_earliest_and_latest_markers(spark):
    env = spark.createDataFrame(
        [(None, None, "chat-en", p, o, dt.datetime(2026, 3, 2), 0, None) for p in (0, 1) for o in range(5)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int, headers array<struct<key: string, value: binary>>",
    )
    got = messages.topic_offset_range(env, "chat-en", start={0: -2, 1: 3}, end={0: 2, 1: -1})
    assert sorted((r.partition, r.offset) for r in got.collect()) == [(0, 0), (0, 1), (1, 3), (1, 4)]
    assert messages.topic_offset_range(env, "chat-en", 4, 2).count() == 0


def test_epoch_millis_render_in_shanghai(spark):
    events = spark.createDataFrame(
        [(dt.datetime(2026, 3, 2), [("timestamp", "1518148120000")], bytearray(b"x")),
         (dt.datetime(2026, 3, 2), [("type", "app")], bytearray(b""))],
        agent.AGENT_EVENT_SCHEMA,
    )
    got = [(r.millis, r.local_time) for r in agent.event_times(events).collect()]
    assert got == [(1518148120000, "2018-02-09 11:48:40,000"), (None, None)]
    lines_out = [(r.event_type, r.line) for r in agent.event_lines(events).collect()]
    assert lines_out == [(None, "x"), ("app", "")]


def test_visits_with_copies_equal_times_and_missing_fields(spark):
    # made-up log lines of documentation addresses
    def line(time, page, referrer="-", ip="192.0.2.1"):
        return f'{ip} - - [05/Mar/2026:{time} +0000] "GET {page} HTTP/1.1" 200 5 "{referrer}" "agent"'

    found = "http://find.example/s?q=shoes"
    rows = [
        ("b", 1, line("10:00:00", "/second")), ("a", 2, line("10:00:00", "/first", found)), ("a", 2, line("10:00:00", "/first", found)),
        ("a", 3, line("10:30:00", "/later")), ("a", 4, line("10:59:59", "", found)), ("a", 5, line("11:30:00", "/new")),
        ("a", 6, line("11:30:00", "/other", ip="192.0.2.2")), ("a", 7, line("99:00:00", "/no-time")), ("a", 8, ""), ("a", 9, None),
    ]
    engines = spark.createDataFrame([("find.example", "q")], "host string, param string")
    visits = weblog.visit_sessions(spark.createDataFrame(rows, LINES), engines)
    times = [F.date_format(c, "HH:mm:ss") for c in ("visit_start", "visit_end")]
    got = sorted(tuple(r) for r in visits.select("ip", *times, "page_views", "entry_page", "exit_page", "entry_engine", "entry_keyword").collect())
    assert got == [
        ("192.0.2.1", "10:00:00", "10:59:59", 4, "/first", None, "find.example", "shoes"),
        ("192.0.2.1", "11:30:00", "11:30:00", 1, "/new", "/new", None, None),
        ("192.0.2.2", "11:30:00", "11:30:00", 1, "/other", "/other", None, None),
    ]
