"""Reports on small made-up rows whose results are worked out by hand."""

import datetime as dt

from hourwise.operators import reports
from hourwise.operators.history import keyed_orders
from hourwise.sources.tables import BRANCH_CITY_SCHEMA, ORDER_SCHEMA

T = dt.datetime
DAY = dt.date(2026, 6, 1)


def orders_at(spark, *rows):
    """Orders of service type 1 from (order_id, ready_ts, branch_id, cancel_ts)."""
    return spark.createDataFrame([(i, ready, branch, 1, cancel) for i, ready, branch, cancel in rows], ORDER_SCHEMA)


def test_equally_busy_branches_rank_by_id(spark):
    noon = T(2026, 6, 1, 12)
    orders = orders_at(
        spark,
        (1, noon, 9, None),
        (2, noon, 9, None),
        (3, noon, 4, None),
        (3, noon, 4, None),  # a repeated row counts again
        (4, noon, 7, None),
        (5, noon, 5, None),
        (6, T(2026, 6, 1), 6, None),  # the first instant counts
        (7, T(2026, 6, 8), 6, None),  # the end does not
        (8, noon, 6, noon),  # cancelled
        (None, noon, 6, None),
        (9, noon, 8, noon),  # leaves branch 8 without orders
    )
    cities = [(9, "A"), (9, "A"), (4, "A"), (7, "A"), (5, "A"), (6, "A"), (8, "B"), (7, "a"), (5, None)]
    top = reports.top_branches_by_city(orders, spark.createDataFrame(cities, BRANCH_CITY_SCHEMA), DAY, DAY + dt.timedelta(days=7))
    assert sorted(map(tuple, top.collect())) == [("A", 1, 4, 2), ("A", 2, 9, 2), ("A", 3, 5, 1), ("a", 1, 7, 1)]


def test_equally_busy_hours_give_the_first(spark):
    rows = [(1, 1, "A", 9, 2), (1, 1, "A", 9, 4), (1, 1, "A", 7, 3), (1, 1, "A", 8, 0), (2, 1, "A", 5, 0), (2, 1, "A", 0, 0)]
    history = spark.createDataFrame(rows, "branch_id INT, service_type_id INT, city STRING, hour INT, demand BIGINT")
    assert sorted(map(tuple, reports.peak_hours(history).collect())) == [(1, 1, "A", 7, 3.0), (2, 1, "A", 0, 0.0)]


def test_an_order_is_late_once_its_hour_has_ended(spark):
    ready = T(2026, 6, 1, 10, 20)
    rows = [
        (1, ready, 1, 1, T(2026, 6, 1, 10, 59, 59)),
        (2, ready, 1, 1, T(2026, 6, 1, 11)),  # late from here on
        (3, ready, 1, 1, T(2026, 6, 1, 11, 0, 1, 900_000)),  # a part of a second does not count
        (4, T(2026, 6, 2), 1, 1, T(2026, 6, 1)),
    ]
    audit = spark.createDataFrame(rows, "order_id BIGINT, ready_ts TIMESTAMP_NTZ, branch_id INT, service_type_id INT, created_ts TIMESTAMP_NTZ")
    late = reports.late_entered_orders(audit).orderBy("ready_date")
    assert list(map(tuple, late.collect())) == [(DAY, 3, 2, 2401), (dt.date(2026, 6, 2), 1, 0, None)]


def test_orders_in_the_last_trained_hour_are_not_prebooked(spark):
    orders = orders_at(
        spark,
        (1, T(2026, 5, 31, 23, 59, 59), 1, None),
        (2, T(2026, 6, 1), 1, None),
        (None, T(2026, 6, 1, 5), 2, None),
    )
    booked = reports.prebooked_orders(keyed_orders(orders), T(2026, 5, 31, 23))
    assert list(map(tuple, booked.collect())) == [(DAY, 1, 2, 1)]
