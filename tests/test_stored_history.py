"""Training tables kept current by day, on made-up orders."""

import datetime as dt

import pytest

from hourwise.config import ForecastConfig
from hourwise.operators import history as hist
from hourwise.plans import stored_history as sh
from hourwise.plans.inputs import Inputs
from hourwise.session import fresh_path
from tests.oracle import rows_of_spark

DAY = lambda n, hour=12: dt.datetime(2026, 3, 1 + n, hour, 30)
#: Twelve days with two branches in two cities; branch 3 has none.
ORDERS = [(i, DAY(i % 12, i % 24), 1 + i % 3, 1 + i % 2, None) for i in range(80)]


def inputs(spark, orders, as_of=dt.date(2026, 3, 20), cities=((1, "A"), (2, "B"))):
    schema = "order_id LONG, ready_ts TIMESTAMP_NTZ, branch_id INT, service_type_id INT, cancel_ts TIMESTAMP_NTZ"
    config = ForecastConfig(since=dt.date(2026, 3, 1), as_of=as_of)
    return Inputs(spark, spark.createDataFrame(orders, schema), spark.createDataFrame(cities, "branch_id INT, city STRING"), config)


def assert_as_built_anew(spark, table, given):
    full = hist.training_history(given.keyed, given.cities, given.window)
    assert rows_of_spark(sh.read_history(spark, table)) == rows_of_spark(full)


def test_only_changed_days_are_written_again(spark):
    table = fresh_path(spark, "history")
    first = inputs(spark, ORDERS)
    assert len(sh.refresh_history(first, table)) == 12
    assert_as_built_anew(spark, table, first)
    assert sh.refresh_history(first, table) == []

    moved = [(4, DAY(2), *ORDERS[4][2:]), *ORDERS[:4], *ORDERS[5:]]  # from the fifth day to the third
    changes = [
        (inputs(spark, moved), [2, 4]),
        (inputs(spark, [*moved, (99, DAY(12, 7), 1, 1, None)]), [12]),
        (inputs(spark, [*moved, (99, DAY(12, 7), 1, 1, None)], as_of=dt.date(2026, 3, 13)), [12]),  # and now ends before it
    ]
    for given, days in changes[:2]:
        written = sh.refresh_history(given, table)
        assert written == [dt.date(2026, 3, 1 + d) for d in days]
        assert_as_built_anew(spark, table, given)
    assert sh.refresh_history(changes[2][0], table) == []
    assert_as_built_anew(spark, table, changes[2][0])


def test_new_series_and_an_earlier_first_day_change_every_day(spark):
    table = fresh_path(spark, "history")
    sh.refresh_history(inputs(spark, ORDERS[2:]), table)
    for given in (
        inputs(spark, [*ORDERS[2:], (100, DAY(4), 1, 9, None)]),
        inputs(spark, ORDERS[2:], cities=((1, "A"), (2, "B"), (3, "B"))),
        inputs(spark, [o for o in ORDERS[2:] if o[2] != 2]),
        inputs(spark, [(100, dt.datetime(2026, 3, 1), 1, 1, None), *[o for o in ORDERS if o[1] > DAY(1, 0)]]),
    ):
        assert len(sh.refresh_history(given, table)) >= 11
        assert_as_built_anew(spark, table, given)


def test_scans_get_ranges_of_days():
    day = lambda n: dt.date(2026, 1, 1) + dt.timedelta(days=n)
    text = str(sh.within([day(3), day(1), day(2), day(9)]))
    assert text.count(">=") == 2
    assert str(sh.within([day(2 * n) for n in range(sh.MOST_RANGES + 1)])).count(">=") == 1
