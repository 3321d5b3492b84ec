"""Approximate reports against brute-force exact answers."""

import math

from pyspark.sql import functions as F

from hourwise.plans import queries
from tests.oracle import duck


def test_quantiles_within_rank_tolerance(spark, sf001):
    got = queries.approx_hourly_demand_quantiles(spark, sf001).collect()
    training = queries.training_history(spark, sf001)
    series = ["branch_id", "service_type_id", "city"]
    sorted_demand = {
        (r["branch_id"], r["service_type_id"], r["city"]): sorted(r["d"])
        for r in training.groupBy(*series).agg(F.collect_list("demand").alias("d")).collect()
    }
    assert len(got) == len(sorted_demand)
    for r in got:
        values = sorted_demand[(r["branch_id"], r["service_type_id"], r["city"])]
        n = len(values)
        assert r["n_hours"] == n and r["max_demand"] == values[-1]
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, (q, v)


def test_distinct_orders_within_five_percent(spark, sf001):
    got = {
        (r["city"], r["ready_date"]): (r["n_rows"], r["approx_orders"])
        for r in queries.approx_distinct_orders_daily(spark, sf001).collect()
    }
    exact = duck(sf001).execute(
        queries.BASE_SQL
        + """
        SELECT c.city, CAST(k.ready_ts AS DATE), count(*), count(DISTINCT k.order_id)
        FROM keyed k JOIN branch_cities c ON k.branch_id = c.branch_id
        WHERE c.city IS NOT NULL GROUP BY 1, 2
        """
    ).fetchall()
    assert len(got) == len(exact)
    for city, day, n_rows, distinct in exact:
        rows, approx = got[(city, day)]
        assert rows == n_rows
        assert abs(approx - distinct) <= max(1, 0.05 * distinct)
