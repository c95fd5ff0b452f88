"""Customer scores, the busiest moments, and orders set against deliveries."""

import datetime as dt

import pytest

from mercato.plans import jobs
from mercato.plans.customers import CUSTOMER_VALUE_SCORES_SQL, customer_value_scores
from mercato.plans.operations import ORDER_DELIVERY_RECONCILIATION_SQL, PEAK_OPEN_ORDERS_SQL, peak_open_orders
from tests.oracle import assert_same, duck

STATEMENTS = {"customer_value_scores": CUSTOMER_VALUE_SCORES_SQL, "peak_open_orders": PEAK_OPEN_ORDERS_SQL,
              "order_delivery_reconciliation": ORDER_DELIVERY_RECONCILIATION_SQL}


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, name, folder, request):
    d = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, d), duck(d), STATEMENTS[name])


def test_equal_values_score_alike_and_missing_amounts_lowest(spark):
    at = dt.datetime(2024, 3, 1)
    rows = [(f"c{i}", f"o{i}", at, None if i < 2 else 0.1 * min(i, 8)) for i in range(10)]
    frame = spark.createDataFrame([*rows, (None, "x", at, 1.0), ("c10", "y", None, 1.0)],
                                  "customer_id string, order_id string, order_time timestamp, total_price double")
    got = {r.customer_id: r for r in customer_value_scores(frame).collect()}
    assert len(got) == 10 and {(r.recency_score, r.frequency_score) for r in got.values()} == {(1, 1)}
    assert [got[f"c{i}"].spend_score for i in range(10)] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    assert customer_value_scores(frame.limit(0)).count() == 0


def test_open_orders_carry_over_hours_and_days(spark):
    at = lambda day, hour, minute=0: dt.datetime(2024, 3, day, hour, minute, tzinfo=dt.timezone.utc)
    rows = [(1, "a", at(1, 22), at(2, 9)), (1, "b", at(1, 23, 30), at(2, 8)), (1, "b", None, None),
            (1, "c", at(2, 8), at(2, 8, 5)),  # b has just ended
            (1, "d", at(2, 8, 4), at(2, 8, 30)), (1, "e", at(2, 10), at(2, 11)), (1, "f", at(2, 12), at(2, 12)),
            (2, "a", at(1, 5), at(1, 6)), (2, "g", at(3, 5), None)]
    frame = spark.createDataFrame(rows, "market int, order_id string, order_time timestamp, delivery_time timestamp")
    got = sorted((r.market, r.day.day, r.orders_started, r.peak_orders, r.peak_time.astimezone(dt.timezone.utc))
                 for r in peak_open_orders(frame).collect())
    assert got == [(1, 1, 2, 2, at(1, 23, 30)), (1, 2, 3, 3, at(2, 8, 4)), (2, 1, 1, 1, at(1, 5))]
