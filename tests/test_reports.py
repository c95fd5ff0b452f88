import pytest

from mercato.plans import reports as R
from mercato.plans.report_suite import REPORT_NAMES, REPORT_SUITE_SQL, report_suite
from mercato.sources import tables
from tests.oracle import assert_same, duck

CUSTOMER_REPORTS = ["outstanding_by_market", "blocked_customers", "top_platform",
                    "customers_by_market", "loyalty_distribution"]
ORDER_REPORTS = ["orders_by_customer", "earnings_by_merchant", "avg_delivery_time",
                 "revenue_by_category", "merchant_earnings_ranked", "orders_by_status",
                 "sales_by_payment_method"]
DELIVERY_REPORTS = ["tasks_by_agent", "earnings_by_agent", "avg_rating_by_agent",
                    "distance_by_agent", "avg_distance_by_task_type", "agent_rating_ranked"]
SORTED = {"customers_by_market", "revenue_by_category", "merchant_earnings_ranked",
          "loyalty_distribution", "orders_by_status", "agent_rating_ranked",
          "sales_by_payment_method"}


def _input(spark, d, name):
    if name in CUSTOMER_REPORTS:
        return tables.customer_records(spark, d)
    if name in ORDER_REPORTS:
        return tables.order_lines(spark, d)
    return tables.delivery_tasks(spark, d)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name", CUSTOMER_REPORTS + ORDER_REPORTS + DELIVERY_REPORTS)
def test_report_matches_sql(spark, request, which, name):
    d = request.getfixturevalue(which)
    df = getattr(R, name)(_input(spark, d, name))
    sql = getattr(R, name.upper() + "_SQL")
    assert_same(df, duck(d), sql, ordered=name in SORTED)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_suite_matches_individual_reports(spark, request, which):
    d = request.getfixturevalue(which)
    res = report_suite(tables.customer_records(spark, d), tables.order_lines(spark, d),
                       tables.delivery_tasks(spark, d))
    assert res.failures == {}
    assert_same(res.rows, duck(d), REPORT_SUITE_SQL)
    assert sorted(r.report for r in res.rows.select("report").distinct().collect()) \
        == sorted(REPORT_NAMES)


def test_suite_scans_each_table_once(spark, sf001):
    res = report_suite(tables.customer_records(spark, sf001), tables.order_lines(spark, sf001),
                       tables.delivery_tasks(spark, sf001))
    res.rows.collect()
    plan = res.rows._jdf.queryExecution().executedPlan().toString()
    for t in ["customer_records", "order_lines", "delivery_tasks"]:
        assert plan.count(f"{t}.parquet") == 0


def test_suite_failing_report_is_isolated(spark, sf001):
    broken = tables.delivery_tasks(spark, sf001).drop("agent_name")
    res = report_suite(tables.customer_records(spark, sf001), tables.order_lines(spark, sf001),
                       broken)
    assert set(res.failures) == {"agent_rating_ranked"}
    assert res.rows.where("report = 'revenue_by_category'").count() > 0


def test_missing_columns_fail_only_the_reports_that_read_them(spark, sf0001):
    customers, orders, deliveries = (f(spark, sf0001) for f in (
        tables.customer_records, tables.order_lines, tables.delivery_tasks))
    whole = report_suite(customers, orders, deliveries).rows.collect()
    res = report_suite(customers.drop("is_blocked"), orders.drop("total_price"), deliveries)
    failed = {"blocked_customers", "revenue_by_category", "sales_by_payment_method"}
    assert set(res.failures) == failed
    by_text = lambda rows: sorted(map(str, rows))
    assert by_text(res.rows.collect()) == by_text(r for r in whole if r.report not in failed)


def test_small_edge_cases(spark):
    # made-up durations, customers and ratings for the edge cases
    rows = [("a", 80), ("a", 179), ("a", -80), ("a", None)]
    df = spark.createDataFrame(
        [(k, None if s is None else 1_000_000) for k, s in rows], "k string, base long")
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    orders = spark.createDataFrame(
        [(t0, None if s is None else t0 + dt.timedelta(seconds=s)) for _, s in rows],
        "order_time timestamp, delivery_time timestamp")
    got = R.avg_delivery_time(orders).collect()[0][0]
    assert abs(got - 2 / 3) < 1e-12
    assert df.count() == 4
    empty = spark.createDataFrame([], "is_blocked boolean")
    assert R.blocked_customers(empty).collect()[0][0] == 0
    tie = spark.createDataFrame([("Web",), ("Android",), (None,), (None,), ("Web",), ("Android",)],
                                "last_used_platform string")
    assert R.top_platform(tie).collect()[0][0] == "Android"
    ratings = spark.createDataFrame([("x", "Ann", 0), ("x", "Ann", 4), ("x", "Ann", None)],
                                    "agent_id string, agent_name string, rating int")
    assert R.avg_rating_by_agent(ratings).collect()[0][1] == 2.0
    assert R.agent_rating_ranked(ratings).collect()[0][1] == 4.0
