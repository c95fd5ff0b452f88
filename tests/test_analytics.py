import pytest

from mercato.operators import cleaning as C
from mercato.operators import enrich as E
from mercato.plans import analytics as A
from mercato.plans import quality as Q
from mercato.sources import tables
from tests.oracle import assert_same, duck

# (function, inputs, SQL, ordered)
CASES = {
    "customer_lifetime_summary": (A.customer_lifetime_summary, "co", A.CUSTOMER_LIFETIME_SUMMARY_SQL),
    "daily_revenue_by_market": (A.daily_revenue_by_market, "o", A.DAILY_REVENUE_BY_MARKET_SQL),
    "revenue_rollup_month_category_market": (A.revenue_rollup_month_category_market, "o",
                                             A.REVENUE_ROLLUP_MONTH_CATEGORY_MARKET_SQL),
    "merchant_monthly_earnings": (A.merchant_monthly_earnings, "o", A.MERCHANT_MONTHLY_EARNINGS_SQL),
    "top_merchants_per_market": (A.top_merchants_per_market, "o", A.TOP_MERCHANTS_PER_MARKET_SQL),
    "basket_size_distribution": (A.basket_size_distribution, "o", A.BASKET_SIZE_DISTRIBUTION_SQL),
    "agent_scorecard": (A.agent_scorecard, "d", A.AGENT_SCORECARD_SQL),
    "agent_name_collisions": (A.agent_name_collisions, "d", A.AGENT_NAME_COLLISIONS_SQL),
    "blocked_customer_exposure": (A.blocked_customer_exposure, "co", A.BLOCKED_CUSTOMER_EXPOSURE_SQL),
    "promo_code_usage": (A.promo_code_usage, "o", A.PROMO_CODE_USAGE_SQL),
    "cancellation_reasons_by_market": (A.cancellation_reasons_by_market, "o",
                                       A.CANCELLATION_REASONS_BY_MARKET_SQL),
    "payment_mix_by_market": (A.payment_mix_by_market, "o", A.PAYMENT_MIX_BY_MARKET_SQL),
    "repeat_customer_rate_by_market": (A.repeat_customer_rate_by_market, "o",
                                       A.REPEAT_CUSTOMER_RATE_BY_MARKET_SQL),
    "first_order_cohorts": (A.first_order_cohorts, "o", A.FIRST_ORDER_COHORTS_SQL),
    "merchant_commission_due": (A.merchant_commission_due, "o", A.MERCHANT_COMMISSION_DUE_SQL),
    "loyalty_redemption_by_market": (A.loyalty_redemption_by_market, "o",
                                     A.LOYALTY_REDEMPTION_BY_MARKET_SQL),
    "hourly_order_volume": (A.hourly_order_volume, "o", A.HOURLY_ORDER_VOLUME_SQL),
    "team_task_durations": (A.team_task_durations, "d", A.TEAM_TASK_DURATIONS_SQL),
    "merchant_rating_summary": (A.merchant_rating_summary, "o", A.MERCHANT_RATING_SUMMARY_SQL),
    "customer_balance_vs_spend": (A.customer_balance_vs_spend, "co", A.CUSTOMER_BALANCE_VS_SPEND_SQL),
    "task_status_by_market": (A.task_status_by_market, "d", A.TASK_STATUS_BY_MARKET_SQL),
    "task_density_grid": (A.task_density_grid, "d", A.TASK_DENSITY_GRID_SQL),
    "spend_by_customer": (A.spend_by_customer, "o", A.SPEND_BY_CUSTOMER_SQL),
    "orphan_order_lines": (Q.orphan_order_lines, "oc", Q.ORPHAN_ORDER_LINES_SQL),
    "orphan_delivery_tasks": (Q.orphan_delivery_tasks, "do", Q.ORPHAN_DELIVERY_TASKS_SQL),
    "order_amount_consistency": (Q.order_amount_consistency, "o", Q.ORDER_AMOUNT_CONSISTENCY_SQL),
    "duplicate_row_report": (Q.duplicate_row_report, "cod", Q.DUPLICATE_ROW_REPORT_SQL),
    "customer_record_conflicts": (Q.customer_record_conflicts, "c", Q.CUSTOMER_RECORD_CONFLICTS_SQL),
    "validate_required_customer_fields": (Q.validate_required_customer_fields, "c",
                                          Q.VALIDATE_REQUIRED_CUSTOMER_FIELDS_SQL),
    "clean_delivery_order_ids": (C.clean_delivery_order_ids, "d", C.CLEAN_DELIVERY_ORDER_IDS_SQL),
    "enrich_orders": (E.enrich_orders, "oc", E.ENRICH_ORDERS_SQL),
    "enrich_deliveries": (E.enrich_deliveries, "doc", E.ENRICH_DELIVERIES_SQL),
    "preview_enriched_orders": (E.enriched_order_preview, "oc", E.PREVIEW_ENRICHED_ORDERS_SQL),
}


def inputs(spark, d, letters):
    m = {"c": tables.customer_records, "o": tables.order_lines, "d": tables.delivery_tasks}
    return [m[x](spark, d) for x in letters]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, request, which, name):
    d = request.getfixturevalue(which)
    fn, letters, sql = CASES[name]
    assert_same(fn(*inputs(spark, d, letters)), duck(d), sql,
                ordered=name == "preview_enriched_orders")


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_delivery_minutes_quantiles_within_error(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r.market: r for r in A.delivery_minutes_quantiles(tables.order_lines(spark, d)).collect()}
    con = duck(d)
    vals = con.execute("""
        SELECT market, (epoch_us(delivery_time) - epoch_us(order_time)) / 60000000.0 AS m
        FROM (SELECT DISTINCT order_id, market, order_time, delivery_time FROM order_lines
              WHERE order_time IS NOT NULL AND delivery_time IS NOT NULL)""").fetchall()
    by_market = {}
    for m, v in vals:
        by_market.setdefault(m, []).append(v)
    assert set(got) == set(by_market)
    for m, vs in by_market.items():
        n = len(vs)
        assert got[m].n == n
        for q, v in ((0.5, got[m].p50), (0.9, got[m].p90), (0.99, got[m].p99)):
            assert sum(x <= v + 1e-9 for x in vs) >= (q - 0.01) * n
            assert sum(x >= v - 1e-9 for x in vs) >= (1 - q - 0.01) * n
            assert min(vs) - 1e-9 <= v <= max(vs) + 1e-9


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_approx_distinct_customers_within_error(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r.merchant_id: r.customers for r in
           A.approx_distinct_customers_per_merchant(tables.order_lines(spark, d)).collect()}
    exact = dict(duck(d).execute(
        "SELECT merchant_id, count(DISTINCT customer_id) FROM order_lines "
        "WHERE merchant_id IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    good = sum(abs(got[k] - v) <= max(0.05 * v, 2) for k, v in exact.items())
    assert good >= 0.95 * len(exact)
    assert all(abs(got[k] - v) <= max(0.15 * v, 2) for k, v in exact.items())


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_frequent_skus_bounds(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r.sku: r.lines for r in A.frequent_skus(tables.order_lines(spark, d)).collect()}
    con = duck(d)
    n = con.execute("SELECT count(*) FROM order_lines").fetchone()[0]
    exact = dict(con.execute("SELECT sku, count(*) FROM order_lines WHERE sku IS NOT NULL "
                             "GROUP BY sku").fetchall())
    for sku, c in exact.items():
        if c >= 0.001 * n:
            assert sku in got
        if c < 0.0005 * n:
            assert sku not in got
    for sku, c in got.items():
        assert exact[sku] - 0.0005 * n <= c <= exact[sku]


def test_enrich_edge_cases(spark):
    # made-up orders, customers and delivery references for the test
    orders = spark.createDataFrame(
        [("1", "c1"), ("1", "c1"), ("2", None), ("3", "nobody"), ("4", "both")],
        "order_id string, customer_id string")
    customers = spark.createDataFrame(
        [("c1", "2024", "iOS", 10, False, 1), ("both", "2023", "Web", 5, True, 1),
         ("both", "2022", "Android", 7, False, 2)],
        "customer_id string, created_at string, last_used_platform string, loyalty_points int, "
        "is_blocked boolean, market int")
    out = E.enrich_orders(orders, customers)
    assert out.count() == 6
    assert out.where("order_id = '2'").first().created_at is None
    deliveries = spark.createDataFrame(
        [("t1", "ORD-1-0"), ("t2", "#4"), ("t3", None), ("t4", "-"), ("t5", " 3 "), ("t1", "ORD-1-0")],
        "task_id string, order_id string")
    got = {(r.task_id, r.order_id): r for r in
           E.enrich_deliveries(deliveries, orders, customers).collect()}
    assert E.enrich_deliveries(deliveries, orders, customers).count() == 6
    assert got[("t1", "1")].last_used_platform == "iOS"
    assert got[("t2", "4")].created_at == "2022"  # least candidate set wins
    assert got[("t3", None)].created_at is None
    assert got[("t4", "")].created_at is None
    assert got[("t5", "3")].created_at is None  # unknown customer gives the all-null set


def test_duplicate_fingerprint_separates_null_positions(spark):
    # made-up rows whose nulls sit in different columns
    df = spark.createDataFrame([("a", None, 1), (None, "a", 1), ("a", None, 1), ("x", "y", 1),
                                ("x", "y", 1)], "p string, q string, market int")
    r = Q.duplicate_rows(df, "t").collect()[0]
    assert (r.total_rows, r.distinct_rows, r.repeated_rows) == (5, 3, 2)
    df2 = spark.createDataFrame([(0.0, 1), (-0.0, 1)], "v double, market int")
    assert Q.duplicate_rows(df2, "t").collect()[0].distinct_rows == 1


def test_equal_earnings_share_a_rank_in_any_row_order(spark):
    rows = [(1, m, e) for m, amounts in (("a", (0.1, 0.2, 0.3)), ("b", (0.3, 0.2, 0.1))) for e in amounts]
    orders = spark.createDataFrame(rows, "market int, merchant_id string, merchant_earning double").coalesce(1)
    ranked = A.top_merchants_per_market(orders).collect()
    assert [(r["rank"], r.earnings) for r in ranked] == [(1, 0.6), (1, 0.6)]
