"""Plan checks: every job runs on JVM-side operators only, with no window over a whole table."""

import pytest

from mercato.plans import jobs

JOBS = [
    "report_suite", "revenue_by_category", "top_platform", "avg_delivery_time",
    "customer_lifetime_summary", "daily_revenue_by_market", "revenue_rollup_month_category_market",
    "top_merchants_per_market", "basket_size_distribution", "agent_scorecard",
    "payment_mix_by_market", "first_order_cohorts", "delivery_minutes_quantiles",
    "approx_distinct_customers_per_merchant", "frequent_skus", "task_status_by_market",
    "orphan_order_lines", "orphan_delivery_tasks", "order_amount_consistency",
    "duplicate_row_report", "customer_record_conflicts", "enrich_orders", "enrich_deliveries",
    "preview_enriched_orders", "rows_after_ledger_offset", "parse_order_exports",
    "parse_customer_exports", "repair_delivery_exports", "load_with_header_binding",
    "infer_export_schema", "late_order_lines", "detect_changed_files", "upsert_changed_orders",
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonMapInArrow")


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_and_no_global_window(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan
    for line in plan.splitlines():
        if "Window [" in line and "WindowGroupLimit" not in line:
            # a window must name its partition keys: "Window [...], [keys], [order]"
            assert "], []" not in line.split("windowspecdefinition", 1)[-1], line


def test_scans_prune_columns(spark, sf0001):
    plan = jobs.revenue_by_category(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<category_name:string,total_price:double>" in plan, scan


def test_filters_reach_the_scan(spark, sf0001):
    plan = jobs.cancellation_reasons_by_market(spark, sf0001)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,Cancelled)]" in plan
