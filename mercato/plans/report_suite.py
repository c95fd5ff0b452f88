"""All eighteen reports in one job, as one long table (report, group_key, value).

Each input table is scanned once: one GROUPING SETS aggregate per table
computes every report's groups together (Spark expands each row once per
set before the partial, map-side aggregation, so a single shuffle carries
all reports of that table). Each aggregate, one row per group, is
checkpointed to the shared checkpoint folder, and the reports are cut out
of it. A report that lacks a column or whose plan cannot be built is recorded
as failed and adds no rows; the others still run, also those on its table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.plans import reports as R
from mercato.schemas import CUSTOMER_SCHEMA, DELIVERY_SCHEMA, ORDER_SCHEMA
from mercato.session import shared_work_dir

REPORT_NAMES = [
    "outstanding_by_market", "blocked_customers", "top_platform", "orders_by_customer",
    "earnings_by_merchant", "avg_delivery_time", "tasks_by_agent", "earnings_by_agent",
    "avg_rating_by_agent", "distance_by_agent", "customers_by_market", "revenue_by_category",
    "avg_distance_by_task_type", "merchant_earnings_ranked", "loyalty_distribution",
    "orders_by_status", "agent_rating_ranked", "sales_by_payment_method",
]


#: The columns that each report reads.
READS = {
    "outstanding_by_market": ["market", "outstanding_amount"],
    "blocked_customers": ["is_blocked"],
    "top_platform": ["last_used_platform"],
    "customers_by_market": ["market"],
    "loyalty_distribution": ["loyalty_points"],
    "orders_by_customer": ["customer_id"],
    "earnings_by_merchant": ["merchant_id", "merchant_earning"],
    "avg_delivery_time": ["order_time", "delivery_time"],
    "revenue_by_category": ["category_name", "total_price"],
    "merchant_earnings_ranked": ["merchant_id", "merchant_earning"],
    "orders_by_status": ["order_status"],
    "sales_by_payment_method": ["payment_method", "total_price"],
    "tasks_by_agent": ["agent_id"],
    "earnings_by_agent": ["agent_id", "earning"],
    "avg_rating_by_agent": ["agent_id", "rating"],
    "distance_by_agent": ["agent_id", "distance_m"],
    "avg_distance_by_task_type": ["task_type", "distance_m"],
    "agent_rating_ranked": ["agent_name", "rating"],
}

ON_CUSTOMERS = {"outstanding_by_market", "blocked_customers", "top_platform", "customers_by_market", "loyalty_distribution"}
ON_DELIVERIES = {"tasks_by_agent", "earnings_by_agent", "avg_rating_by_agent", "distance_by_agent",
                 "avg_distance_by_task_type", "agent_rating_ranked"}
TABLE_OF_REPORT = {name: "customers" if name in ON_CUSTOMERS else "deliveries" if name in ON_DELIVERIES else "orders"
                   for name in REPORT_NAMES}


@dataclass
class SuiteResult:
    rows: DataFrame
    failures: dict[str, str] = field(default_factory=dict)


def _grouping_sets(df: DataFrame, keys: list[str], sets: list[list[str]], aggs: list[Column]):
    """GROUPING SETS aggregate with a 'gid' column; returns (aggregate, gid of each set)."""
    n = len(keys)

    def gid_of(s):
        return sum(1 << (n - 1 - i) for i, k in enumerate(keys) if k not in s)

    agg = df.groupingSets(sets, *keys).agg(F.grouping_id(*keys).alias("gid"), *aggs)
    return agg, {tuple(s): gid_of(s) for s in sets}


def _rows(name: str, df: DataFrame, key: Column | None, value: Column) -> DataFrame:
    key_text = F.lit(None).cast("string") if key is None else key.cast("string")
    return df.select(F.lit(name).alias("report"), key_text.alias("group_key"),
                     value.cast("double").alias("value"))


def _filled(table: DataFrame, schema: T.StructType, missing: set[str]) -> DataFrame:
    """The table with nulls for declared columns that it lacks, whose names are added to ``missing``."""
    lacking = [f for f in schema.fields if f.name not in table.columns]
    missing.update(f.name for f in lacking)
    return table.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in lacking))


def report_suite(customers: DataFrame, orders: DataFrame, deliveries: DataFrame) -> SuiteResult:
    """Long table of every report's rows, tagged with the report's name.

    Checkpoints the per-table aggregates (see ``mercato.session.shared_work_dir``).
    """
    shared_work_dir(customers.sparkSession)
    branches: dict[str, callable] = {}
    lacks: dict[str, set[str]] = {"customers": set(), "orders": set(), "deliveries": set()}
    customers = _filled(customers, CUSTOMER_SCHEMA, lacks["customers"])
    orders = _filled(orders, ORDER_SCHEMA, lacks["orders"])
    deliveries = _filled(deliveries, DELIVERY_SCHEMA, lacks["deliveries"])

    # customer_records: one scan for five reports.
    def cust():
        return _grouping_sets(
            customers.select("market", "last_used_platform", "loyalty_points",
                             "outstanding_amount", "is_blocked"),
            ["market", "last_used_platform", "loyalty_points"],
            [["market"], ["last_used_platform"], ["loyalty_points"], []],
            [F.sum("outstanding_amount").alias("outstanding"), F.count(F.lit(1)).alias("n"),
             F.count(F.when(F.col("is_blocked"), 1)).alias("blocked")])

    def orders_agg():
        return _grouping_sets(
            orders.select("customer_id", "merchant_id", "category_name", "order_status",
                          "payment_method", "merchant_earning", "total_price",
                          R.whole_minutes("order_time", "delivery_time").alias("minutes")),
            ["customer_id", "merchant_id", "category_name", "order_status", "payment_method"],
            [["customer_id"], ["merchant_id"], ["category_name"], ["order_status"],
             ["payment_method"], []],
            [F.count(F.lit(1)).alias("n"), F.sum("merchant_earning").alias("earning"),
             F.sum("total_price").alias("price"), F.avg("minutes").alias("minutes")])

    def deliveries_agg():
        return _grouping_sets(
            deliveries.select("agent_id", "task_type", "agent_name", "earning", "rating",
                              "distance_m"),
            ["agent_id", "task_type", "agent_name"],
            [["agent_id"], ["task_type"], ["agent_name"]],
            [F.count(F.lit(1)).alias("n"), F.sum("earning").alias("earning"),
             F.avg("rating").alias("rating"), F.sum("distance_m").alias("distance"),
             F.avg("distance_m").alias("avg_distance"),
             F.avg(F.when(F.col("rating") > 0, F.col("rating"))).alias("positive_rating")])

    cache: dict[str, tuple] = {}

    def get(name, builder):
        # The aggregate is checkpointed to the shared checkpoint folder, so every
        # report of the table reads that small result instead of rescanning (the
        # checkpoint's write job reuses the aggregate's shuffle, not the scan).
        if name not in cache:
            try:
                agg, gids = builder()
                cache[name] = (agg.checkpoint(eager=True), gids)
            except Exception as exc:
                cache[name] = exc
        if isinstance(cache[name], Exception):
            raise cache[name]
        return cache[name]

    def c(s):
        agg, gids = get("c", cust)
        return agg.where(F.col("gid") == gids[tuple(s)])

    def o(s):
        agg, gids = get("o", orders_agg)
        return agg.where(F.col("gid") == gids[tuple(s)])

    def d(s):
        agg, gids = get("d", deliveries_agg)
        return agg.where(F.col("gid") == gids[tuple(s)])

    branches["outstanding_by_market"] = lambda: _rows(
        "outstanding_by_market", c(["market"]), F.col("market"), F.col("outstanding"))
    branches["blocked_customers"] = lambda: _rows(
        "blocked_customers", c([]).agg(F.coalesce(F.sum("blocked"), F.lit(0)).alias("v")),
        None, F.col("v"))
    branches["top_platform"] = lambda: _rows(
        "top_platform",
        c(["last_used_platform"]).orderBy(F.col("n").desc(),
                                          F.col("last_used_platform").asc_nulls_last()).limit(1),
        F.col("last_used_platform"), F.col("n"))
    branches["orders_by_customer"] = lambda: _rows(
        "orders_by_customer", o(["customer_id"]), F.col("customer_id"), F.col("n"))
    branches["earnings_by_merchant"] = lambda: _rows(
        "earnings_by_merchant", o(["merchant_id"]), F.col("merchant_id"), F.col("earning"))
    branches["avg_delivery_time"] = lambda: _rows(
        "avg_delivery_time", o([]).agg(F.max("minutes").alias("v")), None, F.col("v"))
    branches["tasks_by_agent"] = lambda: _rows(
        "tasks_by_agent", d(["agent_id"]), F.col("agent_id"), F.col("n"))
    branches["earnings_by_agent"] = lambda: _rows(
        "earnings_by_agent", d(["agent_id"]), F.col("agent_id"), F.col("earning"))
    branches["avg_rating_by_agent"] = lambda: _rows(
        "avg_rating_by_agent", d(["agent_id"]), F.col("agent_id"), F.col("rating"))
    branches["distance_by_agent"] = lambda: _rows(
        "distance_by_agent", d(["agent_id"]), F.col("agent_id"), F.col("distance"))
    branches["customers_by_market"] = lambda: _rows(
        "customers_by_market", c(["market"]), F.col("market"), F.col("n"))
    branches["revenue_by_category"] = lambda: _rows(
        "revenue_by_category", o(["category_name"]), F.col("category_name"), F.col("price"))
    branches["avg_distance_by_task_type"] = lambda: _rows(
        "avg_distance_by_task_type", d(["task_type"]), F.col("task_type"), F.col("avg_distance"))
    branches["merchant_earnings_ranked"] = lambda: _rows(
        "merchant_earnings_ranked", o(["merchant_id"]), F.col("merchant_id"), F.col("earning"))
    branches["loyalty_distribution"] = lambda: _rows(
        "loyalty_distribution", c(["loyalty_points"]).where(F.col("loyalty_points") > 0),
        F.col("loyalty_points"), F.col("n"))
    branches["orders_by_status"] = lambda: _rows(
        "orders_by_status", o(["order_status"]), F.col("order_status"), F.col("n"))
    branches["agent_rating_ranked"] = lambda: _rows(
        "agent_rating_ranked", d(["agent_name"]).where(F.col("positive_rating").isNotNull()),
        F.col("agent_name"), F.col("positive_rating"))
    branches["sales_by_payment_method"] = lambda: _rows(
        "sales_by_payment_method", o(["payment_method"]), F.col("payment_method"), F.col("price"))

    parts, failures = [], {}
    for name in REPORT_NAMES:
        absent = [column for column in READS[name] if column in lacks[TABLE_OF_REPORT[name]]]
        if absent:
            failures[name] = f"missing columns: {', '.join(absent)}"
            continue
        try:
            part = branches[name]()
            part.schema  # resolve the plan now so a broken report fails here, alone
            parts.append(part)
        except Exception as exc:  # a failing report must not stop the others
            failures[name] = f"{type(exc).__name__}: {exc}"
    if not parts:
        raise RuntimeError(f"every report failed: {failures}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return SuiteResult(out, failures)


def suite_status(result: DataFrame, failures: dict[str, str]) -> DataFrame:
    """One row per report: its row count in the suite, or its failure message."""
    spark = result.sparkSession
    counts = result.groupBy("report").agg(F.count(F.lit(1)).alias("rows"))
    names = spark.createDataFrame([(n, failures.get(n)) for n in REPORT_NAMES],
                                  "report string, error string")
    return (names.join(counts, "report", "left")
            .select("report", F.when(F.col("error").isNull(), F.coalesce("rows", F.lit(0)))
                    .alias("rows"), "error"))


def _suite_sql() -> str:
    parts = []
    specs = [
        ("outstanding_by_market", "market", "total_outstanding", R.OUTSTANDING_BY_MARKET_SQL),
        ("blocked_customers", None, "blocked_customers", R.BLOCKED_CUSTOMERS_SQL),
        ("top_platform", "last_used_platform", "count", R.TOP_PLATFORM_SQL),
        ("orders_by_customer", "customer_id", "total_orders", R.ORDERS_BY_CUSTOMER_SQL),
        ("earnings_by_merchant", "merchant_id", "total_earning", R.EARNINGS_BY_MERCHANT_SQL),
        ("avg_delivery_time", None, "avg_delivery_time", R.AVG_DELIVERY_TIME_SQL),
        ("tasks_by_agent", "agent_id", "total_tasks", R.TASKS_BY_AGENT_SQL),
        ("earnings_by_agent", "agent_id", "total_earning", R.EARNINGS_BY_AGENT_SQL),
        ("avg_rating_by_agent", "agent_id", "avg_rating", R.AVG_RATING_BY_AGENT_SQL),
        ("distance_by_agent", "agent_id", "total_distance", R.DISTANCE_BY_AGENT_SQL),
        ("customers_by_market", "market", "total_customers", R.CUSTOMERS_BY_MARKET_SQL),
        ("revenue_by_category", "category_name", "total_revenue", R.REVENUE_BY_CATEGORY_SQL),
        ("avg_distance_by_task_type", "task_type", "avg_distance", R.AVG_DISTANCE_BY_TASK_TYPE_SQL),
        ("merchant_earnings_ranked", "merchant_id", "total_earnings",
         R.MERCHANT_EARNINGS_RANKED_SQL),
        ("loyalty_distribution", "loyalty_points", "loyal_customers", R.LOYALTY_DISTRIBUTION_SQL),
        ("orders_by_status", "order_status", "order_count", R.ORDERS_BY_STATUS_SQL),
        ("agent_rating_ranked", "agent_name", "avg_rating", R.AGENT_RATING_RANKED_SQL),
        ("sales_by_payment_method", "payment_method", "total_sales", R.SALES_BY_PAYMENT_METHOD_SQL),
    ]
    for name, key, metric, sql in specs:
        key_sql = "CAST(NULL AS VARCHAR)" if key is None else f"CAST({key} AS VARCHAR)"
        parts.append(f"SELECT '{name}' AS report, {key_sql} AS group_key, "
                     f"CAST({metric} AS DOUBLE) AS value FROM ({sql.strip()}) AS {name}_rows")
    return "\nUNION ALL\n".join(parts)


# Every report's rows as (report, group_key, value), in DuckDB SQL.
REPORT_SUITE_SQL = _suite_sql()
