"""Data-quality checks: orphans, amount consistency, duplicates, conflicts and required fields."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.rows import row_fingerprint
from mercato.functions.text import first_digit_run
from mercato.schemas import REQUIRED_CUSTOMER_FIELDS


def _count():
    return F.count(F.lit(1))


def orphan_order_lines(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per market: order lines whose customer id is null or unknown to the customer table."""
    ids = customers.select("customer_id").distinct()
    unknown = orders.where(F.col("customer_id").isNotNull()).join(ids, "customer_id", "left_anti")
    orphans = orders.where(F.col("customer_id").isNull()).unionByName(unknown)
    return orphans.groupBy("market").agg(
        _count().alias("lines"), F.count(F.when(F.col("customer_id").isNull(), 1))
        .alias("null_id_lines"), F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("unknown_ids"))


ORPHAN_ORDER_LINES_SQL = """
SELECT market, count(*) AS lines, count(*) FILTER (WHERE customer_id IS NULL) AS null_id_lines,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS unknown_ids
FROM order_lines o
WHERE customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM customer_records c WHERE c.customer_id = o.customer_id)
GROUP BY market
"""


def orphan_delivery_tasks(deliveries: DataFrame, orders: DataFrame) -> DataFrame:
    """Delivery tasks with no order number, or one that matches no order line."""
    tasks = deliveries.select("task_id", F.col("order_id").alias("order_id_raw"),
                              first_digit_run("order_id").alias("order_id"))
    no_id = tasks.where(F.col("order_id").isNull() | (F.col("order_id") == "")) \
        .select("task_id", "order_id_raw", F.lit("no_order_id").alias("reason"))
    known = orders.select("order_id").distinct()
    unknown = (tasks.where(F.col("order_id") != "").join(known, "order_id", "left_anti")
               .select("task_id", "order_id_raw", F.lit("unknown_order").alias("reason")))
    return no_id.unionByName(unknown)


ORPHAN_DELIVERY_TASKS_SQL = """
WITH t AS (SELECT task_id, order_id AS order_id_raw, regexp_extract(order_id, '[0-9]+', 0) AS n
           FROM delivery_tasks)
SELECT task_id, order_id_raw,
       CASE WHEN n IS NULL OR n = '' THEN 'no_order_id' ELSE 'unknown_order' END AS reason
FROM t
WHERE n IS NULL OR n = '' OR n NOT IN (SELECT order_id FROM order_lines WHERE order_id IS NOT NULL)
"""


def order_amount_consistency(orders: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Orders whose stored sub_total disagrees with their line amounts, with the issue found.

    Exact repeated rows count once: rows are deduplicated per order by a whole-row
    fingerprint, so only (order_id, fingerprint, amounts) cross the shuffle.
    """
    rows = (orders.where(F.col("order_id").isNotNull())
            .select("order_id", row_fingerprint(orders).alias("fp"), "total_price", "sub_total")
            .groupBy("order_id", "fp")
            .agg(F.first("total_price").alias("total_price"),
                 F.first("sub_total").alias("sub_total")))
    per_order = rows.groupBy("order_id").agg(
        _count().alias("lines"),
        F.count(F.when(F.col("total_price").isNull(), 1)).alias("null_amounts"),
        F.countDistinct("sub_total").alias("sub_totals"),
        F.min("sub_total").alias("one_sub_total"),
        F.sum("total_price").alias("line_total"))
    line_total = F.col("line_total")
    issue = (F.when(F.col("null_amounts") > 0, "missing_line_amount")
             .when(F.col("sub_totals") == 0, "missing_sub_total")
             .when(F.col("sub_totals") > 1, "conflicting_sub_total")
             .when(F.abs(F.col("one_sub_total") - line_total) > tolerance, "mismatch"))
    return (per_order.select(
        "order_id", "lines",
        F.when(F.col("sub_totals") == 1, F.col("one_sub_total")).alias("sub_total"),
        line_total.alias("line_total"), issue.alias("issue"))
        .where(F.col("issue").isNotNull()))


ORDER_AMOUNT_CONSISTENCY_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_lines WHERE order_id IS NOT NULL),
p AS (SELECT order_id, count(*) AS lines,
             count(*) FILTER (WHERE total_price IS NULL) AS null_amounts,
             count(DISTINCT sub_total) AS sub_totals, min(sub_total) AS one_sub_total,
             sum(total_price) AS line_total
      FROM d GROUP BY order_id),
i AS (SELECT *, CASE WHEN null_amounts > 0 THEN 'missing_line_amount'
                     WHEN sub_totals = 0 THEN 'missing_sub_total'
                     WHEN sub_totals > 1 THEN 'conflicting_sub_total'
                     WHEN abs(one_sub_total - line_total) > 0.005 THEN 'mismatch' END AS issue
      FROM p)
SELECT order_id, lines, CASE WHEN sub_totals = 1 THEN one_sub_total END AS sub_total,
       line_total, issue
FROM i WHERE issue IS NOT NULL
"""


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Per market: total rows, distinct rows and repeated rows of one table."""
    per_row = (df.select("market", row_fingerprint(df).alias("fp"))
               .groupBy("market", "fp").agg(_count().alias("n")))
    return (per_row.groupBy("market")
            .agg(F.sum("n").alias("total_rows"), _count().alias("distinct_rows"))
            .select(F.lit(table_name).alias("table_name"), "market", "total_rows",
                    "distinct_rows",
                    (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows")))


def duplicate_row_report(customers: DataFrame, orders: DataFrame,
                         deliveries: DataFrame) -> DataFrame:
    """Exact duplicate rows per warehouse table and market."""
    return reduce(DataFrame.unionByName, [
        duplicate_rows(customers, "customer_records"), duplicate_rows(orders, "order_lines"),
        duplicate_rows(deliveries, "delivery_tasks")])


DUPLICATE_ROW_REPORT_SQL = """
SELECT 'customer_records' AS table_name, t.market, t.total_rows, d.distinct_rows,
       t.total_rows - d.distinct_rows AS repeated_rows
FROM (SELECT market, count(*) AS total_rows FROM customer_records GROUP BY market) t
JOIN (SELECT market, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM customer_records) GROUP BY market) d
  ON t.market = d.market
UNION ALL
SELECT 'order_lines' AS table_name, t.market, t.total_rows, d.distinct_rows,
       t.total_rows - d.distinct_rows AS repeated_rows
FROM (SELECT market, count(*) AS total_rows FROM order_lines GROUP BY market) t
JOIN (SELECT market, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM order_lines) GROUP BY market) d
  ON t.market = d.market
UNION ALL
SELECT 'delivery_tasks' AS table_name, t.market, t.total_rows, d.distinct_rows,
       t.total_rows - d.distinct_rows AS repeated_rows
FROM (SELECT market, count(*) AS total_rows FROM delivery_tasks GROUP BY market) t
JOIN (SELECT market, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM delivery_tasks) GROUP BY market) d
  ON t.market = d.market
"""


def customer_record_conflicts(customers: DataFrame) -> DataFrame:
    """Customer ids with two or more different records, and the columns that disagree."""
    cols = customers.columns
    records = customers.distinct()
    aggs = [_count().alias("versions"), F.countDistinct("market").alias("markets")]
    for c in cols:
        differs = ((F.min(c) != F.max(c))
                   | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))))
        aggs.append(F.coalesce(differs, F.lit(False)).alias(f"_d_{c}"))
    per_id = records.groupBy("customer_id").agg(*aggs).where(F.col("versions") >= 2)
    differing = F.concat_ws(",", *[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in cols])
    return per_id.select("customer_id", "versions", "markets", differing.alias("differing"))


def validate_required_customer_fields(customers: DataFrame) -> DataFrame:
    """Customer rows with a null in a required column, naming those columns in declared order."""
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c))
                                 for c in REQUIRED_CUSTOMER_FIELDS])
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED_CUSTOMER_FIELDS])
    return customers.where(any_null).select("customer_id", "market", missing.alias("missing"))


def split_valid_customers(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with every required field present, rows breaking the rule)."""
    complete = reduce(lambda a, b: a & b,
                      [F.col(c).isNotNull() for c in REQUIRED_CUSTOMER_FIELDS])
    return customers.where(complete), validate_required_customer_fields(customers)


VALIDATE_REQUIRED_CUSTOMER_FIELDS_SQL = """
SELECT customer_id, market, concat_ws(',',
  CASE WHEN customer_id IS NULL THEN 'customer_id' END,
  CASE WHEN last_used_platform IS NULL THEN 'last_used_platform' END,
  CASE WHEN is_blocked IS NULL THEN 'is_blocked' END,
  CASE WHEN created_at IS NULL THEN 'created_at' END,
  CASE WHEN language IS NULL THEN 'language' END,
  CASE WHEN outstanding_amount IS NULL THEN 'outstanding_amount' END,
  CASE WHEN loyalty_points IS NULL THEN 'loyalty_points' END) AS missing
FROM customer_records
WHERE customer_id IS NULL OR last_used_platform IS NULL OR is_blocked IS NULL
   OR created_at IS NULL OR language IS NULL OR outstanding_amount IS NULL
   OR loyalty_points IS NULL
"""

CUSTOMER_RECORD_CONFLICTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM customer_records),
g AS (SELECT customer_id, count(*) AS versions, count(DISTINCT market) AS markets,
  count(DISTINCT last_used_platform) + max(CASE WHEN last_used_platform IS NULL THEN 1 ELSE 0 END) > 1 AS d1,
  count(DISTINCT is_blocked) + max(CASE WHEN is_blocked IS NULL THEN 1 ELSE 0 END) > 1 AS d2,
  count(DISTINCT created_at) + max(CASE WHEN created_at IS NULL THEN 1 ELSE 0 END) > 1 AS d3,
  count(DISTINCT language) + max(CASE WHEN language IS NULL THEN 1 ELSE 0 END) > 1 AS d4,
  count(DISTINCT outstanding_amount) + max(CASE WHEN outstanding_amount IS NULL THEN 1 ELSE 0 END) > 1 AS d5,
  count(DISTINCT loyalty_points) + max(CASE WHEN loyalty_points IS NULL THEN 1 ELSE 0 END) > 1 AS d6,
  count(DISTINCT number_of_employees) + max(CASE WHEN number_of_employees IS NULL THEN 1 ELSE 0 END) > 1 AS d7,
  count(DISTINCT market) > 1 AS d8
  FROM r GROUP BY customer_id HAVING count(*) >= 2)
SELECT customer_id, versions, markets, concat_ws(',',
  CASE WHEN d1 THEN 'last_used_platform' END, CASE WHEN d2 THEN 'is_blocked' END,
  CASE WHEN d3 THEN 'created_at' END, CASE WHEN d4 THEN 'language' END,
  CASE WHEN d5 THEN 'outstanding_amount' END, CASE WHEN d6 THEN 'loyalty_points' END,
  CASE WHEN d7 THEN 'number_of_employees' END, CASE WHEN d8 THEN 'market' END) AS differing
FROM g
"""
