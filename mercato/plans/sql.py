"""Running a caller's SQL text against the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_views(customers: DataFrame, orders: DataFrame, deliveries: DataFrame) -> None:
    """Expose the three tables to Spark SQL as customer_records, order_lines, delivery_tasks."""
    customers.createOrReplaceTempView("customer_records")
    orders.createOrReplaceTempView("order_lines")
    deliveries.createOrReplaceTempView("delivery_tasks")


def run_sql(spark: SparkSession, sql: str, customers: DataFrame, orders: DataFrame,
            deliveries: DataFrame) -> DataFrame:
    """Rows of ``sql`` over the three tables; Catalyst plans it like any DataFrame query."""
    register_views(customers, orders, deliveries)
    return spark.sql(sql)


# An example question answered with SQL text: line revenue per market and order status.
AD_HOC_SQL = """
SELECT market, order_status, count(*) AS lines, sum(total_price) AS revenue
FROM order_lines
GROUP BY market, order_status
"""
