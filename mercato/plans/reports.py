"""The eighteen warehouse reports.

Each report is a grouped aggregate over one warehouse table, with at most one
key. Rows are counted as stored: repeated rows and every line of an order count.
Text keys group exactly (case, spaces and accents matter) and a null key forms
its own group. Sorted reports order by the metric descending, ties by key
ascending with nulls last.

Every report has a DuckDB statement beside it stating the same result over the
tables registered as views under their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.money import money_sum


def _by_metric(df: DataFrame, metric: str, key: str) -> DataFrame:
    return df.orderBy(F.col(metric).desc_nulls_last(), F.col(key).asc_nulls_last())


def whole_minutes(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from start to end, truncated toward zero (-80 s gives -1)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    micros = F.unix_micros(e) - F.unix_micros(s)
    return F.when(micros >= 0, F.floor(micros / 60_000_000)).otherwise(-F.floor(-micros / 60_000_000))


# customer_records reports ---------------------------------------------------

def outstanding_by_market(customers: DataFrame) -> DataFrame:
    """Total amount owed per market; negative balances included."""
    return customers.groupBy("market").agg(F.sum("outstanding_amount").alias("total_outstanding"))


OUTSTANDING_BY_MARKET_SQL = """
SELECT market, sum(outstanding_amount) AS total_outstanding
FROM customer_records GROUP BY market
"""


def blocked_customers(customers: DataFrame) -> DataFrame:
    """Number of rows flagged as blocked; always one row (0 for an empty table)."""
    return customers.agg(F.count(F.when(F.col("is_blocked"), 1)).alias("blocked_customers"))


BLOCKED_CUSTOMERS_SQL = """
SELECT count(*) FILTER (WHERE is_blocked) AS blocked_customers FROM customer_records
"""


def top_platform(customers: DataFrame) -> DataFrame:
    """The most used last platform with its row count; ties go to the least text, null last."""
    counts = customers.groupBy("last_used_platform").agg(F.count(F.lit(1)).alias("count"))
    return _by_metric(counts, "count", "last_used_platform").limit(1)


TOP_PLATFORM_SQL = """
SELECT last_used_platform, count(*) AS count FROM customer_records
GROUP BY last_used_platform ORDER BY count DESC, last_used_platform ASC NULLS LAST LIMIT 1
"""


def customers_by_market(customers: DataFrame) -> DataFrame:
    """Customer rows per market, largest first."""
    counts = customers.groupBy("market").agg(F.count(F.lit(1)).alias("total_customers"))
    return _by_metric(counts, "total_customers", "market")


CUSTOMERS_BY_MARKET_SQL = """
SELECT market, count(*) AS total_customers FROM customer_records
GROUP BY market ORDER BY total_customers DESC, market ASC NULLS LAST
"""


def loyalty_distribution(customers: DataFrame) -> DataFrame:
    """Rows at each positive loyalty balance, most common first."""
    counts = (customers.where(F.col("loyalty_points") > 0)
              .groupBy("loyalty_points").agg(F.count(F.lit(1)).alias("loyal_customers")))
    return _by_metric(counts, "loyal_customers", "loyalty_points")


LOYALTY_DISTRIBUTION_SQL = """
SELECT loyalty_points, count(*) AS loyal_customers FROM customer_records
WHERE loyalty_points > 0 GROUP BY loyalty_points
ORDER BY loyal_customers DESC, loyalty_points ASC NULLS LAST
"""


# order_lines reports --------------------------------------------------------

def orders_by_customer(orders: DataFrame) -> DataFrame:
    """Order line rows per customer id (rows, not distinct orders)."""
    return orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_orders"))


ORDERS_BY_CUSTOMER_SQL = """
SELECT customer_id, count(*) AS total_orders FROM order_lines GROUP BY customer_id
"""


def earnings_by_merchant(orders: DataFrame) -> DataFrame:
    """Merchant earnings per merchant over all lines, any status."""
    return orders.groupBy("merchant_id").agg(F.sum("merchant_earning").alias("total_earning"))


EARNINGS_BY_MERCHANT_SQL = """
SELECT merchant_id, sum(merchant_earning) AS total_earning FROM order_lines GROUP BY merchant_id
"""


def avg_delivery_time(orders: DataFrame) -> DataFrame:
    """Mean whole minutes from order to delivery over line rows with both times; one row."""
    return orders.agg(F.avg(whole_minutes("order_time", "delivery_time")).alias("avg_delivery_time"))


AVG_DELIVERY_TIME_SQL = """
SELECT avg(date_sub('minute', order_time, delivery_time))::DOUBLE AS avg_delivery_time
FROM order_lines
"""


def revenue_by_category(orders: DataFrame) -> DataFrame:
    """Line revenue (total_price) per category, any status, largest first."""
    sums = orders.groupBy("category_name").agg(money_sum("total_price").alias("total_revenue"))
    return _by_metric(sums, "total_revenue", "category_name")


REVENUE_BY_CATEGORY_SQL = """
SELECT category_name, sum(total_price) AS total_revenue FROM order_lines
GROUP BY category_name ORDER BY total_revenue DESC NULLS LAST, category_name ASC NULLS LAST
"""


def merchant_earnings_ranked(orders: DataFrame) -> DataFrame:
    """Merchants by total earnings, highest first."""
    sums = orders.groupBy("merchant_id").agg(money_sum("merchant_earning").alias("total_earnings"))
    return _by_metric(sums, "total_earnings", "merchant_id")


MERCHANT_EARNINGS_RANKED_SQL = """
SELECT merchant_id, sum(merchant_earning) AS total_earnings FROM order_lines
GROUP BY merchant_id ORDER BY total_earnings DESC NULLS LAST, merchant_id ASC NULLS LAST
"""


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Order line rows per status, most common first."""
    counts = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))
    return _by_metric(counts, "order_count", "order_status")


ORDERS_BY_STATUS_SQL = """
SELECT order_status, count(*) AS order_count FROM order_lines
GROUP BY order_status ORDER BY order_count DESC, order_status ASC NULLS LAST
"""


def sales_by_payment_method(orders: DataFrame) -> DataFrame:
    """Line sales per payment method, largest first."""
    sums = orders.groupBy("payment_method").agg(money_sum("total_price").alias("total_sales"))
    return _by_metric(sums, "total_sales", "payment_method")


SALES_BY_PAYMENT_METHOD_SQL = """
SELECT payment_method, sum(total_price) AS total_sales FROM order_lines
GROUP BY payment_method ORDER BY total_sales DESC NULLS LAST, payment_method ASC NULLS LAST
"""


# delivery_tasks reports -----------------------------------------------------

def tasks_by_agent(deliveries: DataFrame) -> DataFrame:
    """Delivery task rows per agent id."""
    return deliveries.groupBy("agent_id").agg(F.count(F.lit(1)).alias("total_tasks"))


TASKS_BY_AGENT_SQL = """
SELECT agent_id, count(*) AS total_tasks FROM delivery_tasks GROUP BY agent_id
"""


def earnings_by_agent(deliveries: DataFrame) -> DataFrame:
    """Delivery earnings per agent id, any task status."""
    return deliveries.groupBy("agent_id").agg(F.sum("earning").alias("total_earning"))


EARNINGS_BY_AGENT_SQL = """
SELECT agent_id, sum(earning) AS total_earning FROM delivery_tasks GROUP BY agent_id
"""


def avg_rating_by_agent(deliveries: DataFrame) -> DataFrame:
    """Mean rating per agent id; zero ratings count, null ratings are skipped."""
    return deliveries.groupBy("agent_id").agg(F.avg("rating").alias("avg_rating"))


AVG_RATING_BY_AGENT_SQL = """
SELECT agent_id, avg(rating)::DOUBLE AS avg_rating FROM delivery_tasks GROUP BY agent_id
"""


def distance_by_agent(deliveries: DataFrame) -> DataFrame:
    """Metres covered per agent id."""
    return deliveries.groupBy("agent_id").agg(F.sum("distance_m").alias("total_distance"))


DISTANCE_BY_AGENT_SQL = """
SELECT agent_id, sum(distance_m) AS total_distance FROM delivery_tasks GROUP BY agent_id
"""


def avg_distance_by_task_type(deliveries: DataFrame) -> DataFrame:
    """Mean metres per task type; 'Delivery' and 'delivery' stay apart."""
    return deliveries.groupBy("task_type").agg(F.avg("distance_m").alias("avg_distance"))


AVG_DISTANCE_BY_TASK_TYPE_SQL = """
SELECT task_type, avg(distance_m) AS avg_distance FROM delivery_tasks GROUP BY task_type
"""


def agent_rating_ranked(deliveries: DataFrame) -> DataFrame:
    """Mean positive rating per agent name (namesakes merge), best first."""
    means = (deliveries.where(F.col("rating") > 0)
             .groupBy("agent_name").agg(F.avg("rating").alias("avg_rating")))
    return _by_metric(means, "avg_rating", "agent_name")


AGENT_RATING_RANKED_SQL = """
SELECT agent_name, avg(rating)::DOUBLE AS avg_rating FROM delivery_tasks
WHERE rating > 0 GROUP BY agent_name ORDER BY avg_rating DESC, agent_name ASC NULLS LAST
"""
