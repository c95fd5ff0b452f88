"""Revenue, merchant, customer, loyalty and delivery analytics over the warehouse tables.

All are grouped aggregates that Spark computes with map-side partial
aggregation, so a hot key (a merchant with a tenth of all lines, a market with
half) is pre-aggregated on every partition before the shuffle. Distinct counts
are planned by Spark as a two-level aggregate keyed by (group, distinct value),
which also spreads hot groups. Shares are computed against small per-market
totals joined on market, never through a cross join.

Each query has a DuckDB statement beside it stating the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mercato.functions.money import money_sum
from mercato.functions.text import first_digit_run
from mercato.functions.time import utc_date, utc_hour, utc_month, utc_month_index

_UTC = "timezone('UTC', {c})"


def _count():
    return F.count(F.lit(1))


# Customers ------------------------------------------------------------------

def customer_lifetime_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per known customer id with orders, lines, spend and first/last order time."""
    ids = customers.select("customer_id").distinct()
    stats = (orders.where(F.col("customer_id").isNotNull())
             .groupBy("customer_id")
             .agg(F.countDistinct("order_id").alias("orders"), _count().alias("lines"),
                  F.sum("total_price").alias("total_spent"),
                  F.min("order_time").alias("first_order_time"),
                  F.max("order_time").alias("last_order_time")))
    return (ids.join(stats, "customer_id", "left")
            .select("customer_id", F.coalesce("orders", F.lit(0)).alias("orders"),
                    F.coalesce("lines", F.lit(0)).alias("lines"), "total_spent",
                    "first_order_time", "last_order_time"))


CUSTOMER_LIFETIME_SUMMARY_SQL = """
WITH ids AS (SELECT DISTINCT customer_id FROM customer_records),
s AS (SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS lines,
             sum(total_price) AS total_spent, min(order_time) AS first_order_time,
             max(order_time) AS last_order_time
      FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT ids.customer_id, coalesce(s.orders, 0) AS orders, coalesce(s.lines, 0) AS lines,
       s.total_spent, s.first_order_time, s.last_order_time
FROM ids LEFT JOIN s ON ids.customer_id = s.customer_id
"""


def spend_by_customer(orders: DataFrame) -> DataFrame:
    """Distinct orders and summed line amounts per customer id (null id included)."""
    return orders.groupBy("customer_id").agg(F.countDistinct("order_id").alias("orders"),
                                             F.sum("total_price").alias("total_spent"))


SPEND_BY_CUSTOMER_SQL = """
SELECT customer_id, count(DISTINCT order_id) AS orders, sum(total_price) AS total_spent
FROM order_lines GROUP BY customer_id
"""


def repeat_customer_rate_by_market(orders: DataFrame) -> DataFrame:
    """Per market: ordering customers and the share with two or more distinct orders."""
    per_customer = (orders.where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull())
                    .groupBy("market", "customer_id")
                    .agg(F.countDistinct("order_id").alias("n")))
    return (per_customer.groupBy("market")
            .agg(_count().alias("customers"),
                 F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_customers"))
            .withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers")))


REPEAT_CUSTOMER_RATE_BY_MARKET_SQL = """
WITH p AS (SELECT market, customer_id, count(DISTINCT order_id) AS n FROM order_lines
           WHERE customer_id IS NOT NULL AND order_id IS NOT NULL GROUP BY market, customer_id)
SELECT market, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       (count(*) FILTER (WHERE n >= 2))::DOUBLE / count(*) AS repeat_rate
FROM p GROUP BY market
"""


def first_order_cohorts(orders: DataFrame) -> DataFrame:
    """Active customers per (cohort month of first order, later activity month)."""
    active = (orders.where(F.col("customer_id").isNotNull() & F.col("order_time").isNotNull())
              .select("customer_id", utc_month_index("order_time").alias("m"))
              .distinct())
    # After the distinct a customer has at most one row per month, so this
    # window's partitions stay small however many lines a customer has.
    cohort = active.withColumn("c", F.min("m").over(Window.partitionBy("customer_id")))
    counts = cohort.groupBy("c", "m").agg(_count().alias("active_customers"))

    def month_text(idx):
        return F.format_string("%04d-%02d", F.floor(idx / 12).cast("int"),
                               (F.pmod(idx, F.lit(12)) + 1).cast("int"))

    return counts.select(month_text(F.col("c")).alias("cohort_month"),
                         month_text(F.col("m")).alias("activity_month"),
                         (F.col("m") - F.col("c")).cast("int").alias("months_since"),
                         "active_customers")


FIRST_ORDER_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT customer_id, strftime(timezone('UTC', order_time), '%Y-%m') AS m
           FROM order_lines WHERE customer_id IS NOT NULL AND order_time IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cm FROM a GROUP BY customer_id)
SELECT c.cm AS cohort_month, a.m AS activity_month,
       CAST((CAST(substr(a.m, 1, 4) AS INT) * 12 + CAST(substr(a.m, 6, 2) AS INT))
          - (CAST(substr(c.cm, 1, 4) AS INT) * 12 + CAST(substr(c.cm, 6, 2) AS INT)) AS INT)
         AS months_since,
       count(*) AS active_customers
FROM a JOIN c ON a.customer_id = c.customer_id GROUP BY c.cm, a.m
"""


def customer_balance_vs_spend(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers owing money (greatest balance above 0) with their spend and orders."""
    owed = (customers.groupBy("customer_id").agg(F.max("outstanding_amount").alias("owed"))
            .where(F.col("owed") > 0))
    spend = (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
             .agg(F.sum("total_price").alias("total_spent"),
                  F.countDistinct("order_id").alias("orders")))
    return (owed.join(spend, "customer_id", "left")
            .select("customer_id", "owed", "total_spent",
                    F.coalesce("orders", F.lit(0)).alias("orders")))


CUSTOMER_BALANCE_VS_SPEND_SQL = """
WITH o AS (SELECT customer_id, max(outstanding_amount) AS owed FROM customer_records
           GROUP BY customer_id HAVING max(outstanding_amount) > 0),
s AS (SELECT customer_id, sum(total_price) AS total_spent, count(DISTINCT order_id) AS orders
      FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT o.customer_id, o.owed, s.total_spent, coalesce(s.orders, 0) AS orders
FROM o LEFT JOIN s ON o.customer_id = s.customer_id
"""


def blocked_customer_exposure(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order market: blocked customers, their orders, lines and revenue."""
    blocked = customers.where(F.col("is_blocked")).select("customer_id").distinct()
    lines = orders.where(F.col("customer_id").isNotNull()).join(blocked, "customer_id", "left_semi")
    return lines.groupBy("market").agg(
        F.countDistinct("customer_id").alias("blocked_customers"),
        F.countDistinct("order_id").alias("orders"), _count().alias("lines"),
        F.sum("total_price").alias("revenue"))


BLOCKED_CUSTOMER_EXPOSURE_SQL = """
SELECT market, count(DISTINCT customer_id) AS blocked_customers, count(DISTINCT order_id) AS orders,
       count(*) AS lines, sum(total_price) AS revenue
FROM order_lines
WHERE customer_id IN (SELECT customer_id FROM customer_records WHERE is_blocked)
GROUP BY market
"""


# Revenue --------------------------------------------------------------------

def daily_revenue_by_market(orders: DataFrame) -> DataFrame:
    """Orders, lines and line revenue per UTC day of order time and market."""
    return (orders.where(F.col("order_time").isNotNull())
            .groupBy(utc_date("order_time").alias("order_date"), "market")
            .agg(F.countDistinct("order_id").alias("orders"), _count().alias("lines"),
                 F.sum("total_price").alias("revenue")))


DAILY_REVENUE_BY_MARKET_SQL = """
SELECT CAST(timezone('UTC', order_time) AS DATE) AS order_date, market,
       count(DISTINCT order_id) AS orders, count(*) AS lines, sum(total_price) AS revenue
FROM order_lines WHERE order_time IS NOT NULL GROUP BY 1, 2
"""


def revenue_rollup_month_category_market(orders: DataFrame) -> DataFrame:
    """Line revenue by (month, market, category) with rollup subtotals; level 0 to 3."""
    base = (orders.where(F.col("order_time").isNotNull())
            .select(utc_month("order_time").alias("month"), "market", "category_name",
                    "total_price"))
    return (base.rollup("month", "market", "category_name")
            .agg(F.grouping_id("month", "market", "category_name").alias("gid"),
                 _count().alias("lines"), F.sum("total_price").alias("revenue"))
            .select(F.bit_count("gid").cast("int").alias("level"), "month", "market",
                    "category_name", "lines", "revenue"))


REVENUE_ROLLUP_MONTH_CATEGORY_MARKET_SQL = """
SELECT CAST(bit_count(CAST(grouping(month, market, category_name) AS INTEGER)) AS INTEGER) AS level,
       month, market, category_name, count(*) AS lines, sum(total_price) AS revenue
FROM (SELECT strftime(timezone('UTC', order_time), '%Y-%m') AS month, market, category_name,
             total_price FROM order_lines WHERE order_time IS NOT NULL)
GROUP BY ROLLUP (month, market, category_name)
"""


def hourly_order_volume(orders: DataFrame) -> DataFrame:
    """Orders and lines per market and UTC hour of order time."""
    return (orders.where(F.col("order_time").isNotNull())
            .groupBy("market", utc_hour("order_time").alias("hour"))
            .agg(F.countDistinct("order_id").alias("orders"), _count().alias("lines")))


HOURLY_ORDER_VOLUME_SQL = """
SELECT market, CAST(hour(timezone('UTC', order_time)) AS INTEGER) AS hour,
       count(DISTINCT order_id) AS orders, count(*) AS lines
FROM order_lines WHERE order_time IS NOT NULL GROUP BY 1, 2
"""


def promo_code_usage(orders: DataFrame) -> DataFrame:
    """Distinct orders, lines and line revenue per promo code."""
    return (orders.where(F.col("promo_code").isNotNull()).groupBy("promo_code")
            .agg(F.countDistinct("order_id").alias("orders"), _count().alias("lines"),
                 F.sum("total_price").alias("revenue")))


PROMO_CODE_USAGE_SQL = """
SELECT promo_code, count(DISTINCT order_id) AS orders, count(*) AS lines,
       sum(total_price) AS revenue
FROM order_lines WHERE promo_code IS NOT NULL GROUP BY promo_code
"""


def cancellation_reasons_by_market(orders: DataFrame) -> DataFrame:
    """Cancelled orders and lines per market and reason (status exactly 'Cancelled')."""
    return (orders.where(F.col("order_status") == "Cancelled")
            .groupBy("market", "cancellation_reason")
            .agg(F.countDistinct("order_id").alias("orders"), _count().alias("lines")))


CANCELLATION_REASONS_BY_MARKET_SQL = """
SELECT market, cancellation_reason, count(DISTINCT order_id) AS orders, count(*) AS lines
FROM order_lines WHERE order_status = 'Cancelled' GROUP BY market, cancellation_reason
"""


def payment_mix_by_market(orders: DataFrame) -> DataFrame:
    """Distinct orders per (market, payment method) and their share of the market's orders."""
    pairs = (orders.where(F.col("order_id").isNotNull())
             .select("market", "payment_method", "order_id").distinct())
    per_method = pairs.groupBy("market", "payment_method").agg(_count().alias("orders"))
    per_market = pairs.groupBy("market").agg(F.countDistinct("order_id").alias("total"))
    return (per_method.join(per_market, "market")
            .select("market", "payment_method", "orders",
                    (F.col("orders") / F.col("total")).alias("share")))


PAYMENT_MIX_BY_MARKET_SQL = """
WITH p AS (SELECT market, payment_method, count(DISTINCT order_id) AS orders FROM order_lines
           WHERE order_id IS NOT NULL GROUP BY market, payment_method),
t AS (SELECT market, count(DISTINCT order_id) AS total FROM order_lines
      WHERE order_id IS NOT NULL GROUP BY market)
SELECT p.market, p.payment_method, p.orders, p.orders::DOUBLE / t.total AS share
FROM p JOIN t ON p.market = t.market
"""


def loyalty_redemption_by_market(orders: DataFrame) -> DataFrame:
    """Per market: orders, redeeming orders and redeemed/consumed points, each order once."""
    per_order = (orders.where(F.col("order_id").isNotNull())
                 .groupBy("market", "order_id")
                 .agg(F.max("redeemed_loyalty_points").alias("r"),
                      F.max("consumed_loyalty_points").alias("c")))
    return per_order.groupBy("market").agg(
        _count().alias("orders"), F.count(F.when(F.col("r") > 0, 1)).alias("redeeming_orders"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("redeemed_points"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("consumed_points"))


LOYALTY_REDEMPTION_BY_MARKET_SQL = """
WITH p AS (SELECT market, order_id, max(redeemed_loyalty_points) AS r,
                  max(consumed_loyalty_points) AS c
           FROM order_lines WHERE order_id IS NOT NULL GROUP BY market, order_id)
SELECT market, count(*) AS orders, count(*) FILTER (WHERE r > 0) AS redeeming_orders,
       CAST(coalesce(sum(r), 0) AS BIGINT) AS redeemed_points,
       CAST(coalesce(sum(c), 0) AS BIGINT) AS consumed_points
FROM p GROUP BY market
"""


def basket_size_distribution(orders: DataFrame) -> DataFrame:
    """Orders per number of distinct lines, and their share of all orders.

    Checkpoints the small per-size table (see ``mercato.session.shared_work_dir``).
    """
    from mercato.functions.rows import row_fingerprint

    lines = (orders.where(F.col("order_id").isNotNull())
             .select("order_id", row_fingerprint(orders).alias("fp")).distinct())
    per_order = lines.groupBy("order_id").agg(_count().alias("basket_lines"))
    # One row per basket size: checkpointed, its total is read back as a single number.
    sizes = per_order.groupBy("basket_lines").agg(_count().alias("orders"))
    sizes = sizes.checkpoint(eager=True)
    total = sizes.agg(F.sum("orders")).first()[0] or 0
    return sizes.withColumn("share", F.col("orders") / F.lit(total).cast("double"))


BASKET_SIZE_DISTRIBUTION_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_lines WHERE order_id IS NOT NULL),
b AS (SELECT order_id, count(*) AS basket_lines FROM d GROUP BY order_id)
SELECT basket_lines, count(*) AS orders, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM b GROUP BY basket_lines
"""


def delivery_minutes_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per market: count and approximate p50/p90/p99 of order-to-delivery minutes.

    One value per distinct (order_id, market, order_time, delivery_time). Spark's
    percentile_approx keeps a mergeable sketch per partition, with rank error at
    most n / accuracy, and returns observed values.
    """
    per_order = (orders.where(F.col("order_time").isNotNull() & F.col("delivery_time").isNotNull())
                 .select("order_id", "market", "order_time", "delivery_time").distinct()
                 .select("market", ((F.unix_micros("delivery_time") - F.unix_micros("order_time"))
                                    / 60_000_000.0).alias("minutes")))
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    return (per_order.groupBy("market").agg(_count().alias("n"), q.alias("q"))
            .select("market", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


# Merchants ------------------------------------------------------------------

def merchant_monthly_earnings(orders: DataFrame) -> DataFrame:
    """Lines, earnings and commission per merchant and UTC month."""
    return (orders.where(F.col("order_time").isNotNull())
            .groupBy("merchant_id", utc_month("order_time").alias("month"))
            .agg(_count().alias("lines"), F.sum("merchant_earning").alias("earnings"),
                 F.sum("commission_amount").alias("commission")))


MERCHANT_MONTHLY_EARNINGS_SQL = """
SELECT merchant_id, strftime(timezone('UTC', order_time), '%Y-%m') AS month, count(*) AS lines,
       sum(merchant_earning) AS earnings, sum(commission_amount) AS commission
FROM order_lines WHERE order_time IS NOT NULL GROUP BY 1, 2
"""


def top_merchants_per_market(orders: DataFrame, k: int = 10) -> DataFrame:
    """Merchants ranked by earnings in each market, rank at most k, ties sharing a rank.

    The rank filter lets Spark insert a per-partition group limit before the
    window's shuffle, so only candidate rows per market cross the network.
    """
    earnings = (orders.where(F.col("merchant_id").isNotNull())
                .groupBy("market", "merchant_id")
                .agg(money_sum("merchant_earning").alias("earnings"))
                .where(F.col("earnings").isNotNull()))
    w = Window.partitionBy("market").orderBy(F.col("earnings").desc())
    return (earnings.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)
            .select("market", "merchant_id", "earnings", F.col("rank").cast("int")))


TOP_MERCHANTS_PER_MARKET_SQL = """
SELECT market, merchant_id, earnings, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT market, merchant_id, earnings, rank() OVER (PARTITION BY market ORDER BY earnings DESC) AS rnk
  FROM (SELECT market, merchant_id, sum(merchant_earning) AS earnings FROM order_lines
        WHERE merchant_id IS NOT NULL GROUP BY market, merchant_id)
  WHERE earnings IS NOT NULL)
WHERE rnk <= 10
"""


def merchant_commission_due(orders: DataFrame) -> DataFrame:
    """Lines, commission and earnings per merchant and payout status."""
    return orders.groupBy("merchant_id", "commission_payout_status").agg(
        _count().alias("lines"), F.sum("commission_amount").alias("commission"),
        F.sum("merchant_earning").alias("earnings"))


MERCHANT_COMMISSION_DUE_SQL = """
SELECT merchant_id, commission_payout_status, count(*) AS lines,
       sum(commission_amount) AS commission, sum(merchant_earning) AS earnings
FROM order_lines GROUP BY merchant_id, commission_payout_status
"""


def merchant_rating_summary(orders: DataFrame) -> DataFrame:
    """Per merchant: rated orders (order rating above 0) and their mean rating.

    An order's rating is the greatest non-null ratings value over all its lines;
    it counts for every merchant with a line in the order.
    """
    keyed = orders.where(F.col("order_id").isNotNull())
    rating = keyed.groupBy("order_id").agg(F.max("ratings").alias("r")).where(F.col("r") > 0)
    merchants = keyed.where(F.col("merchant_id").isNotNull()) \
        .select("merchant_id", "order_id").distinct()
    return (merchants.join(rating, "order_id").groupBy("merchant_id")
            .agg(_count().alias("rated_orders"), F.avg("r").alias("avg_rating")))


MERCHANT_RATING_SUMMARY_SQL = """
WITH r AS (SELECT order_id, max(ratings) AS r FROM order_lines WHERE order_id IS NOT NULL
           GROUP BY order_id HAVING max(ratings) > 0),
m AS (SELECT DISTINCT merchant_id, order_id FROM order_lines
      WHERE merchant_id IS NOT NULL AND order_id IS NOT NULL)
SELECT m.merchant_id, count(*) AS rated_orders, avg(r.r)::DOUBLE AS avg_rating
FROM m JOIN r ON m.order_id = r.order_id GROUP BY m.merchant_id
"""


def approx_distinct_customers_per_merchant(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per merchant (relative error ~rsd)."""
    return (orders.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id")
            .agg(F.approx_count_distinct("customer_id", rsd).alias("customers")))


def frequent_skus(orders: DataFrame, support: float = 0.001) -> DataFrame:
    """SKUs on at least ``support`` of all order lines, with their line counts.

    Counts per SKU come from a map-side-combined aggregate (one row per SKU per
    partition crosses the shuffle); the threshold needs only the table's row
    count, a single number.
    """
    n = orders.count()
    return (orders.where(F.col("sku").isNotNull()).groupBy("sku").agg(_count().alias("lines"))
            .where(F.col("lines") >= F.lit(support * n)))


# Deliveries -----------------------------------------------------------------

def agent_scorecard(deliveries: DataFrame) -> DataFrame:
    """Per agent id: tasks, successful tasks, distinct orders, earnings, distance, positive rating."""
    number = first_digit_run("order_id")
    return (deliveries.where(F.col("agent_id").isNotNull()).groupBy("agent_id")
            .agg(_count().alias("tasks"),
                 F.count(F.when(F.col("task_status") == "Successful", 1)).alias("successful"),
                 F.countDistinct(F.when(number != "", number)).alias("orders"),
                 F.sum("earning").alias("earnings"), F.sum("distance_m").alias("distance"),
                 F.avg(F.when(F.col("rating") > 0, F.col("rating"))).alias("avg_rating")))


AGENT_SCORECARD_SQL = """
SELECT agent_id, count(*) AS tasks, count(*) FILTER (WHERE task_status = 'Successful') AS successful,
       count(DISTINCT nullif(regexp_extract(order_id, '[0-9]+', 0), '')) AS orders,
       sum(earning) AS earnings, sum(distance_m) AS distance,
       avg(CASE WHEN rating > 0 THEN rating END)::DOUBLE AS avg_rating
FROM delivery_tasks WHERE agent_id IS NOT NULL GROUP BY agent_id
"""


def agent_name_collisions(deliveries: DataFrame) -> DataFrame:
    """Agent names carried by two or more agent ids, with their task rows."""
    return (deliveries.where(F.col("agent_name").isNotNull() & F.col("agent_id").isNotNull())
            .groupBy("agent_name")
            .agg(F.countDistinct("agent_id").alias("agent_ids"), _count().alias("tasks"))
            .where(F.col("agent_ids") >= 2))


AGENT_NAME_COLLISIONS_SQL = """
SELECT agent_name, count(DISTINCT agent_id) AS agent_ids, count(*) AS tasks FROM delivery_tasks
WHERE agent_name IS NOT NULL AND agent_id IS NOT NULL GROUP BY agent_name
HAVING count(DISTINCT agent_id) >= 2
"""


def team_task_durations(deliveries: DataFrame) -> DataFrame:
    """Tasks, mean minutes and mean metres per market, team and task type."""
    return deliveries.groupBy("market", "team_name", "task_type").agg(
        _count().alias("tasks"), F.avg("total_time_taken_min").alias("avg_minutes"),
        F.avg("distance_m").alias("avg_distance"))


TEAM_TASK_DURATIONS_SQL = """
SELECT market, team_name, task_type, count(*) AS tasks, avg(total_time_taken_min) AS avg_minutes,
       avg(distance_m) AS avg_distance
FROM delivery_tasks GROUP BY market, team_name, task_type
"""


def task_status_by_market(deliveries: DataFrame) -> DataFrame:
    """Task rows per (market, status) and their share of the market's tasks."""
    per_status = deliveries.groupBy("market", "task_status").agg(_count().alias("tasks"))
    per_market = per_status.groupBy("market").agg(F.sum("tasks").alias("total"))
    return (per_status.join(per_market, "market")
            .select("market", "task_status", "tasks",
                    (F.col("tasks") / F.col("total")).alias("share")))


TASK_STATUS_BY_MARKET_SQL = """
SELECT market, task_status, count(*) AS tasks,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY market) AS share
FROM delivery_tasks GROUP BY market, task_status
"""


def task_density_grid(deliveries: DataFrame) -> DataFrame:
    """Task rows and earnings per market and 0.01-degree map cell."""
    located = deliveries.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                               & ~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
    return (located.groupBy("market",
                            F.floor(F.col("latitude") * 100).cast("int").alias("lat_cell"),
                            F.floor(F.col("longitude") * 100).cast("int").alias("lon_cell"))
            .agg(_count().alias("tasks"), F.sum("earning").alias("earnings")))


TASK_DENSITY_GRID_SQL = """
SELECT market, CAST(floor(latitude * 100) AS INTEGER) AS lat_cell,
       CAST(floor(longitude * 100) AS INTEGER) AS lon_cell, count(*) AS tasks,
       sum(earning) AS earnings
FROM delivery_tasks
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
GROUP BY 1, 2, 3
"""
