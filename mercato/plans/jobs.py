"""Runnable jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the warehouse tables and landing inputs as Parquet
(customer_records, order_lines, delivery_tasks, landing_lines, ingest_ledger,
file_snapshots). Jobs that write (ingestion, streaming, JDBC) write only under
the session's shared work folder, never into ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import changes as CH
from mercato.operators import cleaning as C
from mercato.operators import enrich as E
from mercato.operators import landing as L
from mercato.operators import overlaps as OV
from mercato.plans import analytics as A
from mercato.plans import customers as CU
from mercato.plans import delivery_times as DT
from mercato.plans import exports as X
from mercato.plans import ingest as I
from mercato.plans import operations as OP
from mercato.plans import products as PR
from mercato.plans import quality as Q
from mercato.plans import reports as R
from mercato.plans import sql as S
from mercato.plans import report_suite as RS
from mercato.schemas import (
    CUSTOMER_SCHEMA, DELIVERY_FIELDS, ENRICHED_DELIVERY_SCHEMA, ENRICHED_ORDER_SCHEMA,
)
from mercato.session import new_run_dir
from mercato.sources import catalog as CT
from mercato.sources import jdbc as J
from mercato.sources import tables as T
from mercato.sources.warehouse import Warehouse
from mercato.streaming import continuous as CI
from mercato.streaming import revenue as SR


def _c(spark, d):
    return T.customer_records(spark, d)


def _o(spark, d):
    return T.order_lines(spark, d)


def _d(spark, d):
    return T.delivery_tasks(spark, d)


# Reports ---------------------------------------------------------------------

def outstanding_by_market(spark: SparkSession, d: str) -> DataFrame:
    return R.outstanding_by_market(_c(spark, d))


def blocked_customers(spark: SparkSession, d: str) -> DataFrame:
    return R.blocked_customers(_c(spark, d))


def top_platform(spark: SparkSession, d: str) -> DataFrame:
    return R.top_platform(_c(spark, d))


def orders_by_customer(spark: SparkSession, d: str) -> DataFrame:
    return R.orders_by_customer(_o(spark, d))


def earnings_by_merchant(spark: SparkSession, d: str) -> DataFrame:
    return R.earnings_by_merchant(_o(spark, d))


def avg_delivery_time(spark: SparkSession, d: str) -> DataFrame:
    return R.avg_delivery_time(_o(spark, d))


def tasks_by_agent(spark: SparkSession, d: str) -> DataFrame:
    return R.tasks_by_agent(_d(spark, d))


def earnings_by_agent(spark: SparkSession, d: str) -> DataFrame:
    return R.earnings_by_agent(_d(spark, d))


def avg_rating_by_agent(spark: SparkSession, d: str) -> DataFrame:
    return R.avg_rating_by_agent(_d(spark, d))


def distance_by_agent(spark: SparkSession, d: str) -> DataFrame:
    return R.distance_by_agent(_d(spark, d))


def customers_by_market(spark: SparkSession, d: str) -> DataFrame:
    return R.customers_by_market(_c(spark, d))


def revenue_by_category(spark: SparkSession, d: str) -> DataFrame:
    return R.revenue_by_category(_o(spark, d))


def avg_distance_by_task_type(spark: SparkSession, d: str) -> DataFrame:
    return R.avg_distance_by_task_type(_d(spark, d))


def merchant_earnings_ranked(spark: SparkSession, d: str) -> DataFrame:
    return R.merchant_earnings_ranked(_o(spark, d))


def loyalty_distribution(spark: SparkSession, d: str) -> DataFrame:
    return R.loyalty_distribution(_c(spark, d))


def orders_by_status(spark: SparkSession, d: str) -> DataFrame:
    return R.orders_by_status(_o(spark, d))


def agent_rating_ranked(spark: SparkSession, d: str) -> DataFrame:
    return R.agent_rating_ranked(_d(spark, d))


def sales_by_payment_method(spark: SparkSession, d: str) -> DataFrame:
    return R.sales_by_payment_method(_o(spark, d))


def report_suite(spark: SparkSession, d: str) -> DataFrame:
    """All reports in one long table; each report's row count or failure is
    written beside the run as a small status table."""
    res = RS.report_suite(_c(spark, d), _o(spark, d), _d(spark, d))
    rows = res.rows.checkpoint(eager=True)  # used twice: status and result
    RS.suite_status(rows, res.failures).coalesce(1).write.mode("errorifexists").parquet(
        new_run_dir(spark, "report-suite-status"))
    return rows


# Analytics -------------------------------------------------------------------

def customer_lifetime_summary(spark: SparkSession, d: str) -> DataFrame:
    return A.customer_lifetime_summary(_c(spark, d), _o(spark, d))


def daily_revenue_by_market(spark: SparkSession, d: str) -> DataFrame:
    return A.daily_revenue_by_market(_o(spark, d))


def revenue_rollup_month_category_market(spark: SparkSession, d: str) -> DataFrame:
    return A.revenue_rollup_month_category_market(_o(spark, d))


def merchant_monthly_earnings(spark: SparkSession, d: str) -> DataFrame:
    return A.merchant_monthly_earnings(_o(spark, d))


def top_merchants_per_market(spark: SparkSession, d: str) -> DataFrame:
    return A.top_merchants_per_market(_o(spark, d))


def basket_size_distribution(spark: SparkSession, d: str) -> DataFrame:
    return A.basket_size_distribution(_o(spark, d))


def agent_scorecard(spark: SparkSession, d: str) -> DataFrame:
    return A.agent_scorecard(_d(spark, d))


def agent_name_collisions(spark: SparkSession, d: str) -> DataFrame:
    return A.agent_name_collisions(_d(spark, d))


def blocked_customer_exposure(spark: SparkSession, d: str) -> DataFrame:
    return A.blocked_customer_exposure(_c(spark, d), _o(spark, d))


def promo_code_usage(spark: SparkSession, d: str) -> DataFrame:
    return A.promo_code_usage(_o(spark, d))


def cancellation_reasons_by_market(spark: SparkSession, d: str) -> DataFrame:
    return A.cancellation_reasons_by_market(_o(spark, d))


def payment_mix_by_market(spark: SparkSession, d: str) -> DataFrame:
    return A.payment_mix_by_market(_o(spark, d))


def repeat_customer_rate_by_market(spark: SparkSession, d: str) -> DataFrame:
    return A.repeat_customer_rate_by_market(_o(spark, d))


def first_order_cohorts(spark: SparkSession, d: str) -> DataFrame:
    return A.first_order_cohorts(_o(spark, d))


def merchant_commission_due(spark: SparkSession, d: str) -> DataFrame:
    return A.merchant_commission_due(_o(spark, d))


def loyalty_redemption_by_market(spark: SparkSession, d: str) -> DataFrame:
    return A.loyalty_redemption_by_market(_o(spark, d))


def hourly_order_volume(spark: SparkSession, d: str) -> DataFrame:
    return A.hourly_order_volume(_o(spark, d))


def delivery_minutes_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return A.delivery_minutes_quantiles(_o(spark, d))


def approx_distinct_customers_per_merchant(spark: SparkSession, d: str) -> DataFrame:
    return A.approx_distinct_customers_per_merchant(_o(spark, d))


def frequent_skus(spark: SparkSession, d: str) -> DataFrame:
    return A.frequent_skus(_o(spark, d))


def team_task_durations(spark: SparkSession, d: str) -> DataFrame:
    return A.team_task_durations(_d(spark, d))


def merchant_rating_summary(spark: SparkSession, d: str) -> DataFrame:
    return A.merchant_rating_summary(_o(spark, d))


def customer_balance_vs_spend(spark: SparkSession, d: str) -> DataFrame:
    return A.customer_balance_vs_spend(_c(spark, d), _o(spark, d))


def task_status_by_market(spark: SparkSession, d: str) -> DataFrame:
    return A.task_status_by_market(_d(spark, d))


def task_density_grid(spark: SparkSession, d: str) -> DataFrame:
    return A.task_density_grid(_d(spark, d))


def spend_by_customer(spark: SparkSession, d: str) -> DataFrame:
    return A.spend_by_customer(_o(spark, d))


# Quality ---------------------------------------------------------------------

def orphan_order_lines(spark: SparkSession, d: str) -> DataFrame:
    return Q.orphan_order_lines(_o(spark, d), _c(spark, d))


def orphan_delivery_tasks(spark: SparkSession, d: str) -> DataFrame:
    return Q.orphan_delivery_tasks(_d(spark, d), _o(spark, d))


def order_amount_consistency(spark: SparkSession, d: str) -> DataFrame:
    return Q.order_amount_consistency(_o(spark, d))


def duplicate_row_report(spark: SparkSession, d: str) -> DataFrame:
    return Q.duplicate_row_report(_c(spark, d), _o(spark, d), _d(spark, d))


def customer_record_conflicts(spark: SparkSession, d: str) -> DataFrame:
    return Q.customer_record_conflicts(_c(spark, d))


def validate_required_customer_fields(spark: SparkSession, d: str) -> DataFrame:
    """Rows breaking the required-field rule; the validated customer table, with those
    rows kept out, is written beside the run."""
    valid, invalid = Q.split_valid_customers(_c(spark, d))
    valid.write.mode("errorifexists").parquet(new_run_dir(spark, "validated-customers"))
    return invalid


# Cleaning and enrichment -------------------------------------------------------

def clean_delivery_order_ids(spark: SparkSession, d: str) -> DataFrame:
    return C.clean_delivery_order_ids(_d(spark, d))


def enrich_orders(spark: SparkSession, d: str) -> DataFrame:
    return E.enrich_orders(_o(spark, d), _c(spark, d))


def enrich_deliveries(spark: SparkSession, d: str) -> DataFrame:
    return E.enrich_deliveries(_d(spark, d), _o(spark, d), _c(spark, d))


def preview_enriched_orders(spark: SparkSession, d: str) -> DataFrame:
    return E.enriched_order_preview(_o(spark, d), _c(spark, d))


# Landing exports -----------------------------------------------------------------

def _lines(spark, d):
    return T.landing_lines(spark, d)


def discover_landing_files(spark: SparkSession, d: str) -> DataFrame:
    return L.discover_landing_files(_lines(spark, d))


def landing_file_row_counts(spark: SparkSession, d: str) -> DataFrame:
    return L.landing_file_row_counts(_lines(spark, d))


def rows_after_ledger_offset(spark: SparkSession, d: str) -> DataFrame:
    return L.rows_after_ledger_offset(_lines(spark, d), T.ingest_ledger(spark, d))


def normalize_export_headers(spark: SparkSession, d: str) -> DataFrame:
    return L.normalize_export_headers(_lines(spark, d))


def shrunk_or_vanished_files(spark: SparkSession, d: str) -> DataFrame:
    return L.shrunk_or_vanished_files(T.ingest_ledger(spark, d), _lines(spark, d))


def parse_order_exports(spark: SparkSession, d: str) -> DataFrame:
    return X.parse_order_exports(_lines(spark, d))


def parse_customer_exports(spark: SparkSession, d: str) -> DataFrame:
    return X.parse_customer_exports(_lines(spark, d))


def repair_delivery_exports(spark: SparkSession, d: str) -> DataFrame:
    """Repaired delivery rows; also written as CSV files with a header each under the
    work folder, never into the landing folder."""
    out = new_run_dir(spark, "repaired-deliveries")
    repaired = X.repair_delivery_exports(_lines(spark, d))
    repaired.write.mode("errorifexists").parquet(out + "/rows")
    rows = spark.read.parquet(out + "/rows")
    header = ",".join(raw for raw, _, _ in DELIVERY_FIELDS)
    # Each line is written as it is: one column, no quoting, and a separator that no line holds.
    rows.select(F.col("repaired").alias(header)).write.mode("errorifexists").csv(
        out + "/csv", header=True, sep="\u0001", quote="\u0000", escapeQuotes=False, emptyValue="",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return rows


def quarantine_bad_delivery_lines(spark: SparkSession, d: str) -> DataFrame:
    """Rejected delivery lines, kept as a table of their own under the work folder."""
    out = new_run_dir(spark, "delivery-quarantine")
    X.quarantine_bad_delivery_lines(_lines(spark, d)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def late_order_lines(spark: SparkSession, d: str) -> DataFrame:
    return X.late_order_lines(_lines(spark, d))


def load_with_header_binding(spark: SparkSession, d: str) -> DataFrame:
    return X.load_with_header_binding(_lines(spark, d))


def infer_export_schema(spark: SparkSession, d: str) -> DataFrame:
    return X.infer_export_schema(_lines(spark, d))


# Ingestion -------------------------------------------------------------------------
# Each run loads into a fresh warehouse folder under the shared work folder,
# starting from the tables and ledger in ``d``; ``d`` itself is only read.

def _warehouse(spark, d):
    return Warehouse(spark, new_run_dir(spark, "warehouse"), base_dir=d)


def _write_status(spark, wh, res):
    res.status.coalesce(1).write.mode("errorifexists").parquet(f"{wh.root}/runs/version={res.version}")


def ingest_customer_files(spark: SparkSession, d: str) -> DataFrame:
    wh = _warehouse(spark, d)
    res = I.run_ingest(wh, _lines(spark, d), entities=("customers",))
    _write_status(spark, wh, res)
    return res.rows("customer_records").select(*CUSTOMER_SCHEMA.fieldNames())


def ingest_order_files(spark: SparkSession, d: str) -> DataFrame:
    wh = _warehouse(spark, d)
    res = I.run_ingest(wh, _lines(spark, d), entities=("customers", "orders"))
    _write_status(spark, wh, res)
    return res.rows("order_lines").select(*ENRICHED_ORDER_SCHEMA.fieldNames())


def ingest_delivery_files(spark: SparkSession, d: str) -> DataFrame:
    wh = _warehouse(spark, d)
    res = I.run_ingest(wh, _lines(spark, d))
    _write_status(spark, wh, res)
    return res.rows("delivery_tasks").select(*ENRICHED_DELIVERY_SCHEMA.fieldNames())


def run_full_ingest(spark: SparkSession, d: str) -> DataFrame:
    wh = _warehouse(spark, d)
    res = I.run_ingest(wh, _lines(spark, d))
    return res.status


def ledger_after_run(spark: SparkSession, d: str) -> DataFrame:
    wh = _warehouse(spark, d)
    return I.run_ingest(wh, _lines(spark, d)).ledger


def resume_after_failure(spark: SparkSession, d: str) -> DataFrame:
    return I.resume_after_failure(_warehouse(spark, d), _lines(spark, d))


def reset_entity_ledger(spark: SparkSession, d: str, entity: str = "orders") -> DataFrame:
    return I.reset_entity(_warehouse(spark, d), entity)


def upsert_changed_orders(spark: SparkSession, d: str) -> DataFrame:
    return I.upsert_orders(_warehouse(spark, d), _lines(spark, d))


# Streaming -------------------------------------------------------------------------

def continuous_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Stream the landing lines table through continuous ingestion until drained."""
    wh = _warehouse(spark, d)
    stream = CI.landing_table_stream(spark, T.table_path(d, "landing_lines"))
    return CI.run_continuous_ingest(wh, stream, f"{wh.root}/checkpoints/continuous_ingest")


def streaming_revenue_by_category(spark: SparkSession, d: str) -> DataFrame:
    """Stream the landing lines table through the running revenue totals until drained."""
    run = new_run_dir(spark, "streaming-revenue")
    stream = CI.landing_table_stream(spark, T.table_path(d, "landing_lines"))
    query = SR.start_streaming_revenue(stream, T.ingest_ledger(spark, d), f"{run}/checkpoint",
                                       f"{run}/totals", trigger={"availableNow": True})
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return SR.read_latest_totals(spark, f"{run}/totals")


# Sources, SQL and change detection -------------------------------------------------

def warehouse_jdbc_round_trip(spark: SparkSession, d: str) -> DataFrame:
    """Append the customer table to a new JDBC table, then read it back in parallel ranges.

    Runs against an in-memory Derby database inside this JVM, so it needs no
    server; point ``url`` at a real database with the same helpers in production.
    """
    import uuid

    url = J.embedded_derby_url("mercato_" + uuid.uuid4().hex[:10])
    table = "CUSTOMER_RECORDS"
    J.append_with_key(_c(spark, d), url, table, J.DERBY_PROPERTIES)
    return J.read_parallel(spark, url, table, num_partitions=4, properties=J.DERBY_PROPERTIES)


def ad_hoc_sql(spark: SparkSession, d: str, sql: str = S.AD_HOC_SQL) -> DataFrame:
    return S.run_sql(spark, sql, _c(spark, d), _o(spark, d), _d(spark, d))


def detect_changed_files(spark: SparkSession, d: str) -> DataFrame:
    return CH.detect_changed_files(T.file_snapshots(spark, d))


# History, overlaps, products, predictions and the catalog ---------------------------

def customer_history(spark: SparkSession, d: str) -> DataFrame:
    return CU.customer_history(T.all_landing_lines(spark, d))


def overlapping_exports(spark: SparkSession, d: str) -> DataFrame:
    return OV.overlapping_exports(T.all_landing_lines(spark, d))


def products_bought_together(spark: SparkSession, d: str) -> DataFrame:
    return PR.products_bought_together(_o(spark, d))


def predict_delivery_minutes(spark: SparkSession, d: str) -> DataFrame:
    return DT.predict_delivery_minutes(_o(spark, d), new_run_dir(spark, "delivery-minutes-model"))


def manage_warehouse_tables(spark: SparkSession, d: str) -> DataFrame:
    return CT.recreate_warehouse(spark, "warehouse", _c(spark, d), _o(spark, d), _d(spark, d))


# Customer value and daily operations -------------------------------------------------

def customer_value_scores(spark: SparkSession, d: str) -> DataFrame:
    return CU.customer_value_scores(_o(spark, d))


def peak_open_orders(spark: SparkSession, d: str) -> DataFrame:
    return OP.peak_open_orders(_o(spark, d))


def order_delivery_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    return OP.order_delivery_reconciliation(_o(spark, d), _d(spark, d))
