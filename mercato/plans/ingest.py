"""Incremental ingestion from the landing folder into the warehouse.

One run takes a view of the landing folder (its lines), the published ledger
and the warehouse tables, and loads, in this order:

1. customers: records past each file's offset;
2. orders: lines past the offset, matched to customers (stored ones plus this
   run's) on customer_id;
3. deliveries: comma-split lines repaired, lines with the wrong field count
   quarantined, order ids reduced to their number and given their order's least
   customer attribute set.

Every entity loads from CSV and from JSON exports (``mercato.operators.entities``).

A file's status is 'no_market' without a standalone number in its name,
'shrunk' when it holds fewer data rows than its ledger offset, 'unchanged'
when equal, else 'loaded'. Tables are written first and the ledger is
published last as one new version (``mercato.sources.warehouse``), so a stop
at any point followed by a rerun gives exactly the rows of one run; a rerun
right after a run loads nothing. The landing folder is only read.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.time import utc_text
from mercato.operators.enrich import enrich_deliveries, enrich_orders
from mercato.operators.entities import FORMATS, parse_entity_lines
from mercato.operators.landing import data_lines, file_stats
from mercato.operators.parse import parse_order_lines
from mercato.operators.repair import quarantine_delivery_lines
from mercato.schemas import CUSTOMER_ATTRIBUTES, CUSTOMER_FIELDS, ENTITIES, names
from mercato.session import materialize
from mercato.sources.warehouse import Warehouse

ENTITY_TABLE = {"customers": "customer_records", "orders": "order_lines",
                "deliveries": "delivery_tasks"}
KEEP = ("file_name", "line_no", "market")


class StopAfterTableWrites(RuntimeError):
    """Raised by a run asked to stop after its table writes, before publishing the ledger."""


@dataclass
class IngestResult:
    version: int
    status: DataFrame
    ledger: DataFrame
    appended: dict[str, DataFrame] = field(default_factory=dict)
    failures: dict[str, str] = field(default_factory=dict)

    def rows(self, table: str) -> DataFrame:
        """The rows that this run added to a table; raises with the causes if its load failed."""
        if table not in self.appended:
            raise RuntimeError(f"nothing was loaded into {table}: {self.failures or 'not among the loaded entities'}")
        return self.appended[table]


def plan_files(stats: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per data file: entity, market, ledger offset, data rows and status."""
    led = ledger.select("file_name", F.col("last_data_processed").alias("_led"))
    off = F.coalesce(F.col("_led"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("market").isNull(), "no_market")
              .when(F.col("data_rows") < off, "shrunk")
              .when(F.col("data_rows") == off, "unchanged")
              .otherwise("loaded"))
    return (stats.join(led, "file_name", "left")
            .select("file_name", "entity", "file_format", "market", off.alias("ledger_offset"),
                    "data_rows", "closing_no", "last_written", status.alias("status")))


def _lineage(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("file_name", "_source_file") \
        .withColumnRenamed("line_no", "_source_line")


def run_ingest(wh: Warehouse, lines: DataFrame, entities=ENTITIES,
               stop_after_tables: bool = False, stats: DataFrame | None = None) -> IngestResult:
    """Load the new rows of the landing view into the warehouse; one status row per file.

    ``stats`` gives the facts of the whole files (as ``file_stats``) where ``lines`` holds
    only lines at their ends; files without facts are left alone.
    """
    ledger = wh.ledger()
    # Per-file facts are one row per file: checkpointed so every use sees one computation.
    files = plan_files(stats if stats is not None else file_stats(lines), ledger).checkpoint(eager=True)
    facts = files.select("file_name", "entity", "file_format", "market", "closing_no")
    routed = files.where(F.col("entity").isin(*entities))
    to_load = routed.where(F.col("status") == "loaded").select(
        "file_name", F.greatest(F.col("ledger_offset"), F.lit(0)).alias("_off"))
    new = (data_lines(lines, facts).join(to_load, "file_name")
           .where(F.col("position") >= F.col("_off")).drop("_off"))
    # The batch's new lines are staged once; each entity then reads only its share of
    # them instead of rescanning the landing view.
    new = materialize(new, "ingest-new-lines")

    new_rows = new.groupBy("file_name", "entity").agg(F.count(F.lit(1)).alias("new_rows")).checkpoint(eager=True)
    present = {(r.entity, ending) for ending in FORMATS for r in
               new_rows.where(F.col("file_name").endswith(ending)).select("entity").distinct().collect()}

    def parsed(entity):
        formats = tuple(ending for ending in FORMATS if (entity, ending) in present)
        return _lineage(parse_entity_lines(new.where(F.col("entity") == entity), entity, KEEP, formats))

    commit = wh.begin()
    appended: dict[str, DataFrame] = {}
    failures: dict[str, str] = {}
    customers_all = wh.table("customer_records")
    orders_all = wh.table("order_lines")

    idle = {entity for entity in entities if not {(entity, ending) for ending in FORMATS} & present}

    def append(entity, rows):
        """Store an entity's new rows; without new lines nothing is parsed or joined."""
        table = ENTITY_TABLE[entity]
        appended[table] = commit.append(table, wh.no_rows(table) if entity in idle else rows())
        return appended[table]

    if "customers" in entities:
        try:
            rows = append("customers", lambda: parsed("customers").select(
                *names(CUSTOMER_FIELDS), "market", "_source_file", "_source_line"))
            customers_all = customers_all.unionByName(rows.select(*customers_all.columns))
        except Exception as exc:  # later entities depend on customers: skip them this run
            failures["customers"] = f"{type(exc).__name__}: {exc}"

    if "orders" in entities and "customers" not in failures:
        try:
            rows = append("orders", lambda: enrich_orders(parsed("orders"), customers_all))
            orders_all = orders_all.unionByName(rows.select(*orders_all.columns))
        except Exception as exc:
            failures["orders"] = f"{type(exc).__name__}: {exc}"

    if "deliveries" in entities and not failures:
        try:
            bad = quarantine_delivery_lines(new.where((F.col("entity") == "deliveries")
                                                      & F.col("file_name").endswith("csv")))
            appended["delivery_quarantine"] = commit.append(
                "delivery_quarantine",
                bad.select("*", F.col("file_name").alias("_source_file"),
                           F.col("line_no").alias("_source_line")))
            append("deliveries", lambda: enrich_deliveries(
                parsed("deliveries"), orders_all, customers_all, clean_ids=False, only_referenced_orders=True))
        except Exception as exc:
            # Rejected lines are kept only together with the tasks of the same load.
            commit.discard("delivery_quarantine")
            appended.pop("delivery_quarantine", None)
            failures["deliveries"] = f"{type(exc).__name__}: {exc}"

    failed = set(failures) | ({"orders", "deliveries"} if "customers" in failures else set()) \
        | ({"deliveries"} if "orders" in failures else set())
    # Every new line is either in its table or set aside.
    status = F.when(F.col("entity").isin(*failed), F.lit("failed")).otherwise(F.col("status"))
    report = routed.withColumn("status", status).join(new_rows.drop("entity"), "file_name", "left")
    if "delivery_quarantine" in appended:
        quarantined = appended["delivery_quarantine"].groupBy("file_name").agg(F.count(F.lit(1)).alias("quarantined"))
        report = report.join(quarantined, "file_name", "left")
    else:
        report = report.withColumn("quarantined", F.lit(0))
    loaded_now = F.col("status") == "loaded"
    report = report.select(
        "file_name", "entity", "market", "ledger_offset", "data_rows",
        F.when(loaded_now, F.coalesce("new_rows", F.lit(0)) - F.coalesce("quarantined", F.lit(0)))
        .otherwise(0).cast("bigint").alias("loaded"),
        F.when(loaded_now, F.coalesce("quarantined", F.lit(0))).otherwise(0).cast("bigint")
        .alias("quarantined"),
        "status", "last_written")
    report = report.checkpoint(eager=True)

    if stop_after_tables:
        raise StopAfterTableWrites(f"stopped before publishing version {commit.version}")

    advanced = (report.where(F.col("status").isin("loaded", "unchanged"))
                .select("file_name", F.col("data_rows").alias("last_data_processed"),
                        utc_text("last_written").alias("last_modified")))
    new_ledger = ledger.join(advanced.select("file_name"), "file_name", "left_anti") \
        .unionByName(advanced)
    commit.publish(new_ledger)
    return IngestResult(commit.version, report.drop("last_written"), wh.ledger(commit.version),
                        appended, failures)


def load_by_day(wh: Warehouse, lines: DataFrame) -> list[tuple[int, dt.date]]:
    """Load the lines as if once at the end of each UTC day on which some were written.

    Returns each day's published ledger version.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("written_at") / 86_400_000_000).cast("int"))
    days = [r.day for r in lines.select(day.alias("day")).distinct().orderBy("day").collect()]
    return [(run_ingest(wh, lines.where(day <= F.lit(d))).version, d) for d in days]


def ledger_history(wh: Warehouse, loads: list[tuple[int, dt.date]]) -> DataFrame:
    """The files that each published ledger version advanced, with their totals before and after.

    ``loads`` gives the versions to look at with their dates. A file's total only
    counts as advanced when it rose; a version that advanced no file has no rows.
    """
    dates = wh.spark.createDataFrame(loads, "version int, load_date date")
    by_file = Window.partitionBy("file_name").orderBy("version")
    return (wh.ledgers().join(F.broadcast(dates), "version")
            .withColumn("rows_before", F.coalesce(F.lag("last_data_processed").over(by_file), F.lit(0)).cast("bigint"))
            .where(F.col("last_data_processed") > F.col("rows_before"))
            .select("version", "load_date", "file_name", "rows_before",
                    F.col("last_data_processed").alias("rows_after"), "last_modified"))


def rows_added(wh: Warehouse, since: int) -> DataFrame:
    """(table_name, market, rows_added) for rows appended by commits after ``since``."""
    parts = []
    for entity in ENTITIES:
        t = wh.table(ENTITY_TABLE[entity], since=since)
        parts.append(t.groupBy("market").agg(F.count(F.lit(1)).alias("rows_added"))
                     .select(F.lit(entity).alias("table_name"), "market", "rows_added"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resume_after_failure(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Run once stopping after the table writes, rerun, and report the rows added."""
    start = wh.version()
    try:
        run_ingest(wh, lines, stop_after_tables=True)
    except StopAfterTableWrites:
        pass
    run_ingest(wh, lines)
    return rows_added(wh, since=start)


def reset_entity(wh: Warehouse, entity: str) -> DataFrame:
    """Drop an entity's table and its ledger entries in one commit; returns the new ledger."""
    if entity not in ENTITY_TABLE:
        raise ValueError(f"entity must be one of {sorted(ENTITY_TABLE)}, got {entity!r}")
    from mercato.functions.text import entity_of_name

    ledger = wh.ledger()
    routed = entity_of_name("file_name")
    remaining = ledger.where(routed.isNull() | (routed != entity))
    commit = wh.begin()
    commit.reset(ENTITY_TABLE[entity])
    commit.publish(remaining)
    return wh.ledger(commit.version)


def upsert_orders(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Merge the landing order exports into the order table, replacing it in one commit.

    An order exported again replaces all its earlier lines with the lines of its
    latest export (the file holding its most recently written line, ties to the
    greater file name); new orders are added; lines with a null order_id in the
    exports are dropped. Merged lines get their customer's least attribute set.
    The same commit records the merged files in the ledger, so a later load takes
    only what is appended to them. Merging the same exports twice gives the same table.
    """
    stats = file_stats(lines).where((F.col("entity") == "orders") & F.col("file_name").endswith("csv")
                                    & F.col("market").isNotNull()).checkpoint(eager=True)
    parsed = materialize(parse_order_lines(data_lines(lines, stats), keep=("file_name", "line_no", "market", "written_at"))
                         .where(F.col("order_id").isNotNull()), "merged-orders")
    latest = parsed.groupBy("order_id").agg(
        F.max_by("file_name", F.struct("written_at", "file_name")).alias("_latest"))
    fresh = (parsed.join(latest, "order_id")
             .where(F.col("file_name") == F.col("_latest")))
    customers = (wh.table("customer_records").groupBy("customer_id")
                 .agg(F.min(F.struct(*CUSTOMER_ATTRIBUTES)).alias("a")).select("customer_id", "a.*"))
    current = wh.table("order_lines", lineage=True, stored=True)
    kept = current.join(latest.select("order_id"), "order_id", "left_anti")
    stored = Warehouse.full_schema("order_lines").fieldNames()
    merged = kept.select(*stored).unionByName(enrich_orders(_lineage(fresh), customers).select(*stored))
    ledger = wh.ledger()
    ahead = (stats.join(ledger, "file_name", "left")
             .where(F.col("last_data_processed").isNull() | (F.col("last_data_processed") <= F.col("data_rows")))
             .select("file_name", F.col("data_rows").alias("last_data_processed"),
                     utc_text("last_written").alias("last_modified")))
    commit = wh.begin()
    commit.reset("order_lines")
    commit.append("order_lines", merged)
    commit.publish(ledger.join(ahead, "file_name", "left_anti").unionByName(ahead))
    return wh.table("order_lines", version=commit.version)


_FILES_SQL = """
files AS (
  SELECT file_name,
         CASE WHEN contains(lower(file_name), 'customers') THEN 'customers'
              WHEN contains(lower(file_name), 'orders') THEN 'orders'
              ELSE 'deliveries' END AS entity,
         TRY_CAST(nullif(regexp_extract(' ' || file_name || ' ',
           '[^\\p{L}\\p{Nd}_]([0-9]+)[^\\p{L}\\p{Nd}_]', 1), '') AS INTEGER) AS market,
         count(*) FILTER (WHERE line_no > 0)
           - CASE WHEN suffix(file_name, 'json') AND arg_max(line, line_no) = ']'
                       AND max(line_no) > 0 THEN 1 ELSE 0 END AS data_rows,
         CASE WHEN suffix(file_name, 'json') AND arg_max(line, line_no) = ']'
              AND max(line_no) > 0 THEN max(line_no) END AS closing_no,
         max(written_at) AS last_written
  FROM landing_lines
  WHERE regexp_matches(file_name, '(csv|json)$')
    AND regexp_matches(lower(file_name), 'customers|orders|deliveries')
  GROUP BY file_name),
planned AS (
  SELECT f.*, CAST(coalesce(l.last_data_processed, 0) AS BIGINT) AS ledger_offset,
         CASE WHEN f.market IS NULL THEN 'no_market'
              WHEN f.data_rows < coalesce(l.last_data_processed, 0) THEN 'shrunk'
              WHEN f.data_rows = coalesce(l.last_data_processed, 0) THEN 'unchanged'
              ELSE 'loaded' END AS status
  FROM files f LEFT JOIN ingest_ledger l ON l.file_name = f.file_name)"""

RUN_FULL_INGEST_SQL = f"""
WITH {_FILES_SQL.strip()},
new_lines AS (
  SELECT p.file_name, p.entity, len(string_split(x.line, ',')) AS pieces
  FROM planned p JOIN landing_lines x ON x.file_name = p.file_name
  WHERE p.status = 'loaded' AND x.line_no > 0
    AND (p.closing_no IS NULL OR x.line_no <> p.closing_no)
    AND x.line_no - 1 >= greatest(p.ledger_offset, 0)
    AND ((p.entity = 'customers' AND suffix(p.file_name, 'json'))
         OR (p.entity <> 'customers' AND suffix(p.file_name, 'csv')))),
per_file AS (
  SELECT file_name,
         count(*) FILTER (WHERE entity <> 'deliveries' OR pieces BETWEEN 30 AND 35) AS loaded,
         count(*) FILTER (WHERE entity = 'deliveries' AND pieces NOT BETWEEN 30 AND 35)
           AS quarantined
  FROM new_lines GROUP BY file_name)
SELECT p.file_name, p.entity, p.market, p.ledger_offset, CAST(p.data_rows AS BIGINT) AS data_rows,
       CAST(coalesce(n.loaded, 0) AS BIGINT) AS loaded,
       CAST(coalesce(n.quarantined, 0) AS BIGINT) AS quarantined, p.status
FROM planned p LEFT JOIN per_file n ON n.file_name = p.file_name
"""

LEDGER_AFTER_RUN_SQL = f"""
WITH {_FILES_SQL.strip()},
advanced AS (
  SELECT file_name, CAST(data_rows AS BIGINT) AS last_data_processed,
         strftime(timezone('UTC', last_written), '%Y-%m-%d %H:%M:%S') AS last_modified
  FROM planned WHERE status IN ('loaded', 'unchanged'))
SELECT * FROM advanced
UNION ALL
SELECT file_name, last_data_processed, last_modified FROM ingest_ledger
WHERE file_name NOT IN (SELECT file_name FROM advanced)
"""

RESET_ENTITY_LEDGER_SQL = """
SELECT file_name, last_data_processed, last_modified FROM ingest_ledger
WHERE NOT (contains(lower(file_name), 'orders') AND NOT contains(lower(file_name), 'customers'))
"""


def _json_field(raw: str, kind: str) -> str:
    path = "'$.\"" + raw + "\"'"
    if kind == "string":
        return (f"CASE WHEN json_type(t, {path}) = 'VARCHAR' "
                f"THEN json_extract_string(t, {path}) END")
    if kind == "boolean":
        return (f"CASE WHEN json_type(t, {path}) = 'BOOLEAN' "
                f"THEN CAST(json_extract(t, {path}) AS BOOLEAN) END")
    if kind == "int":
        return (f"CASE WHEN json_type(t, {path}) IN ('BIGINT', 'UBIGINT') "
                f"THEN TRY_CAST(json_extract(t, {path}) AS INTEGER) END")
    return (f"CASE WHEN json_type(t, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract(t, {path}) AS DOUBLE) END")


def _customer_columns_sql() -> str:
    cols = []
    for raw, name, typ in CUSTOMER_FIELDS:
        cols.append(f"{_json_field(raw, typ.simpleString())} AS {name}")
    return ",\n       ".join(cols)


_NEW_CUSTOMERS_CTE = f"""
recs AS (
  SELECT p.market,
         CASE WHEN suffix(x.line, ',') THEN x.line[1:length(x.line) - 1] ELSE x.line END AS raw
  FROM planned p JOIN landing_lines x ON x.file_name = p.file_name
  WHERE p.status = 'loaded' AND p.entity = 'customers' AND suffix(p.file_name, 'json')
    AND x.line_no > 0 AND (p.closing_no IS NULL OR x.line_no <> p.closing_no)
    AND x.line_no - 1 >= greatest(p.ledger_offset, 0)),
typed AS (
  SELECT market, CASE WHEN json_valid(raw) AND json_type(raw) = 'OBJECT' THEN raw END AS t
  FROM recs),
new_customers AS (
  SELECT {_customer_columns_sql()},
         market
  FROM typed)"""

INGEST_CUSTOMER_FILES_SQL = f"""
WITH {_FILES_SQL.strip()},
{_NEW_CUSTOMERS_CTE.strip()}
SELECT * FROM new_customers
"""


def _new_orders_cte() -> str:
    from mercato.plans.exports import order_field_sql
    from mercato.schemas import ORDER_FIELDS

    cols = ",\n         ".join(f"{order_field_sql(k, t)} AS {n}"
                               for k, (_, n, t) in enumerate(ORDER_FIELDS))
    return f"""
order_text AS (
  SELECT p.market, regexp_extract_all(x.line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS f
  FROM planned p JOIN landing_lines x ON x.file_name = p.file_name
  WHERE p.status = 'loaded' AND p.entity = 'orders' AND suffix(p.file_name, 'csv')
    AND x.line_no > 0 AND x.line_no - 1 >= greatest(p.ledger_offset, 0)),
new_orders AS (
  SELECT {cols},
         market
  FROM order_text),
all_customers AS (
  SELECT customer_id, created_at, last_used_platform, loyalty_points, is_blocked
  FROM customer_records
  UNION ALL
  SELECT customer_id, created_at, last_used_platform, loyalty_points, is_blocked
  FROM new_customers)"""


INGEST_ORDER_FILES_SQL = f"""
WITH {_FILES_SQL.strip()},
{_NEW_CUSTOMERS_CTE.strip()},
{_new_orders_cte().strip()}
SELECT o.*, c.created_at, c.last_used_platform, c.loyalty_points, c.is_blocked
FROM new_orders o LEFT JOIN all_customers c ON o.customer_id = c.customer_id
"""



def _plain_field_sql(tok: str, typ) -> str:
    """DuckDB expression typing an unquoted field like the repaired-delivery parser."""
    text = f"nullif({tok}, '')"
    name = typ.simpleString()
    if name == "string":
        return text
    if name == "int":
        return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END"
    return (f"CASE WHEN regexp_full_match({text}, "
            f"'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST({text} AS DOUBLE) END")


def _deliveries_sql() -> str:
    from mercato.schemas import DELIVERY_FIELDS

    typed = []
    for k, (_, n, t) in enumerate(DELIVERY_FIELDS):
        expr = _plain_field_sql(f"f[{k + 1}]", t)
        if n == "order_id":
            expr = f"regexp_extract({expr}, '[0-9]+', 0)"
        typed.append(f"{expr} AS {n}")
    cols = ",\n         ".join(typed)
    out_cols = ", ".join(f"t.{n}" for _, n, _ in DELIVERY_FIELDS)
    return f"""
WITH {_FILES_SQL.strip()},
{_NEW_CUSTOMERS_CTE.strip()},
{_new_orders_cte().strip()},
delivery_lines AS (
  SELECT p.market, string_split(x.line, ',') AS q
  FROM planned p JOIN landing_lines x ON x.file_name = p.file_name
  WHERE p.status = 'loaded' AND p.entity = 'deliveries' AND suffix(p.file_name, 'csv')
    AND x.line_no > 0 AND x.line_no - 1 >= greatest(p.ledger_offset, 0)),
repaired AS (
  SELECT market,
         CASE WHEN len(q) = 35 THEN [q[1], q[2] || '-' || q[3], q[4], q[5], q[6], q[7] || ' ' || q[8]]
                                    || q[9:23] || [q[24] || ' ' || q[25]] || q[26:33]
              ELSE q[1:30] END AS f
  FROM delivery_lines WHERE len(q) BETWEEN 30 AND 35),
tasks AS (
  SELECT {cols},
         market
  FROM repaired),
candidates AS (
  SELECT o.order_id, c.created_at, c.last_used_platform, c.loyalty_points, c.is_blocked
  FROM (SELECT order_id, customer_id FROM order_lines
        UNION ALL SELECT order_id, customer_id FROM new_orders) o
  LEFT JOIN all_customers c ON o.customer_id = c.customer_id),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at ASC NULLS FIRST,
      last_used_platform ASC NULLS FIRST, loyalty_points ASC NULLS FIRST,
      is_blocked ASC NULLS FIRST) AS rn
    FROM candidates WHERE order_id IS NOT NULL) WHERE rn = 1)
SELECT {out_cols}, t.market,
       b.created_at, b.last_used_platform, b.loyalty_points, b.is_blocked
FROM tasks t LEFT JOIN best b ON t.order_id = b.order_id
"""


INGEST_DELIVERY_FILES_SQL = _deliveries_sql()

# Draining the stream loads what one run over the final landing folder loads.
CONTINUOUS_INGEST_SQL = f"""
SELECT r.file_name, r.loaded AS total_loaded,
       CASE WHEN r.market IS NULL THEN g.last_data_processed
            ELSE greatest(r.data_rows, r.ledger_offset) END AS ledger_rows
FROM ({RUN_FULL_INGEST_SQL.strip()}) r
LEFT JOIN ingest_ledger g ON g.file_name = r.file_name
"""

RESUME_AFTER_FAILURE_SQL = f"""
SELECT 'customers' AS table_name, market, count(*) AS rows_added
FROM ({INGEST_CUSTOMER_FILES_SQL.strip()}) GROUP BY market
UNION ALL
SELECT 'orders', market, count(*) FROM ({INGEST_ORDER_FILES_SQL.strip()}) GROUP BY market
UNION ALL
SELECT 'deliveries', market, count(*) FROM ({INGEST_DELIVERY_FILES_SQL.strip()}) GROUP BY market
"""


def _upsert_sql() -> str:
    from mercato.plans.exports import order_field_sql
    from mercato.schemas import ORDER_FIELDS

    typed = ",\n         ".join(f"{order_field_sql(k, t)} AS {n}"
                                for k, (_, n, t) in enumerate(ORDER_FIELDS))
    cols = ", ".join(n for _, n, _ in ORDER_FIELDS)
    return f"""
WITH {_FILES_SQL.strip()},
x AS (
  SELECT p.file_name, p.market, l.written_at,
         regexp_extract_all(l.line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS f
  FROM planned p JOIN landing_lines l ON l.file_name = p.file_name
  WHERE p.entity = 'orders' AND suffix(p.file_name, 'csv') AND p.market IS NOT NULL
    AND l.line_no > 0),
e AS (
  SELECT file_name, market, written_at,
         {typed}
  FROM x),
exported AS (SELECT * FROM e WHERE order_id IS NOT NULL),
latest AS (
  SELECT order_id, file_name AS latest_file FROM (
    SELECT order_id, file_name, row_number() OVER (PARTITION BY order_id
      ORDER BY written_at DESC, file_name DESC) AS rn FROM exported) WHERE rn = 1)
SELECT {cols}, market FROM order_lines o
WHERE NOT EXISTS (SELECT 1 FROM latest t WHERE t.order_id = o.order_id)
UNION ALL
SELECT {cols}, market FROM exported x
WHERE x.file_name = (SELECT latest_file FROM latest t WHERE t.order_id = x.order_id)
"""


UPSERT_CHANGED_ORDERS_SQL = _upsert_sql()


PARSE_CUSTOMER_EXPORTS_SQL = f"""
WITH {_FILES_SQL.strip()},
recs AS (
  SELECT x.file_name, x.line_no,
         CASE WHEN suffix(x.line, ',') THEN x.line[1:length(x.line) - 1] ELSE x.line END AS raw
  FROM planned p JOIN landing_lines x ON x.file_name = p.file_name
  WHERE p.entity = 'customers' AND suffix(p.file_name, 'json') AND x.line_no > 0
    AND (p.closing_no IS NULL OR x.line_no <> p.closing_no)),
typed AS (
  SELECT file_name, line_no,
         CASE WHEN json_valid(raw) AND json_type(raw) = 'OBJECT' THEN raw END AS t
  FROM recs)
SELECT file_name, line_no, {_customer_columns_sql()}
FROM typed
"""
