"""Queries over the landing exports themselves, whole files, ledger ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators import landing as L
from mercato.operators.parse import (
    ORDER_LINE_SCHEMA, csv_tokens, parse_csv_line, parse_customer_records, parse_order_lines,
    parse_order_lines_by_header, unquote_csv_field,
)
from mercato.operators.repair import quarantine_delivery_lines, repair_delivery_lines

_LATE_MICROS = 48 * 3600 * 1_000_000
_STRING, _DOUBLE = T.StringType(), T.DoubleType()


def order_export_lines(lines: DataFrame) -> DataFrame:
    """Data lines of the order exports (CSV files routed to orders)."""
    return L.csv_data_lines(lines, "orders")


def customer_export_lines(lines: DataFrame) -> DataFrame:
    """Record lines of the customer exports (JSON files routed to customers)."""
    data = L.data_lines(lines)
    return data.where((F.col("entity") == "customers") & F.col("file_name").endswith("json"))


def parse_order_exports(lines: DataFrame) -> DataFrame:
    """Every order export data line as the 45 typed columns, bound by position."""
    return parse_order_lines(order_export_lines(lines))


def parse_customer_exports(lines: DataFrame) -> DataFrame:
    """Every customer export record as the 8 typed columns, bound by exact key."""
    return parse_customer_records(customer_export_lines(lines))


def repair_delivery_exports(lines: DataFrame) -> DataFrame:
    """Delivery export lines rewritten as well-formed 30-field rows."""
    return repair_delivery_lines(L.csv_data_lines(lines, "deliveries"))


def quarantine_bad_delivery_lines(lines: DataFrame) -> DataFrame:
    """Delivery export lines that can be neither repaired nor parsed."""
    return quarantine_delivery_lines(L.csv_data_lines(lines, "deliveries"))


def load_with_header_binding(lines: DataFrame) -> DataFrame:
    """Order export data lines bound to columns by header name."""
    return parse_order_lines_by_header(lines, order_export_lines(lines))


def late_order_lines(lines: DataFrame) -> DataFrame:
    """Per order export: lines written more than 48 hours after their order time."""
    data = order_export_lines(lines)
    parsed = data.select("file_name", "written_at",
                         parse_csv_line(F.col("line"), ORDER_LINE_SCHEMA)["order_time"]
                         .alias("order_time"))
    late = parsed.where(F.col("order_time").isNotNull()
                        & ((F.unix_micros("written_at") - F.unix_micros("order_time"))
                           > _LATE_MICROS))
    return late.groupBy("file_name").agg(F.count(F.lit(1)).alias("late_lines"),
                                         F.min("order_time").alias("oldest_order_time"))


# Schema inference ------------------------------------------------------------------

_INT = r"^[+-]?[0-9]+$"
_NUM = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?$"
_BOOL = r"^(?i)(true|false)$"


def _merge_types(n_values, n_int, n_long, n_num, n_ts, n_bool):
    return (F.when(n_values == 0, "string")
            .when(n_int == n_values, "int")
            .when(n_long == n_values, "bigint")
            .when(n_num == n_values, "double")
            .when(n_ts == n_values, "timestamp")
            .when(n_bool == n_values, "boolean")
            .otherwise("string"))


def infer_export_schema(lines: DataFrame) -> DataFrame:
    """Column names and inferred types of every landing export, without a declared schema.

    CSV: names from the header (stored form), types from every data value of the
    column (fields split by a quote-aware tokenizer): int, bigint, double, timestamp, boolean or string, the narrowest type
    that holds all non-empty values. JSON: keys and types from every record,
    merged with Spark's variant schema aggregation. One row per (file, column):
    file_name, position, column_name, raw_name, inferred_type, non_null, values.
    """
    data = L.data_lines(lines)
    csv = data.where(F.col("file_name").endswith("csv"))
    headers = (lines.where(F.col("line_no") == 0)
               .join(csv.select("file_name").distinct(), "file_name", "left_semi")
               .select("file_name", F.posexplode(F.split("line", ",", -1))
                       .alias("position", "raw_name")))
    # A regex tokenizer gives every field as one array: compact generated code, no
    # per-file width to look up first.
    values = (csv.select("file_name", F.posexplode(csv_tokens(F.col("line")))
                         .alias("position", "tok"))
              .select("file_name", "position", unquote_csv_field(F.col("tok")).alias("value")))
    v = F.col("value")
    typed = values.groupBy("file_name", "position").agg(
        F.count(F.lit(1)).alias("values"), F.count(v).alias("non_null"),
        F.count(F.when(v.rlike(_INT) & v.try_cast("int").isNotNull(), 1)).alias("n_int"),
        F.count(F.when(v.rlike(_INT) & v.try_cast("bigint").isNotNull(), 1)).alias("n_long"),
        F.count(F.when(v.rlike(_NUM), 1)).alias("n_num"),
        F.count(F.when(v.rlike(_TS), 1)).alias("n_ts"),
        F.count(F.when(v.rlike(_BOOL), 1)).alias("n_bool"))
    csv_schema = (headers.join(typed, ["file_name", "position"], "left")
                  .select("file_name", F.col("position").cast("int"),
                          F.replace(F.lower("raw_name"), F.lit(" "), F.lit("_")).alias("column_name"),
                          "raw_name",
                          _merge_types(F.coalesce("non_null", F.lit(0)), F.col("n_int"),
                                       F.col("n_long"), F.col("n_num"), F.col("n_ts"),
                                       F.col("n_bool")).alias("inferred_type"),
                          F.coalesce("non_null", F.lit(0)).alias("non_null"),
                          F.coalesce("values", F.lit(0)).alias("values")))

    json = data.where(F.col("file_name").endswith("json"))
    text = F.regexp_replace("line", r",\z", "")
    records = (json.select("file_name", text.alias("t"), F.try_parse_json(text).alias("v"))
               .where(F.col("v").isNotNull()))
    fields = records.select(
        "file_name", F.posexplode(F.json_object_keys("t")).alias("pos", "key"),
        F.try_variant_get(F.col("v"), "$", "map<string,variant>").alias("m"))
    fields = fields.select("file_name", "pos", "key", F.col("m")[F.col("key")].alias("value"))
    json_schema = (fields.groupBy("file_name", "key")
                   .agg(F.min("pos").alias("position"),
                        F.expr("schema_of_variant_agg(value)").alias("inferred_type"),
                        F.count(F.when(~F.expr("is_variant_null(value)"), 1)).alias("non_null"),
                        F.count(F.lit(1)).alias("values"))
                   .select("file_name", F.col("position").cast("int"),
                           F.replace(F.lower("key"), F.lit(" "), F.lit("_")).alias("column_name"),
                           F.col("key").alias("raw_name"), F.lower("inferred_type")
                           .alias("inferred_type"), "non_null", "values"))
    return csv_schema.unionByName(json_schema)


# DuckDB statements ------------------------------------------------------------------
# A CSV field is a double-quoted run (doubled quotes inside) or a run without commas or
# quotes; every field is followed by a comma once one is appended to the line.

def order_field_sql(k, typ) -> str:
    """DuckDB expression typing a CSV field like the order parser.

    ``k`` is the 0-based field index into the list ``f``, or a SQL expression for the
    1-based index.
    """
    tok = f"f[{k + 1}]" if isinstance(k, int) else f"f[{k}]"
    text = (f"CASE WHEN {tok} IS NULL OR {tok} = '' THEN NULL "
            f"WHEN prefix({tok}, '\"') THEN replace({tok}[2:length({tok}) - 1], '\"\"', '\"') "
            f"ELSE {tok} END")
    name = typ.simpleString()
    if name == "string":
        return text
    if name == "int":
        return (f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') "
                f"THEN TRY_CAST({text} AS INTEGER) END")
    if name == "double":
        return (f"CASE WHEN regexp_full_match({text}, "
                f"'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
                f"THEN CAST({text} AS DOUBLE) END")
    return (f"CASE WHEN regexp_full_match({text}, "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' END")


def _order_exports_sql(with_written_at: bool = False) -> str:
    from mercato.schemas import ORDER_FIELDS

    cols = ",\n       ".join(f"{order_field_sql(k, t)} AS {n}"
                             for k, (_, n, t) in enumerate(ORDER_FIELDS))
    return f"""
WITH x AS (
  SELECT file_name, line_no, written_at,
         regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS f
  FROM landing_lines
  WHERE line_no > 0 AND suffix(file_name, 'csv') AND contains(lower(file_name), 'orders')
    AND NOT contains(lower(file_name), 'customers'))
SELECT file_name, line_no,{" written_at," if with_written_at else ""}
       {cols}
FROM x
"""


PARSE_ORDER_EXPORTS_SQL = _order_exports_sql()

LATE_ORDER_LINES_SQL = f"""
WITH p AS ({_order_exports_sql(with_written_at=True).strip()})
SELECT file_name, count(*) AS late_lines, min(order_time) AS oldest_order_time
FROM p
WHERE order_time IS NOT NULL AND epoch_us(written_at) - epoch_us(order_time) > 172800000000
GROUP BY file_name
"""


STREAMING_REVENUE_BY_CATEGORY_SQL = f"""
WITH x AS (
  SELECT TRY_CAST(nullif(regexp_extract(' ' || l.file_name || ' ',
           '[^\\p{{L}}\\p{{Nd}}_]([0-9]+)[^\\p{{L}}\\p{{Nd}}_]', 1), '') AS INTEGER) AS market,
         regexp_extract_all(l.line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS f
  FROM landing_lines l LEFT JOIN ingest_ledger g ON g.file_name = l.file_name
  WHERE l.line_no > 0 AND suffix(l.file_name, 'csv') AND contains(lower(l.file_name), 'orders')
    AND NOT contains(lower(l.file_name), 'customers')
    AND l.line_no - 1 >= greatest(coalesce(g.last_data_processed, 0), 0)),
t AS (SELECT market, {order_field_sql(2, _STRING)} AS category_name,
             {order_field_sql(10, _DOUBLE)} AS total_price
      FROM x WHERE market IS NOT NULL)
SELECT market, category_name, count(*) AS lines, sum(total_price) AS revenue
FROM t GROUP BY market, category_name
"""


def _header_binding_sql() -> str:
    from mercato.schemas import ORDER_FIELDS

    typed = ",\n       ".join(
        f"CASE WHEN list_position(h, '{n}') > 0 THEN "
        f"{order_field_sql(f'list_position(h, {chr(39)}{n}{chr(39)})', t)} END AS {n}"
        for _, n, t in ORDER_FIELDS)
    return f"""
WITH files AS (
  SELECT file_name, list_transform(string_split(line, ','),
           lambda x: regexp_replace(replace(lower(x), ' ', '_'), '[()]', '', 'g')) AS h
  FROM landing_lines
  WHERE line_no = 0 AND suffix(file_name, 'csv') AND contains(lower(file_name), 'orders')
    AND NOT contains(lower(file_name), 'customers')),
x AS (
  SELECT l.file_name, l.line_no, files.h,
         regexp_extract_all(l.line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS f
  FROM landing_lines l JOIN files ON files.file_name = l.file_name
  WHERE l.line_no > 0)
SELECT file_name, line_no,
       {typed}
FROM x
"""


LOAD_WITH_HEADER_BINDING_SQL = _header_binding_sql()
