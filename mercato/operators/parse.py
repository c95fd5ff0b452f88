"""Typing raw export lines: CSV by position or by header name, JSON by key.

Everything here is a column expression (from_csv, to_csv, parse_json and
variant extraction), so parsing runs inside whole-stage code generation with
no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.text import header_binding_name
from mercato.schemas import CUSTOMER_FIELDS, ORDER_FIELDS, struct_of

# Reading options for export CSV: double-quoted fields may hold commas, a doubled
# quote inside stands for one; empty or unparsable values become null; extra
# trailing fields are dropped and missing ones are null; timestamps are UTC.
CSV_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Writing options that round-trip through from_csv with CSV_READ_OPTIONS.
CSV_WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

ORDER_LINE_SCHEMA = struct_of(ORDER_FIELDS)


def parse_csv_line(line: Column, schema: T.StructType, options: dict | None = None) -> Column:
    """Struct of typed fields bound by position."""
    return F.from_csv(line, schema.simpleString(), {**CSV_READ_OPTIONS, **(options or {})})


# A decimal number; Java's own parser also takes '12d', '0x1p3', 'NaN' and padded text.
NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def decimals_as_text(schema: T.StructType) -> T.StructType:
    """The schema with its double fields as text, to be typed by ``typed_fields``."""
    return T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.DoubleType) else f.dataType)
                         for f in schema.fields])


def typed_fields(row: str, schema: T.StructType) -> list[Column]:
    """Columns of a struct read with ``decimals_as_text``; text that is not a number becomes null."""
    def typed(f: T.StructField) -> Column:
        field = F.col(f"{row}.{f.name}")
        if isinstance(f.dataType, T.DoubleType):
            field = F.when(field.rlike(NUMBER), field.try_cast("double"))
        return field.alias(f.name)

    return [typed(f) for f in schema.fields]


# One CSV field followed by its comma (append a comma to the line first): a double-quoted
# run with doubled quotes inside, or a run without commas or quotes.
CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,"]*+),'


def csv_tokens(line: Column) -> Column:
    """The raw fields of a well-quoted CSV line as an array (quotes still on)."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(CSV_FIELD_PATTERN), 1)


def unquote_csv_field(tok: Column) -> Column:
    """Field text: null when empty, outer quotes removed and doubled quotes undone."""
    inner = F.substring(tok, F.lit(2), F.length(tok) - 2)
    return (F.when(tok == "", F.lit(None).cast("string"))
            .when(tok.startswith('"'), F.regexp_replace(inner, '""', '"'))
            .otherwise(tok))


def parse_csv_records(data: DataFrame, fields, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """CSV data lines as the typed columns of ``fields``, bound by position."""
    schema = struct_of(fields)
    parsed = data.select(*keep, parse_csv_line(F.col("line"), decimals_as_text(schema)).alias("_r"))
    return parsed.select(*keep, *typed_fields("_r", schema))


def parse_order_lines(data: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Order export data lines as the 45 typed order columns, bound by position."""
    return parse_csv_records(data, ORDER_FIELDS, keep)


# Customer JSON -----------------------------------------------------------------

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _json_value(v: Column, key: str, typ: T.DataType) -> Column:
    """Value of a key with the column's JSON type, else null (no coercion between types)."""
    path = '$["' + key.replace('"', '\\"') + '"]'
    sub = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(sub)
    if isinstance(typ, T.StringType):
        return F.when(kind == "STRING", F.try_variant_get(v, path, "string"))
    if isinstance(typ, T.BooleanType):
        return F.when(kind == "BOOLEAN", F.try_variant_get(v, path, "boolean"))
    if isinstance(typ, T.IntegerType):
        return F.when(kind.isin(*_INTEGRAL), F.try_variant_get(v, path, "int"))
    if isinstance(typ, T.DoubleType):
        numeric = kind.isin(*_INTEGRAL, "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")
        return F.when(numeric, F.try_variant_get(v, path, "double"))
    if isinstance(typ, T.TimestampType):  # text in the form that CSV exports use
        text = F.when(kind == "STRING", F.try_variant_get(v, path, "string"))
        return parse_csv_line(text, T.StructType([T.StructField("t", typ)]))["t"]
    raise ValueError(f"unsupported type {typ}")


def json_record_text(line: Column) -> Column:
    """A JSON array element line without its one trailing comma."""
    return F.regexp_replace(line, r",\z", "")


def parse_json_records(data: DataFrame, fields, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """JSON record lines as the typed columns of ``fields``, bound by exact key.

    A missing key, JSON null or a value of another JSON type gives null; unknown
    keys are ignored; integers are accepted for double columns.
    """
    v = F.try_parse_json(json_record_text(F.col("line")))
    with_v = data.select(*keep, v.alias("_v"))
    return with_v.select(*keep, *[_json_value(F.col("_v"), raw, typ).alias(name) for raw, name, typ in fields])


def parse_customer_records(data: DataFrame,
                           keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Customer JSON record lines as the 8 typed customer columns."""
    return parse_json_records(data, CUSTOMER_FIELDS, keep)


# Binding by header name ---------------------------------------------------------

def parse_order_lines_by_header(lines: DataFrame, data: DataFrame) -> DataFrame:
    """Order data lines bound to columns by each file's header names, not positions.

    A header name matches a column when, lower-cased with spaces turned to '_'
    and parentheses removed, it equals the column name; the first match wins;
    unmatched header fields are dropped and absent columns are null. Each line is
    re-laid out in declared column order and typed by the positional parser, so
    both loaders share one set of parsing rules.
    """
    files = data.select("file_name").distinct()
    headers = lines.where(F.col("line_no") == 0).join(files, "file_name", "left_semi")
    names = F.transform(csv_tokens(F.col("line")), lambda x: header_binding_name(F.coalesce(unquote_csv_field(x), F.lit(""))))
    index_cols = [F.array_position(F.col("_names"), name).cast("int").alias(f"_i{k}")
                  for k, (_, name, _) in enumerate(ORDER_FIELDS)]
    header_index = headers.withColumn("_names", names).select("file_name", *index_cols)
    # Fields beyond the widest header bind to no column, so that width bounds the parse.
    width = headers.agg(F.max(F.size(csv_tokens(F.col("line"))))).first()[0] or 1
    as_text = T.StructType([T.StructField(f"f{i}", T.StringType()) for i in range(width)])
    split_fields = data.join(header_index, "file_name").select(
        "file_name", "line_no", parse_csv_line(F.col("line"), as_text).alias("_f"),
        *[f"_i{k}" for k in range(len(ORDER_FIELDS))])
    staged = split_fields.select(
        "file_name", "line_no", F.array(*[F.col(f"_f.f{i}") for i in range(width)]).alias("_arr"),
        *[f"_i{k}" for k in range(len(ORDER_FIELDS))])
    picked = [F.when(F.col(f"_i{k}") > 0, F.element_at(F.col("_arr"), F.col(f"_i{k}")))
              .alias(f"c{k}") for k in range(len(ORDER_FIELDS))]
    relaid = staged.select("file_name", "line_no",
                           F.to_csv(F.struct(*picked), CSV_WRITE_OPTIONS).alias("line"))
    return parse_order_lines(relaid)
