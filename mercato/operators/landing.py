"""The landing folder as lines: discovery, per-file counts, data lines and ledger offsets.

Input is a DataFrame of landing lines (file_name, line_no, line, written_at),
one row per line of every file in the landing folder, ``line_no`` being the
0-based position of the line in its file. ``mercato.sources.landing_files``
builds it from a real folder; the warehouse keeps it as a table.

Data lines are CSV lines after the header (line 0), or JSON record lines
between the opening '[' (line 0) and a closing ']' final line. A data line's
position among its file's data lines is therefore ``line_no - 1``, which needs
no per-file window: a single file may hold a large share of all lines without
landing in one task. Per-file facts (row counts, the closing line, ledger
offsets) come from one aggregate per file, joined back to the lines; that
table has one row per file, so Spark's adaptive planner broadcasts it when its
measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.text import (
    entity_of_name, extension_of_name, is_data_file_name, standalone_number, stored_name_expr,
)


def discover_landing_files(lines: DataFrame) -> DataFrame:
    """Data files of the landing folder with entity, format and market read from the name."""
    names = lines.select("file_name").distinct()
    return (names.where(is_data_file_name("file_name"))
            .select("file_name", entity_of_name("file_name").alias("entity"),
                    extension_of_name("file_name").alias("file_format"),
                    standalone_number("file_name").alias("market")))


def file_stats(lines: DataFrame) -> DataFrame:
    """One row per data file: name facts, data_rows, closing-line number and write times."""
    # Only numeric aggregates, so Spark keeps a hash aggregate with map-side
    # combining (the final line is ']' exactly when the last ']' line is the last line).
    per_file = (lines.where(is_data_file_name("file_name"))
                .groupBy("file_name")
                .agg(F.count(F.when(F.col("line_no") > 0, 1)).alias("after_header"),
                     F.max("line_no").alias("last_no"),
                     F.max(F.when(F.col("line") == "]", F.col("line_no"))).alias("last_bracket"),
                     F.min("written_at").alias("first_written"),
                     F.max("written_at").alias("last_written")))
    is_json = F.col("file_name").endswith("json")
    closing = is_json & (F.col("last_bracket") == F.col("last_no")) & (F.col("last_no") > 0)
    return per_file.select(
        "file_name", entity_of_name("file_name").alias("entity"),
        extension_of_name("file_name").alias("file_format"),
        standalone_number("file_name").alias("market"),
        (F.col("after_header") - F.when(closing, 1).otherwise(0)).cast("bigint").alias("data_rows"),
        F.when(closing, F.col("last_no")).alias("closing_no"),
        "first_written", "last_written")


def landing_file_row_counts(lines: DataFrame) -> DataFrame:
    """Data rows now in each landing export, with first and last write times."""
    return file_stats(lines).select("file_name", "data_rows", "first_written", "last_written")


def data_lines(lines: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Data lines of every data file with their 0-based position among the file's data lines.

    Columns: file_name, line_no, position, line, written_at, entity, file_format, market.
    """
    stats = stats if stats is not None else file_stats(lines)
    facts = stats.select("file_name", "entity", "file_format", "market", "closing_no")
    body = lines.where(F.col("line_no") > 0).join(facts, "file_name")
    return (body.where(F.col("closing_no").isNull() | (F.col("line_no") != F.col("closing_no")))
            .select("file_name", "line_no", (F.col("line_no") - 1).alias("position"), "line",
                    "written_at", "entity", "file_format", "market"))


def csv_data_lines(lines: DataFrame, entity: str) -> DataFrame:
    """Data lines of one entity's CSV exports, with the columns of ``data_lines``, in a single scan.

    A CSV file has no closing line, so nothing need be known of the whole file.
    """
    exports = (is_data_file_name("file_name") & F.col("file_name").endswith("csv")
               & (entity_of_name("file_name") == entity))
    return (lines.where((F.col("line_no") > 0) & exports)
            .select("file_name", "line_no", (F.col("line_no") - 1).alias("position"), "line", "written_at",
                    entity_of_name("file_name").alias("entity"), extension_of_name("file_name").alias("file_format"),
                    standalone_number("file_name").alias("market")))


def ledger_offsets(stats: DataFrame, ledger: DataFrame) -> DataFrame:
    """file_name -> offset: the ledger's last_data_processed (exact name), else 0; never negative."""
    led = ledger.select("file_name", F.col("last_data_processed").alias("_led"))
    return (stats.select("file_name").join(led, "file_name", "left")
            .select("file_name",
                    F.greatest(F.coalesce("_led", F.lit(0)), F.lit(0)).cast("bigint").alias("offset")))


def rows_after_ledger_offset(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Data lines at or past their file's ledger offset: what an incremental load must read."""
    stats = file_stats(lines)
    offsets = ledger_offsets(stats, ledger)
    return (data_lines(lines, stats).join(offsets, "file_name")
            .where(F.col("position") >= F.col("offset"))
            .select("file_name", "line_no", "position", "line"))


def normalize_export_headers(lines: DataFrame) -> DataFrame:
    """Header fields of every CSV export with their stored column names."""
    headers = lines.where((F.col("line_no") == 0) & is_data_file_name("file_name")
                          & F.col("file_name").endswith("csv"))
    fields = headers.select("file_name",
                            F.posexplode(F.split("line", ",", -1)).alias("position", "raw_name"))
    return fields.select("file_name", F.col("position").cast("int"), "raw_name",
                         stored_name_expr("raw_name").alias("stored_name"))


def shrunk_or_vanished_files(ledger: DataFrame, lines: DataFrame) -> DataFrame:
    """Ledger entries whose file vanished or now holds fewer data rows than already loaded."""
    present = lines.select("file_name").distinct().withColumn("_present", F.lit(True))
    counts = file_stats(lines).select("file_name", "data_rows")
    joined = (ledger.join(present, "file_name", "left").join(counts, "file_name", "left"))
    problem = (F.when(F.col("_present").isNull(), "vanished")
               .when(F.col("data_rows") < F.col("last_data_processed"), "shrunk"))
    return (joined.select("file_name", F.col("last_data_processed").alias("ledger_rows"),
                          F.col("data_rows").alias("current_rows"), problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


_DATA_FILE_SQL = """(regexp_matches(file_name, '(csv|json)$')
  AND regexp_matches(lower(file_name), 'customers|orders|deliveries'))"""

_ENTITY_SQL = """CASE WHEN contains(lower(file_name), 'customers') THEN 'customers'
  WHEN contains(lower(file_name), 'orders') THEN 'orders'
  WHEN contains(lower(file_name), 'deliveries') THEN 'deliveries' END"""

_MARKET_SQL = """TRY_CAST(nullif(regexp_extract(' ' || file_name || ' ',
  '[^\\p{L}\\p{Nd}_]([0-9]+)[^\\p{L}\\p{Nd}_]', 1), '') AS INTEGER)"""

DISCOVER_LANDING_FILES_SQL = f"""
SELECT DISTINCT file_name, {_ENTITY_SQL} AS entity,
       CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '[^.]*$') ELSE '' END
         AS file_format,
       {_MARKET_SQL} AS market
FROM landing_lines WHERE {_DATA_FILE_SQL}
"""

LANDING_FILE_ROW_COUNTS_SQL = f"""
WITH f AS (
  SELECT file_name, count(*) FILTER (WHERE line_no > 0) AS after_header, max(line_no) AS last_no,
         arg_max(line, line_no) AS last_line, min(written_at) AS first_written,
         max(written_at) AS last_written
  FROM landing_lines WHERE {_DATA_FILE_SQL} GROUP BY file_name)
SELECT file_name,
       after_header - CASE WHEN suffix(file_name, 'json') AND last_line = ']' AND last_no > 0
                           THEN 1 ELSE 0 END AS data_rows,
       first_written, last_written
FROM f
"""

ROWS_AFTER_LEDGER_OFFSET_SQL = f"""
WITH f AS (
  SELECT file_name, max(line_no) AS last_no, arg_max(line, line_no) AS last_line
  FROM landing_lines WHERE {_DATA_FILE_SQL} GROUP BY file_name),
o AS (
  SELECT f.file_name, greatest(coalesce(l.last_data_processed, 0), 0) AS off,
         CASE WHEN suffix(f.file_name, 'json') AND f.last_line = ']' AND f.last_no > 0
              THEN f.last_no END AS closing_no
  FROM f LEFT JOIN ingest_ledger l ON l.file_name = f.file_name)
SELECT x.file_name, x.line_no, x.line_no - 1 AS position, x.line
FROM landing_lines x JOIN o ON x.file_name = o.file_name
WHERE x.line_no > 0 AND (o.closing_no IS NULL OR x.line_no <> o.closing_no)
  AND x.line_no - 1 >= o.off
"""

NORMALIZE_EXPORT_HEADERS_SQL = f"""
SELECT file_name, CAST(u.pos - 1 AS INTEGER) AS position, u.raw_name,
       replace(lower(u.raw_name), ' ', '_') AS stored_name
FROM (SELECT file_name, string_split(line, ',') AS parts FROM landing_lines
      WHERE line_no = 0 AND {_DATA_FILE_SQL} AND suffix(file_name, 'csv')) h,
     LATERAL (SELECT unnest(h.parts) AS raw_name, generate_subscripts(h.parts, 1) AS pos) u
"""

SHRUNK_OR_VANISHED_FILES_SQL = f"""
WITH f AS (
  SELECT file_name, count(*) FILTER (WHERE line_no > 0)
           - CASE WHEN suffix(file_name, 'json') AND arg_max(line, line_no) = ']'
                       AND max(line_no) > 0 THEN 1 ELSE 0 END AS data_rows
  FROM landing_lines WHERE {_DATA_FILE_SQL} GROUP BY file_name),
p AS (SELECT DISTINCT file_name FROM landing_lines)
SELECT l.file_name, l.last_data_processed AS ledger_rows, f.data_rows AS current_rows,
       CASE WHEN p.file_name IS NULL THEN 'vanished' ELSE 'shrunk' END AS problem
FROM ingest_ledger l LEFT JOIN p ON p.file_name = l.file_name
     LEFT JOIN f ON f.file_name = l.file_name
WHERE p.file_name IS NULL OR f.data_rows < l.last_data_processed
"""
