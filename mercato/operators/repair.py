"""Repairing comma-damaged delivery export lines.

Some delivery exports split three values at a comma (the order id, notes and
special instructions) and end every line with two extra empty fields, giving
35 comma-separated pieces for 30 columns. A line is split at every comma,
quotes ignored, into pieces p0..pn-1:

* n = 35: the fields are p0, p1-p2, p3, p4, p5, "p6 p7", p8..p22, "p23 p24", p25..p32
* 30 <= n <= 34: the first 30 pieces (well-formed lines, possibly with extra fields)
* otherwise the line cannot be repaired and goes to quarantine.

All of it is array arithmetic on ``split``, so it stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.text import first_digit_run
from mercato.operators.parse import decimals_as_text, parse_csv_line, typed_fields
from mercato.schemas import DELIVERY_FIELDS, struct_of

DELIVERY_WIDTH = 30
SPLIT_WIDTH = 35
DELIVERY_LINE_SCHEMA = struct_of(DELIVERY_FIELDS)


def pieces(line: Column) -> Column:
    return F.split(line, ",", -1)


def repaired_fields(p: Column) -> Column:
    """The 30 repaired fields of a piece array (null when the line cannot be repaired)."""
    n = F.size(p)

    def at(i):  # 0-based piece
        return F.element_at(p, i + 1)

    def joined(i, sep):
        return F.concat(at(i), F.lit(sep), at(i + 1))

    split_line = F.concat(
        F.array(at(0), joined(1, "-"), at(3), at(4), at(5), joined(6, " ")),
        F.slice(p, 9, 15),                      # p8 .. p22
        F.array(joined(23, " ")),
        F.slice(p, 26, 8))                      # p25 .. p32
    return (F.when(n == SPLIT_WIDTH, split_line)
            .when((n >= DELIVERY_WIDTH) & (n < SPLIT_WIDTH), F.slice(p, 1, DELIVERY_WIDTH)))


def repair_kind(p: Column) -> Column:
    n = F.size(p)
    return (F.when(n == SPLIT_WIDTH, F.lit("split"))
            .when((n >= DELIVERY_WIDTH) & (n < SPLIT_WIDTH), F.lit("plain")))


def repair_delivery_lines(data: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")
                          ) -> DataFrame:
    """Kept columns, repaired (30 fields joined by commas) and kind, for repairable lines."""
    with_p = data.select(*keep, pieces(F.col("line")).alias("_p"))
    return (with_p.select(*keep,
                          F.array_join(repaired_fields(F.col("_p")), ",").alias("repaired"),
                          repair_kind(F.col("_p")).alias("kind"))
            .where(F.col("kind").isNotNull()))


def quarantine_delivery_lines(data: DataFrame) -> DataFrame:
    """Lines that split into fewer than 30 or more than 35 pieces, with their piece count."""
    n = F.size(pieces(F.col("line")))
    return (data.where((n < DELIVERY_WIDTH) | (n > SPLIT_WIDTH))
            .select("file_name", "line_no", n.cast("int").alias("pieces"), "line"))


def parse_repaired_deliveries(repaired: DataFrame,
                              keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Repaired lines typed into the 30 delivery columns, order_id reduced to its number.

    The repaired text holds no quoting of its own, so it is parsed with quoting off;
    empty or unparsable fields become null exactly as in order exports.
    """
    typed = repaired.select(*keep, parse_csv_line(F.col("repaired"), decimals_as_text(DELIVERY_LINE_SCHEMA),
                                                  {"quote": ""}).alias("_r"))
    return typed.select(*keep, *typed_fields("_r", DELIVERY_LINE_SCHEMA)).withColumn("order_id", first_digit_run("order_id"))


_PIECES = "string_split(line, ',')"

REPAIR_DELIVERY_EXPORTS_SQL = f"""
WITH d AS (
  SELECT file_name, line_no, {_PIECES} AS p FROM landing_lines
  WHERE line_no > 0 AND regexp_matches(file_name, 'csv$')
    AND contains(lower(file_name), 'deliveries')
    AND NOT contains(lower(file_name), 'customers') AND NOT contains(lower(file_name), 'orders'))
SELECT file_name, line_no,
  CASE WHEN len(p) = 35 THEN array_to_string(
         [p[1], p[2] || '-' || p[3], p[4], p[5], p[6], p[7] || ' ' || p[8]] || p[9:23]
         || [p[24] || ' ' || p[25]] || p[26:33], ',')
       ELSE array_to_string(p[1:30], ',') END AS repaired,
  CASE WHEN len(p) = 35 THEN 'split' ELSE 'plain' END AS kind
FROM d WHERE len(p) BETWEEN 30 AND 35
"""

QUARANTINE_BAD_DELIVERY_LINES_SQL = f"""
SELECT file_name, line_no, CAST(len({_PIECES}) AS INTEGER) AS pieces, line FROM landing_lines
WHERE line_no > 0 AND regexp_matches(file_name, 'csv$')
  AND contains(lower(file_name), 'deliveries')
  AND NOT contains(lower(file_name), 'customers') AND NOT contains(lower(file_name), 'orders')
  AND (len({_PIECES}) < 30 OR len({_PIECES}) > 35)
"""
