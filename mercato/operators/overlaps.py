"""Landing exports that share data lines, such as copied or re-sent files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.text import entity_of_name


def overlapping_exports(lines: DataFrame) -> DataFrame:
    """Pairs of exports of one entity with the different data lines of each and those in both.

    Files are found through an index from each line to the files that hold it.
    Lines held by the same files are counted together first, so that thousands
    of lines of a re-sent file make one row; only then are these files paired, the
    pairs of a long list by many tasks.
    """
    is_json = F.lower("file_name").endswith("json")
    data = (lines.where((F.col("line_no") > 0) & ~F.col("line").isin("", "]"))
            .select(entity_of_name("file_name").alias("entity"), "file_name",
                    F.when(is_json, F.regexp_replace("line", r",\z", "")).otherwise(F.col("line")).alias("line"))
            .where("entity is not null"))
    held = data.select("entity", "file_name", F.sha2("line", 256).alias("line")).distinct()
    by_files = (held.groupBy("entity", "line").agg(F.array_sort(F.collect_list("file_name")).alias("files"))
                .groupBy("entity", "files").agg(F.count("*").alias("n"))).checkpoint()
    totals = by_files.select("n", F.explode("files").alias("file_name")).groupBy("file_name").agg(F.sum("n").alias("lines"))
    firsts = (by_files.where(F.size("files") > 1).select("entity", "files", "n", F.posexplode("files").alias("at", "file_a"))
              .repartition("file_a", "at"))
    pairs = (firsts.select("entity", "file_a", "n", F.explode(F.expr("slice(files, at + 2, size(files))")).alias("file_b"))
             .groupBy("entity", "file_a", "file_b").agg(F.sum("n").alias("shared_lines")))
    return (pairs.join(totals.toDF("file_a", "lines_a"), "file_a").join(totals.toDF("file_b", "lines_b"), "file_b")
            .select("entity", "file_a", "file_b", "lines_a", "lines_b", "shared_lines",
                    (F.col("shared_lines") / F.least("lines_a", "lines_b")).alias("share")))


OVERLAPPING_EXPORTS_SQL = """
WITH data AS (
  SELECT DISTINCT file_name,
         CASE WHEN contains(lower(file_name), 'customers') THEN 'customers'
              WHEN contains(lower(file_name), 'orders') THEN 'orders' ELSE 'deliveries' END AS entity,
         CASE WHEN suffix(lower(file_name), 'json') AND suffix(line, ',') THEN line[:-2] ELSE line END AS line
  FROM (SELECT * FROM landing_lines UNION ALL SELECT * FROM landing_growth)
  WHERE line_no > 0 AND line NOT IN ('', ']') AND regexp_matches(lower(file_name), 'customers|orders|deliveries')),
totals AS (SELECT file_name, count(*) AS lines FROM data GROUP BY file_name),
pairs AS (
  SELECT a.entity, a.file_name AS file_a, b.file_name AS file_b, count(*) AS shared_lines
  FROM data a JOIN data b ON a.entity = b.entity AND a.line = b.line AND a.file_name < b.file_name
  GROUP BY ALL)
SELECT p.entity, file_a, file_b, a.lines AS lines_a, b.lines AS lines_b, shared_lines,
       shared_lines / least(a.lines, b.lines) AS share
FROM pairs p JOIN totals a ON a.file_name = file_a JOIN totals b ON b.file_name = file_b
"""
