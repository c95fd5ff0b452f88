"""Ranking all rows of a table by a value without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import materialize


def score_starts(rows: DataFrame, value: str, n: int, scores: int = 5) -> list[tuple[int, object]]:
    """The lowest value of every score that occurs, where a value scores 1 + floor(scores * lower / n).

    ``lower`` is the number of rows with a strictly lower value, nulls being lowest.
    Equal values are counted first, then sorted in ranges that many tasks share. Only
    the starts come back to the driver, at most ``scores`` of them.
    """
    counts = rows.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranges = materialize(counts.repartitionByRange(F.col(value).asc_nulls_first())
                         .withColumn("_range", F.spark_partition_id()), "value-ranges")
    # One row per range of values.
    before = (ranges.groupBy("_range").agg(F.sum("_n").alias("_total"))
              .withColumn("_before", F.coalesce(F.sum("_total").over(
                  Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    within = (Window.partitionBy("_range").orderBy(F.col(value).asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, -1))
    lower = F.col("_before") + F.coalesce(F.sum("_n").over(within), F.lit(0))
    scored = (ranges.join(before.select("_range", "_before"), "_range")
              .select(value, lower.alias("_lower"))
              .select(value, (F.expr(f"_lower * {scores} div {n}") + 1).cast("int").alias("_score")))
    return [(r._score, r.start) for r in
            scored.groupBy("_score").agg(F.min(value).alias("start")).orderBy("_score").collect()]


def score_of(value: str, starts: list[tuple[int, object]]) -> Column:
    """The score of a value by the starts of all scores; null and the lowest values score 1."""
    score = F.lit(1)
    for number, start in starts:
        if number > 1:
            score = F.when(F.col(value) >= F.lit(start), number).otherwise(score)
    return score.cast("int")
