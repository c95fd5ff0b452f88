"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then of the whole.

Only documents that share length and beginning with another one have their
whole content read and hashed. Texts are equal when identical after lower-casing
A to Z. Groups are summed up before the shuffle, so one text that fills much of
the table costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.tables import lower_ascii, rows_with_ids
from mercato.session import materialize

PREFIX_CHARS = 128


def text_digest(text: Column) -> Column:
    """SHA-256 of the text after lower-casing A to Z, as lower-case hex; null counts as empty."""
    return F.sha2(lower_ascii(text), 256)


def _shared(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose keys occur more than once."""
    return rows.join(rows.groupBy(*keys).count().where("count > 1").select(*keys), keys, "left_semi")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Every document's group of equal texts: doc_id, keep_id, group_size and kept.

    The row with the largest doc_id stays. Null texts count as empty and are
    equal to each other; a text without an equal is its own group of one.
    """
    text = F.coalesce("text", F.lit(""))
    brief = materialize(documents.select(
        "doc_id", F.octet_length(text).alias("length"),
        F.xxhash64(lower_ascii(F.substring(text, 1, PREFIX_CHARS))).alias("prefix")), "exact-brief")
    alike = _shared(_shared(brief, ["length"]), ["length", "prefix"])
    alike = materialize(alike.select("doc_id"), "exact-alike")
    whole = materialize(rows_with_ids(documents.select("doc_id", "text"), alike)
                        .select("doc_id", F.unhex(text_digest(F.col("text"))).alias("digest")), "exact-whole")
    groups = (whole.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1"))
    repeated = whole.join(groups, "digest").select("doc_id", "keep_id", "group_size")
    return (brief.select("doc_id").join(repeated, "doc_id", "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept")))
