"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.session import materialize

SAMPLE_BUCKETS = 1 << 30


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: crc32 of its id written as text, modulo the number of folds."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column,
                    max_rows: int) -> DataFrame:
    """Texts and 0/1 labels (doc_id, label, text) to fit on, about ``max_rows`` at most.

    ``usable`` says which rows of ``labels`` may be learned from. When there are
    more than ``max_rows``, documents are taken by a hash of their id, so reruns
    take the same ones. The sampled ids are bounded, so they are broadcast and
    the texts are not shuffled. Null texts count as empty; null labels are left out.
    """
    rows = (labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
            .select("doc_id", F.col(label).cast("int").alias("label")))
    n = rows.count()
    if n > max_rows:
        rows = rows.where(F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(SAMPLE_BUCKETS))
                          < int(SAMPLE_BUCKETS * max_rows / n))
    rows = rows.groupBy("doc_id").agg(F.max("label").alias("label"))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return materialize(texts.join(F.broadcast(rows), "doc_id").select("doc_id", "label", "text"),
                       "labelled-sample")
