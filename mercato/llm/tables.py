"""Small helpers on DataFrames that the operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Ids that one broadcast may hold: 16 MB of longs.
MAX_BROADCAST_IDS = 2_000_000


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def rows_with_ids(rows: DataFrame, ids: DataFrame, key: str = "doc_id", among: bool = True) -> DataFrame:
    """The rows whose key is among ``ids`` (one column of distinct longs, already stored), or the others.

    A list of at most MAX_BROADCAST_IDS is broadcast, so that wide rows such as
    texts are not shuffled; a longer one is joined by shuffle.
    """
    few = ids.limit(MAX_BROADCAST_IDS + 1).count() <= MAX_BROADCAST_IDS
    return rows.join(F.broadcast(ids) if few else ids, key, "left_semi" if among else "left_anti")
