"""Whole-row fingerprints for duplicate detection without shuffling whole rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _value(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c + F.lit(0.0)  # -0.0 and 0.0 compare equal by value
    return c


def row_fingerprint(df: DataFrame, cols: list[str] | None = None) -> Column:
    """128-bit fingerprint of a row: two 64-bit xxhash values plus a null mask.

    Equal rows (null equal to null, text by bytes, doubles by value) always get
    equal fingerprints; different rows collide with probability about 2^-128,
    so counting distinct fingerprints counts distinct rows while shuffling two
    longs per row instead of the row itself.
    """
    cols = list(cols or df.columns)
    values = [_value(df, c) for c in cols]
    nulls = F.array(*[F.col(c).isNull() for c in cols])
    return F.struct(F.xxhash64(nulls, *values).alias("h1"),
                    F.xxhash64(*reversed(values), nulls).alias("h2"))
