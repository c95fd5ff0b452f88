"""Near-duplicate lines across all documents; one line of each group stays.

Lines are compared by character shingles, with both ends of the line marked, so
text without blanks and short lines count in full. MinHash signatures put lines in
buckets, the full shingle sets of candidate pairs decide, and linked lines form
groups. A line that many documents share is one item, known by its 64-bit hash.

The signatures use somewhat longer shingles than the comparison: unrelated lines
hardly share those, while lines alike by 80 % still share about 73 % of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm.linking import PARITY_LONGS, linked_groups
from mercato.llm.tables import rows_with_ids
from mercato.session import materialize

SHINGLE_CHARS, BAND_CHARS = 5, 7
NOT_BLANK = r"[^\s\p{Z}]"
PERCENT = 80
BANDS, ROWS = 16, 4  # lines that share 73 % of their longer shingles share a band 995 times in 1,000
END = "\n"  # marks both ends of a line, which never holds one itself
#: Characters that are hashed, and shingles that are ranked, at a time.
STEP_CHARS, STEP_SHINGLES = 1 << 20, 1 << 15
#: Ranks of a coordinate: the shingle hashes, each with other bits flipped. Masks far apart rank alike for no one.
MASKS = np.random.default_rng(9).permutation(np.arange(BANDS * ROWS, dtype=np.uint32) * np.uint32(2**32 // (BANDS * ROWS)))
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _lines(documents: DataFrame) -> DataFrame:
    """One row per line that is not blank: doc_id, line_no from 0, line and its hash."""
    text = F.coalesce("text", F.lit(""))
    lines = documents.select("doc_id", F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    line = F.lower(F.trim("line"))
    return (lines.select("doc_id", "line_no", line.alias("line")).where(F.col("line").rlike(NOT_BLANK))
            .withColumn("line_hash", F.xxhash64("line")))


def _shingles(lines: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shingles of all lines, one after the other, and where each line's begin.

    A line too short for a shingle of this size is filled up with end marks.
    """
    lines = [line.ljust(size - 2, END) for line in lines]
    codes = np.frombuffer(f"{END}{END.join(lines)}{END}".encode("utf-32-le", "surrogatepass"), np.uint32)
    hashes = np.zeros(len(codes) - size + 1, np.uint64)
    for k in range(size):
        hashes = (hashes ^ codes[k:k + len(hashes)]) * FACTOR
        hashes ^= hashes >> np.uint64(32)
    lengths = np.array([len(line) for line in lines])
    starts = np.cumsum(lengths + 1) - lengths - 1
    within = np.ones(len(hashes) + size, bool)  # windows that reach into the next line are left out
    for k in range(size - 2):
        within[starts[1:] - 1 - k] = False
    counts = lengths + 3 - size
    return hashes[within[:len(hashes)]], np.cumsum(counts) - counts


def _some_lines(lines: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Slices of at most STEP_CHARS characters, or of one line, with the place of their first line."""
    at = size = 0
    for i, line in enumerate(lines):
        if i > at and size + len(line) > STEP_CHARS:
            yield at, lines[at:i]
            at, size = i, 0
        size += len(line)
    if at < len(lines):
        yield at, lines[at:]


def _band_hashes(lines: list[str]) -> np.ndarray:
    """One hash per line and band: the least ranks of the line's shingles in each of the band's ROWS orders."""
    hashes, begin = _shingles(lines, BAND_CHARS)
    hashes = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full((len(MASKS), len(lines)), np.uint32(2**32 - 1))
    for start in range(0, len(hashes), STEP_SHINGLES):  # short runs stay in the processor's cache
        some = hashes[start:start + STEP_SHINGLES]
        first = np.searchsorted(begin, start, "right") - 1
        last = np.searchsorted(begin, start + len(some))
        cuts = np.maximum(begin[first:last] - start, 0)
        for i, mask in enumerate(MASKS):
            least[i, first:last] = np.minimum(least[i, first:last], np.minimum.reduceat(some ^ mask, cuts))
    bands = np.zeros((BANDS, len(lines)), np.uint64)
    for row in least.reshape(BANDS, ROWS, -1).transpose(1, 0, 2):
        bands = (bands ^ row) * FACTOR
        bands ^= bands >> np.uint64(31)
    return (bands + np.arange(BANDS, dtype=np.uint64)[:, None] * FACTOR).T


def _buckets(lines: DataFrame) -> DataFrame:
    """MinHash buckets (bucket, id) of lines (line_hash, line). A line that stands often in a task counts once there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, first = np.unique(batch.column(0).to_numpy(zero_copy_only=False), return_index=True)
            texts = batch.column(1).take(pa.array(first)).to_pylist()
            for at, some in _some_lines(texts):
                buckets = _band_hashes(some).view(np.int64).ravel()
                yield pa.record_batch({"bucket": buckets, "id": np.repeat(ids[at:at + len(some)], BANDS)})

    return lines.select("line_hash", "line").mapInArrow(run, "bucket long, id long")


def _shared(buckets: DataFrame) -> DataFrame:
    """The rows of buckets that hold several lines, from one shuffle: neighbours in order of id differ somewhere."""
    in_bucket = Window.partitionBy("bucket").orderBy("id")
    least, most = F.min("id").over(in_bucket), F.lead("id").over(in_bucket)
    return (buckets.withColumn("before", least).withColumn("after", most)
            .where("before != id or after != id").select("bucket", "id").distinct())


@F.pandas_udf(T.StructType().add("size", T.IntegerType()).add("parities", T.ArrayType(T.LongType())))
def _facts(lines: pd.Series) -> pd.DataFrame:
    """Number of different shingles of each line, and which hash values an odd number of them fall on, as bits."""
    rows = []
    for _, some in _some_lines(lines.tolist()):
        hashes, begin = _shingles(some, SHINGLE_CHARS)
        for shingles in np.split(hashes, begin[1:]):
            shingles = np.unique(shingles)
            odd = np.bincount((shingles % np.uint64(64 * PARITY_LONGS)).astype(np.int64), minlength=64 * PARITY_LONGS) & 1
            rows.append((len(shingles), np.packbits(odd.astype(np.uint8)).view(np.int64)))
    return pd.DataFrame(rows, columns=["size", "parities"])


def _alike(percent: int):
    """Function that tells whether two lines have a Jaccard similarity of at least ``percent``."""

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        def similar(x: str, y: str) -> bool:
            x, y = (np.unique(_shingles([line], SHINGLE_CHARS)[0]) for line in (x, y))
            both = len(np.intersect1d(x, y, assume_unique=True))
            return both * 100 >= (len(x) + len(y) - both) * percent

        return pd.Series([similar(x, y) for x, y in zip(a, b)], dtype=bool)

    return alike


def repeated_lines(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Lines to drop, one row per document: doc_id, n_lines (not blank) and dropped, their numbers from 0.

    Lines are trimmed and lower-cased. Of each group of lines alike by at least
    ``percent``, the first line of the smallest doc_id stays. Blank lines are left
    alone; null and empty texts have no lines. Rows that repeat a doc_id count as
    one document: its row holds the numbers that are dropped in any of them.
    """
    lines = _lines(documents)
    members = materialize(_shared(_buckets(lines)), "line-buckets")
    ids = materialize(members.select(F.col("id").alias("line_hash")).distinct(), "line-candidates")
    candidates = rows_with_ids(lines.select("line_hash", "line"), ids, "line_hash").dropDuplicates(["line_hash"])
    sets = materialize(candidates.select(F.col("line_hash").alias("id"), F.col("line").alias("values"),
                                         _facts("line").alias("facts")).select("id", "values", "facts.*"), "line-sets")
    groups = linked_groups(members, sets, percent, alike=_alike(percent))
    places = materialize(lines.select("doc_id", "line_no", "line_hash"), "line-places")
    firsts = (places.groupBy("line_hash").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n"))
              .join(groups.withColumnRenamed("node", "line_hash"), "line_hash", "left"))
    best = firsts.where("component is not null").groupBy("component").agg(F.min("first").alias("group_first"))
    stays = (firsts.join(best, "component", "left").where("n > 1 or group_first is not null")
             .select("line_hash", F.coalesce("group_first", "first").alias("stays")))
    extra = F.col("stays").isNotNull() & (F.col("stays") != F.struct("doc_id", "line_no"))
    counted = (places.join(stays, "line_hash", "left").groupBy("doc_id")
               .agg(F.count("*").alias("n_lines"), F.sort_array(F.collect_list(F.when(extra, F.col("line_no")))).alias("dropped")))
    return (documents.select("doc_id").join(counted, "doc_id", "left")
            .select("doc_id", F.coalesce("n_lines", F.lit(0).cast("long")).alias("n_lines"),
                    F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped")))


def drop_lines(documents: DataFrame, repeated: DataFrame) -> DataFrame:
    """The documents without their repeated lines (doc_id, dropped); other columns stay as they are."""
    dropped = repeated.where(F.size("dropped") > 0).select("doc_id", F.col("dropped").alias("_dropped"))
    kept = F.expr("array_join(filter(split(text, '\n'), (line, i) -> not array_contains(_dropped, i)), '\n')")
    return (documents.join(dropped, "doc_id", "left")
            .withColumn("text", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(kept)).drop("_dropped"))
