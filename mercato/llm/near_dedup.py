"""Near duplicates of documents: circulant MinHash, bands, and exact Jaccard of word shingles.

One permutation shuffles the hashed shingles; a second one, shifted by one place
for each coordinate, ranks them. A signature is thus the column-wise minimum of
one window of the second permutation per shingle. Documents that agree in a band
of their signatures are candidates, and full shingle sets decide.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm.linking import linked_groups
from mercato.llm.tables import rows_with_ids
from mercato.session import materialize, small_batches

SHINGLE_WORDS = 5
PERCENT = 85
ROWS = 5
ONE_MISS_IN = 120_000  # pairs at the least similarity, for want of a common band
RANGE_BITS = 20
BYTES_A_STEP = 1 << 19  # hashing words takes some 40 times as much memory
SHINGLES_A_STEP = 4_096

BLANK = re.compile(rb"[\x20\x09-\x0D]")

LONGS = T.ArrayType(T.LongType())
SIGNATURE_TYPE = T.StructType([T.StructField(n, T.LongType()) for n in ("n_shingles", "h1", "h2")]
                              + [T.StructField(n, LONGS) for n in ("bands", "sketch")])
PLACES_A_LONG = 32  # a sketch holds the last two bits of each coordinate


def band_count(percent: int) -> int:
    """Bands that pairs alike by ``percent`` need to miss each other once in ONE_MISS_IN times at most."""
    return math.ceil(math.log(ONE_MISS_IN) / -math.log1p(-min(percent / 100, 0.999) ** ROWS))


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit hash of each 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A to Z lower-cased, and the number of words of each text."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(~blank & np.r_[True, blank[:-1]])
    ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.r_[0, np.searchsorted(starts, ends)])
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    data = data[starts[0]:]
    letters = data.astype(np.uint64) + np.uint64(1)
    letters[(data >= 65) & (data <= 90)] += np.uint64(32)
    letters[blank[starts[0]:]] = 0
    begin = starts - starts[0]
    lengths = np.diff(np.r_[begin, len(data)])
    place = np.arange(len(data)) - np.repeat(begin, lengths)
    powers = np.full(lengths.max(), 0x9E3779B97F4A7C15, np.uint64)
    powers = np.multiply.accumulate(powers)
    return _mixed(np.add.reduceat(_mixed(letters) * powers[place], begin)), counts


def _parts(data: bytes) -> list[bytes]:
    """A text cut at blanks into parts of about BYTES_A_STEP; a word is never cut."""
    cuts, at = [0], BYTES_A_STEP
    while at < len(data):
        blank = BLANK.search(data, at)
        if not blank:
            break
        cuts.append(blank.start())
        at = cuts[-1] + BYTES_A_STEP
    return [data[a:b] for a, b in zip(cuts, [*cuts[1:], len(data)])]


def shingles(texts: list[str]) -> Iterator[np.ndarray]:
    """Distinct hashed shingles of each text: five words each, or all words if there are fewer."""
    at = 0
    while at < len(texts):
        some, size = [], 0
        while at < len(texts) and (not some or size + len(texts[at]) < BYTES_A_STEP):
            some.append(texts[at].encode("utf-8", "replace"))
            size += len(some[-1])
            at += 1
        if len(some) > 1:
            words, counts = _word_hashes(some)
        else:
            words = np.concatenate([_word_hashes([part])[0] for part in _parts(some[0])])
            counts = np.array([len(words)])
        ends = np.cumsum(counts)
        last = np.repeat(ends, counts)
        padded = np.r_[words, np.zeros(SHINGLE_WORDS, np.uint64)]
        joined = np.zeros(len(words), np.uint64)
        index = np.arange(len(words))
        for k in range(SHINGLE_WORDS):
            joined = joined * np.uint64(0xD1342543DE82EF95) + np.where(
                index + k < last, padded[k:k + len(words)], np.uint64(0))
        joined = _mixed(joined)
        for end, n in zip(ends.tolist(), counts.tolist()):
            yield np.unique(joined[end - n:end - n + max(1, n - SHINGLE_WORDS + 1)] if n else joined[:0])


class CirculantMinHash:
    """Signatures of ``bands`` * ROWS coordinates from two permutations."""

    def __init__(self, bands: int):
        size, k = 1 << RANGE_BITS, bands * ROWS
        ranks = np.random.default_rng(20).permutation(size).astype(np.int32)
        self.windows = np.lib.stride_tricks.sliding_window_view(np.r_[ranks, ranks[:k]], k)
        self.factors = _mixed(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)

    def bands(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Signature of a non-empty set: one hash per band, and the sketch."""
        places = (_mixed(hashes + np.uint64(77)) >> np.uint64(64 - RANGE_BITS)).astype(np.int64)
        lowest = np.min([self.windows[places[i:i + SHINGLES_A_STEP]].min(axis=0)
                         for i in range(0, len(places), SHINGLES_A_STEP)], axis=0)
        rows = lowest.astype(np.uint64).reshape(-1, ROWS) + np.uint64(1)
        bits = np.zeros(-(-len(lowest) // PLACES_A_LONG) * PLACES_A_LONG, np.uint64)
        bits[:len(lowest)] = lowest & 3
        sketch = (bits.reshape(-1, PLACES_A_LONG) << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=1)
        return _mixed((_mixed(rows) * self.factors).sum(axis=1)).view(np.int64), sketch.view(np.int64)


def maybe_similar(percent: int):
    """Function that tells from two sketches whether their sets may be similar.

    It turns down a pair at ``percent`` only when five standard deviations more
    coordinates differ than expected, about once in 200,000 times.
    """
    places = band_count(percent) * ROWS
    expected = places * (1 - percent / 100) * 0.75  # a quarter of differing coordinates share two bits
    limit = expected + 5 * (expected * (1 - expected / places)) ** 0.5

    def likely(a: Column, b: Column) -> Column:
        differ = F.lit(0)
        for i in range(-(-places // PLACES_A_LONG)):
            x = a[i].bitwiseXOR(b[i])
            differ = differ + F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
        return differ <= limit

    return likely


def _signed(x: np.uint64) -> int:
    return int(np.asarray(x, np.uint64).view(np.int64))


def _signature(text: Column, bands: int) -> Column:
    @F.pandas_udf(SIGNATURE_TYPE)
    def signature(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        minhash = CirculantMinHash(bands)
        for texts in batches:
            rows = [(len(s), _signed(s.sum()), _signed(_mixed(s).sum()), *(minhash.bands(s) if len(s) else ([], [])))
                    for s in shingles(texts.tolist())]
            yield pd.DataFrame(rows, columns=["n_shingles", "h1", "h2", "bands", "sketch"])

    return signature(text)


@F.pandas_udf(LONGS)
def _shingle_set(texts: pd.Series) -> pd.Series:
    return pd.Series([s.view(np.int64) for s in shingles(texts.tolist())], dtype=object)


def near_duplicates(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Every document's group of near duplicates: doc_id, n_shingles, component_id and kept.

    Two documents are linked when their shingle sets have a Jaccard similarity of
    at least ``percent``, checked on the full sets; component_id is the smallest
    doc_id that links lead to, and that document is kept. Texts without words,
    null ones too, are linked with nothing. Documents with equal sets go through
    the search as one, so copies are never paired with each other.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    with small_batches(documents.sparkSession):
        signed = materialize(documents.select("doc_id", _signature(text, band_count(percent)).alias("s"))
                             .select("doc_id", "s.*"), "signatures")
    equal = ["n_shingles", "h1", "h2"]
    first = signed.where("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("first_id"))
    signed_first = materialize(signed.join(first, equal, "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id"),
        *(F.when(F.col("first_id") == F.col("doc_id"), F.col(c)).alias(c) for c in ("bands", "sketch"))), "signatures")
    banded = signed_first.where("bands is not null").select(
        F.col("doc_id").alias("id"), F.posexplode("bands")).select("id", F.xxhash64("pos", "col").alias("bucket"))
    shared = banded.groupBy("bucket").count().where("count > 1").select("bucket")
    members = materialize(banded.join(shared, "bucket").select("bucket", "id"), "bucket-members")
    ids = materialize(members.select(F.col("id").alias("doc_id")).distinct(), "candidates")
    with small_batches(documents.sparkSession):
        sets = materialize(rows_with_ids(documents.select("doc_id", text), ids)
                           .select(F.col("doc_id").alias("id"), _shingle_set("text").alias("values")), "shingle-sets")
    sets = sets.join(signed_first.select(F.col("doc_id").alias("id"), "sketch"), "id")
    groups = linked_groups(members, sets, percent, maybe_similar(percent))
    component = F.coalesce("component", "first_id")
    return (signed_first.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))
