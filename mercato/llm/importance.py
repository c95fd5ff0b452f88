"""Importance resampling: draw the documents whose words are most like those of a target text set.

Features are hashed into a fixed number of buckets. A bucket's gain says how much
more common its features are in the target than in the corpus; a document weighs
the mean gain of its features. Noise drawn from the document's id turns the
weights into a reproducible sample without replacement (Gumbel top-k).
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.tables import rows_with_ids
from mercato.session import materialize

BUCKETS, GRAMS, SEED = 10_000, (1, 1), 2024
MIN_WORDS, PERCENT = 20, 10
#: Words hold digits, letters a to z and every character beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Bytes of text that are split into words at a time; a longer text is taken alone.
STEP_BYTES = 4 << 20


def _few_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of at most STEP_BYTES of text, or of one text."""
    step = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // STEP_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(texts)]
    return (texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def hashed_features(texts: pa.Array, grams: tuple[int, int], buckets: int) -> tuple[np.ndarray, list]:
    """Words of each text, and per length of word runs: every run's bucket, text by text, and each text's runs."""
    words = pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN_WORDS)
    coded = pc.dictionary_encode(pc.list_flatten(words))
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy(zero_copy_only=False))
    word, vocabulary = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
    if len(word):  # splitting leaves empty ends
        real = pc.not_equal(vocabulary, "").to_numpy(zero_copy_only=False)[word]
        text, word = text[real], word[real].astype(np.int64)
    run, runs, found = word, vocabulary, []
    for n in range(1, grams[1] + 1):
        if n > 1:  # each run grows by the word that follows it
            pairs, run = np.unique(run[:len(word[n - 1:])] * len(vocabulary) + word[n - 1:], return_inverse=True)
            first, last = np.divmod(pairs, max(len(vocabulary), 1))
            runs = pc.binary_join_element_wise(runs.take(pa.array(first)), vocabulary.take(pa.array(last)), " ")
        if n >= grams[0]:
            within = text[:len(run)] == text[n - 1:]
            bucket = np.array([zlib.crc32(r) % buckets for r in runs.cast(pa.binary()).to_pylist()], np.int64)
            found.append((bucket[run[within]], np.bincount(text[:len(run)][within], minlength=len(texts))))
    return np.bincount(text, minlength=len(texts)), found


def bucket_counts(documents: DataFrame, grams: tuple[int, int] = GRAMS, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Every task sends one count per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in _few_texts(batch.column(0)):
                for found, _ in hashed_features(texts, grams, buckets)[1]:
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(used), "n": pa.array(total[used])})

    counts = np.zeros(buckets, np.int64)
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"))
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, smoothed by 1."""
    s_all, t_all = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def importance_weights(documents: DataFrame, gains: np.ndarray, grams: tuple[int, int] = GRAMS) -> DataFrame:
    """Per document: doc_id, n_words, n_features and weight, the floored mean gain (0 without features)."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in _few_texts(batch.column(1)):
                n_words, found = hashed_features(texts, grams, len(gains))
                n_features, total = np.zeros((2, len(texts)), np.int64)
                for bucket, lengths in found:
                    sums, ends = np.concatenate([[0], np.cumsum(gains[bucket])]), np.cumsum(lengths)
                    total += sums[ends] - sums[ends - lengths]
                    n_features += lengths
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(done, len(texts)), "n_words": pa.array(n_words),
                    "n_features": pa.array(n_features), "weight": pa.array(total // np.maximum(n_features, 1))})
                done += len(texts)

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long"))


def importance_ranks(documents: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
                     grams: tuple[int, int] = GRAMS, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents by their likeness to the texts of ``target``.

    Returns doc_id, n_features, weight, score and rank for every row of
    ``documents``; rank counts from 1 by falling score and rising doc_id, and is
    null for rows that are not drawn. Only documents with ``min_words`` words
    take part. Null texts count as empty; repeated rows are drawn one by one;
    a null doc_id draws its noise from the seed alone. Other columns are not read.
    """
    gains = bucket_gains(bucket_counts(documents, grams, buckets), bucket_counts(target, grams, buckets))
    uniform = (F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id")), 256), 1, 8), 16, 10)
               .cast("double") + 0.5) / 4294967296.0
    weighed = materialize(importance_weights(documents, gains, grams).select(
        "doc_id", "n_features", "weight", (F.col("n_words") >= min_words).alias("fit"),
        (F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).alias("score")), "importance-weights")
    # Ranges of the order are sorted apart; a row's place is its range's start plus its place there.
    order = [F.desc("fit"), F.desc("score"), F.asc("doc_id")]
    dealt = materialize(weighed.repartitionByRange(*order).sortWithinPartitions(*order)
                        .withColumn("at", F.monotonically_increasing_id()), "importance-order")
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    sizes = dealt.groupBy(part.alias("part")).agg(F.count("*").alias("rows"), F.count_if("fit").alias("fit_rows"))
    starts = sizes.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("start"),
                          F.sum("fit_rows").over(Window.partitionBy()).alias("fit_rows"))
    rank = F.col("start") + place + 1
    drawn = F.col("fit") & (rank <= F.floor(F.col("fit_rows") * percent / 100))
    return (dealt.withColumn("part", part).join(F.broadcast(starts), "part")
            .select("doc_id", "n_features", "weight", "score", F.when(drawn, rank).alias("rank")))


def resample(documents: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The rows of ``documents`` that ``importance_ranks`` draws, with all their columns."""
    ranks = importance_ranks(documents, target, **options)
    return rows_with_ids(documents, materialize(ranks.where("rank is not null").select("doc_id").distinct(), "drawn"))
