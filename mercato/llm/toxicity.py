"""Toxicity scores from the nearest labelled examples.

Terms are words and word beginnings that occur far more often in toxic than in clean
examples (by log-likelihood ratio and by rate). All words of a text together are one
further term, so that a single such word weighs less in a long text than in a short one,
and texts without any are near each other. Examples and documents become TF-IDF vectors
over these terms. The nearest examples by cosine are found exactly with an
inverted index in blocks: the largest weight of each term per block bounds the
cosine of every example in it, so blocks that cannot hold a nearer example are
never opened. Votes weighted by closeness give the score, and the nearest
examples are returned as evidence.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5)
MAX_EXAMPLES = 20_000
MAX_TERMS = 4_096
MIN_ASSOCIATION = 18.0
MIN_LIFT = 4.0
NEIGHBOURS = 15
BLOCK = 64
PRIOR_WEIGHT = 0.5
WORDS_REMEMBERED = 100_000  # by each Python worker, about 15 MB
ROWS_A_BATCH = 20_000

SCORE_TYPE = ("struct<score:double,"
              "evidence:array<struct<doc_id:bigint,similarity:double,label:int>>>")


def terms_of(word: str) -> list[str]:
    """The terms a lower-case word counts for: itself and its beginnings ('idio-')."""
    return [word, *(word[:n] + "-" for n in PREFIXES if len(word) > n)]


@dataclass
class NearestExamples:
    """TF-IDF vectors of labelled examples in a block-max inverted index.

    ``postings[t]`` holds (example numbers, weights) of term ``t`` in example
    order; ``starts[t]`` its first posting in each block; ``bounds[t]`` its
    largest weight in each block. The last entry of ``idf`` stands for all words
    of a text together.
    """

    terms: dict[str, int]
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    prior: float
    postings: list = field(default_factory=list)
    starts: np.ndarray | None = None
    bounds: np.ndarray | None = None

    def index(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        blocks = max(1, -(-len(vectors) // BLOCK))
        numbers = np.repeat(np.arange(len(vectors)), [len(t) for t, _ in vectors])
        terms = np.concatenate([t for t, _ in vectors]) if vectors else np.zeros(0, int)
        weights = np.concatenate([w for _, w in vectors]) if vectors else np.zeros(0)
        self.starts = np.zeros((len(self.idf), blocks + 1), np.int64)
        self.bounds = np.zeros((len(self.idf), blocks))
        order = np.lexsort((numbers, terms))
        numbers, terms, weights = numbers[order], terms[order], weights[order]
        edges = np.searchsorted(terms, np.arange(len(self.idf) + 1))
        for t in range(len(self.idf)):
            at = slice(edges[t], edges[t + 1])
            self.postings.append((numbers[at], weights[at]))
            self.starts[t] = np.searchsorted(numbers[at], np.arange(blocks + 1) * BLOCK)
            np.maximum.at(self.bounds[t], numbers[at] // BLOCK, weights[at])

    def vector(self, counts: Counter, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Unit TF-IDF vector of term counts in a text of so many words: ascending term numbers and weights."""
        found = sorted(counts)
        weights = [1 + math.log(counts[t]) for t in found]
        terms = np.array([*found, len(self.idf) - 1], np.int64)
        weights = np.array([*weights, math.sqrt(words)]) * self.idf[terms]
        return terms, weights / max(np.linalg.norm(weights), 1e-12)

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> list[tuple[float, int]]:
        """The NEIGHBOURS examples of highest cosine above 0, exactly; ties take the first ones."""
        limits = weights @ self.bounds[terms]
        best: list[tuple[float, int]] = []
        for block in np.argsort(-limits, kind="stable"):
            floor = -best[-1][0] if len(best) == NEIGHBOURS else 0.0
            if limits[block] <= floor + 1e-12:
                break
            found = np.zeros(BLOCK)
            for t, w in zip(terms.tolist(), weights.tolist()):
                a, b = self.starts[t, block], self.starts[t, block + 1]
                numbers, stored = self.postings[t]
                found[numbers[a:b] - block * BLOCK] += w * stored[a:b]
            best = sorted(best + [(-found[i], int(block * BLOCK + i)) for i in np.flatnonzero(found > floor)])
            best = best[:NEIGHBOURS]
        return [(-s, i) for s, i in best]

    def score(self, near: list[tuple[float, int]]) -> float:
        """Share of toxic votes, each weighted by squared cosine, drawn towards the base rate."""
        votes = [(s * s, self.labels[i]) for s, i in near]
        return float((sum(w * y for w, y in votes) + PRIOR_WEIGHT * self.prior)
                     / (sum(w for w, _ in votes) + PRIOR_WEIGHT))


def _counter(terms: dict[str, int]):
    """Function that counts the known terms and all words of a text, remembering words it has met."""
    met: dict[str, tuple[int, ...]] = {}

    def count(text: str) -> tuple[Counter, int]:
        out: Counter = Counter()
        words = WORD.findall(text.lower())
        for word, n in Counter(words).items():
            known = met.get(word)
            if known is None:
                if len(met) >= WORDS_REMEMBERED:
                    met.clear()
                known = met[word] = tuple(terms[t] for t in terms_of(word) if t in terms)
            for term in known:
                out[term] += n
        return out, len(words)

    return count


def _term_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Examples of either label that hold each term, summed within the task."""
    toxic: Counter = Counter()
    clean: Counter = Counter()
    for batch in batches:
        for label, text in zip(batch["label"], batch["text"]):
            words = set(WORD.findall(text.lower()))
            (toxic if label else clean).update({t for w in words for t in terms_of(w)})
    names = list(toxic.keys() | clean.keys())
    for at in range(0, len(names), ROWS_A_BATCH):
        some = names[at:at + ROWS_A_BATCH]
        yield pd.DataFrame({"term": some, "toxic": [toxic[t] for t in some],
                            "clean": [clean[t] for t in some]})


def _association(n_toxic: int, n_clean: int):
    """Log-likelihood ratio of a term's document counts against equal rates in both labels."""
    total = n_toxic + n_clean
    expected_toxic = (F.col("toxic") + F.col("clean")) * F.lit(n_toxic / total)
    expected_clean = (F.col("toxic") + F.col("clean")) * F.lit(n_clean / total)
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    return 2 * (part(F.col("toxic"), expected_toxic) + part(F.col("clean"), expected_clean))


def fit(examples: DataFrame) -> NearestExamples:
    """Index labelled examples (doc_id, label, text), MAX_EXAMPLES or so of them.

    Without examples of both labels there is nothing to tell apart: every
    document then scores the share of toxic examples (0 without examples).
    """
    n = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    terms: list = []
    if toxic and clean:
        terms = (examples.select("label", "text")
                 .mapInPandas(_term_documents, "term string, toxic bigint, clean bigint")
                 .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                 .withColumn("association", _association(toxic, clean))
                 .where((F.col("association") >= MIN_ASSOCIATION)
                        & (F.col("toxic") * clean >= MIN_LIFT * F.col("clean") * toxic))
                 .orderBy(F.desc("association"), "term").limit(MAX_TERMS).collect())
    total = toxic + clean
    idf = np.array([*(1 + math.log((1 + total) / (1 + r["toxic"] + r["clean"])) for r in terms), 1.0])
    known = {r["term"]: i for i, r in enumerate(terms)}

    @F.pandas_udf("struct<terms:array<int>,words:bigint>")
    def found(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        count = _counter(known)
        for batch in texts:
            counted = [count(t) for t in batch]
            yield pd.DataFrame({"terms": [sorted(c.elements()) for c, _ in counted], "words": [n for _, n in counted]})

    rows = []
    if known:
        rows = (examples.select("doc_id", "label", found("text").alias("found")).select("doc_id", "label", "found.*")
                .where("words > 0").collect())
    rows.sort(key=lambda r: (sorted(set(r["terms"])), r["doc_id"]))  # like examples share blocks
    model = NearestExamples(known, idf, np.array([r["doc_id"] for r in rows], np.int64),
                            np.array([r["label"] for r in rows], np.int64), toxic / max(total, 1))
    model.index([model.vector(Counter(r["terms"]), r["words"]) for r in rows])
    return model


def score_toxicity(documents: DataFrame, model: NearestExamples, out: str = "toxicity") -> DataFrame:
    """Add a struct column ``out``: score (0 to 1) and evidence, the three nearest examples.

    Whole texts are read. A null or empty text, or one without any word,
    has no neighbours and scores the base rate. Other columns stay as they are;
    one named like ``out`` is replaced.
    """

    @F.pandas_udf(SCORE_TYPE)
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        count = _counter(model.terms)
        for batch in texts:
            seen: dict = {}
            scores, evidence = [], []
            for text in batch:
                counts, words = count(text or "")
                # Without a known term, the number of words does not change the vector's direction.
                key = tuple(sorted(counts.items())), words if counts else min(words, 1)
                if key not in seen:
                    near = model.nearest(*model.vector(counts, words)) if words and len(model.ids) else []
                    seen[key] = model.score(near), [
                        {"doc_id": int(model.ids[i]), "similarity": s, "label": int(model.labels[i])}
                        for s, i in near[:3]]
                scores.append(seen[key][0])
                evidence.append(seen[key][1])
            yield pd.DataFrame({"score": scores, "evidence": evidence})

    return documents.withColumn(out, score(F.coalesce(F.col("text"), F.lit(""))))
