"""Secrets in texts: known forms, and random strings that a tokenizer splits into short pieces.

A byte-pair vocabulary holds the common parts of words, so ordinary text takes
three or more characters a token, while keys and passwords take about one or two.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_NAMES = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
#: Hex digits in MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 digests.
DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}
DIGEST = re.compile(r"[0-9a-f]+|[0-9A-F]+")
UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
#: Runs of letters, numbers or both that separators hold together: names, if the letters make words.
NAME = re.compile(r"([A-Z]?[a-z]*|[A-Z]+|[0-9]+)([-_/+=]+([A-Z]?[a-z]*|[A-Z]+|[0-9]+))*")
LETTERS = re.compile(r"[A-Za-z]+")
MIN_LETTERS = 8  # a name with fewer is a number with a short prefix or unit
MAX_CHARS_PER_TOKEN = 2.2

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of secrets of known forms, in code points."""
    found = []
    if ("=" in text or ":" in text) and any(n in text.lower() for n in ASSIGN_NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def is_name(string: str, encoding: tiktoken.Encoding) -> bool:
    """Whether a string is made of numbers and of words that take many characters a token."""
    if not NAME.fullmatch(string):
        return False
    words = LETTERS.findall(string)
    letters = sum(map(len, words))
    return letters < MIN_LETTERS or letters > MAX_CHARS_PER_TOKEN * sum(
        len(encoding.encode_ordinary(f" {w.lower()}")) for w in words)


def random_strings(text: str, encoding: tiktoken.Encoding) -> list[tuple[int, int, int]]:
    """Long strings that take few characters a token, but for digests, UUIDs and names."""
    found = []
    for m in CANDIDATE.finditer(text):
        word = m[0]
        if UUID.fullmatch(word) or len(word) in DIGEST_LENGTHS and DIGEST.fullmatch(word):
            continue
        if len(word) <= MAX_CHARS_PER_TOKEN * len(encoding.encode_ordinary(word)) and not is_name(word, encoding):
            found.append((m.start(), 3, m.end()))
    return found


def find_secrets(documents: DataFrame, ranks_file: str | None = None, out: str = "secrets") -> DataFrame:
    """Add column ``out``: the secrets of each whole text by start, then kind.

    ``ranks_file`` is a tiktoken vocabulary, by default byte_bpe_50k.tiktoken in
    TOKENIZER_DIR; its content goes to the workers with the job. A random string
    that overlaps a secret of a known form is not listed again. Null and empty
    texts have no secrets. A column named like ``out`` is replaced.
    """
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = documents.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf(SPANS_TYPE)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = map(bytes.split, ranks.value.splitlines())
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                                     mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})
        for texts in batches:
            spans = []
            for text in texts:
                known = known_secrets(text)
                more = [r for r in random_strings(text, encoding)
                        if not any(r[0] < k[2] and k[0] < r[2] for k in known)]
                spans.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(known + more)])
            yield pd.Series(spans, dtype=object)

    return documents.withColumn(out, scan(F.coalesce(F.col("text"), F.lit(""))))
