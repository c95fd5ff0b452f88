"""SentencePiece byte-pair encoding and decoding, vectorised over the words of a batch.

A text is cut into words, and each distinct word of a batch is encoded once. The
symbols of all words lie in one flat array. In every round each word merges
all places of its best-ranked pair at once, from the left; finished words leave
the array, until no pair is left. The ids are those of the sentencepiece library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a blank in pieces
WORD = re.compile(f"{SPACE}({SPACE}*[^{SPACE}]+|{SPACE}*)")
NONE = np.iinfo(np.int64).max  # no pair
LAST = np.iinfo(np.int32).max  # its rank
WORDS_A_ROUND = 50_000
TEXTS_A_STEP = 500  # so that ids of few texts are in memory at once


class Numbers(dict):
    """Numbers words from 0 in the order they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class PieceCodec:
    """Encoder and decoder of one model, given as the bytes of its file.

    The model must be a byte-pair model with byte fallback that keeps texts as
    they are but for a blank in front, whose pieces hold blanks at the start only.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        names = [library.id_to_piece(i) for i in range(size)]
        self.end = library.eos_id()
        self.byte_ids = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        hidden = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in range(size)]
        plain = {n: i for i, n in enumerate(names) if not hidden[i]}
        if any(SPACE in n.lstrip(SPACE) for n in plain):
            raise ValueError("the model has pieces that go over a word's end")
        self.size = size
        self.symbols = dict(plain)  # single characters without a piece get numbers from size on
        for name in plain:
            for char in name:
                self.symbols.setdefault(char, len(names) + len(self.symbols))
        self.other = 2 * len(names) + len(self.symbols)  # and all other characters from here on
        self.by_char = self.other + np.arange(0x110000, dtype=np.int32)
        for name, number in self.symbols.items():
            if len(name) == 1:
                self.by_char[ord(name)] = number
        scores = np.array([library.get_score(i) for i in range(size)])
        rank = np.searchsorted(np.unique(-scores), -scores)  # equal scores share a rank
        self.width = self.other + 0x110000
        merges = sorted((self.symbols[n[:k]] * self.width + self.symbols[n[k:]], i)
                        for n, i in plain.items() for k in range(1, len(n))
                        if n[:k] in self.symbols and n[k:] in self.symbols)
        self.pairs = np.array([p for p, _ in merges] + [NONE])
        self.merged = np.array([i for _, i in merges] + [0], np.int32)
        self.ranks = np.append(rank[self.merged[:-1]], LAST).astype(np.int32)
        self.bytes = [b"" if hidden[i] else n.replace(SPACE, " ").encode() for i, n in enumerate(names)]
        for b, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([b])
        self.bytes[library.unk_id()] = " ⁇ ".encode()

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Position in the merge table of each pair; the last one if it does not merge."""
        key = left.astype(np.int64) * self.width + right
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, at, len(self.pairs) - 1)

    def _merge(self, symbols: np.ndarray, word: np.ndarray, one_by_one: bool):
        """Merge the symbols of all words; gives (symbols, word numbers) and the words to do one by one."""
        done, again = [], []
        at = np.full(len(symbols), len(self.pairs) - 1, np.int32)
        same = np.flatnonzero(word[1:] == word[:-1])
        at[same] = self._lookup(symbols[same], symbols[same + 1])
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(word)])
            rank = self.ranks[at]
            best = np.minimum.reduceat(rank, starts)
            if (best == LAST).any():  # these words are finished
                over = np.repeat(best == LAST, sizes)
                done.append((symbols[over], word[over]))
                symbols, word, at = symbols[~over], word[~over], at[~over]
                continue
            hits = np.flatnonzero(rank == np.repeat(best, sizes))
            first = np.r_[True, word[hits[1:]] != word[hits[:-1]]]
            if one_by_one:
                hits = hits[first]
            else:  # of overlapping pairs, every other one from the left
                runs = np.flatnonzero(np.r_[True, hits[1:] != hits[:-1] + 1])
                order = np.arange(len(hits)) - np.repeat(runs, np.diff(np.r_[runs, len(hits)]))
                hits = hits[order % 2 == 0]
            symbols[hits] = self.merged[at[hits]]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            place = np.cumsum(keep) - 1
            symbols, word, at = symbols[keep], word[keep], at[keep]
            new = place[hits]
            beside = np.zeros(len(symbols) + 1, bool)
            beside[new] = beside[new - 1] = True  # a merge at 0 marks the spare last place
            changed = np.flatnonzero(beside[:len(symbols) - 1])
            inside = word[changed] == word[changed + 1]
            at[new] = len(self.pairs) - 1
            at[changed[~inside]] = len(self.pairs) - 1
            changed = changed[inside]
            at[changed] = self._lookup(symbols[changed], symbols[changed + 1])
            if not one_by_one:
                # A new pair that ranks before the merged one would have come before the word's further merges.
                merges = np.bincount(word[new], minlength=word[-1] + 1)
                limit = np.zeros(len(merges), np.int64)
                limit[word[new]] = rank[hits]
                early = word[changed][(self.ranks[at[changed]] < limit[word[changed]])
                                      & (merges[word[changed]] > 1)]
                if len(early):
                    again.append(np.unique(early))
                    out = np.isin(word, early)
                    symbols, word, at = symbols[~out], word[~out], at[~out]
        return done, again

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words on end, each with a blank in front, and where each word's ids begin (and the last end)."""
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        codes = np.frombuffer((SPACE + SPACE.join(words)).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols, word = self.by_char[codes], np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        done, again = self._merge(symbols.copy(), word, False)
        if again:
            rest = np.isin(word, np.concatenate(again))
            done += self._merge(symbols[rest], word[rest], True)[0]
        symbols, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        symbols, word = symbols[order], word[order]
        unknown = np.flatnonzero(symbols >= self.size)
        if len(unknown):  # characters without a piece become their UTF-8 bytes
            char = {n: c for c, n in self.symbols.items() if n >= self.size}
            spelt = [(char.get(s) or chr(s - self.other)).encode("utf-8", "replace") for s in symbols[unknown].tolist()]
            times = np.ones(len(symbols), np.int64)
            times[unknown] = [len(s) for s in spelt]
            place = np.repeat(symbols >= self.size, times)
            symbols, word = np.repeat(symbols, times), np.repeat(word, times)
            symbols[place] = self.byte_ids[np.frombuffer(b"".join(spelt), np.uint8)]
        return symbols.astype(np.int32), np.searchsorted(word, np.arange(len(words) + 1))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text with the end id; an empty text has the end id alone."""
        out: list[np.ndarray] = []
        numbers = Numbers()
        pending: list[np.ndarray] = []

        def finish() -> None:
            ids, edges = self._encode_words(list(numbers)) if numbers else (np.zeros(0, np.int32), np.zeros(1, int))
            sizes = np.diff(edges)
            for words in pending:
                n = sizes[words]
                total = int(n.sum())
                from_start = np.arange(total) - np.repeat(np.cumsum(n) - n, n)
                out.append(np.append(ids[np.repeat(edges[words], n) + from_start], np.int32(self.end)))
            numbers.clear()
            pending.clear()

        for text in texts:
            if SPACE in text or "  " in text or text[:1] == " " or text[-1:] == " ":
                words = WORD.findall(SPACE + text.replace(" ", SPACE))  # further blanks belong to the next word
            else:
                words = text.split(" ") if text else []
            pending.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            if len(numbers) > WORDS_A_ROUND:
                finish()
        finish()
        return out

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """Text of ids; control ids vanish, and so does the blank that encoding puts in front."""
        text = b"".join(map(self.bytes.__getitem__, np.asarray(ids, np.int64).tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def _model(documents: DataFrame, model_file: str | None):
    """The model's bytes, on their way to the workers."""
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return documents.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(documents: DataFrame, model_file: str | None = None, text: str = "text",
                 out: str = "ids") -> DataFrame:
    """Add array column ``out``: the ids of each whole text and the end id.

    ``model_file`` defaults to piece_bpe_32k.model in TOKENIZER_DIR. Null counts
    as empty. A column named like ``out`` is replaced.
    """
    model = _model(documents, model_file)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = PieceCodec(model.value)
        for texts in batches:
            for at in range(0, len(texts), TEXTS_A_STEP):
                yield pd.Series(codec.encode(texts.iloc[at:at + TEXTS_A_STEP].tolist()), dtype=object)

    return documents.withColumn(out, encode(F.coalesce(F.col(text), F.lit(""))))


def decode_ids(encoded: DataFrame, model_file: str | None = None, ids: str = "ids",
               out: str = "decoded") -> DataFrame:
    """Add string column ``out``: the text of an array of ids; null gives an empty text."""
    model = _model(encoded, model_file)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = PieceCodec(model.value)
        for rows in batches:
            for at in range(0, len(rows), TEXTS_A_STEP):
                yield pd.Series([codec.decode(r) for r in rows.iloc[at:at + TEXTS_A_STEP]], dtype=object)

    return encoded.withColumn(out, decode(F.coalesce(F.col(ids), F.array().cast("array<int>"))))


def encode_checked(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add ``ids``, the ids of each whole text, and ``round_trip``, whether they decode to that text again.

    Both come from one pass, so each task needs one Python worker. Null counts as
    empty. Columns with these names are replaced.
    """
    model = _model(documents, model_file)

    @F.pandas_udf(T.StructType().add("ids", T.ArrayType(T.IntegerType())).add("round_trip", T.BooleanType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = PieceCodec(model.value)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_A_STEP):
                texts = batch.iloc[at:at + TEXTS_A_STEP].tolist()
                ids = codec.encode(texts)
                yield pd.DataFrame({"ids": ids, "round_trip": [codec.decode(i) == t for i, t in zip(ids, texts)]})

    kept = [c for c in documents.columns if c not in ("ids", "round_trip")]
    encoded = documents.select(*kept, encode(F.coalesce(F.col("text"), F.lit(""))).alias("_encoded"))
    return encoded.select(*kept, "_encoded.ids", "_encoded.round_trip")
