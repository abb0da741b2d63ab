"""Packing of tokenised documents into training sequences of a fixed length.

Each task fills a buffer of documents and packs it by itself, so that nothing is shuffled and a lost task is simply
run again.  Whole windows are cut off long documents first.  For what remains, shallow combinations of lengths that
fill a window exactly are enumerated, non-negative least squares finds how often to use each so that together they
use up the histogram of lengths, and the counts are rounded.  Left-over pieces are laid end to end and cut at window
ends; what doesn't fill a last window is cut into lengths that are powers of two, which need no padding.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetpulse.llm.common import give_back, table

#: str.split takes these for white space, the tokenizer doesn't.
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Texts without these have the same IDs in lower case: marks that join letters, the sigma of word ends, special tokens.
CASED = re.compile("[\u0300-\u036f\u1ab0-\u1aff\u1dc0-\u1dff\u20d0-\u20ff\ufe20-\ufe2f\u03a3]|<\\|")
#: Full stops and commas at a word's end are tokens of their own.
END_MARKS = re.compile(r"(?<=[^\W_])[.,]+\Z")
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class WordEncoder(dict):
    """Token IDs of words as little-endian 32-bit bytes, kept for words seen before, about ``most_bytes`` of them.

    The tokenizer ignores case and never joins text across white space, so a text's IDs are those of its words.  New
    words are encoded many to a text.  Words of letters end where a token with the tokenizer's word ending stands;
    between others, a private character marks where each one's IDs end.
    """

    MARK = "\ue000"
    #: Bytes that Python takes for an entry beside its characters and IDs.
    ENTRY = 200

    def __init__(self, tokenizer: str, most_bytes: int = 80_000_000):
        super().__init__()
        self.tokenizer, self.most_bytes, self.held = Tokenizer.from_str(tokenizer), most_bytes, 0
        self.mark = np.array(self.tokenizer.encode(self.MARK, add_special_tokens=False).ids, np.uint32)
        ending = json.loads(tokenizer)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        if ending:
            self.ends[[i for token, i in vocabulary.items() if token.endswith(ending)]] = True

    def texts(self, texts: list[str | None]) -> Iterator[bytes]:
        for at in range(0, len(texts), 256):
            split = [self.words(t or "") for t in texts[at : at + 256]]
            if self.held > self.most_bytes:
                self.clear()
                self.held = 0
            known = len(self)
            new = {w for words in split for w in words if w not in self}
            self._learn(new)
            self.held += self.ENTRY * (len(self) - known) + 3 * sum(map(len, new))
            yield from (b"".join(map(self.__getitem__, words)) for words in split)

    @staticmethod
    def words(text: str) -> list[str]:
        """Parts of a text whose IDs, one after the other, are the text's."""
        if SEPARATORS.search(text):
            return text.split(" ")
        cased = "<|" in text if text.isascii() else CASED.search(text)
        return text.split() if cased else text.lower().split()

    def _learn(self, words: set[str]) -> None:
        marked = {w: found.start() for w in words if w[-1:] in (".", ",") and is_normalized("NFC", w) and (found := END_MARKS.search(w))}
        parts = {part for w, at in marked.items() for part in (w[:at], w[at:])}
        new = [w for w in (words - marked.keys()) | parts if w not in self]
        letters = [w for w in new if w.isalpha()] if self.ends.any() else []
        lines = [letters[i : i + 64] for i in range(0, len(letters), 64)]
        for line, found in zip(lines, self.tokenizer.encode_batch_fast([" ".join(line) for line in lines], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            if len(ends) == len(line):
                raw = ids.tobytes()
                self.update((word, raw[start:end]) for word, start, end in zip(line, [0, *ends], ends))
        self._learn_marked([w for w in new if w not in self])
        for word, at in marked.items():
            self[word] = self[word[:at]] + self[word[at:]]

    def _learn_marked(self, words: list[str]) -> None:
        """IDs of any words, which the private character keeps apart."""
        plain = [w for w in words if self.MARK not in w] if len(self.mark) else []
        lines = [plain[i : i + 64] for i in range(0, len(plain), 64)]
        joined = [f" {self.MARK} ".join([*line, ""]) for line in lines]
        for line, found in zip(lines, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids, n = np.array(found.ids, "<u4"), len(self.mark)
            here = np.flatnonzero(ids[: len(ids) - n + 1] == self.mark[0])
            ends = here[(ids[here[:, None] + np.arange(n)] == self.mark).all(1)].tolist()
            raw, start = ids.tobytes(), 0
            for word, end in zip(line, ends, strict=True):
                self[word] = raw[4 * start : 4 * end]
                start = end + n
        for word in words if not plain else [w for w in words if self.MARK in w]:
            self[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(tokenizer)


def combinations(counts: np.ndarray, window: int, common: int = 8) -> np.ndarray:
    """Rows of two or three lengths that fill ``window`` exactly (0: none), of lengths with a count.

    Triples hold one of the ``common`` most frequent lengths, which keeps their number in proportion to the window.
    """
    there = np.flatnonzero(counts)
    pairs = there[(2 * there <= window) & (counts[window - there] > 0)]
    rows = [np.c_[pairs, window - pairs, np.zeros_like(pairs)]]
    for a in there[np.argsort(-counts[there], kind="stable")[:common]]:
        b = there[2 * there <= window - a]
        b = b[counts[window - a - b] > 0]
        rows.append(np.sort(np.c_[np.full_like(b, a), b, window - a - b], axis=1))
    rows = np.concatenate(rows)
    return np.unique(rows[(rows > 0).sum(1) > 1], axis=0)


def repeat_counts(rows: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Non-negative x that brings the lengths used by x times each combination nearest to ``counts`` (least squares).

    Multiplicative updates never leave the non-negative numbers and need only each combination's few lengths.
    """
    wanted, x = counts.astype(float), np.ones(len(rows))
    wanted[0] = 0
    for _ in range(steps):
        used = np.bincount(rows.ravel(), np.repeat(x, rows.shape[1]), len(counts))
        used[0] = 0
        x *= wanted[rows].sum(1) / np.maximum(used[rows].sum(1), 1e-12)
    return x


def layout(lengths: np.ndarray, window: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) that hold every token of documents of these lengths once."""
    out = [[(d, at, window)] for d, n in enumerate(lengths.tolist()) for at in range(0, n - window + 1, window)]
    rest = defaultdict(list)
    for d, n in enumerate(lengths.tolist()):
        if n % window:
            rest[n % window].append((d, n - n % window, n % window))
    counts = np.bincount([n for n, x in rest.items() for _ in x], minlength=window + 1)
    if len(rows := combinations(counts, window)):
        x = np.rint(repeat_counts(rows, counts)).astype(int)
        for i in np.argsort(-x, kind="stable"):
            parts = rows[i][rows[i] > 0].tolist()
            most = min(len(rest[n]) // parts.count(n) for n in parts)
            out += [[rest[n].pop() for n in parts] for _ in range(min(most, int(x[i])))]
    left = [p for n in sorted(rest, reverse=True) for p in rest[n]]
    total = sum(n for *_, n in left)
    ends = [window] * (total // window) + [1 << i for i in range(window.bit_length(), -1, -1) if total % window >> i & 1]
    pieces = iter(left)
    d, at, n = next(pieces, (0, 0, 0))
    for room in ends:
        out.append([])
        while room:
            take = min(room, n)
            out[-1].append((d, at, take))
            room, at, n = room - take, at + take, n - take
            if not n:
                d, at, n = next(pieces, (0, 0, 0))
    return out


def pack(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", window: int = 2048, end_id: int = 1,
    buffer_tokens: int = 1 << 21,
) -> DataFrame:
    """One row per piece of a document: where it starts there, where it lies in which sequence, and its token ``ids``.

    ``tokenizer`` is the JSON text of a tokenizer whose tokens don't span white space.  ``end_id`` follows each
    document; null and empty texts are that one token.  ``ids`` holds unsigned 32-bit integers, little-endian.  Each
    row is packed, repeated ones too.  ``buffer_tokens`` bounds the tokens that a task holds, plus one document.
    """

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end, held, names, size = np.array([end_id], "<u4").tobytes(), [], [], 0
        number = TaskContext.get().partitionId() << 40
        give_back()

        def flush() -> pd.DataFrame:
            nonlocal number
            rows = []
            lengths = np.array([len(x) // 4 for x in held], np.int64)
            for sequence in layout(lengths, window):
                offset = 0
                for d, at, n in sequence:
                    rows.append((names[d], at, n, int(lengths[d]), number, offset, held[d][4 * at : 4 * (at + n)]))
                    offset += n
                number += 1
            return pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]).astype({"doc_id": "Int64"})

        for batch in batches:
            for name, ids in zip(batch["doc_id"], encoder(tokenizer).texts(batch["text"].tolist())):
                held.append(ids + end)
                names.append(None if pd.isna(name) else int(name))
                size += len(held[-1]) // 4
                if size >= buffer_tokens:
                    yield flush()
                    held, names, size = [], [], 0
        if held:
            yield flush()
        batch = held = names = None
        give_back()

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInPandas(packed, PIECES)


def tokenizer_text(file: str) -> str:
    """The JSON text of a tokenizer file, which is sent to the tasks, so that only the Spark driver needs the file."""
    with open(file, encoding="utf-8") as f:
        return f.read()


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its token IDs.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    return placed(table(spark, tables_dir, "documents"), tokenizer_file)


def placed(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """:func:`pack` with the IDs of each piece summed up as ``ids_crc32``."""
    pieces = pack(docs, tokenizer_text(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
