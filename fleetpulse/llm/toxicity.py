"""Toxicity by compression distance.

Two zstandard dictionaries are built from labelled text: one of toxic wording, one of ordinary wording that
resembles it.  Every text is cut into windows of a few words, each window is compressed with both dictionaries,
and the bytes that the toxic dictionary saves over the ordinary one are the evidence.  A logistic curve fitted on
the labelled documents turns the savings of all windows of a text into a score from 0 to 1.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import held_out, small_batches, stored, table

#: Opens both dictionaries and every window.  A block that barely shrinks is stored raw; this shared run of bytes
#: keeps all blocks compressed, so that each single match shows in the length.
SHARED = bytes(range(128, 168))
#: Closes every window: the compressor doesn't look for matches in a block's last eight bytes.
TAIL = b"01234567"
#: So many toxic documents and no ordinary one make wording toxic.
FEW = 3
NOT_WORD = re.compile(r"[\W_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries' content and the logistic curve over :func:`evidence`."""

    toxic: bytes
    ordinary: bytes
    centre: tuple[float, ...]
    scale: tuple[float, ...]
    weights: tuple[float, ...]
    window_words: int


def words(text: str | None) -> list[str]:
    """Lower-case runs of letters and digits."""
    return NOT_WORD.sub(" ", (text or "").lower()).split()


class Compressors:
    """Compresses windows with both dictionaries; built once in each task."""

    def __init__(self, toxic: bytes, ordinary: bytes, window_words: int):
        self.toxic, self.ordinary, self.window_words = self._with(toxic), self._with(ordinary), window_words

    @staticmethod
    def _with(content: bytes) -> zstandard.ZstdCompressor:
        params = zstandard.ZstdCompressionParameters(
            compression_level=3, strategy=zstandard.STRATEGY_GREEDY, min_match=6, window_log=17, hash_log=16,
            chain_log=16, search_log=7, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0,
            write_dict_id=0,
        )
        held = zstandard.ZstdCompressionDict(SHARED + content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(dict_data=held, compression_params=params)

    def savings(self, text: str | None) -> np.ndarray:
        """Bytes that the toxic dictionary saves over the ordinary one, for each window of the whole text."""
        ws, n = words(text), self.window_words
        toxic, ordinary, head = self.toxic.compress, self.ordinary.compress, b"\n" + SHARED + b"<"
        blocks = [head + "><".join(ws[i : i + n]).encode("utf-8", "replace") + b">" + TAIL for i in range(0, len(ws), n)]
        return np.fromiter((len(ordinary(b)) - len(toxic(b)) for b in blocks), np.int64, len(blocks))


def evidence(savings: np.ndarray) -> list[float]:
    """What the curve sees of a text: how many windows saved at least so many bytes, the largest savings, the length."""
    if not len(savings):
        return [0.0] * 9
    top = np.sort(savings)[::-1][:5]
    counts = [math.log1p(int((savings >= least).sum())) for least in (1, 2, 3, 4, 6)]
    return [*counts, math.log(len(savings)), float(top[0]), float(top.sum()), float(savings.mean())]


def learn(
    labelled: DataFrame,
    text: str = "text",
    toxic: str = "toxic",
    window_words: int = 4,
    dictionary_words: int = 2000,
) -> ToxicityModel:
    """Build the dictionaries and fit the curve from labelled documents (``toxic`` 1 or 0; other labels are left out).

    Copies of a text count once.  Wording is toxic when a word, or the first 4 to 8 letters that it shares with
    others, turns up in toxic documents far beyond chance (8 standard deviations) and in more toxic than ordinary
    ones, or when its smoothed log-odds reach those of ``FEW`` toxic and no ordinary document.  The driver gets at most ``dictionary_words`` words for each dictionary and nine numbers per document.
    With no toxic or no ordinary document, every text scores the share of toxic ones.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic"))
    rows = rows.where("text IS NOT NULL AND toxic IN (0, 1)").groupBy(F.xxhash64("text").alias("copy"))
    rows = stored(rows.agg(F.max_by("text", "toxic").alias("text"), F.max("toxic").alias("toxic")), "toxicity-labelled")
    n = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n1, n0 = n.get(1, 0), n.get(0, 0)
    if not n1 or not n0:
        share = 0.5 if n1 == n0 else float(n1 > 0)
        return ToxicityModel(b"", b"", (0.0,) * 9, (1.0,) * 9, (_logit(share), *(0.0,) * 9), window_words)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            seen = {0: Counter(), 1: Counter()}
            for t, y in zip(batch["text"], batch["toxic"], strict=True):
                seen[y].update(set(words(t)))
            every = list(seen[0].keys() | seen[1].keys())
            yield pd.DataFrame({"word": every, "a": [seen[1][w] for w in every], "b": [seen[0][w] for w in every]})

    found = rows.mapInPandas(count, "word string, a long, b long").groupBy("word").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    found = stored(found, "toxicity-words")
    stems = F.explode(F.transform(F.sequence(F.lit(4), F.least(F.lit(8), F.length("word"))), lambda k: F.substring("word", F.lit(1), k)))
    share = (F.col("a") + F.col("b")) / (n1 + n0)
    beyond = (F.col("a") - share * n1) / F.sqrt(share * n1 * (1 - F.least(share, F.lit(0.999))) * n0 / (n1 + n0))
    odds = F.log((F.col("a") + 0.5) / (n1 + 1)) - F.log((F.col("b") + 0.5) / (n0 + 1))
    bar = math.log((FEW + 0.5) / (n1 + 1)) - math.log(0.5 / (n0 + 1))
    marked = (
        found.where(F.length("word") >= 4).select(stems.alias("stem"), "a", "b").groupBy("stem")
        .agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
        .where(((beyond >= 8) & (F.col("a") > F.col("b"))) | (odds >= bar - 1e-9)).select("stem")
    )
    like = found.where(F.length("word") >= 4).select("word", "a", "b", stems.alias("stem")).join(marked, "stem")
    like = like.groupBy("word").agg(F.first("a").alias("a"), F.first("b").alias("b"))
    ours = F.col("a") + 0.2 >= 0.45 * (F.col("a") + F.col("b") + 1)
    bad = [r["word"] for r in like.where(ours).orderBy(F.desc("a"), "word").limit(dictionary_words).collect()]
    alike = [r["word"] for r in like.where(~ours).orderBy(F.desc("b"), "word").limit(dictionary_words).collect()]
    rest = found.where(F.length("word") >= 4).join(like.select("word"), "word", "left_anti")
    common = [r["word"] for r in rest.orderBy(F.desc("b"), "word").limit(3 * dictionary_words).collect()]
    # Both share the common words, at equal distances from the end, so that parts of words cost the same in either.
    toxic_text, near, base = content(bad), content(alike), content(common)
    size = max(len(toxic_text), len(near))
    toxic_text, ordinary_text = base + toxic_text.rjust(size, b";"), base + near.rjust(size, b";")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = Compressors(toxic_text, ordinary_text, window_words)
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "seen": [evidence(both.savings(t)) for t in batch["text"]]})

    seen = rows.mapInPandas(measure, "toxic int, seen array<double>").toPandas()
    x, y = np.array(seen["seen"].tolist()), seen["toxic"].to_numpy(float)
    centre, scale = x.mean(0), x.std(0) + 1e-9
    return ToxicityModel(
        toxic_text, ordinary_text, tuple(centre), tuple(scale), tuple(_logistic((x - centre) / scale, y)), window_words
    )


def content(listed: list[str]) -> bytes:
    """A dictionary of whole words, the first ones last, where matches are cheapest.

    Windows mark words as ``<word><word>``.  The semicolons here keep matches from running across two words.
    """
    return "".join(f"<{w}>;" for w in reversed(listed)).encode("utf-8", "replace")


def _logit(p: float) -> float:
    p = min(max(p, 1e-6), 1 - 1e-6)
    return math.log(p / (1 - p))


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 40, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, constant first, by Newton's method with a ridge penalty."""
    x = np.c_[np.ones(len(x)), x]
    w, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    penalty[0, 0] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
    return w


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with the column ``into``: the score of each whole text, 0 to 1, higher when toxic is likelier.

    All other columns and all rows stay, repeated ones too; a column of that name is replaced.  Null and empty texts
    have no windows and get the curve's value there.
    """

    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        both = Compressors(model.toxic, model.ordinary, model.window_words)
        centre, scale, w = map(np.array, (model.centre, model.scale, model.weights))
        for batch in texts:
            x = np.array([evidence(both.savings(t)) for t in batch]).reshape(-1, len(centre))
            yield pd.Series(1 / (1 + np.exp(-np.clip(w[0] + ((x - centre) / scale) @ w[1:], -30, 30))))

    return docs.withColumn(into, scored(F.col(text)))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """Documents with their ``toxic`` label, at most ``max_labelled`` of them, chosen by a hash of ``doc_id``.

    Held-out documents are left out.  The bound makes the label table small enough to broadcast.
    """
    chosen = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labelled)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and predicted (1 from a score of 0.3)."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = learn(labelled_sample(docs, table(spark, tables_dir, "labels")))
    return score(docs, model, into="score").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
