"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams (1 to 3 letters, word edges included) in order.  A text's own
most frequent n-grams are compared with each profile: the out-of-place distance adds up how far each n-gram's rank
is from its rank in the profile, and the nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.common import held_out, small_batches, table

#: The language of texts without letters.
UNDETERMINED = "und"
BLOCK = 1 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[i, j]`` is the rank of n-gram ``grams[i]`` in language ``languages[j]``, ``size`` where it isn't listed."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of 1 to 3 characters of a whole text, each packed into 63 bits, and how often each occurs.

    Case is ignored.  Every run of other characters than letters is one word edge, and no n-gram crosses an edge.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes = np.where(_letters()[codes], codes, 0)
    codes = np.concatenate(([0], codes, [0]))
    codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
    found = []
    for at in range(0, len(codes), BLOCK):
        c = codes[at : at + BLOCK + 2]
        one, two = c[:BLOCK], (c[:-1] << 21 | c[1:])[:BLOCK]
        three = (c[:-2] << 42 | c[1:-1] << 21 | c[2:])[:BLOCK][c[1:-1][:BLOCK] != 0]
        found.append(np.unique(np.concatenate((one[one != 0], two[two != 0], three)), return_counts=True))
    if len(found) == 1:
        return found[0]
    grams, where = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(where, np.concatenate([n for _, n in found])).astype(np.int64)


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = 400) -> LanguageProfiles:
    """Profiles of all languages in ``docs``, counted over every row that has a text and a language.

    Counts are added up within each task first.  The driver gets at most ``size`` n-grams for each language.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            for name, texts in batch.groupby("lang")["text"]:
                grams, n = gram_counts("\n".join(texts))
                yield pd.DataFrame({"lang": name, "gram": grams, "n": n})

    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    totals = rows.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = totals.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < size)
    listed = top.select("lang", "gram", "rank").toPandas()
    names = sorted(listed["lang"].unique())
    grams, where = np.unique(listed["gram"].to_numpy(np.int64), return_inverse=True)
    ranks = np.full((len(grams), len(names)), size, np.int32)
    ranks[where, pd.Categorical(listed["lang"], names).codes] = listed["rank"]
    return LanguageProfiles(tuple(names), grams, ranks, size)


def nearest(text: str | None, profiles: LanguageProfiles) -> tuple[str, float]:
    """Language of one text and how near its profile is: 1 when all ranks agree, 0 when nothing is listed."""
    grams, n = gram_counts(text)
    if not len(grams) or not profiles.languages:
        return UNDETERMINED, 0.0
    top = grams[np.lexsort((grams, -n))[: profiles.size]]
    at = np.minimum(np.searchsorted(profiles.grams, top), len(profiles.grams) - 1)
    ranks = np.where((profiles.grams[at] == top)[:, None], profiles.ranks[at], profiles.size)
    apart = np.where(ranks == profiles.size, profiles.size, np.abs(ranks - np.arange(len(top))[:, None])).sum(0)
    best = int(apart.argmin())
    return profiles.languages[best], 1 - float(apart[best]) / (len(top) * profiles.size)


def identify(docs: DataFrame, profiles: LanguageProfiles, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with the struct column ``into``: ``lang`` and ``score`` (0 to 1) of each whole text.

    All other columns and all rows stay, repeated ones too; a column of that name is replaced.  Null texts and texts
    without a letter are ``und`` with score 0.  Of equally near languages the first by name is taken.
    """

    @F.pandas_udf("lang string, score double")
    def found(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([nearest(t, profiles) for t in batch], columns=["lang", "score"])

    return docs.withColumn(into, found(F.col(text)))


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred and score."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    profiles = learn(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), profiles).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score"
    )
