"""Quality selection by importance resampling.

Words and word pairs are hashed into a fixed number of buckets.  One distribution over the buckets generates target
text, one raw text; a document's importance weight is the ratio of its chances under the two.  Adding Gumbel noise to
the log weights and taking the largest k draws k documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import stored, table
from fleetpulse.llm.language_models import target_sample


class Buckets(dict):
    """64-bit hash of each word, kept for words seen before, ``most`` of them."""

    def __init__(self, size: int, most: int = 200_000):
        super().__init__()
        self.size, self.most = np.uint64(size), most

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        self[word] = h = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return h

    def of(self, text: str | None) -> np.ndarray:
        """Bucket of every word and pair of neighbours in the whole text, case ignored."""
        words = (text or "").lower().split()
        h = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        pairs = h[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[1:]
        return ((np.concatenate((h, pairs)) >> np.uint64(11)) % self.size).astype(np.int64)


def log_ratios(docs: DataFrame, target_ids: DataFrame, buckets: int = 10_000) -> np.ndarray:
    """Log of target over raw chance for each bucket, counted over all of ``docs``, each bucket once more than seen."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of, n = Buckets(buckets), np.zeros((2, buckets), np.int64)
        for batch in batches:
            for text, target in zip(batch["text"], batch["target"]):
                seen = np.bincount(of.of(text), minlength=buckets)
                n[1] += seen
                n[0] += seen if target else 0
        yield pd.DataFrame({"bucket": np.arange(buckets), "target": n[0], "raw": n[1]})

    ids = target_ids.select("doc_id", F.lit(True).alias("target")).distinct()
    marked = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left").select("text", F.coalesce("target", F.lit(False)).alias("target"))
    totals = marked.mapInPandas(count, "bucket int, target long, raw long").groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw"))
    n = np.ones((2, buckets))
    for bucket, target, raw in totals.toPandas().itertuples(index=False):
        n[:, bucket] += target, raw
    return np.log(n[0] / n[0].sum()) - np.log(n[1] / n[1].sum())


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The exact ``k``-th largest value, by counting values in ever narrower ranges; nothing is sorted or gathered."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    above = 0
    while low is not None and low < high:
        width = (high - low) / 4096
        if width == 0 or low + width == low:
            return high if values.where(F.col(column) >= high).count() >= k else low
        bin_ = F.least(F.floor((F.col(column) - low) / width), F.lit(4095))
        inside = values.where((F.col(column) >= low) & (F.col(column) <= high))
        bins = inside.groupBy(bin_.alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in bins.orderBy(F.desc("bin")).collect():
            if above + row["n"] >= k:
                low, high = row["low"], row["high"]
                break
            above += row["n"]
    return low


def resample(docs: DataFrame, target_ids: DataFrame, share: float = 0.8, buckets: int = 10_000, seed: int = 1) -> DataFrame:
    """``doc_id``, ``log_weight``, ``noisy`` (with Gumbel noise) and ``kept`` of every row of ``docs``.

    ``kept`` marks the ``share`` of the rows, rounded, with the largest noisy weights.  The noise depends on ``doc_id``
    and ``seed`` alone, so a rerun draws the same documents.  Repeated rows have equal noise and are kept or left
    together.  Null and empty texts have the weight 1, its log 0.
    """
    ratios = log_ratios(docs, target_ids, buckets)

    @F.pandas_udf("double")
    def weighed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = Buckets(buckets)
        for batch in texts:
            yield pd.Series([float(ratios[of.of(t)].sum()) for t in batch], dtype="float64")

    even = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5) / float(1 << 52)
    found = docs.select("doc_id", weighed("text").alias("log_weight"), (-F.log(-F.log(even))).alias("gumbel"))
    found = stored(found.select("doc_id", "log_weight", (F.col("log_weight") + F.col("gumbel")).alias("noisy")), "resampling-weights")
    k = round(share * found.count())
    least = kth_largest(found, "noisy", k) if k else None
    return found.withColumn("kept", F.coalesce(F.col("noisy") >= F.lit(least), F.lit(False)))


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight and choice of every document, with the documents labelled as good as the target."""
    return resample(table(spark, tables_dir, "documents"), target_sample(table(spark, tables_dir, "labels")))
