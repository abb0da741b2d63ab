"""Near duplicates by SimHash fingerprints and pivot distance tables.

Two texts link when their 64-bit fingerprints differ in few bits.  Each distinct fingerprint has a row of Hamming
distances to fixed reference fingerprints, the pivots.  By the triangle inequality, fingerprints within d bits of
each other have distances within d to every pivot, so most candidate pairs are discarded by their largest coordinate
difference, and only survivors are compared bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import stored, table
from fleetpulse.llm.components import connected_components

BLOCK = 1 << 16


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


#: Fixed and well spread: hashes of the numbers from 0.
PIVOTS = tuple(_signed(xxhash.xxh64_intdigest(str(i).encode())) for i in range(32))


def simhash(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """Signed 64-bit SimHash of the word shingles of a whole text, repeats included.

    A-Z count as a-z; words are runs of anything but ASCII white space.  A bit is set if it is in over half of the
    shingles' XXH64 values.  A text of fewer words is one shingle; without words the fingerprint is zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, total = (ends - lengths).tolist(), np.zeros(64, np.int64)
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    for at in range(0, len(ends), BLOCK):
        hashes = [digest(line[a:b], seed) for a, b in zip(starts[at : at + BLOCK], ends[at : at + BLOCK])]
        total += np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(ends), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """:func:`simhash` of a text column as a long."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def links(prints: DataFrame, max_bits: int = 2, crowded: int = 64) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct fingerprints ``f`` of ``prints`` within ``max_bits`` (0 to 3) bits.

    Cut into ``max_bits`` + 2 parts, two such fingerprints agree in at least two parts, and so meet in a block of
    fingerprints that share those.  Within a block, the pivot distances discard pairs before the exact check.  Blocks
    of more than ``crowded`` fingerprints, as thousands of near copies make, aren't paired up: their members meet at
    the points between them instead, at most 65 to a point for 2 bits, where all link to the smallest.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3")
    parts = max_bits + 2
    edges = [64 * i // parts for i in range(parts + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in two) for two in combinations(range(parts), 2)]
    part = F.explode(F.array(*(F.struct(F.lit(i).alias("part"), F.col("f").bitwiseAND(F.lit(_signed(m))).alias("bits")) for i, m in enumerate(masks))))
    blocks = prints.select("f", part.alias("block")).select("f", "block.*")
    sizes = stored(blocks.groupBy("part", "bits").agg(F.count("*").alias("n")).where("n > 1"), "simhash-blocks")
    pivots = F.array(*(F.bit_count(F.col("f").bitwiseXOR(F.lit(p))).cast("tinyint") for p in PIVOTS))
    members = stored(blocks.join(sizes.where(F.col("n") <= crowded), ["part", "bits"]).withColumn("pivots", pivots), "simhash-pivots")
    other = members.select("part", "bits", F.col("f").alias("g"), F.col("pivots").alias("pivots_g"))
    apart = F.zip_with("pivots", "pivots_g", lambda x, y: F.abs(x - y))
    pairs = members.join(other, ["part", "bits"]).where("f < g").where(F.array_max(apart) <= max_bits)
    pairs = pairs.where(F.bit_count(F.col("f").bitwiseXOR(F.col("g"))) <= max_bits).select(F.col("f").alias("a"), F.col("g").alias("b"))

    flips = [(sum(1 << i for i in bits), k) for k in range((max_bits + 1) // 2 + 1) for bits in combinations(range(64), k)]
    near = F.explode(F.array(*(F.struct(F.lit(_signed(m)).alias("flip"), F.lit(k <= max_bits // 2).alias("inner")) for m, k in flips)))
    packed = blocks.join(sizes.where(F.col("n") > crowded), ["part", "bits"], "left_semi").select("f").distinct()
    points = packed.select("f", near.alias("near")).select("f", F.col("f").bitwiseXOR(F.col("near.flip")).alias("point"), "near.inner")
    met = points.groupBy("point").agg(F.min(F.when(F.col("inner"), F.col("f"))).alias("a"), F.collect_set("f").alias("all"))
    met = met.where((F.size("all") > 1) & F.col("a").isNotNull()).select("a", F.explode("all").alias("b")).where("a != b")
    return pairs.union(met).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs``.

    Copies are merged before linking, so that a group of any size costs one fingerprint.  ``component_id`` is the
    smallest ``doc_id`` that links reach, the row's own included; null IDs don't count.  Null and empty texts have the
    fingerprint zero and link like any other.  Repeated rows stay.
    """
    found = stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("f")), "simhash")
    prints = stored(found.groupBy("f").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    roots = connected_components(links(prints.select("f"), max_bits)).withColumnRenamed("node", "f")
    group = F.coalesce("root", "f")
    linked = prints.join(roots, "f", "left").select("f", "first", group.alias("root"))
    least = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    known = linked.join(least, "root").select("f", "component_id")
    return found.join(known, "f").select("doc_id", F.col("f").alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and component of every document."""
    found = near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
