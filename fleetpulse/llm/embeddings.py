"""Near duplicates among embedding vectors, found with an inverted multi-index.

Each half of the vectors has a codebook of its own; the nearest codeword of either half gives a vector its cell in the
product grid.  A vector is compared with all vectors of the cells nearest to it, in order of the summed distance of
both codewords.  How far it goes is set so that pairs exactly as similar as the threshold are found at the wanted
recall; closer pairs are found more often.  Every candidate pair is then verified by its cosine.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import stored, table
from fleetpulse.llm.components import connected_components


def unit(vector) -> np.ndarray | None:
    """The vector at length 1 in double precision; None if it is null, zero or holds anything but finite numbers."""
    if vector is None:
        return None
    v = np.asarray(vector, dtype=np.float64)
    most = np.abs(v).max() if len(v) else 0.0
    if not (np.isfinite(most) and most > 0):
        return None
    v = v / most
    return v / math.sqrt(v @ v) + 0.0


def units(vectors: pd.Series, width: int) -> np.ndarray:
    """One row for each vector at length 1, shorter ones followed by zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def direction(embedding: Column) -> Column:
    """A digest equal for equal directions, null for vectors without one."""

    @F.pandas_udf("binary")
    def digest(vectors: pd.Series) -> pd.Series:
        found = (unit(v) for v in vectors)
        return pd.Series([None if v is None else hashlib.md5(np.trim_zeros(v, "b").tobytes()).digest() for v in found], dtype=object)

    return digest(embedding)


class MultiIndex:
    """Codebooks of both vector halves, and how far from its nearest cell a vector must look.

    ``sample`` holds unit vectors.  ``reach`` is the summed squared distance, beyond that of the nearest codewords,
    up to which cells are visited: ``recall`` of made partners whose cosine is just ``threshold`` lie in a cell that
    one of the two visits.
    """

    def __init__(self, sample: np.ndarray, codewords: int, threshold: float, recall: float):
        rng = np.random.default_rng(0)
        self.half = sample.shape[1] // 2
        self.books = [self._codebook(part, codewords, rng) for part in self._halves(sample)]
        aside = rng.normal(size=sample.shape)
        aside -= (aside * sample).sum(1, keepdims=True) * sample
        aside /= np.maximum(np.sqrt((aside * aside).sum(1, keepdims=True)), 1e-12)
        partner = threshold * sample + math.sqrt(1 - threshold**2) * aside
        there, back = self._beyond(sample), self._beyond(partner)
        row = np.arange(len(sample))
        apart = [sum(x[row, y.argmin(1)] for x, y in zip(one, other)) for one, other in ((there, back), (back, there))]
        self.reach = float(np.quantile(np.minimum(*apart), recall)) + 1e-9

    def _halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, : self.half], vectors[:, self.half :]

    @staticmethod
    def _apart(points: np.ndarray, book: np.ndarray) -> np.ndarray:
        return (points * points).sum(1)[:, None] - 2 * points @ book.T + (book * book).sum(1)

    def _codebook(self, points: np.ndarray, codewords: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
        book = points[rng.choice(len(points), min(codewords, len(points)), replace=False)].copy()
        for _ in range(rounds):
            nearest = self._apart(points, book).argmin(1)
            sums = np.zeros_like(book)
            np.add.at(sums, nearest, points)
            count = np.bincount(nearest, minlength=len(book))
            book[count > 0] = sums[count > 0] / count[count > 0, None]
        return book

    def _beyond(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each half, how much further than the nearest codeword each codeword is."""
        apart = [self._apart(part, book) for part, book in zip(self._halves(vectors), self.books)]
        return [d - d.min(1, keepdims=True) for d in apart]

    def visits(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Cells that each vector visits, its own first.

        The codewords of both halves are taken in order of distance; of the pairs, those within reach are kept.  They
        are what a traversal in order of summed distance meets before it stops.
        """
        first, second = self._beyond(vectors)
        order_1, order_2 = first.argsort(1, kind="stable"), second.argsort(1, kind="stable")
        near_1, near_2 = np.take_along_axis(first, order_1, 1), np.take_along_axis(second, order_2, 1)
        rows, cells = [], []
        for rank in range(near_1.shape[1]):
            left = self.reach - near_1[:, rank]
            if (left < 0).all():
                break
            row, other = np.nonzero(near_2 <= left[:, None])
            rows.append(row)
            cells.append(order_1[row, rank] * len(self.books[1]) + order_2[row, other])
        rows, cells = np.concatenate(rows), np.concatenate(cells)
        by_row = rows.argsort(kind="stable")
        return np.split(cells[by_row], np.cumsum(np.bincount(rows, minlength=len(vectors)))[:-1])


def groups(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest number that links ``a``, ``b`` join each of 0 to ``n`` - 1 to."""
    least = np.arange(n)
    while len(a) and (least[a] != least[b]).any():
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, least[a], low)
        np.minimum.at(least, least[b], low)
        while (least != least[least]).any():
            least = least[least]
    return least


def _verify(width: int, threshold: float, block: int = 1024):
    """Compares the visitors of a cell with its residents; counts links and joins linked vectors to one of them."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        at_home = rows["visits"].notna().to_numpy()
        home, guest = rows[at_home].reset_index(drop=True), rows[~at_home].reset_index(drop=True)
        names, number = np.unique(np.concatenate([home["node"], guest["node"]]).astype(object), return_inverse=True)
        is_home, is_guest = number[: len(home)], number[len(home) :]
        links, a, b = np.zeros(len(names), np.int64), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        if len(home) and len(guest):
            origins, origin = np.unique(guest["own_cell"], return_inverse=True)
            flat, owner = np.concatenate(home["visits"].to_list()), np.repeat(np.arange(len(home)), home["visits"].map(len))
            place = np.minimum(np.searchsorted(origins, flat), len(origins) - 1)
            returns = np.zeros((len(home), len(origins)), bool)
            returns[owner[origins[place] == flat], place[origins[place] == flat]] = True
            there, here = units(guest["embedding"], width), units(home["embedding"], width)
            copies_home, copies_guest = home["copies"].to_numpy(), guest["copies"].to_numpy()
            for at in range(0, len(guest), block):
                x, y = np.nonzero(there[at : at + block] @ here.T >= threshold)
                x += at
                other = is_guest[x] != is_home[y]
                x, y = x[other], y[other]
                np.add.at(links, is_guest[x], copies_home[y])
                once = ~returns[y, origin[x]]  # the pair meets here only, as the resident doesn't visit the guest's cell
                np.add.at(links, is_home[y[once]], copies_guest[x[once]])
                joined = groups(is_guest[x], is_home[y], len(names))
                moved = np.flatnonzero(joined != np.arange(len(names)))
                a.append(moved)
                b.append(joined[moved])
        root = groups(np.concatenate(a), np.concatenate(b), len(names))
        seen = np.flatnonzero((links > 0) | (root != np.arange(len(names))))
        return pd.DataFrame({"node": names[seen], "links": links[seen], "root": names[root[seen]]})

    return compare


def near_duplicates(
    vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", threshold: float = 0.95,
    recall: float = 0.99, cell_vectors: int = 1024, max_sample: int = 20_000, max_codewords: int = 1024,
) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row of ``vectors``.

    Rows link when their cosine, in double precision, is ``threshold`` or more.  Equal directions are merged before the
    search and count as links of each other.  ``component_id`` is the smallest ``vec_id`` that links reach, the row's
    own included; null IDs don't count.  Vectors that are null, empty or zero, or hold null or non-finite components,
    link with nothing.  Shorter vectors count as if zeros followed.  Repeated rows stay, each as a vector of its own.

    The codebooks are fitted on at most about ``max_sample`` vectors; every vector is indexed and searched.  They grow
    with the table, up to ``max_codewords`` for each half, so that a cell holds about ``cell_vectors``.  Cells with
    more residents or visitors than eight times that are compared in blocks, each in a task of its own.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding"))
    rows = stored(rows.withColumn("node", direction(F.col("embedding"))), "embedding-directions")
    usable = rows.where("node is not null")
    distinct = usable.groupBy("node").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"), F.first("embedding").alias("embedding"))
    distinct = stored(distinct, "embedding-distinct")
    lone = rows.where("node is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    n, width = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if n == 0:
        return lone

    share = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < math.ceil(max_sample / n * (1 << 30))
    sample = distinct.where(share).select("embedding").limit(2 * max_sample).toPandas()["embedding"]
    if not len(sample):
        sample = distinct.select("embedding").limit(1).toPandas()["embedding"]
    index = MultiIndex(units(sample, width), min(max_codewords, math.ceil(math.sqrt(n / cell_vectors))), threshold, recall)

    @F.pandas_udf("array<int>")
    def visits(found: pd.Series) -> pd.Series:
        return pd.Series(index.visits(units(found, width)), dtype=object)

    placed = stored(distinct.select("node", "copies", "embedding", visits("embedding").alias("visits")), "embedding-cells")
    own = F.get("visits", F.lit(0)).alias("own_cell")
    parts = lambda count: F.ceil(count / (8 * cell_vectors)).cast("int")
    # One row for each cell in use, at most max_codewords squared.
    met = placed.select(own, F.explode("visits").alias("cell")).groupBy("cell").agg(
        parts(F.count_if(F.col("own_cell") == F.col("cell"))).alias("home_parts"), parts(F.count("*")).alias("guest_parts")
    ).where("home_parts > 0")
    fields = ["cell", "node", "copies", "embedding", "own_cell"]
    part = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    home = placed.select("*", own, F.get("visits", F.lit(0)).alias("cell")).join(F.broadcast(met), "cell")
    home = home.select(*fields, "visits", part("home_parts").alias("home_part"), each("guest_parts").alias("guest_part"))
    guest = placed.select("*", own, F.explode("visits").alias("cell")).join(F.broadcast(met), "cell")
    guest = guest.select(*fields, F.lit(None).cast("array<int>").alias("visits"), each("home_parts").alias("home_part"), part("guest_parts").alias("guest_part"))
    met = home.unionByName(guest).groupBy("cell", "home_part", "guest_part")
    found = stored(met.applyInPandas(_verify(width, threshold), "node binary, links long, root binary"), "embedding-links")

    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "n")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = distinct.select("node", "copies", "first").join(links, "node", "left").join(roots, F.col("node") == F.col("n"), "left")
    known = stored(known.select("node", "copies", "first", "links", F.coalesce("root", "node").alias("root")), "embedding-groups")
    least = known.groupBy("root").agg(F.min("first").alias("component_id"))
    total = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    known = known.join(least, "root").select("node", total, "component_id")
    return usable.join(known, "node").select("vec_id", "n_links", "component_id").unionByName(lone)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding; the vector with a component's smallest ID is the one to keep."""
    found = near_duplicates(table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
