"""Benchmark decontamination by latent semantic retrieval.

Benchmark passages become TF-IDF vectors and a randomised singular value decomposition gives the latent space that
they span.  Every passage of every document is projected there and compared with all benchmark passages: those that
it holds a good share of are candidates, whatever else it holds.
A candidate is confirmed when the longest common subsequence of words covers most of the benchmark passage, which
also finds paraphrases that insert, drop or replace words, and when the passage's answer is there as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import small_batches, stored, table

EDGES = re.compile(r"^[\W_]+|[\W_]+$")
SENTENCE = re.compile(r"[^.!?\n]*\w[^.!?\n]*")
FOUND = "doc_id long, item_id long, cosine double, overlap double, answer_overlap double, start_word long, end_word long"


class Features(dict):
    """Feature number of each word as it stands in a text, -1 for words that no benchmark passage has.

    Case and punctuation around a word don't count.  Spellings seen before are kept, ``most`` of them.
    """

    def __init__(self, vocabulary: dict[str, int], most: int = 200_000):
        super().__init__()
        self.vocabulary, self.most = vocabulary, most

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        self[word] = at = self.vocabulary.get(EDGES.sub("", word), -1)
        return at

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").lower().split()
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def plain_words(text: str | None) -> list[str]:
    """Lower-case words without the punctuation around them."""
    return [EDGES.sub("", w) for w in (text or "").lower().split()]


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with one big integer as the row of the usual table."""
    where: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        where[x] = where.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b.tolist():
        hit = row & where.get(x, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


@dataclass(frozen=True)
class Benchmark:
    """A block of benchmark items: their words and answers as features, and the latent space.

    ``latent`` has a unit vector for each passage of an item, ``lengths`` the length of its projection before that,
    and ``owner`` the item's place in ``items``.
    """

    item_ids: np.ndarray
    items: list[np.ndarray]
    answers: list[np.ndarray]
    basis: np.ndarray
    latent: np.ndarray
    lengths: np.ndarray
    owner: np.ndarray


def latent_basis(items: DataFrame, size: int, rank: int, rounds: int = 3, seed: int = 7) -> np.ndarray:
    """Right singular vectors (``size`` x ``rank`` at most) of the rows ``features``, ``values`` by random projection.

    Each task multiplies its own rows with the current sketch; the driver adds up one ``size`` x ``rank`` matrix
    for each task and makes it orthogonal again.
    """
    sketch = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, min(size, rank + 8))))[0]
    for _ in range(rounds):

        def multiply(batches: Iterator[pd.DataFrame], sketch: np.ndarray = sketch) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(sketch)
            for batch in batches:
                for at, values in zip(batch["features"], batch["values"]):
                    total[at] += values[:, None] * (values @ sketch[at])
            yield pd.DataFrame({"part": [total.tobytes()]})

        product = np.zeros_like(sketch)
        for row in items.mapInPandas(multiply, "part binary").toLocalIterator():
            product += np.frombuffer(row["part"]).reshape(sketch.shape)
        left, values, _ = np.linalg.svd(product, full_matrices=False)
        sketch = left[:, values > 1e-9 * max(values[0], 1e-300)]
    return sketch[:, :rank]


def numbered(docs: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    """``doc_id`` and the feature of each word of the whole text as 32-bit integers, written once and read back."""

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = Features(vocabulary)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "words": [features.of(t).tobytes() for t in batch["text"]]})

    return stored(docs.mapInPandas(number, "doc_id long, words binary"), "decontamination-words")


def index(docs: DataFrame, items: pd.DataFrame, vocabulary: dict[str, int], longest: int, rank: int = 256) -> Benchmark:
    """Latent space of some benchmark items (``item_id``, ``text``, ``answer``), weighted by all of ``docs``.

    ``docs`` comes from :func:`numbered`.  Items of more than ``longest`` words are cut into equal passages of up to
    that many.  Every word has a weight of 1 at least, so that passages in many or all documents are found too.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            for words in batch["words"]:
                there = np.zeros(len(vocabulary) + 1, bool)
                there[np.frombuffer(words, np.int32)] = True
                n[:-1] += there
            n[-1] += len(batch)
        n[-2] = 0
        yield pd.DataFrame({"feature": np.flatnonzero(n), "n": n[n > 0]})

    seen = docs.select("words").mapInPandas(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(len(vocabulary) + 2)
    n[seen["feature"]] = seen["n"]
    n = np.delete(n, -2)
    weights = np.log((n[-1] + 1) / (n[:-1] + 1)) + 1
    features = Features(vocabulary)
    numbers = [features.of(t) for t in items["text"]]
    passages = [(i, part) for i, x in enumerate(numbers) for part in np.array_split(x, max(1, -(-len(x) // longest)))]
    rows, lengths = [], []
    for _, x in passages:
        at, times = np.unique(x[x >= 0], return_counts=True)
        values = times * weights[at]
        lengths.append(np.linalg.norm(values))
        rows.append((at.tolist(), (values / max(np.linalg.norm(values), 1e-12)).tolist()))
    spark = docs.sparkSession
    vectors = spark.createDataFrame(rows, "features array<int>, `values` array<double>").repartition(max(1, min(16, len(rows) // 500)))
    basis = latent_basis(vectors, len(vocabulary), rank) if vocabulary else np.zeros((0, 1))
    latent = np.array([np.array(v) @ basis[at] if at else np.zeros(basis.shape[1]) for at, v in rows])
    held = np.linalg.norm(latent, axis=1)
    latent /= np.maximum(held, 1e-12)[:, None]
    return Benchmark(
        items["item_id"].to_numpy(np.int64), numbers, [features.of(t) for t in items["answer"]],
        (weights[:, None] * basis).astype(np.float32), latent.astype(np.float32), (held * lengths).astype(np.float32),
        np.array([i for i, _ in passages]),
    )


def candidates(numbers: list[np.ndarray], bench: Benchmark, step: int, least: float) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(document, first word, items, cosines) of passages of 2 * ``step`` words, ``step`` apart, that may hold items.

    Along the direction of one of the item's passages, such a passage is ``least`` times as long at least, both as the
    latent space shows them.  Its cosine is no bar: rare words around a passage that many documents hold lower it.
    """
    blocks = np.cumsum([0, *(len(x) // step + 2 for x in numbers)])
    at = np.concatenate([first + np.arange(len(x)) // step for first, x in zip(blocks, numbers)] or [np.zeros(0, int)])
    feature = np.concatenate([*numbers, np.zeros(0, np.int32)]).astype(np.int64)
    keep = feature >= 0
    at, feature = at[keep].astype(np.int64), feature[keep]
    for low in range(0, len(at), 1 << 15):
        # Passages that cross into the next slice are looked at whole: the slice runs on until two blocks further.
        first, last = at[low], at[min(low + (1 << 15), len(at)) - 1]
        high = np.searchsorted(at, last + 2)
        a, f = at[np.searchsorted(at, first) : high], feature[np.searchsorted(at, first) : high]
        starts = np.flatnonzero(np.r_[True, a[1:] != a[:-1]])
        sums = np.add.reduceat(bench.basis[f], starts, axis=0)
        own = a[starts]
        follows = np.flatnonzero(own[1:] == own[:-1] + 1)
        both = sums.copy()
        both[follows] += sums[follows + 1]
        norm = np.sqrt((both * both).sum(1))
        for part in range(0, len(bench.latent), 4096):
            along = both @ bench.latent[part : part + 4096].T
            i, j = np.nonzero((along >= least * bench.lengths[part : part + 4096]) & (along > 0))
            cosine = along[i, j] / norm[i]
            ends = np.flatnonzero(np.r_[i[1:] != i[:-1], True][: len(i)]) + 1
            for start, end in zip(np.r_[0, ends[:-1]].tolist(), ends.tolist()):
                block = own[i[start]]
                d = int(np.searchsorted(blocks, block, "right")) - 1
                yield d, int(block - blocks[d]) * step, bench.owner[part + j[start:end]], cosine[start:end]


def words_there(items: list[np.ndarray], there: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Share of each item's words that ``there`` has in any order, which no common subsequence exceeds.

    ``seen`` has a False for each feature and one more, and is left that way.
    """
    seen[there] = True
    seen[-1] = False
    sizes = np.array([len(x) for x in items])
    shares = np.add.reduceat(seen[np.concatenate(items)], np.cumsum(sizes) - sizes, dtype=np.int64) / sizes
    seen[there] = False
    return shares


def contaminated(
    docs: DataFrame, benchmark: DataFrame, answer: str | None = None, least_held: float = 0.35, least_overlap: float = 0.6,
    step: int = 32, items_at_once: int = 5000,
) -> DataFrame:
    """One row per document of ``docs`` and item of ``benchmark`` that the document holds.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id``, ``text`` and maybe an ``answer`` column; without
    one, the last sentence counts as the answer.  ``overlap`` and ``answer_overlap`` are the shares of their words found
    in order at that place, both ``least_overlap`` at least.  Every passage is compared with every item, in blocks of
    ``items_at_once``, which bounds what each task holds.  Null texts hold nothing, items without a word are nowhere
    found, and rows without an ID are left out.  Of repeated rows each yields its own.
    """
    rows = benchmark.select(F.col("item_id").cast("long"), "text", (F.col(answer) if answer else F.lit(None)).cast("string").alias("answer"))
    rows, block, results = rows.where("item_id IS NOT NULL AND text RLIKE '\\\\w'").toLocalIterator(), [], []
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")).where("doc_id IS NOT NULL")
    for row in rows:
        block.append((row["item_id"], row["text"], row["answer"] or (SENTENCE.findall(row["text"]) or [row["text"]])[-1]))
        if len(block) == items_at_once:
            results.append(_search(docs, block, least_held, least_overlap, step))
            block = []
    if block or not results:
        results.append(_search(docs, block, least_held, least_overlap, step))
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out


def _search(docs: DataFrame, block: list[tuple], least_held: float, least_overlap: float, step: int) -> DataFrame:
    if not block:
        return docs.sparkSession.createDataFrame([], FOUND)
    vocabulary = {w: i for i, w in enumerate(sorted({w for _, text, _ in block for w in plain_words(text) if w}))}
    docs = numbered(docs, vocabulary)
    bench = index(docs, pd.DataFrame(block, columns=["item_id", "text", "answer"]), vocabulary, 2 * step)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(len(vocabulary) + 1, bool)
        for batch in small_batches(batches):
            numbers = [np.frombuffer(w, np.int32) for w in batch["words"]]
            best: dict[tuple[int, int], tuple] = {}
            for d, at, near, cosines in candidates(numbers, bench, step, least_held):
                reach = max(len(bench.items[i]) for i in near)
                around = numbers[d][max(0, at - reach) : at + 2 * step + reach]
                likely = words_there([bench.items[i] for i in near], around, seen) >= least_overlap
                for i, cosine in zip(near[likely].tolist(), cosines[likely].tolist()):
                    item, held = bench.items[i], best.get((d, i))
                    if held and held[1] == 1:
                        continue
                    low = max(0, at - len(item))
                    there = numbers[d][low : at + 2 * step + len(item)]
                    overlap = common_subsequence(item, there[there >= 0]) / len(item)
                    if overlap < least_overlap or held and held[1] >= overlap:
                        continue
                    in_answer = bench.answers[i][bench.answers[i] >= 0]
                    answered = common_subsequence(in_answer, there[there >= 0]) / max(1, len(in_answer)) if len(in_answer) else 1.0
                    if answered >= least_overlap:
                        best[d, i] = cosine, overlap, answered, low, low + len(there)
            ids = batch["doc_id"].tolist()
            found = [(ids[d], int(bench.item_ids[i]), *x) for (d, i), x in best.items()]
            yield pd.DataFrame(found, columns=[c.split()[0] for c in FOUND.split(", ")])

    return docs.mapInPandas(search, FOUND)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the passage and how well it matches."""
    return contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
