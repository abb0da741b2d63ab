"""Runs: stretches of a text that repeat a few words over and over, found exactly by recompression.

Words are compared at grid positions for every period; the finer the period, the closer the grid, so that the number
of comparisons is that of a harmonic sum.  A text with hits is compressed level by level into a run-length grammar:
blocks of one symbol, then pairs of symbols, get names of their own.  Equal stretches get equal names but at their
ends, so the grammar tells how far two positions agree in a few steps for each level, however long the stretch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_WORDS = 1 << 19


@dataclass
class Level:
    """Symbols of one level, for each the number of its group in the next level, and where those groups start."""

    symbols: np.ndarray
    group: np.ndarray
    start: np.ndarray
    blocks: bool


class Grammar:
    """Run-length grammar of a sequence of symbols, of which the last one stands nowhere else."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        names, known = pd.factorize(symbols)
        while len(known) < len(names):
            blocks = len(self.levels) % 2 == 0
            if blocks:
                joined = names[1:] == names[:-1]
            else:  # a pair is a symbol of the left half followed by one of the right half, whatever stands around
                left = np.random.default_rng(len(self.levels)).random(len(known)) < 0.5
                joined = left[names[:-1]] & ~left[names[1:]]
            group = np.concatenate([[0], np.cumsum(~joined)])
            start = np.append(np.flatnonzero(np.concatenate([[True], ~joined])), len(names))
            self.levels.append(Level(names, group, start, blocks))
            size = np.diff(start)
            rest = size if blocks else np.where(size == 2, names[start[1:] - 1] + 1, 0)
            names, known = pd.factorize(names[start[:-1]] * (int(rest.max()) + 1) + rest)

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a`` and from ``b`` on are equal, for arrays of different positions."""
        begun, a, b = a, a.copy(), b.copy()
        differ, live = np.full(len(a), len(self.levels)), np.arange(len(a))
        for number, level in enumerate(self.levels):  # up, past what doesn't fill a group of the next level
            x, y = a[live], b[live]
            rest_x, rest_y = level.start[level.group[x] + 1] - x, level.start[level.group[y] + 1] - y
            inside = (level.start[level.group[x]] != x) | (level.start[level.group[y]] != y)
            same = level.symbols[x] == level.symbols[y]
            step = np.where(inside & same, np.minimum(rest_x, rest_y), 0)
            a[live], b[live] = x + step, y + step
            ended = inside & (~same | (rest_x != rest_y))
            differ[live[ended]] = number
            live = live[~ended]
            a[live], b[live] = level.group[a[live]], level.group[b[live]]
        for number in range(len(self.levels) - 1, -1, -1):  # down, to the first symbols that differ
            level, live = self.levels[number], np.flatnonzero(differ > number)
            x, y = level.start[a[live]], level.start[b[live]]
            rest = np.minimum(level.start[a[live] + 1] - x, level.start[b[live] + 1] - y) if level.blocks else 1
            step = np.where(level.symbols[x] == level.symbols[y], rest, 0)
            a[live], b[live] = x + step, y + step
        return a - begun


def _hits(symbols: np.ndarray, ends: np.ndarray, least: int, times: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods at which a run may lie, among texts of falling length that end at ``ends``.

    A run of period p holds ``least - p`` and ``(times - 1) * p`` positions that equal the one p further on, and so
    at least one point of a grid of that width.  Next to it, on one side, further ones must be equal too.
    """
    lengths = np.diff(ends, prepend=-1) - 1
    at, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for p in range(1, int(lengths[0]) // times + 1 if lengths[0] >= least else 1):
        stop = ends[np.searchsorted(-lengths, -max(least, times * p), "right") - 1]
        width = max(least - p, (times - 1) * p)
        found = np.flatnonzero(symbols[: stop - p : width] == symbols[p:stop:width]) * width
        if len(found):
            equal = lambda k: symbols.take(found + k, mode="clip") == symbols.take(found + k + p, mode="clip")
            found = found[(equal(1) & equal(2)) | (equal(-1) & equal(-2))] if width > 4 else found
            at.append(found)
            periods.append(np.full(len(found), p))
    return np.concatenate(at), np.concatenate(periods)


def find_runs(texts: list[list], least: int = 24, times: int = 3) -> list[list[tuple[int, int, int]]]:
    """Start, length and smallest period of every run of each text, a list of words; by start, then period.

    A run is as long as its period allows, ``least`` words or more, and ``times`` (2 or more) its period or more.
    """
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    order = sorted((i for i, words in enumerate(texts) if len(words) >= least), key=lambda i: -len(texts[i]))
    if not order:
        return runs
    numbers: dict = {}
    named = [np.fromiter((numbers.setdefault(w, len(numbers)) for w in texts[i]), np.int64, len(texts[i])) for i in order]

    def joined(some) -> tuple[np.ndarray, np.ndarray]:  # each text ends with a symbol that stands nowhere else
        parts = [part for k, i in enumerate(some) for part in (named[i], [-1 - k])]
        return np.concatenate(parts), np.cumsum([len(named[i]) + 1 for i in some]) - 1

    symbols, ends = joined(range(len(order)))
    at, periods = _hits(symbols, ends, least, times)
    within = np.searchsorted(ends, at) == np.searchsorted(ends, at + periods)
    at, periods = at[within], periods[within]
    if not len(at):
        return runs
    some, text = np.unique(np.searchsorted(ends, at), return_inverse=True)
    at = at - np.concatenate([[0], ends + 1])[some][text]
    symbols, ends = joined(some)
    starts = np.concatenate([[0], ends[:-1] + 1])
    at = at + starts[text]
    after = Grammar(symbols).agree(at, at + periods)
    mirrored = np.append(symbols[:-1][::-1], symbols[-1])
    last = len(symbols) - 2
    before = np.zeros(len(at), np.int64)
    inner = at > 0
    before[inner] = Grammar(mirrored).agree(last - (at[inner] - 1 + periods[inner]), last - (at[inner] - 1))
    length = before + after + periods
    right = length >= np.maximum(least, times * periods)
    found = pd.DataFrame({"text": text, "start": at - before - starts[text], "length": length, "period": periods})[right]
    found = found.groupby(["text", "start", "length"], as_index=False)["period"].min().sort_values(["text", "start", "period"])
    for number, start, size, period in found.itertuples(index=False):
        runs[order[some[number]]].append((start, size, period))
    return runs


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those that a run repeats: it keeps its first period."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(text: Column, least: int = 24, times: int = 3) -> Column:
    """``starts``, ``lengths`` and ``periods`` of a text's runs, and the text ``collapsed`` to what they don't repeat.

    Words are what stands between ASCII white space.  Null and empty texts have no runs and collapse to an empty text.
    """

    @F.pandas_udf("starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows, batch, size = [], [], 0

        def flush() -> None:
            for words, runs in zip(batch, find_runs(batch, least, times)):
                rows.append((*([run[k] for run in runs] for k in range(3)), collapse(words, runs).decode("utf-8", "surrogatepass")))

        for value in texts:
            batch.append((value or "").encode("utf-8", "surrogatepass").split())
            size += len(batch[-1])
            if size >= BATCH_WORDS:
                flush()
                batch, size = [], 0
        flush()
        return pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])

    return found(text)


def run_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``docs`` the number of runs, the one repeated most often, and digests of all and of what is left.

    The run repeated most has the greatest length for its period; of equal ones, the first, then the shortest period.
    Repeated rows and rows without ``doc_id`` stay.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), periodic_runs(F.col(text)).alias("found")).select("doc_id", "found.*")
    run = F.arrays_zip(F.col("starts").alias("start"), F.col("lengths").alias("length"), F.col("periods").alias("period"))
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, x: F.when(
        x["length"] * best["period"] > best["length"] * x["period"], x).otherwise(best))
    lines = F.transform("runs", lambda x: F.concat(x["start"], F.lit(","), x["length"], F.lit(","), x["period"], F.lit("\n")))
    found = found.select("doc_id", run.alias("runs"), "collapsed").withColumn("most", most)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
