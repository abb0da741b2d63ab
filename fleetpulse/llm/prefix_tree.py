"""Conversation prefix tree: which openings conversations share, and what storing each opening once would save.

Conversations become paths of turn digests.  Sorted and cut into ranges of equal size, they form shards, each of which
packs its part of the tree into a double array and walks it.  Only the nodes on the path between two neighbouring
shards can lie in both; each shard also gets its neighbours' nearest paths, so it knows which nodes those are and
which of them an earlier shard has counted.  What shards say of shared nodes is then added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.common import stored

DIGEST = 16
ID_RANGE = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"
NODE = (
    "shared boolean, key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


class DoubleArray:
    """A tree in two arrays: the child of ``slot`` by ``code`` is ``base[slot] + code`` if ``check`` there is ``slot``.

    ``codes`` holds the paths one after another, in an order in which paths with a common start are neighbours, and
    ``ends`` where each one ends.  The root is slot 0.
    """

    def __init__(self, codes: np.ndarray, ends: np.ndarray):
        self.codes, self.begins = codes, ends - np.diff(ends, prepend=0)
        self.lengths = ends - self.begins
        self.base, self.check = np.zeros(16, np.int64), np.full(16, -1)
        self.check[0], self.frontier, self.hole = 0, 1, 1
        slot = np.zeros(len(ends), np.int64)
        for rows, code in self._by_depth():
            parent = slot[rows]
            new = np.append(True, (parent[1:] != parent[:-1]) | (code[1:] != code[:-1]))
            self._place(parent[new], code[new])
            slot[rows] = self.base[parent] + code

    def _by_depth(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rows = np.arange(len(self.lengths))
        for depth in range(int(self.lengths.max(initial=0))):
            rows = rows[self.lengths[rows] > depth]
            yield rows, self.codes[self.begins[rows] + depth]

    def _room(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1))

    def _place(self, parent: np.ndarray, code: np.ndarray) -> None:
        """Give the new nodes slots; children of one parent are neighbours in the arguments."""
        first = np.flatnonzero(np.append(True, parent[1:] != parent[:-1]))
        count = np.diff(first, append=len(parent))
        for at, size in zip(first[count > 1], count[count > 1]):
            family = code[at : at + size]
            lowest, span = family.min(), int(family.max() - family.min())
            while True:
                self._room(self.frontier + span + 1)
                slots = self.frontier + family - lowest
                self.frontier += 1
                if (self.check[slots] < 0).all():
                    break
            self.base[parent[at]], self.check[slots] = slots[0] - family[0], parent[at]
        only = first[count == 1]  # a single child fits any free slot
        self._room(self.hole + len(only) + int((self.check >= 0).sum()) + 1)
        free = self.hole + np.flatnonzero(self.check[self.hole :] < 0)[: len(only)]
        if len(free):
            self.base[parent[only]], self.check[free] = free - code[only], parent[only]
            self.hole = int(free[-1]) + 1

    def walk(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each depth from 1: the paths that reach it, the slot each is at, and the slot it came from."""
        slot = np.zeros(len(self.lengths), np.int64)
        for rows, code in self._by_depth():
            before = slot[rows]
            slot[rows] = self.base[before] + code
            if (self.check[slot[rows]] != before).any():
                raise ValueError("a path leaves the tree")
            yield rows, slot[rows], before


def _prefix_keys(path: bytes, most: int) -> list[bytes]:
    """Digests of the first 0 to ``most`` turns of a path."""
    done, keys = hashlib.md5(), []
    for depth in range(most + 1):
        keys.append(done.digest())
        done.update(path[depth * DIGEST : (depth + 1) * DIGEST])
    return keys


def _shard_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one shard; ``side`` is -1 and 1 for the nearest path of the shard before and after, else 0."""
    rows = rows.sort_values("path").reset_index(drop=True)
    flat = b"".join(rows["path"])
    turns = np.array([flat[i : i + DIGEST] for i in range(0, len(flat), DIGEST)], dtype=object)
    lengths = rows["path"].map(len).to_numpy() // DIGEST
    ends = np.cumsum(lengths)
    depth = np.arange(len(turns)) - np.repeat(ends - lengths, lengths)
    by_depth = depth.argsort(kind="stable")  # new turns below one parent get neighbouring codes, which pack well
    codes = np.empty(len(turns), np.int64)
    codes[by_depth] = pd.factorize(turns[by_depth])[0]
    tree = DoubleArray(codes, ends)

    size, side = len(tree.check), rows["side"].to_numpy()
    members, conv_id = rows["n_convs"].to_numpy(), rows["conv_id"].to_numpy()
    words = np.concatenate([np.asarray(w, np.int64) for w in rows["words"]] or [np.empty(0, np.int64)])
    n, least, weight = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max), np.zeros(size, np.int64)
    parent, level, edge = np.full(size, -1), np.zeros(size, np.int64), np.zeros((2, size), bool)
    levels, last = [np.zeros(1, np.int64)], np.zeros(len(rows), np.int64)

    def visit(paths: np.ndarray, slot: np.ndarray) -> None:
        np.add.at(n, slot, members[paths])
        own = side[paths] == 0
        np.minimum.at(least, slot[own], conv_id[paths[own]])
        edge[0, slot[side[paths] < 0]] = True
        edge[1, slot[side[paths] > 0]] = True

    visit(np.arange(len(rows)), last)
    for number, (paths, slot, before) in enumerate(tree.walk(), 1):
        visit(paths, slot)
        parent[slot], level[slot], last[paths] = before, number, slot
        own = side[paths] == 0  # neighbours' paths come without their words
        weight[slot[own]] = words[tree.begins[paths[own]] + number - 1]
        levels.append(np.unique(slot))

    counted = (n > 0) & ~edge[0]
    children, has_child = np.zeros(size, np.int64), np.zeros(size, bool)
    below = np.concatenate(levels[1:]) if len(levels) > 1 else np.empty(0, np.int64)
    np.add.at(children, parent[below], counted[below])
    has_child[parent[below]] = True
    leaves, saved = ((n > 0) & ~has_child).astype(np.int64), (n - counted) * weight
    for slot in levels[:0:-1]:
        np.add.at(leaves, parent[slot], leaves[slot])
        np.add.at(saved, parent[slot], saved[slot])

    digests, shared = np.full(size, "", dtype=object), (n > 0) & edge.any(0)
    own = side == 0
    digests[last[own]] = rows["ends_sha256"].to_numpy()[own]
    keys = np.full(size, None, dtype=object)
    for at in np.flatnonzero(~own):  # the nodes shared with that neighbour are the first ones of its path
        path = [0]
        for code in codes[tree.begins[at] : ends[at]]:
            path.append(tree.base[path[-1]] + code)
        path = [slot for slot in path if n[slot] > 0]
        keys[path] = np.array(_prefix_keys(rows["path"][at], len(path) - 1), dtype=object)

    slots = np.concatenate(levels)
    slots = slots[n[slots] > 0]
    above = parent[slots]
    local = (above >= 0) & ~shared[above]
    return pd.DataFrame({
        "shared": shared[slots], "key": keys[slots], "parent_key": np.where(above >= 0, keys[above], None),
        "depth": level[slots], "conv_id": least[slots], "parent_conv_id": pd.Series(least[above], dtype="Int64").where(local),
        "n_convs": n[slots], "n_children": children[slots], "n_leaves": leaves[slots], "saved_tokens": saved[slots],
        "ends_sha256": digests[slots],
    })


def _hashed_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each path of sorted rows (path, words, conv_id, n_convs, ids), however many rows it has.

    The IDs' texts are hashed as they pass, so that a path of any number of conversations takes little memory.
    """
    path = None
    for batch in batches:
        done = []
        for row in batch.itertuples(index=False):
            if row.path != path:
                if path is not None:
                    done.append((path, words, conv_id, n_convs, digest.hexdigest()))
                path, words, conv_id, n_convs, digest = row.path, row.words, row.conv_id, 0, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(row.ids.encode())
            n_convs += row.n_convs
        yield pd.DataFrame(done, columns=["path", "words", "conv_id", "n_convs", "ends_sha256"])
    if path is not None:
        yield pd.DataFrame([(path, words, conv_id, n_convs, digest.hexdigest())], columns=["path", "words", "conv_id", "n_convs", "ends_sha256"])


def prefix_tree(conversations: DataFrame, shard_paths: int = 4096) -> DataFrame:
    """The nodes of the tree of all openings of ``conversations`` (conv_id, turns: an array of role and text).

    Each distinct sequence of first turns is a node, from the textless root.  Its row has ``conv_id``, the smallest of
    the conversations that start with it, ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens`` of its subtree (the words of each node's last turn, for every conversation but one), and the
    SHA-256 of the sorted IDs of the conversations that end there, joined by commas.

    Null roles, texts, turns and arrays are empty.  Conversations without ``conv_id`` are left out; repeated rows are
    conversations of their own.  Without conversations there are no nodes.  A shard holds about ``shard_paths``
    distinct conversations; one conversation's turns, at 16 bytes each, have to fit in memory.
    """
    text = lambda t, field: F.coalesce(t[field], F.lit(""))
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    digest = F.transform(turns, lambda t: F.md5(F.concat(F.md5(text(t, "role")), text(t, "text")).cast("binary")))
    paths = conversations.where("conv_id is not null").select(
        "conv_id", F.unhex(F.array_join(digest, "")).alias("path"),
        F.transform(turns, lambda t: F.regexp_count(text(t, "text"), F.lit(WORD))).alias("words"),
    )
    # Copies of a conversation meet in ranges of IDs first, so that no task lists all of them.
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    ranges = paths.groupBy("path", "words", F.floor(F.col("conv_id") / ID_RANGE).alias("id_range"))
    ranges = stored(ranges.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), ids.alias("ids")), "prefix-paths")
    shards = max(1, -(-ranges.count() // shard_paths))
    sorted_paths = ranges.repartitionByRange(shards, "path").sortWithinPartitions("path", "id_range").select("path", "words", "conv_id", "n_convs", "ids")
    fields = "path binary, words array<int>, conv_id long, n_convs long, ends_sha256 string"
    members = sorted_paths.mapInPandas(_hashed_members, fields).withColumn("shard", F.spark_partition_id())
    members = stored(members, "prefix-shards")

    by_shard = Window.orderBy("shard")  # one row for each shard
    ends = members.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    ends = ends.select("shard", F.lag("high").over(by_shard).alias("before"), F.lead("low").over(by_shard).alias("after"))
    sides = ends.select("shard", F.col("before").alias("path"), F.lit(-1).alias("side")).unionByName(
        ends.select("shard", F.col("after").alias("path"), F.lit(1).alias("side"))).where("path is not null")
    sides = sides.withColumns({
        "words": F.array_repeat(F.lit(0), (F.octet_length("path") / DIGEST).cast("int")), "conv_id": F.lit(0).cast("long"),
        "n_convs": F.lit(0).cast("long"), "ends_sha256": F.lit(""),
    })
    nodes = members.withColumn("side", F.lit(0)).unionByName(sides).groupBy("shard").applyInPandas(_shard_nodes, NODE)
    nodes = stored(nodes, "prefix-nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    upper = nodes.where("shared").groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.lit(None).cast("long").alias("parent_conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"),
    )
    above = upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    found = nodes.where("not shared").drop("shared").unionByName(upper).join(above, "parent_key", "left")
    return found.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.when(F.col("ends_sha256") == "", F.sha2(F.lit(""), 256)).otherwise(F.col("ends_sha256")).alias("ends_sha256"),
    )
