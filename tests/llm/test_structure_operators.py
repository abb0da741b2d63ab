"""Periodic runs, the conversation prefix tree and embedding near duplicates against plain versions. All rows are made up."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetpulse.llm import embeddings, periodic_runs, prefix_tree


def plain_runs(words, least=24, times=3):
    found = {}
    for p in range(1, len(words) // times + 1):
        i = 0
        while i + p < len(words):
            end = i
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end + p - i >= max(least, times * p) and end > i:
                found.setdefault((i, end + p - i), p)
            i = end if end > i else i + 1
    return sorted((start, length, p) for (start, length), p in found.items())


def repetitive(r):
    letters, words = r.choice([1, 2, 3, 50]), []
    for _ in range(r.randrange(6)):
        words += [r.randrange(letters) for _ in range(r.randrange(30))]
        words += ([r.randrange(letters) for _ in range(r.randint(1, 12))] * 90)[: r.randrange(90)]
    return words


def test_runs_equal_a_plain_search():
    r = random.Random(5)
    for _ in range(40):
        texts = [repetitive(r) for _ in range(12)] + [list(range(1000, 1400))]
        assert periodic_runs.find_runs(texts) == [plain_runs(words) for words in texts]


def test_runs_of_shorter_and_longer_demands():
    r = random.Random(6)
    texts = [repetitive(r) for _ in range(60)]
    for least, times in ((6, 2), (50, 5)):
        assert periodic_runs.find_runs(texts, least, times) == [plain_runs(words, least, times) for words in texts]


def test_grammar_tells_how_far_positions_agree():
    r = random.Random(7)
    symbols = np.array(([1, 2, 1, 1, 3] * 50 + [r.randrange(3) for _ in range(200)]) * 2 + [9])
    at = np.array(sorted((r.sample(range(len(symbols)), 2) for _ in range(500)), key=str))
    a, b = at.min(1), at.max(1)
    far = [next(k for k in range(len(symbols)) if symbols[x + k] != symbols[y + k]) for x, y in zip(a, b)]
    assert periodic_runs.Grammar(symbols).agree(a, b).tolist() == far


def test_run_report_on_odd_rows(spark):
    cycle = "go to the harbour now " * 12
    texts = [None, "", " \t\n", "one", "a\t" * 24, "a " * 23, f"first {cycle}last", cycle, cycle]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, starts string")
    rows = periodic_runs.run_report(docs).orderBy("doc_id").collect()
    assert [x.n_runs for x in rows] == [0, 0, 0, 0, 1, 0, 1, 1, 1]
    assert tuple(rows[6])[2:6] == (1, 60, 5, 12000) and rows[0].start is None
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows[6].runs_sha256 == sha("1,60,5\n") and rows[6].collapsed_sha256 == sha("first go to the harbour now last")
    assert rows[0].runs_sha256 == rows[0].collapsed_sha256 == sha("") and rows[7][1:] == rows[8][1:]
    assert periodic_runs.run_report(docs.limit(0)).collect() == []


def plain_tree(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations:
        for d in range(len(turns) + 1):
            members[turns[:d]].append((conv_id, len(turns) == d))
            children[turns[: d - 1]].update([turns[:d]] if d else [])
    leaves, saved, rows = {}, {}, []
    least = lambda node: min(c for c, _ in members[node])
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
        ends = ",".join(map(str, sorted(c for c, here in members[node] if here)))
        rows.append((least(node), len(node), least(node[:-1]) if node else None, len(members[node]), len(children[node]),
                     leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return Counter(rows)


@pytest.mark.parametrize("shard_paths", [3, 4096])
def test_prefix_tree_equals_a_plain_one(spark, shard_paths):
    r = random.Random(8)
    turns = [("user", "hello there"), ("assistant", "hello there"), ("user", ""), ("", "a\tb  c d"), ("assistant", "yes")]
    made = [(i * 40_000 - 90_000, tuple(r.choice(turns[: r.randint(1, 5)]) for _ in range(r.choice([0, 1, 2, 3, 4, 30])))) for i in range(150)]
    made += [(10_000_000 + i, (turns[0], turns[4])) for i in range(40)] + [(7, (turns[0],)), (7, (turns[0],))]
    table = spark.createDataFrame([(c, list(t), "x") for c, t in made], "conv_id long, turns array<struct<role:string,text:string>>, path string")
    found = prefix_tree.prefix_tree(table, shard_paths).collect()
    assert Counter(tuple(x) for x in found) == plain_tree(made)


def test_prefix_tree_of_odd_rows(spark):
    schema = "conv_id long, turns array<struct<role:string,text:string>>"
    rows = [(1, None), (2, []), (3, [(None, None)]), (4, [("", "")]), (5, [None]), (None, [("user", "lost")])]
    found = sorted(prefix_tree.prefix_tree(spark.createDataFrame(rows, schema)).collect(), key=lambda x: x.depth)
    assert [(x.conv_id, x.n_convs, x.n_children, x.n_leaves, x.saved_tokens) for x in found] == [(1, 5, 1, 1, 0), (3, 3, 0, 1, 0)]
    assert prefix_tree.prefix_tree(spark.createDataFrame([], schema)).collect() == []


def plain_links(vectors, threshold):
    units = [embeddings.unit(v) for v in vectors]
    same = lambda x, y: x is not None and y is not None and len(x) == len(y) and x @ y >= threshold
    return [[j for j, y in enumerate(units) if j != i and same(x, y)] for i, x in enumerate(units)]


def reachable(links):
    least = list(range(len(links)))
    for _ in links:
        least = [min([least[i], *(least[j] for j in near)]) for i, near in enumerate(links)]
    return least


def clustered(r, n, width, noise):
    middles = r.normal(size=(n // 6, width))
    return np.concatenate([middles[r.integers(0, len(middles), n - n // 3)] + noise * r.normal(size=(n - n // 3, width)), r.normal(size=(n // 3, width))])


@pytest.mark.parametrize("cell_vectors", [4, 1024])
def test_embedding_links_equal_a_full_comparison(spark, cell_vectors):
    vectors = clustered(np.random.default_rng(1), 300, 16, 0.02)
    vectors = np.concatenate([vectors, vectors[:20], vectors[:5] * 4]).tolist()
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, node string")
    rows = sorted(embeddings.near_duplicates(table, cell_vectors=cell_vectors).collect())
    links = plain_links(vectors, 0.95)
    assert [x.n_links for x in rows] == [len(near) for near in links]
    assert [x.component_id for x in rows] == reachable(links)


def test_embedding_recall_at_the_threshold():
    r = np.random.default_rng(2)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    a = unit(r.normal(size=(4000, 32)))
    aside = r.normal(size=a.shape)
    b = 0.95 * a + np.sqrt(1 - 0.95**2) * unit(aside - (aside * a).sum(1, keepdims=True) * a)
    index = embeddings.MultiIndex(a[:2000], 16, 0.95, 0.99)
    there, back = index.visits(a[2000:]), index.visits(b[2000:])
    assert np.mean([y[0] in x or x[0] in y for x, y in zip(there, back)]) > 0.97
    assert np.mean([len(x) for x in there]) < 0.1 * 16 * 16


def test_odd_embeddings(spark):
    schema = "vec_id long, embedding array<float>"
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [1.0, 2.0]), (7, [1.0, 2.0]), (8, [2.0, 4.0]),
            (None, [1.0, 2.0]), (9, [-1.0, -2.0]), (10, [1.0, 0.0]), (11, [1.0])]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert Counter(tuple(x) for x in found) == Counter(
        [(i, 0, i) for i in range(1, 7)] + [(7, 3, 7), (7, 3, 7), (8, 3, 7), (None, 3, 7), (9, 0, 9), (10, 1, 10), (11, 1, 10)])
    assert embeddings.near_duplicates(spark.createDataFrame(rows[:6], schema)).count() == 6
    assert embeddings.near_duplicates(spark.createDataFrame([], schema)).collect() == []
