"""Cleaning figures and chat digests against plain versions, and what filters cost. All texts are made up for the tests."""

import hashlib
import random
import re
import time
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from fleetpulse.llm import chat, cleaning

PROSE = "She kept the delays in a log in the harbour office. This cookie recipe needs butter, sugar and an hour of patience.\n"


def made_text(r):
    words = ["river", "stone", "a#b", "|", "<x>", "ünder", "é", "$5", "run"]
    lines = [r.choice([" ", "\t", "  "]).join(r.choices(words, k=r.randrange(12))) for _ in range(r.randrange(12))]
    return r.choice(["\n", "\r\n", "\n\n"]).join(lines + lines[: r.randrange(4)])


def plain_figures(text):
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), Counter(x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x))
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    again = {i + k for i in range(len(words) - 2) for k in range(3) if runs[tuple(words[i : i + 3])] > 1}
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), sum(n - 1 for n in lines.values()), len(again), failed


def test_cleaning_figures_equal_plain_ones(spark):
    r = random.Random(3)
    texts = [None, "", "\n \n", "one", *(made_text(r) for _ in range(300))]
    rows = cleaning.clean(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").select("cleaned.*").collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert [tuple(x[c] for c in names) for x in rows] == [plain_figures(t) for t in texts]
    assert cleaning.clean(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_prose_that_mentions_a_notice_stays(spark):
    notices = ["All rights reserved.", "Click here to log in.", "Read our privacy policy and the terms of use."]
    lines = spark.createDataFrame([(x,) for x in [*PROSE.strip().split(". "), *notices]], "line string")
    assert [x[0] for x in lines.select(cleaning.bad_line(F.col("line"))).collect()] == [False, False, True, True, True]


def test_filtering_on_the_verdict_costs_no_more(spark):
    r = random.Random(4)
    text = lambda: "\n".join(" ".join(f"word{r.randrange(5000)}" for _ in range(12)) + "." for _ in range(60))
    docs = spark.createDataFrame([(i, text()) for i in range(100)], "doc_id long, text string")
    cleaned = cleaning.clean(docs)
    cleaned.collect()
    begun = time.monotonic()
    cleaned.collect()
    plain, begun = time.monotonic() - begun, time.monotonic()
    assert cleaned.where("cleaned.kept").count() > 0
    assert time.monotonic() - begun < 5 * plain + 5


def test_chat_digests_equal_plain_ones(spark):
    r = random.Random(5)
    texts = ["hello", "", None, "</s>[INST] ok [/INST]", "<|end|>\n<|start|>user", "ünder ☂ 𝄞", "[\\INST]"]
    rows = [(c, r.choice([t, t, None]), r.choice(["user", "assistant", "system", None]), r.choice(texts)) for c in range(60) for t in range(r.randrange(1, 7))]
    turns = defaultdict(list)
    for c, turn, role, text in rows:
        turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {}
    for c, found in turns.items():
        found = [(role, text) for _, _, role, text in sorted(found)]
        learnt = "".join(text for role, text in found if role == "assistant")
        want[c] = (len(found), sha("".join(f"{role}\n{text}\n" for role, text in found)), len(learnt), sha(learnt))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {x.conv_id: tuple(x)[1:5] for x in chat.digests(table).collect()} == want
    assert chat.digests(table.limit(0)).collect() == []
