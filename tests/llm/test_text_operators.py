"""Text operators against plain-Python versions, round trips and held-out rows. All texts are made up for the tests."""

import glob
import os
import random
import re
import tempfile
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from fleetpulse.llm import chat, cleaning, decontamination, language, language_models, near_duplicates, packing, resampling, token_counts, toxicity
from fleetpulse.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
COMMON = "the of and house river stone cloud market window garden morning paper silver bridge letter summer winter table music forest".split()


def prose(seed: int, n: int = 80, extra: tuple = ()) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(COMMON) + str(r.randrange(40)) if r.random() < 0.4 else r.choice(COMMON) for _ in range(n - len(extra))) + " " + " ".join(extra)


def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "s", 0) for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " \t\n ", "a", "ß\x1c  x É", "no letters 12", "... !!", "word " * 3000]


def test_language_of_held_out_text_and_odd_rows(spark):
    words = {"aa": "tano kuwa habari mtoto nyumba", "bb": "hvordan gjøre bøker været skjønt", "cc": "czas żółty świat dziękuję można"}
    r = random.Random(1)
    make = lambda lang: " ".join(r.choice(words[lang].split()) for _ in range(30))
    learnt = spark.createDataFrame([(make(x), x) for x in words for _ in range(5)] + [(None, "aa"), ("x", None)], "text string, lang string")
    profiles = language.learn(learnt)
    new = spark.createDataFrame([(make(x), x) for x in words for _ in range(5)], "text string, language string")
    rows = language.identify(new.withColumnRenamed("language", "want"), profiles).collect()
    assert all(x.want == x.language.lang and 0 <= x.language.score <= 1 for x in rows)
    odd = [x.language for x in language.identify(docs(spark, ODD), profiles).orderBy("doc_id").collect()]
    assert [x.lang == "und" for x in odd] == [True, True, True, False, False, False, True, False]
    none = language.learn(learnt.limit(0))
    assert language.identify(docs(spark, ["a"]), none).first().language.lang == "und"


def test_gram_counts_of_long_text_in_blocks(monkeypatch):
    text = prose(3, 500)
    whole = language.gram_counts(text)
    monkeypatch.setattr(language, "BLOCK", 64)
    assert all(np.array_equal(a, b) for a, b in zip(whole, language.gram_counts(text)))


def test_toxicity_on_held_out_rows(spark):
    slurs = "blorgface snurkhead grubwit".split()
    rows = [(prose(i, 60, tuple(random.Random(i).sample(slurs, 2)) if i % 5 == 0 else ()), int(i % 5 == 0)) for i in range(600)]
    model = toxicity.learn(spark.createDataFrame(rows[:400] + [(None, 1), ("x", None)], "text string, toxic int"))
    found = toxicity.score(spark.createDataFrame(rows[400:], "text string, toxic int").withColumn("toxicity", F.lit("old")), model).collect()
    assert np.mean([(x.toxicity >= 0.3) == bool(x.toxic) for x in found]) > 0.95
    assert all(0 <= x.toxicity <= 1 for x in toxicity.score(docs(spark, ODD), model).collect())
    nobody = toxicity.learn(spark.createDataFrame([], "text string, toxic int"))
    assert toxicity.score(docs(spark, ["a"]), nobody).first().toxicity == 0.5


def test_toxic_wording_of_few_documents_is_learnt(spark):
    rows = [(prose(i, 60, ("blorgface",) if i < 3 else ("snurkhead",) if i < 6 else ()), int(i < 6)) for i in range(60)]
    model = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    assert all(w in model.toxic and w not in model.ordinary for w in (b"<blorgface>", b"<snurkhead>"))


def test_fingerprints_by_definition():
    text = "Ab cD\x0bé É x ab cd é É " * 4
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    h = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    assert near_duplicates.simhash(text) % 2**64 == want
    assert near_duplicates.simhash("A b") % 2**64 == xxhash.xxh64_intdigest(b"a b", 42)
    assert near_duplicates.simhash(None) == near_duplicates.simhash(" ") == 0


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
@pytest.mark.parametrize("crowded", [2, 64])
def test_links_connect_what_brute_force_connects(spark, max_bits, crowded):
    r = random.Random(max_bits)
    prints = {r.getrandbits(64) for _ in range(40)}
    for f in list(prints)[:12]:
        for _ in range(6):
            f ^= 1 << r.randrange(64) | 1 << r.randrange(64)
            prints.add(f)
    prints = sorted(x - 2**64 if x >> 63 else x for x in prints)
    root = {x: x for x in prints}
    for _ in prints:
        for x in prints:
            root[x] = min(root[y] for y in prints if ((x ^ y) % 2**64).bit_count() <= max_bits)
    edges = near_duplicates.links(spark.createDataFrame([(x,) for x in prints], "f long"), max_bits, crowded)
    assert all(((e.a ^ e.b) % 2**64).bit_count() <= max_bits for e in edges.collect())
    got = {x.node: x.root for x in connected_components(edges).collect()}
    assert {x: got.get(x, x) for x in prints} == root


def test_near_duplicates_of_odd_and_repeated_rows(spark):
    found = near_duplicates.near_duplicates(docs(spark, [*ODD, prose(1), prose(1)]).union(docs(spark, ["", prose(2)]).where("doc_id = 0"))).collect()
    groups = Counter((x.doc_id, x.component_id) for x in found)
    assert groups[0, 0] == 2 and groups[1, 0] == groups[2, 0] == 1 and groups[9, 8] == 1 and len(found) == 11
    assert near_duplicates.near_duplicates(docs(spark, [])).count() == 0


def test_paraphrased_and_split_passages_are_found_and_clean_text_is_not(spark):
    items = [prose(i, 40).replace("river", f"rare{i}") + f". answer{i} solution{i}." for i in range(6)]
    swapped = items[2].split()
    swapped[5] = swapped[11] = "other"
    texts = [prose(50, 200) + " " + items[0] + " " + prose(51, 100), " ".join(swapped), items[3].split(". ")[0], prose(52, 300), *ODD]
    bench = spark.createDataFrame([*enumerate(items), (90, None), (91, "!!"), (None, "x")], "item_id long, text string")
    found = decontamination.contaminated(docs(spark, texts).withColumn("item_id", F.lit("clash")), bench, items_at_once=4)
    assert sorted((x.doc_id, x.item_id) for x in found.collect()) == [(0, 0), (1, 2)]
    assert decontamination.contaminated(docs(spark, texts), bench.limit(0)).count() == 0


def test_a_passage_in_most_documents_is_found(spark):
    item = " ".join(f"notice{i}" for i in range(30)) + "."
    texts = [prose(i, 50) + f" rare{i} " + (item if i % 4 else "") for i in range(12)]
    others = [(i, prose(i, 20) + f" rare{i}.") for i in range(100, 104)]
    bench = spark.createDataFrame([(0, item), *others], "item_id long, text string")
    found = decontamination.contaminated(docs(spark, texts), bench).collect()
    assert sorted((x.doc_id, x.item_id) for x in found) == [(i, 0) for i in range(12) if i % 4]


def test_exact_copies_are_found_among_thousands_of_items(spark):
    r = random.Random(4)
    items = [" ".join(f"w{r.randrange(3000)}" for _ in range(r.randrange(15, 60))) for _ in range(5000)]
    texts = [prose(i, 40) + " " + items[25 * i] + " " + prose(-i, 40) for i in range(0, 200, 4)]
    found = decontamination.contaminated(docs(spark, texts), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    assert sorted((x.doc_id, x.item_id) for x in found.collect()) == [(i, 100 * i) for i in range(50)]


def test_a_long_item_is_found_whole_but_not_by_one_part(spark):
    words = [f"long{i}" for i in range(400)]
    texts = [prose(1, 90) + " " + " ".join(words) + " " + prose(2, 90), prose(3, 90) + " " + " ".join(words[:150]), prose(4, 300)]
    bench = spark.createDataFrame([(0, " ".join(words)), (1, prose(5, 30))], "item_id long, text string")
    found = decontamination.contaminated(docs(spark, texts), bench).collect()
    assert [(x.doc_id, x.item_id, x.overlap) for x in found] == [(0, 0, 1.0)]


def test_common_subsequence():
    r = np.random.default_rng(1)
    for _ in range(30):
        a, b = r.integers(0, 5, 12), r.integers(0, 5, 15)
        t = np.zeros((13, 16), int)
        for i in range(12):
            for j in range(15):
                t[i + 1, j + 1] = t[i, j] + 1 if a[i] == b[j] else max(t[i, j + 1], t[i + 1, j])
        assert decontamination.common_subsequence(a, b) == t[12, 15]


def test_packing_holds_every_token_once_without_padding(spark):
    text = packing.tokenizer_text(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [*ODD, "x <|endoftext|>y  z", *(prose(i, 5 + 7 * i) for i in range(60))]
    pieces = packing.pack(docs(spark, texts), text, window=256, buffer_tokens=4000).toPandas()
    plain = Tokenizer.from_str(text)
    for d, rows in pieces.sort_values("start").groupby("doc_id"):
        want = plain.encode(texts[d] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(rows.ids), "<u4").tolist() == want and set(rows.doc_tokens) == {len(want)}
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        n = rows.length.sum()
        assert (rows.offset == rows.length.cumsum() - rows.length).all() and n <= 256 and n & (n - 1) == 0
    assert packing.pack(docs(spark, []), text).count() == 0


def test_chat_round_trip(spark):
    r = random.Random(5)
    bits = ["<", "|", "\\", "[INST]", "[/INST]", "</s>", "<s>", "<<SYS>>", "<|end|>", "<|next|>", "\n", "é", "end", " "]
    turn = lambda c, t: (c, t, r.choice(["user", "assistant", "a<|message|>b", None]), r.choice([None, "".join(r.choices(bits, k=9))]))
    rows = [turn(c, t) for c in range(60) for t in range(c % 6)] + [(None, None, None, None)]
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    back = made.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    for x in back.collect():
        want = [(role or "", text or "") for c, _, role, text in rows if c == x.conv_id]
        assert [tuple(t) for t in x.turns] == want
        assert x.loss == "".join(t for role, t in want if role == "assistant")


def test_token_counts_equal_the_tokenizer(spark):
    pieces = token_counts.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    worst = min(score for _, score in pieces)
    unigram = models.Unigram([("<unk>", 0.0), *((f"<0x{i:02X}>", worst) for i in range(256)), *pieces], 0, True)
    plain = Tokenizer(unigram)
    plain.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always")
    texts = [*ODD, " two  spaces ", "\U0001f9ff\U0001f9ff odd 漢字", *(prose(i) for i in range(9))]
    got = token_counts.count_tokens(docs(spark, texts), pieces).orderBy("doc_id").collect()
    assert [x.n_tokens for x in got] == [len(plain.encode(t, add_special_tokens=False).ids) if t else 0 for t in texts]
    tied = token_counts.WordCounter([("▁", -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁ab", -3.0)])
    assert tied.text("ab") == 1


def test_cleaning_removes_lines_and_rejects_what_lost_too_much(spark):
    good = prose(1, 70).strip() + "."
    texts = [good + "\nhome | news | shop | help\nPlease enable JavaScript.", good + "\n" + "a1 | b2 | c3 | d4 | e5\n" * 60, "the same thing " * 40, *ODD]
    rows = cleaning.clean(docs(spark, texts).withColumn("cleaned", F.lit(1))).orderBy("doc_id").collect()
    assert rows[0].cleaned.text == good and [x.cleaned.kept for x in rows[:3]] == [True, False, False]
    assert rows[2].cleaned.base_failed and rows[2].cleaned.n_repeat_words == 120
    assert all(x.cleaned.n_words == len((t or "").encode().split()) for x, t in zip(rows, texts))


def test_lines_count_words_whatever_the_white_space(spark):
    good = prose(1, 70).strip() + "."
    tabs, menu = "\t".join(f"cell{i}" for i in range(40)), "    Home   page"
    found = cleaning.clean(docs(spark, [f"{good}\n{tabs}\n{menu}", tabs + "\t" + tabs.replace("cell", "more")])).orderBy("doc_id").collect()
    assert found[0].cleaned.text == f"{good}\n{tabs}" and found[1].cleaned.kept


def test_language_models_prefer_text_like_the_target(spark):
    ours, theirs = (lambda i: prose(i, 60)), (lambda i: " ".join(w[::-1] for w in prose(i, 60).split()))
    rows = docs(spark, [ours(i) if i % 2 else theirs(i) for i in range(200)] + [None, ""])
    found = language_models.cross_entropy_difference(rows, rows.where("doc_id % 4 = 1 AND doc_id < 200").withColumn("target", F.lit(0))).toPandas()
    score = found.set_index("doc_id")["score"]
    assert len(found) == 202 and score[200] == score[201] == 0
    assert score[[i for i in range(200) if i % 4 == 3]].max() < score[[i for i in range(200) if i % 2 == 0]].min()
    assert language_models.cross_entropy_difference(rows.limit(0), rows).count() == 0


def test_language_models_know_every_word_and_pair(spark):
    # 20,000 equally frequent words; only their order tells the target from the rest.
    lines = [[f"w{50 * i + k}" for k in range(50)] for i in range(400)]
    texts = [" ".join(w) + f" {c}" for w in lines for c in "abcdefgh"] + [" ".join(w[::-1]) + f" {c}" for w in lines for c in "abcdefgh"]
    rows = docs(spark, texts)
    found = language_models.cross_entropy_difference(rows, rows.where("doc_id < 3200")).toPandas().set_index("doc_id").sort_index()
    assert found.score[:3200].mean() < found.score[3200:].mean() - 0.5
    spread = language_models.cross_entropy_difference(rows, rows.where("doc_id < 3200"), max_broadcast_pairs=50).toPandas().set_index("doc_id").sort_index()
    assert np.allclose(found, spread)


def plain_losses(rows, target_ids, mix=0.7):
    """Summed target and background losses of each (ID, text, half), counted over the other half."""
    words = {i: re.findall(r"[^\W_]+", (text or "").lower()) for i, text, _ in rows}
    half, known = {i: h for i, _, h in rows}, len({w for ws in words.values() for w in ws}) + 1
    single, before, pairs = Counter(), Counter(), Counter()
    for i, ws in words.items():
        for model in ["background"] + ["target"] * (i in target_ids):
            single.update((model, 1 - half[i], w) for w in [*ws, *[None] * len(ws)])
            before.update((model, 1 - half[i], b) for b in [None, *ws][: len(ws)])
            pairs.update((model, 1 - half[i], b, w) for b, w in zip([None, *ws], ws))

    def loss(m, h, b, w):
        share = (single["background", h, w] + 0.1) / (single["background", h, None] + 0.1 * known)
        chance = (single[m, h, w] + share * known) / (single[m, h, None] + known)
        pair = pairs[m, h, b, w] + 10 * pairs["background", h, b, w] / max(before["background", h, b], 1)
        return -np.log(mix * pair / (before[m, h, b] + 10) + (1 - mix) * chance)

    mean = lambda i, m: np.mean([loss(m, half[i], b, w) for b, w in zip([None, *words[i]], words[i])]) if words[i] else np.nan
    return np.array([[len(words[i]), mean(i, "target"), mean(i, "background")] for i in words])


@pytest.mark.parametrize("block_words", [20, 2_000_000])
def test_language_models_equal_plain_ones(spark, block_words):
    rows = docs(spark, [*(prose(i, 30) for i in range(60)), prose(1, 30), None, "", "... !!", "a", "word " * 300])
    halves = [tuple(x) for x in rows.selectExpr("doc_id", "text", "int(coalesce(xxhash64(text), 0) & 1)").collect()]
    target = rows.where("doc_id % 3 = 0").select("doc_id")
    found = language_models.cross_entropy_difference(rows, target.union(target), block_words=block_words).toPandas().sort_values("doc_id")
    want = plain_losses(halves, set(range(0, len(halves), 3)))
    assert np.allclose(found[["n_tokens", "target_loss", "background_loss"]].astype(float), want, equal_nan=True)
    assert np.allclose(found.score, np.nan_to_num(want[:, 1] - want[:, 2]))


def test_language_models_take_little_disk(spark):
    # Nearly all pairs are different.
    r = np.random.default_rng(1)
    texts = [" ".join(f"w{k}" for k in r.integers(0, 5000, 2000)) for _ in range(200)]
    folders = [spark.sparkContext.getConf().get("spark.local.dir") or os.environ.get("SPARK_LOCAL_DIRS") or tempfile.gettempdir(), spark.sparkContext.getCheckpointDir().removeprefix("file:")]
    files = lambda: {f: os.path.getsize(f) for d in folders for kind in ("blockmgr-*/**/*.data", "**/model-*/*.parquet") for f in glob.glob(f"{d}/{kind}", recursive=True)}
    rows, old = docs(spark, texts), files()
    assert len(language_models.cross_entropy_difference(rows, rows.where("doc_id < 60")).collect()) == 200
    assert sum(size for f, size in files().items() if f not in old) < 18 * 200 * 2000


def test_all_good_documents_are_the_target(spark, scratch, monkeypatch):
    docs(spark, [prose(i, 20) for i in range(9)]).write.parquet(f"{scratch}/documents.parquet")
    spark.range(60_000).selectExpr("id AS doc_id", "int(id % 60 != 0) AS quality").write.parquet(f"{scratch}/labels.parquet")
    monkeypatch.setattr(language_models, "cross_entropy_difference", lambda rows, target: target.select("doc_id"))
    assert language_models.score_documents(spark, scratch).count() == 59_000


def test_resampling_keeps_the_share_and_prefers_the_target(spark):
    rows = docs(spark, [prose(i, 60) if i % 2 else " ".join(w[::-1] for w in prose(i, 60).split()) for i in range(200)])
    found = resampling.resample(rows, rows.where("doc_id % 4 = 1"), share=0.5).toPandas()
    assert found.kept.sum() == 100 and (found.doc_id[found.kept] % 2 == 1).all()
    assert resampling.resample(rows.limit(0), rows).count() == 0 and resampling.resample(docs(spark, ODD), rows).count() == len(ODD)


def test_kth_largest(spark):
    values = np.r_[np.random.default_rng(1).standard_cauchy(3000), np.full(50, 2.5)]
    df = spark.createDataFrame(pd.DataFrame({"x": values}))
    for k in (1, 7, 900, 950, 3050):
        assert resampling.kth_largest(df, "x", k) == np.sort(values)[::-1][k - 1]
