"""Cross-entropy difference of two n-gram language models.

A target model, counted over documents known to be good, and a background model, counted over all documents, share one
vocabulary, one order and one smoothing, which draws chances of rare words and pairs towards those in all text.  All
words and word pairs are counted.  A document's score is the mean over its tokens of the target loss less the
background loss: the lower, the more it reads like the target.

Documents are dealt into two halves by their text, and each half is scored by models counted over the other, so that
no document vouches for itself or for its copies.

Documents travel once, as blocks of one half each.  A block names each of its words and pairs once, with its counts, and
gets back how often the other half has them, in the same order and so without their names.  No word or pair, however
frequent, is sent more than once by a block.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import table

COUNTS = "bucket int, block long, keys binary, background binary, target binary"
ANSWERS = "bucket int, block long, background binary, target binary, n_known long, n_background long, n_target long"
#: An odd factor, by which a pair's hash depends on the order of its words, and what stands before a text's first word.
FACTOR, START = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)
CHARS_PER_WORD = 6
PART = 100_000


def _word_hashes(text: str) -> Column:
    """Hashes of the lower-case words in order; none for null."""
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers with their bytes of equal rank side by side, so that sorted or small ones compress well."""
    return np.ascontiguousarray(numbers.astype(np.uint64, copy=False).view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(packed: pa.ChunkedArray) -> list[np.ndarray]:
    """The numbers of each value that ``_packed`` made."""
    return [np.ascontiguousarray(np.frombuffer(p.as_buffer(), np.uint8).reshape(8, -1).T).view(np.uint64).ravel() for p in packed]


def _distinct(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct numbers and where each number stands among them; takes half the memory of ``np.unique``."""
    order = np.argsort(numbers)
    numbers = numbers[order]
    is_first = np.append(True, numbers[1:] != numbers[:-1])[: len(numbers)]
    distinct = numbers[is_first]
    del numbers
    at = np.empty(len(order), np.int32)
    at[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return distinct, at


class Block(NamedTuple):
    """A block's documents, and where each of their tokens stands among the block's sorted ``keys``.

    A key is the hash of a pair, of a word before any other (both even) or of a single word (odd).
    """

    doc_ids: pa.ChunkedArray
    is_target: np.ndarray
    n_tokens: np.ndarray
    keys: np.ndarray
    pair: np.ndarray
    before: np.ndarray
    word: np.ndarray


def _block(rows: pa.Table) -> Block:
    """Documents have ``words``; the other rows name target documents."""
    has_words = pc.is_valid(rows["words"])
    doc_ids, targets = rows["doc_id"].filter(has_words), rows["doc_id"].filter(pc.invert(has_words))
    is_target = pc.is_in(doc_ids, value_set=targets.combine_chunks()).to_numpy()
    n_tokens = pc.list_value_length(rows["words"]).drop_null().to_numpy().astype(np.int64)
    coded = pc.list_flatten(rows["words"]).combine_chunks().dictionary_encode()
    words, word = coded.dictionary.to_numpy().view(np.uint64), coded.indices.to_numpy()
    before = np.roll(word, 1)
    before[(np.cumsum(n_tokens) - n_tokens)[n_tokens > 0]] = len(words)
    contexts = np.append(words, START) * FACTOR
    key = contexts[before]
    key += words[word]
    key &= ~np.uint64(1)
    pairs, pair = _distinct(key)
    del key
    keys = np.concatenate([pairs, contexts & ~np.uint64(1), words | np.uint64(1)])
    order = np.argsort(keys, kind="stable")
    at = np.empty(len(keys), np.int32)
    at[order] = np.arange(len(keys), dtype=np.int32)
    before += len(pairs)
    return Block(doc_ids, is_target, n_tokens, keys[order], at[pair], at[before], at[len(pairs) + len(contexts) :][word])


def _counter(n_buckets: int) -> Callable[[pa.Table], pa.Table]:
    """A function from a block's rows to its counts, cut into buckets by ranges of keys."""
    starts = np.array([(2**64 * i + n_buckets - 1) // n_buckets for i in range(n_buckets)], np.uint64)

    def count(rows: pa.Table) -> pa.Table:
        block = _block(rows)
        target = np.repeat(block.is_target, block.n_tokens)
        tally = lambda keep: sum(np.bincount(at[keep], minlength=len(block.keys)) for at in (block.pair, block.before, block.word))
        cuts = np.searchsorted(block.keys, starts[1:])
        cut = lambda numbers: pa.array([_packed(part) for part in np.split(numbers, cuts)], pa.binary())
        found = {"keys": cut(block.keys), "background": cut(tally(slice(None))), "target": cut(tally(target))}
        return pa.table({"bucket": np.arange(n_buckets, dtype=np.int32), "block": np.repeat(rows["block"][:1].to_numpy(), n_buckets), **found})

    return count


def _answer(rows: pa.Table) -> pa.Table:
    """For every block, how often the other half has its keys of one bucket, and that bucket's single words in all."""
    keys = _unpacked(rows["keys"])
    ends, blocks = np.cumsum([len(k) for k in keys])[:-1], rows["block"].to_numpy()
    half = np.repeat((blocks % 2).astype(np.int8), [len(k) for k in keys])
    known, at = _distinct(np.concatenate(keys))
    del keys
    is_word = known % np.uint64(2) == 1
    answers, totals = {}, {}
    for model in ("background", "target"):
        counts = np.concatenate(_unpacked(rows[model]))
        other = [np.bincount(at[half != h], counts[half != h], len(known)).astype(np.int64) for h in (0, 1)]
        answers[model] = pa.array([_packed(other[b % 2][a]) for b, a in zip(blocks, np.split(at, ends))], pa.binary())
        totals[f"n_{model}"] = np.array([o[is_word].sum() for o in other])[blocks % 2]
    return pa.table({"bucket": rows["bucket"], "block": rows["block"], **answers, "n_known": np.full(len(blocks), is_word.sum()), **totals})


def _scorer(mix: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function from a block's rows and the answers to it to the summed losses of its documents."""

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block, answers = _block(rows), answers.sort_by("bucket")
        seen = {m: np.concatenate(_unpacked(answers[m])).astype(float) for m in ("target", "background")}
        total = {m: pc.sum(answers[f"n_{m}"]).as_py() for m in seen}
        size, background = pc.sum(answers["n_known"]).as_py() + 1, seen["background"]
        doc = np.repeat(np.arange(len(block.n_tokens), dtype=np.int32), block.n_tokens)
        sums = {m: np.zeros(len(block.n_tokens)) for m in seen}
        # A part of the tokens at a time, for the sake of memory.
        for part in (slice(i, i + PART) for i in range(0, len(doc), PART)):
            pair, before, word = block.pair[part], block.before[part], block.word[part]
            # Pairs are drawn towards those in all text, and words towards their share of it by as many words as are known.
            pair_share = background[pair] / np.maximum(background[before], 1)
            word_share = (background[word] + 0.1) / (total["background"] + 0.1 * size)
            for m in seen:
                of_pair = (seen[m][pair] + 10 * pair_share) / (seen[m][before] + 10)
                of_word = (seen[m][word] + word_share * size) / (total[m] + size)
                sums[m] += np.bincount(doc[part], -np.log(mix * of_pair + (1 - mix) * of_word), len(sums[m]))
        return pa.table({"doc_id": block.doc_ids, "n_tokens": block.n_tokens, **sums})

    return score


def cross_entropy_difference(docs: DataFrame, target_ids: DataFrame, mix: float = 0.7, max_broadcast_pairs: int = 100_000, block_words: int = 2_000_000) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` of every document.

    ``target_ids`` names the target documents (``doc_id``), however many.  Word pairs are mixed with single words by the share
    ``mix``; pairs that a model never saw fall back to single words.  A task holds about ``block_words`` words at a time;
    larger blocks name fewer words and pairs twice.  That number changes how the work is spread, never the scores.
    ``max_broadcast_pairs`` is accepted for older callers and has no effect: no pairs are broadcast.

    Null texts and texts without a word have no tokens, no losses and the score 0.  Rows with the same ID are scored
    as one document; other columns don't matter.
    """
    id_type = docs.schema["doc_id"].dataType
    n_chars = docs.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    n_blocks = 1 + n_chars // (2 * CHARS_PER_WORD * block_words)
    texts = docs.select("doc_id", F.coalesce(F.xxhash64("text"), F.lit(0)).alias("mark"), _word_hashes("text").alias("words"))
    # Target documents are named to both halves, since their texts aren't known here.
    halves = F.explode(F.array(F.lit(0).cast("long"), F.lit(1).cast("long")))
    targets = target_ids.where("doc_id IS NOT NULL").select("doc_id", halves.alias("mark"), F.lit(None).cast("array<long>").alias("words"))
    spread = F.when(F.col("doc_id").isNull(), F.col("mark")).otherwise(F.xxhash64("doc_id"))
    block = F.pmod(F.shiftright(spread, 1), F.lit(n_blocks)) * 2 + F.col("mark").bitwiseAND(F.lit(1))
    rows = texts.union(targets).select("doc_id", "words", block.cast("long").alias("block"))

    counts = rows.groupBy("block").applyInArrow(_counter(4 * n_blocks), COUNTS)
    answers = counts.groupBy("bucket").applyInArrow(_answer, ANSWERS)
    sums = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, target double, background double"
    scored = rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_scorer(mix), sums)
    scored = scored.groupBy(F.col("doc_id").cast(id_type).alias("doc_id")).agg(*(F.sum(c).alias(c) for c in ("n_tokens", "target", "background")))
    mean = lambda c: F.when(F.col("n_tokens") > 0, F.col(c) / F.col("n_tokens"))
    scored = scored.select("doc_id", "n_tokens", mean("target").alias("target_loss"), mean("background").alias("background_loss"))
    return scored.withColumn("score", F.coalesce(F.col("target_loss") - F.col("background_loss"), F.lit(0.0)))


def target_sample(labels: DataFrame, max_target: int = 50_000) -> DataFrame:
    """IDs of documents labelled as good, at most ``max_target`` of them, chosen by a hash."""
    return labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_target)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-entropy difference of every document, with all documents labelled as good as the target."""
    good = table(spark, tables_dir, "labels").where("quality = 1 AND doc_id IS NOT NULL")
    return cross_entropy_difference(table(spark, tables_dir, "documents"), good)
