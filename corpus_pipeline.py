"""From raw documents to packed training sequences, in stages that are each written before the next begins."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import decontamination, language, near_duplicates, packing, toxicity
from fleetpulse.llm.common import free_name, stored, table

#: From this score on, a document is marked as toxic.
TOXIC = 0.3


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that ``docs`` names; texts without letters or far from all profiles go."""
    name = free_name(docs, "language")
    found = language.identify(docs, language.learn(docs), into=name)
    return found.where((F.col(name)["lang"] != language.UNDETERMINED) & (F.col(name)["score"] >= 0.3)).drop(name)


def civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't marked as toxic; null and empty texts stay if ordinary ones do."""
    name = free_name(docs, "toxicity")
    model = toxicity.learn(toxicity.labelled_sample(docs, table(spark, sf_dir, "labels")))
    return toxicity.score(docs, model, into=name).where(F.col(name) < TOXIC).drop(name)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest ID of each group of near duplicates, once; documents without an ID stay."""
    found = stored(near_duplicates.near_duplicates(docs), "pipeline-groups")
    copies = found.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    again = found.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if again.isEmpty():
        return kept
    once = kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(again, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def unseen_by_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark; null and empty texts hold none."""
    found = decontamination.contaminated(docs, table(spark, sf_dir, "benchmark"))
    return docs.join(stored(found.select("doc_id").distinct(), "pipeline-leaks"), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences with their token IDs; TOKENIZER_DIR names the folder of the tokenizer.

    A null or empty text is packed as its end token.
    """
    return packing.pack(docs, packing.tokenizer_text(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("language", known_language),
    ("toxicity", civil),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", unseen_by_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written below the shared checkpoint folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
