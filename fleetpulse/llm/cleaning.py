"""Line-first cleaning: lines that read like menus, notices or noise go first, then documents that lost too much.

Everything here is column expressions; no text leaves the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import table

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Notices that sites repeat on every page, in lower case.
NOTICES = (
    "all rights reserved", "click here", "cookie policy", "cookie settings", "enable javascript", "log in",
    "privacy policy", "sign up", "subscribe to our", "terms of service", "terms of use", "uses cookies",
)
NOTICE = r"\b(?:" + "|".join(NOTICES) + r")\b"


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _count(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(_without(text, characters))).cast("long")


def words(text: Column) -> Column:
    """Runs of anything but ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), "")


def _more_words(line: Column, n: int) -> Column:
    """Whether a line has more than ``n`` words; reads no further than it must."""
    return line.rlike(f"^[\\x20\\x09-\\x0D]*+(?:[^\\x20\\x09-\\x0D]++[\\x20\\x09-\\x0D]++){{{n}}}[^\\x20\\x09-\\x0D]")


def bad_line(line: Column) -> Column:
    """Whether a line fails a rule.

    Punctuation: over a tenth symbols, or a mark like ``!!`` for every third word.  Navigation: a separator such as
    ``|`` for every third word, or one or two words without an end mark.  Boilerplate: known notices, as whole words,
    make up a fifth of a line of up to 30 words; prose that mentions one in passing stays.
    """
    n = F.regexp_count(line, F.lit("[^\\x20\\x09-\\x0D]+"))
    return (
        (10 * _count(line, SYMBOLS) > F.length(_without(line, SPACE)))
        | ((F.regexp_count(line, F.lit("[!?]{2,}")) >= 2) & (3 * F.regexp_count(line, F.lit("[!?]{2,}")) >= n))
        | ((_count(line, "|»›•·") >= 2) & (3 * _count(line, "|»›•·") >= n))
        | (~_more_words(line, 2) & ~line.rlike("[.!?…:;\"”»)]\\s*$"))
        | (~_more_words(line, 30) & reduce(Column.__or__, (F.lower(line).contains(x) for x in NOTICES))
           & (5 * F.length(F.regexp_replace(F.lower(line), NOTICE, "")) <= 4 * F.length(line)))
    )


def clean(docs: DataFrame, text: str = "text", most_lost: float = 0.5, into: str = "cleaned") -> DataFrame:
    """``docs`` with the struct column ``into``: the remaining ``text``, ``kept`` and the figures behind it.

    A document is rejected when failing lines held over ``most_lost`` of its characters (white space aside), and
    before that when it has fewer than 50 words or when over half of its words are in repeated runs of three
    (``base_failed``).  All other columns and all rows stay; a column named ``into`` is replaced.  Null counts as empty.
    """
    # Each step is a column of its own, since lambdas would work out an expression anew for every element.
    one = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumn(into, F.struct(one.alias("text"), words(one).alias("words"), F.split(one, "\n").alias("lines")))
    col = lambda name: F.col(f"`{into}`.{name}")
    n = F.size(col("words"))
    runs = F.when(n >= 3, F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(F.get(col("words"), i), F.get(col("words"), i + 1), F.get(col("words"), i + 2))))
    with_word = F.filter(col("lines"), lambda x: F.length(_without(x, SPACE)) > 0)
    good = F.filter(with_word, lambda x: ~bad_line(x))
    docs = docs.withColumn(into, F.struct(
        F.length(_without(col("text"), SPACE)).cast("long").alias("word_chars"), n.cast("long").alias("n_words"),
        _count(col("text"), SYMBOLS).alias("n_symbols"),
        (F.size(with_word) - F.size(F.array_distinct(with_word))).cast("long").alias("n_dup_lines"),
        F.array_join(good, "\n").alias("text"), F.coalesce(runs, F.array().cast("array<bigint>")).alias("runs"),
    ))
    # Sorted with their places, equal runs are neighbours.
    placed = F.when(F.size(F.array_distinct(col("runs"))) < F.size(col("runs")), F.sort_array(F.transform(col("runs"), lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    docs = docs.withColumn(into, F.struct(*(col(c).alias(c) for c in FIGURES), placed.alias("runs")))
    same = lambda k, x: F.coalesce(F.get(col("runs"), k)["h"] == x["h"], F.lit(False))
    again = F.filter(F.transform(col("runs"), lambda x, k: F.when(same(k - 1, x) | same(k + 1, x), x["i"])), lambda i: i.isNotNull())
    covered = F.size(F.array_distinct(F.flatten(F.transform(again, lambda i: F.array(i, i + 1, i + 2)))))
    docs = docs.withColumn(into, F.struct(*(col(c).alias(c) for c in FIGURES), F.when(col("runs").isNull(), 0).otherwise(covered).cast("long").alias("n_repeat_words")))
    failed = (col("n_words") < 50) | (100 * col("n_repeat_words") > 50 * col("n_words"))
    lost = col("word_chars") - F.length(_without(col("text"), SPACE))
    verdict = F.struct(
        *(col(c).alias(c) for c in FIGURES), col("n_repeat_words").alias("n_repeat_words"), failed.alias("base_failed"),
        (~failed & (lost <= most_lost * col("word_chars"))).alias("kept"),
    )
    # Filters stop at the explode; moved below it, they would work out every step anew for each use of its column.
    return docs.withColumn(into, F.explode(F.array(verdict)))


FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "text")


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures and verdict of every document."""
    cleaned = clean(table(spark, tables_dir, "documents").select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return cleaned.select("doc_id", *(f"cleaned.{c}" for c in names))
