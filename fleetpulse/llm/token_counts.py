"""Token counts of a unigram tokenizer without making its tokens.

An Aho-Corasick automaton lists every vocabulary piece in a word in one pass.  The Viterbi recursion over them carries
only the best score and its number of pieces.  Of equally good ways to reach a place the one with the longest last
piece wins, as in the tokenizer, which tries starts from left to right and changes its mind only for a better score.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import table

SPACE = "▁"
#: An unknown character costs this much more than the worst piece.
UNKNOWN_PENALTY = 10.0


def vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece file, without control and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    plain = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return [(model.id_to_piece(i), model.get_score(i)) for i in plain]


class WordCounter(dict):
    """Number of pieces of each word, its leading space mark included; ``most`` words are kept."""

    def __init__(self, pieces: list[tuple[str, float]], most: int = 300_000):
        super().__init__()
        self.automaton, self.most = ahocorasick.Automaton(), most
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        scores, counts, done = [0.0], [0], 0

        def unknowns(end: int) -> None:
            # Up to ``end``, no piece ends: each character can only be reached as bytes.
            for i in range(len(scores), end):
                scores.append(scores[-1] + self.unknown)
                counts.append(counts[-1] + len(word[i - 1].encode("utf-8", "surrogatepass")))

        best = count = None
        single = False
        for end, (length, score) in self.automaton.iter(word):
            end += 1
            if end != done:
                if done:
                    self._settle(word, done, best, count, single, scores, counts)
                unknowns(end)
                done, best, count, single = end, None, None, False
            total = scores[end - length] + score
            if best is None or total > best:
                best, count = total, counts[end - length] + 1
            single |= length == 1
        if done:
            self._settle(word, done, best, count, single, scores, counts)
        unknowns(len(word) + 1)
        self[word] = counts[-1]
        return counts[-1]

    def _settle(self, word: str, end: int, best: float, count: int, single: bool, scores: list, counts: list) -> None:
        """Best way to ``end``; as bytes from the character before, if that is no piece and scores better."""
        if not single and scores[end - 1] + self.unknown > best:
            best, count = scores[end - 1] + self.unknown, counts[end - 1] + len(word[end - 1].encode("utf-8", "surrogatepass"))
        scores.append(best)
        counts.append(count)

    def text(self, text: str | None) -> int:
        """Pieces of a whole text; null and empty ones have none."""
        if not text:
            return 0
        marked = text.replace(" ", SPACE)
        return sum(self[SPACE + w] for w in (marked[1:] if marked[0] == SPACE else marked).split(SPACE))


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]], text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with the long column ``into``: the number of tokens of each whole text.

    All other columns and all rows stay, repeated ones too; a column of that name is replaced.
    """

    @F.pandas_udf("long")
    def counted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = WordCounter(pieces)
        for batch in texts:
            yield pd.Series([counter.text(t) for t in batch], dtype="int64")

    return docs.withColumn(into, counted(F.col(text)))


def count_document_tokens(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Token count of every document; ``model_file`` defaults to ``piece_bpe_32k.model`` where TOKENIZER_DIR points."""
    pieces = vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(table(spark, tables_dir, "documents").select("doc_id", "text"), pieces).select("doc_id", "n_tokens")
