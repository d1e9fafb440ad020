"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece in a word; dynamic
programming carries the best score and its number of pieces to each end.  Ties
keep the piece that starts first.  Characters outside the vocabulary cost their
UTF-8 bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.sources.tables import read_table

SPACE = "▁"
CACHED_WORDS = 500_000
UNKNOWN_PENALTY = 10.0
SCHEMA = "doc_id long, n_chars long, n_tokens long, score double"


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model, without its control, unknown and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.vocab_size())
    return [(model.id_to_piece(i), model.get_score(i)) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


class WordCounts(dict):
    """(pieces, score) of words, each with the spaces before it; no piece may run from a word into the next space."""

    def __init__(self, pieces: list[tuple[str, float]]):
        super().__init__()
        if any(SPACE in piece.lstrip(SPACE) for piece, _ in pieces):
            raise ValueError("a piece holds a space after other characters, so words can't be counted on their own")
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY

    def best(self, word: str) -> tuple[int, float]:
        best = [(0, 0.0)] + [None] * len(word)
        matches: dict[int, list[tuple[int, float]]] = {}
        for last, match in self.automaton.iter(word):
            matches.setdefault(last + 1, []).append(match)
        for end in range(1, len(word) + 1):
            options = [(end - n, 1, score) for n, score in matches.get(end, ())]
            if (char := word[end - 1]) not in self.single:
                options.append((end - 1, len(char.encode("utf-8", "replace")), self.unknown))
            for start, n, score in sorted(options):
                n_before, score_before = best[start]
                if best[end] is None or score_before + score > best[end][1]:
                    best[end] = (n_before + n, score_before + score)
        return best[-1]

    def __missing__(self, word: str) -> tuple[int, float]:
        found = self.best(word)
        if len(self) < CACHED_WORDS:
            self[word] = found
        return found

    def of(self, text: str) -> tuple[int, float]:
        """Pieces and score of a whole text, which gets a space in front; an empty one has none."""
        if not text:
            return 0, 0.0
        n, total, spaces = 0, 0.0, SPACE
        for part in text.replace(SPACE, " ").split(" "):
            if part:
                count, score = self[spaces + part]
                n, total, spaces = n + count, total + score, SPACE
            else:
                spaces += SPACE
        if len(spaces) > 1:
            count, score = self[spaces[1:]]
            n, total = n + count, total + score
        return n, total


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """Characters, tokens and best score of every text.  A missing text counts as empty; every row gives one row."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(pieces)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordCounts(vocabulary.value)
        for batch in batches:
            n_chars, found = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                n_chars.append(len(text))
                found.append(words.of(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_chars, pa.int64()), pa.array([n for n, _ in found], pa.int64()), pa.array([s for _, s in found], pa.float64())],
                ["doc_id", "n_chars", "n_tokens", "score"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(counts, SCHEMA)


def document_token_counts(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document under the piece vocabulary in ``$TOKENIZER_DIR``, unless another file is named."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, data_dir, "documents"), read_pieces(model_file))
