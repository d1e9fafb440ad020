"""Vector best-fit packing of tokenised documents into training sequences.

Every sequence has three capacities: tokens, documents, and attention cost (the
sum of squared piece lengths).  Pieces are placed longest first.  Among the open
sequences that can take a piece under every capacity, the one with the best
score wins: the largest weighted dot product of what the piece needs and what is
left, or the smallest weighted norm of what would remain.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.session import materialize
from ledgermatch.sources.tables import read_table

PIECES_PER_GROUP = 8_192
#: Characters of white space in a row that the fast encoder takes; its pattern needs stack for each of them.
LONGEST_SPACE = 50_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds.  ``documents`` and ``attention`` default to limits that tokens imply."""

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)
    score: str = "norm"

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], float)


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable character: itself, or one from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def _encoding(vocabulary: str):
    symbols, model = _byte_of_symbol(), json.loads(vocabulary)
    added = {t["content"] for t in model.get("added_tokens", [])}
    ranks = {bytes(map(symbols.__getitem__, k)): v for k, v in model["model"]["vocab"].items() if k not in added}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding("byte_level", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def _patient_encoding(vocabulary: str) -> tokenizers.Tokenizer:
    """A slower encoder with the same ids that takes white space of any length."""
    model = tokenizers.Tokenizer.from_str(vocabulary)
    model.encode_special_tokens = True
    return model


def encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """The function from a text to its ids, without special tokens."""
    fast = _encoding(vocabulary).encode_ordinary

    def encode(text: str) -> list[int]:
        if len(text) > LONGEST_SPACE and any(m.end() - m.start() > LONGEST_SPACE for m in re.finditer(r"\s+", text)):
            return _patient_encoding(vocabulary).encode(text, add_special_tokens=False).ids
        return fast(text)

    return encode


def cut(n_ids: int, longest: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a first piece that takes the remainder."""
    first = n_ids % longest or min(n_ids, longest)
    return [(0, first), *((s, longest) for s in range(first, n_ids, longest))] if n_ids else []


def tokenize(docs: DataFrame, tokenizer_file: str, longest: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece of each document: its ids (without special tokens) followed by ``end_id``.

    A missing text is empty, so its only id is ``end_id``.  Rows are taken one by
    one: repeated rows and missing ids stay.  ``ids_crc32`` is the checksum of the
    piece's ids as little-endian unsigned 32-bit numbers.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = array("I", encode(text.as_py() or "") + [end_id]).tobytes()
                for piece, (start, length) in enumerate(cut(len(ids) // 4, longest)):
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in PIECE_SCHEMA.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECE_SCHEMA)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; a piece over a capacity gets a sequence of its own."""
    limits, weights = capacity.limits(), np.array(capacity.weights)
    left = np.empty((3, len(lengths)))
    name = np.empty(len(lengths), np.int64)
    n_open = used = 0
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    smallest = lengths.min(initial=0)
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1, lengths[i] ** 2], float)
        fits = np.flatnonzero((left[0, :n_open] >= need[0]) & (left[1, :n_open] >= 1) & (left[2, :n_open] >= need[2]))
        if len(fits):
            room = left[:, fits]
            if capacity.score == "dot":
                at = fits[np.argmax(weights * need / limits**2 @ room)]
            else:
                at = fits[np.argmin(weights / limits**2 @ (room - need[:, None]) ** 2)]
        else:
            at, n_open = n_open, n_open + 1
            left[:, at], name[at], used = limits, used, used + 1
        sequence[i], offset[i] = name[at], capacity.tokens - left[0, at]
        left[:, at] -= need
        if left[0, at] < smallest or left[1, at] < 1:
            n_open -= 1
            left[:, at], name[at] = left[:, n_open], name[n_open]
    return sequence, offset


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), group_size: int = PIECES_PER_GROUP) -> DataFrame:
    """Place every piece in a sequence: adds ``sequence_id`` and ``offset``.

    Pieces are dealt by hash into groups of about ``group_size`` that are packed
    on their own; a group wastes at most a few part-filled sequences, whatever
    the size of the corpus.  Pieces that fill a sequence alone need no search.
    An empty input gives no rows.  Columns besides ``length`` pass through.
    """
    pieces = materialize(pieces, "pieces")
    groups = max(1, -(-pieces.count() // group_size))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values([c for c in group.columns if c != "group"], kind="stable")
        sequence, offset = best_fit(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=group["group"] + sequence * groups, offset=offset).drop(columns="group")

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(place, schema)


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str | None = None, capacity: Capacity = Capacity()) -> DataFrame:
    """Tokenise and pack all documents; the tokenizer defaults to the byte-level one in ``$TOKENIZER_DIR``."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(tokenize(docs, tokenizer_file, capacity.tokens), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens from the whole corpus, one row per piece."""
    return pack_documents(spark, read_table(spark, data_dir, "documents"))
