"""Byte-pair encoding with a given vocabulary, and decoding.

A text is cut into pieces (a word with the space before it, a number, marks,
white space); a piece's bytes are merged by rank.  The symbols of a piece form
a doubly linked list, and a priority queue holds the rank of each neighbouring
pair.  Merging two symbols leaves the queue's entries for their former
neighbours in place; they are skipped when they come up and no longer match.
Pieces repeat, so each task keeps the results of those it has met.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How byte-level vocabularies cut a text into pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 1 << 19  # pieces that a task keeps at most before it starts anew
LONGEST_REMEMBERED = 64


def byte_letters() -> list[str]:
    """The printable character by which vocabulary files write each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Vocabulary:
    """Merges and symbols of a byte-level tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        ids = spec["model"]["vocab"]
        self.strings = {i: bytes(byte_of[c] for c in s) for s, i in ids.items()}
        self.bytes = [ids[c] for c in letters]
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[ids[left], ids[right]] = (rank, ids[left + right])
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings |= {i: s.encode() for s, i in special.items()}
        self.special = special
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.pieces = regex.compile(PIECES)
        self.known: dict[str, tuple[int, ...]] = {}

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """The ids of one piece."""
        symbols: list[int] = [self.bytes[b] for b in piece]
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(i: int) -> None:
            """Queue the pair that begins at symbol i."""
            j = after[i]
            if i >= 0 and j < n and (found := self.merges.get((symbols[i], symbols[j]))):
                heapq.heappush(queue, (found[0], i, symbols[i], symbols[j], found[1]))

        for i in range(n - 1):
            offer(i)
        while queue:
            _, i, left, right, merged = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = merged, -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            if before[i] >= 0:
                offer(before[i])
            offer(i)
        return tuple(s for s in symbols if s >= 0)

    def encode(self, text: str) -> list[int]:
        """The ids of a text; the strings of special tokens become their ids."""
        out: list[int] = []
        known = self.known
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.special:
                out.append(self.special[part])
                continue
            for piece in self.pieces.findall(part):
                ids = known.get(piece)
                if ids is None:
                    ids = self.merge(piece.encode())
                    if len(piece) <= LONGEST_REMEMBERED:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        known[piece] = ids
                out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of ids: their strings, one after the other."""
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(1)
def _loaded(path: str) -> Vocabulary:
    return Vocabulary(path)


def _encoded(path: str, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _loaded(path)
        for batch in batches:
            # Few rows at a time: the ids of long texts are large.
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                ids = [np.array(vocabulary.encode(text.as_py() or ""), np.uint32) for text in part["text"]]
                new = {
                    "token_ids": pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                    "n_tokens": pa.array(map(len, ids), pa.int64()),
                    "decoded": pa.array([vocabulary.decode(x.tolist()) for x in ids], pa.string()),
                }
                yield pa.RecordBatch.from_arrays([new[n] if n in new else part[n] for n in names], names)

    return run


def encode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode every whole text with the tokenizer file at ``vocabulary_path`` and decode it again.

    The file must lie at that path on every executor.  Returns the rows of
    ``docs`` without ``text`` and with three more columns, which replace any of
    the same names: ``n_tokens``, ``token_ids`` (little-endian unsigned 32-bit
    integers, one after the other) and ``decoded`` (equal to the text).  A null
    text counts as an empty one and has no tokens.
    """
    new = [T.StructField("n_tokens", T.LongType()), T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.StringType())]
    docs = docs.drop(*[f.name for f in new])
    schema = T.StructType([f for f in docs.schema.fields if f.name != "text"] + new)
    return docs.mapInArrow(_encoded(vocabulary_path, schema.names), schema)


def digests(encoded: DataFrame) -> DataFrame:
    """doc_id, n_tokens and the SHA-256 of the ids and of the decoded text."""
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
