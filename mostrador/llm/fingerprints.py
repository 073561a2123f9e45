"""Fingerprints that stay alike where texts stay alike (context-triggered piecewise hashing).

A rolling hash of the last ``WINDOW`` bytes decides where a text is cut, so an
edit moves only the cuts around it.  Each chunk gives one character.  The
chunk size is a power of two that yields up to 64 characters, and at least 32
where the text has so many cuts at any size; the fingerprint
also has the signatures at twice and four times that size, so texts whose chunk
sizes differ by up to two steps can still be compared:
``size:signature:signature:signature``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.llm.arrays import slices

WINDOW = 7
LONGEST = 64
COMMON_RUN = 4  # signatures that share no run of so many characters are unrelated
SIZES = 3
ROWS = 1000  # texts handled at a time in a task

_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)

_LONG_RUN = re.compile(r"(.)\1{3,}")


def fingerprints(column: pa.Array) -> list[str]:
    """The fingerprint of each text; empty and null texts have ``1:::``."""
    out = []
    for _, texts in slices(column, fold=False):
        size = len(texts.data)
        at = np.arange(size)
        begin = np.repeat(texts.bounds[:-1], np.diff(texts.bounds))
        rolling = texts.hashes(np.maximum(begin, at - WINDOW + 1), at + 1)
        for low, high in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist()):
            step = 1
            while step * LONGEST < high - low:
                step *= 2
            # Cuts at a size are also cuts at half that size.
            part = rolling[low:high]
            fine = np.flatnonzero((part & np.uint64(step // 2 - 1 if step > 1 else 0)) == 0)
            cuts = fine[(part[fine] & np.uint64(step - 1)) == 0]
            if step > 1 and len(cuts) < LONGEST // 2:
                step, cuts = step // 2, fine
            # Texts that repeat themselves have few distinct windows, so cuts may be missing at several sizes.
            while step > 1 and len(cuts) < LONGEST // 2:
                step //= 2
                cuts = np.flatnonzero((part & np.uint64(step - 1)) == 0)
            found = [cuts[(part[cuts] & np.uint64((step << i) - 1)) == 0] for i in range(SIZES)]
            out.append(":".join([str(step), *(_signature(texts, low, high, x) for x in found)]))
    return out


def _signature(texts, low: int, high: int, cuts: np.ndarray) -> str:
    """One character for each chunk; what follows the last possible cut is one chunk."""
    ends = cuts[: LONGEST - 1] + low + 1
    if not len(ends) or ends[-1] < high:
        ends = np.append(ends, high)
    starts = np.concatenate([[low], ends[:-1]])
    if low == high:
        return ""
    return _LETTERS[texts.hashes(starts, ends) >> np.uint64(58)].tobytes().decode()


def _alike(a: str, b: str) -> float:
    """1 less the edit distance (insertions and deletions) as a share of both lengths.

    Runs of one character count as three at most: they come from repeated
    text and say little.
    """
    a, b = _LONG_RUN.sub(r"\1\1\1", a), _LONG_RUN.sub(r"\1\1\1", b)
    if a == b:
        return 1.0
    run = min(COMMON_RUN, len(a), len(b))
    if not run or not {a[i : i + run] for i in range(len(a) - run + 1)} & {b[i : i + run] for i in range(len(b) - run + 1)}:
        return 0.0
    # The longest common subsequence, a row of the table in the bits of one number.
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for c in b:
        same = row & where.get(c, 0)
        row = (row + same | row - same) & full
    return 2 * (len(a) - row.bit_count()) / (len(a) + len(b))


def likeness(a: str, b: str) -> float:
    """How alike two fingerprints are, from 0 to 1; chunk sizes more than two steps apart give 0."""
    if a == b:
        return 1.0
    (size_a, *signs_a), (size_b, *signs_b) = a.split(":"), b.split(":")
    shift = int(size_a).bit_length() - int(size_b).bit_length()
    pairs = zip(signs_a[max(0, -shift) :], signs_b[max(0, shift) :])
    return max((_alike(x, y) for x, y in pairs), default=0.0)


def add_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(fingerprints(batch["text"]), pa.string())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, fingerprint string")


RESULT = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _against_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order; the last one of each piece waits for its successor."""
    waiting: pa.RecordBatch | None = None
    for batch in batches:
        for low in range(0, batch.num_rows, ROWS):
            piece = batch.slice(low, ROWS)
            rows = pa.Table.from_batches([waiting, piece] if waiting is not None else [piece]).combine_chunks().to_batches()[0]
            waiting = rows.slice(rows.num_rows - 1)
            texts = [x or "" for x in rows["text"].to_pylist()]
            own = [x for x, after in zip(range(len(texts) - 1), rows["after"].to_pylist()) if not after]
            edited = [texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][: len(texts[i]) // 2] for i in own]
            marks, new = fingerprints(rows["text"]), fingerprints(pa.array(edited, pa.large_string()))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": rows["doc_id"].take(pa.array(own, pa.int64())),
                    "n_chars": pa.array([len(texts[i]) for i in own], pa.int64()),
                    "edited_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
                    "fingerprint": pa.array([marks[i] for i in own], pa.string()),
                    "edited_fingerprint": pa.array(new, pa.string()),
                    "near_edited": pa.array([likeness(marks[i], x) for i, x in zip(own, new)], pa.float64()),
                    "near_next": pa.array([likeness(marks[i], marks[i + 1]) for i in own], pa.float64()),
                }
            )


def _range_of(value: Column, limits: list[int]) -> Column:
    """How many of the ascending ``limits`` are at most ``value``, by bisection; one more than all for null."""
    steps = [1 << i for i in reversed(range(len(limits).bit_length()))]
    listed = F.array(*map(F.lit, limits)).cast("array<bigint>")
    count = F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0), lambda low, step: F.when(F.get(listed, low + step - 1) <= value, low + step).otherwise(low)
    )
    return F.when(value.isNull(), F.lit(len(limits) + 1)).otherwise(count)


def edit_robustness(docs: DataFrame) -> DataFrame:
    """How a fingerprint reacts when half of its text is replaced, for every document.

    The last half of each text gives way to the beginning of the next
    document's (by ascending ``doc_id``, nulls last; the first follows the
    last).  Returns ``RESULT``: the likeness to the edited text's fingerprint
    and, as a contrast, to the next document's.  Null texts count as empty;
    rows that share an id follow one another in a fixed order.

    Texts move once: rows are dealt by ranges of ids, and the first document
    of each range also goes to the range before it.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text")
    shares = [i / parts for i in range(1, parts)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares, 100 * parts)).first()[0] if shares else []  # one number for each partition
    limits = sorted(set(cuts or []))
    docs = docs.withColumn("part", _range_of(F.col("doc_id"), limits))
    firsts = sorted(docs.groupBy("part").agg(F.min("doc_id")).collect(), key=lambda r: r[0])  # one row for each partition
    if not firsts:
        return docs.sparkSession.createDataFrame([], RESULT)
    before = [(part, first, firsts[i - 1][0]) for i, (part, first) in enumerate(firsts)]
    before = F.broadcast(docs.sparkSession.createDataFrame(before, "part int, first bigint, previous int"))
    at_home = F.struct(F.col("part"), F.lit(False).alias("after"))
    as_next = F.struct(F.col("previous").alias("part"), F.lit(True).alias("after"))
    places = F.when(F.col("doc_id").eqNullSafe(F.col("first")), F.array(at_home, as_next)).otherwise(F.array(at_home))
    dealt = docs.join(before, "part").select("doc_id", "text", F.explode(places).alias("place")).select("doc_id", "text", "place.*")
    dealt = dealt.repartitionById(len(limits) + 2, F.col("part"))
    ordered = dealt.sortWithinPartitions("after", F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return ordered.select("doc_id", "text", "after").mapInArrow(_against_next, RESULT)
