"""Remove lines that many documents share (menus, licences, boilerplate) from every document.

Line counts live in levelled sorted runs, each a table of (line, n_docs)
dealt and sorted by line hash.  A new batch is anti-joined with the lines
already known to be frequent, and what is left becomes a run of its own.
``FAN`` runs of one level merge into one of the next; a merge moves lines that
have reached the limit to the frequent ones.  As all runs are dealt alike,
joins and merges between them move no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mostrador.functions.lineage import cut_lineage
from mostrador.llm.arrays import slices

FAN = 2


class LineRuns:
    """Counts of lines over batches of documents; ``frequent()`` has the lines of ``min_docs`` documents or more."""

    def __init__(self, min_docs: int, parts: int) -> None:
        self.min_docs = min_docs
        self.parts = parts
        self.levels: list[list[DataFrame]] = []
        self.known: list[DataFrame] = []

    def _run(self, counts: DataFrame) -> DataFrame:
        return cut_lineage(counts.repartition(self.parts, "line").sortWithinPartitions("line"))

    def add(self, counts: DataFrame) -> None:
        """Add a batch's (line, n_docs)."""
        counts = counts.repartition(self.parts, "line")
        for known in self.known:
            counts = counts.join(known, "line", "left_anti")
        self._place(self._run(counts), 0)

    def _place(self, run: DataFrame, level: int) -> None:
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == FAN:
            merged = self._merge(self.levels[level])
            self.levels[level] = []
            self._place(merged, level + 1)

    def _merge(self, runs: list[DataFrame]) -> DataFrame:
        merged = self._run(reduce(DataFrame.union, runs).groupBy("line").agg(F.sum("n_docs").alias("n_docs")))
        self.known.append(self._run(merged.where(F.col("n_docs") >= self.min_docs).select("line")))
        return self._run(merged.where(F.col("n_docs") < self.min_docs))

    def frequent(self) -> DataFrame:
        """The frequent lines, after a merge of all runs."""
        runs = [run for level in self.levels for run in level]
        self.levels = []
        if runs:
            self._place(self._merge(runs), 0)
        return reduce(DataFrame.union, self.known)


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct keys of each text's lines, without empty ones."""
    for batch in batches:
        found = []
        for _, texts in slices(batch["text"]):
            start, end, first = texts.lines
            keys, filled = texts.hashes(start, end), end > start
            found += [np.unique(keys[a:b][filled[a:b]]).view(np.int64) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
        ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        lines = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*found, np.zeros(0, np.int64)])))
        yield pa.RecordBatch.from_arrays([batch["text_key"], lines], ["text_key", "lines"])


def _without(names: list[str]):
    """Texts without the lines whose keys are in their row's ``_frequent``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, frequent = batch["text"], batch["_frequent"]
            kept, n_lines, n_dropped = [], [], []
            for low, texts in slices(column):
                start, end, first = texts.lines
                keys = texts.hashes(start, end).view(np.int64)
                for i in range(len(texts)):
                    text, gone = column[low + i].as_py() or "", frequent[low + i]
                    a, b = int(first[i]), int(first[i + 1])
                    drop = np.zeros(b - a, bool)
                    if gone.is_valid:
                        drop = np.isin(keys[a:b], gone.values.to_numpy()) & (end[a:b] > start[a:b])
                        text = "\n".join(line for line, out in zip(text.split("\n"), drop.tolist()) if not out)
                    kept.append(text)
                    n_lines.append(b - a)
                    n_dropped.append(int(drop.sum()))
            new = {"text": pa.array(kept, pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())}
            yield pa.RecordBatch.from_arrays([new[n] if n in new else batch[n] for n in names], names)

    return run


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, batches: int = 4) -> DataFrame:
    """Drop from every document the lines found in at least ``min_docs`` documents.

    Lines are what ``\\n`` separates; they are compared without white space at
    their ends and without letter case (A-Z).  Blank lines stay, and so does
    the order of the rest.  A null text becomes an empty one (one blank line).
    Repeated rows count as documents of their own.

    Returns ``docs`` with ``text`` rewritten and two more columns, which
    replace any of the same names: ``n_lines`` (before) and ``n_dropped``.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.xxhash64("text").alias("text_key"), "text")
    texts = keyed.mapInArrow(_line_keys, "text_key bigint, lines array<bigint>")
    # Copies of a text are counted once, with their number.
    texts = cut_lineage(texts.groupBy("text_key").agg(F.count("*").alias("n"), F.any_value("lines").alias("lines")))
    runs = LineRuns(min_docs, parts)
    for i in range(batches):
        batch = texts.where(F.pmod("text_key", F.lit(batches)) == i).select("n", F.explode("lines").alias("line"))
        runs.add(batch.groupBy("line").agg(F.sum("n").alias("n_docs")))
    # Dealt anew, so that a line of very many documents can be split in the join.
    frequent = runs.frequent().hint("rebalance")
    hits = texts.select("text_key", F.explode("lines").alias("line")).join(frequent, "line")
    hits = hits.groupBy("text_key").agg(F.collect_list("line").alias("_frequent")).withColumnRenamed("text_key", "_text_key")

    docs = docs.drop("n_lines", "n_dropped")
    joined = docs.join(hits, F.xxhash64("text") == F.col("_text_key"), "left").drop("_text_key")
    count = [T.StructField(n, T.LongType()) for n in ("n_lines", "n_dropped")]
    schema = T.StructType([*docs.schema.fields, *count])
    return joined.mapInArrow(_without(schema.names), schema)
