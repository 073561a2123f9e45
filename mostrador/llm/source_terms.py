"""Which words set a source apart from the rest of its language, and how far sources differ from each other.

A translation table lowers A-Z and turns every ASCII character that is not a
letter into a space in one pass over a text's bytes, so splitting at spaces
gives the terms; characters of other scripts are letters.  Each task adds up
its documents' counts by language and source before anything is shuffled.

A term's share in a group is a whole number of billionths, smoothed by five
occurrences.  Terms that a source lacks have one share per source, so only
counts that occur are stored and moved.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions.lineage import written

LETTERS = bytes(range(65, 91)), bytes(range(97, 123))
TO_TERMS = bytes(c + 32 if c in LETTERS[0] else c if c in LETTERS[1] or c > 127 else 32 for c in range(256))
PART_BYTES = 1 << 20  # a text is split in parts of this size, each up to the next space
HELD_TERMS = 1 << 19  # distinct terms that a task holds before it passes its counts on
SMOOTHING = 5


def terms(text: bytes) -> Counter[bytes]:
    """How often each term occurs in a text."""
    flat, found, start = text.translate(TO_TERMS), Counter(), 0
    while start < len(flat):
        end = flat.find(b" ", start + PART_BYTES)
        end = len(flat) if end < 0 else end
        found.update(flat[start:end].split())
        start = end
    return found


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, docs) of a task's documents, and a row without a term for each group."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in held.items():
            columns = [pa.array([None, *n], pa.binary()).cast(pa.string()), pa.array([0, *n.values()]), pa.array([0, *(docs[t] for t in n)])]
            group = [pa.array([value] * (len(n) + 1), pa.string()) for value in (lang, source)]
            yield pa.RecordBatch.from_arrays([*group, *columns], ["lang", "source", "term", "n", "docs"])
        held.clear()

    size = 0
    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts):
            n, docs = held.setdefault((lang, source), (Counter(), Counter()))
            found, before = terms(text.as_py()), len(n)
            n.update(found)
            docs.update(found.keys())
            size += len(n) - before
            if size > HELD_TERMS:
                yield from passed_on()
                size = 0
    yield from passed_on()


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each term per language and source, and the documents ``docs`` that have it.

    A row with a null term stands for the group itself, so groups without
    terms are there as well.  Null texts, languages and sources count as ''.
    """
    read = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = read.mapInArrow(_counts, "lang string, source string, term string, n bigint, docs bigint")
    # Dealt by language and term, which serves the sums over a language's sources as well.
    return found.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: str, total: str) -> Column:
    """A term's share in billionths: 1 + floor(10**9 * (n + 5) / (total + 5 * kept_terms)), in exact decimals."""
    return F.expr(
        f"1 + 1000000000BD * cast({n} + {SMOOTHING} as decimal(20,0))"
        f" div nullif(cast({total} + {SMOOTHING} * kept_terms as decimal(20,0)), 0)"
    )


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of share differences over a batch's terms, for each two sources of a language."""
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            rows = batch.filter(pc.equal(batch["lang"], lang))
            sources, cells = rows["sources"][0].values, rows["cells"]
            found = cells.flatten()
            shares = np.tile(rows["unseen"][0].values.to_numpy(), (len(rows), 1))
            shares[np.repeat(np.arange(len(rows)), pc.list_value_length(cells)), found.field("place").to_numpy()] = found.field("share").to_numpy()
            for i, source in enumerate(sources):
                value = pa.array(np.abs(shares - shares[:, i : i + 1]).sum(axis=0))
                same = [pa.array([x.as_py()] * len(sources), pa.string()) for x in (lang, source)]
                yield pa.RecordBatch.from_arrays([*same, sources, value], ["lang", "source", "item", "value"])


def audit_sources(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Compare the sources of each language by the terms that ``min_docs`` of the language's documents have.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` has every other source of the language, furthest first, with
    the sum of share differences over all terms.  Part ``term`` has the
    ``top`` terms that the source uses more than its language does, with the
    excess.  Values are billionths; ties rank by item.  Null texts, languages
    and sources count as ''; repeated rows are documents of their own.

    A task holds the shares of one Arrow batch of terms for all sources of a
    language; nothing else grows with the number of sources but the pairs.
    """
    same_term = Window.partitionBy("lang", "term")
    counts = term_counts(docs).withColumn("in_docs", F.sum("docs").over(same_term))
    counts = counts.where(F.col("term").isNull() | (F.col("in_docs") >= min_docs))
    one_of_term = F.col("term").isNotNull() & (F.row_number().over(same_term.orderBy("source")) == 1)
    counts = counts.select("lang", "source", "term", "n", F.sum("n").over(same_term).alias("lang_n"), one_of_term.alias("one_of_term"))
    counts = written(counts)

    langs = counts.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("one_of_term").alias("kept_terms"))
    groups = written(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang"))
    shares = counts.where("term is not null").drop("one_of_term").join(groups, ["lang", "source"])
    shares = shares.select("lang", "source", "term", _share("n", "total").alias("share"), _share("lang_n", "lang_total").alias("lang_share"))

    unseen = F.sort_array(F.collect_list(F.struct("source", _share("0", "total").alias("share"))))
    langs = groups.groupBy("lang").agg(unseen.alias("unseen"))
    langs = written(langs.select("lang", F.col("unseen.source").alias("sources"), F.col("unseen.share").alias("unseen")))
    places = langs.select("lang", F.posexplode("sources").alias("place", "source"))
    cells = shares.join(places, ["lang", "source"]).groupBy("lang", "term").agg(F.collect_list(F.struct("place", "share")).alias("cells"))
    summed = cells.join(langs, "lang").select("lang", "sources", "unseen", "cells")
    summed = summed.mapInArrow(_distances, "lang string, source string, item string, value bigint")
    # Every pair once more at no distance: languages without terms have no others.
    each = langs.select("lang", F.explode("sources").alias("source"), "sources").select("lang", "source", F.explode("sources").alias("item"), F.lit(0).alias("value"))
    pairs = summed.union(each).where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda part, rows: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(best).alias("rank"))
    own = shares.where("share > lang_share").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    return ranked("pair", pairs).union(ranked("term", own).where(F.col("rank") <= top))
