"""Mix documents from several sources to target shares.

Each source has a target in words.  Whole passes over the source come first;
what remains is filled with documents in the order of weighted random keys
(u ** (1 / weight), largest first), so better documents tend to come earlier.
The keys come from the documents themselves: a rerun gives the same mix.

A source's documents are ordered in two steps, so that one task never holds a
large source: ranges of keys are added up first, then rows inside each range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions.lineage import cut_lineage
from mostrador.functions.ordering import global_position
from mostrador.llm import measures

RANGES = 4096


def sizes(docs: DataFrame) -> DataFrame:
    """Each document's words and its random key, weighted by how little of its text is symbols."""
    text = F.col("text")
    size = F.size(measures.words(text)).cast("bigint")
    counted = docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"), size.alias("size"), measures.n_symbols(text).alias("n_symbols"))
    weight = (F.col("size") + 1) / (F.col("size") + 1 + F.col("n_symbols"))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text_key"), 11) + 1) / F.lit(float(2**53))
    return counted.withColumn("key", F.pow(uniform, 1 / weight)).drop("n_symbols")


def source_targets(sized: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """(source, source_size, target): ``share`` of all words divided by weight, at most ``most`` times a source's words.

    Sources take the weights in turn, by code point with null last.  What a
    full source cannot take goes to the others by weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = global_position(sources, [F.col("source").asc_nulls_last()])
    turn = F.get(F.array(*map(F.lit, weights)), ((F.col("position") - 1) % len(weights)).cast("int"))
    sources = cut_lineage(sources.select("source", "source_size", turn.cast("double").alias("weight"), (F.col("source_size") * most).alias("cap")))
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, -1
    while True:
        # One more round of the same level: a source is full if its part at this level exceeds its cap.
        is_full = F.col("cap") <= F.col("weight") * level
        row = sources.agg(F.count_if(is_full), F.sum(F.when(is_full, F.col("cap"))), F.sum(F.when(~is_full, F.col("weight")))).first()
        if row[0] == full or not row[2]:
            break
        full, level = row[0], (total - (row[1] or 0.0)) / row[2]
    return sources.select("source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; a null source is a source
    of its own, a null text has no words.  Returns ``doc_id``, ``text_key`` (a
    hash of the text, to join rows back where ids repeat), ``size``,
    ``source_size``, ``target`` and ``taken``.  Full passes count a document's
    size each; the last document of a source's remainder is taken in part, so
    that each source meets its target to the word.
    """
    sized = cut_lineage(sizes(docs))
    targets = source_targets(sized, weights, share, most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("bigint")
    targets = targets.withColumn("passes", passes)
    targets = targets.withColumn("rest", F.round(F.col("target")).cast("bigint") - F.col("passes") * F.col("source_size"))

    sized = sized.withColumn("range", F.least(F.lit(RANGES - 1), F.floor(F.col("key") * RANGES)).cast("int"))
    earlier = Window.partitionBy("source").orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("in_range"))
    ranges = ranges.select("source", "range", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("before"))
    same = lambda a, b, *names: [a[n].eqNullSafe(b[n]) for n in names]
    ranges = ranges.join(targets, same(ranges, targets, "source")).drop(targets["source"])

    inside = Window.partitionBy("source", "range").orderBy(F.desc("key"), "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, -1)
    ordered = sized.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    joined = ordered.join(ranges, same(ordered, ranges, "source", "range"))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("before") - F.col("inside")))
    taken = F.col("passes") * F.col("size") + part
    return joined.select("doc_id", "text_key", "size", "source_size", "target", taken.cast("bigint").alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it, to the nearest whole document."""
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    taken = mix_sources(docs, weights, share, most).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), times.alias("_times"))
    taken = taken.groupBy("_id", "_key").agg(F.max("_times").alias("_times")).where("_times > 0")
    here = docs["doc_id"].eqNullSafe(taken["_id"]) & (F.xxhash64(docs["text"]) == taken["_key"])
    rows = docs.join(taken, here)
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*[docs[c] for c in docs.columns])
