"""Near-duplicate documents by bottom-k sketches, confirmed on their whole shingle sets.

Every text becomes the set of its word shingles, hashed by one function; its
sketch is the ``RETAINED`` smallest hashes.  Inverted lists over runs of
neighbouring retained hashes bring together documents whose sketches overlap.
Runs close in a circle where the sketch holds the whole set: then any two sets
that differ in a fifth of their union or less share a run of four, so small
documents lose no link; for larger ones a pair at similarity 0.8 shares none
with a probability below one in ten million.

Links are found without listing all pairs of a list:

1. each member is compared with its list's smallest member (the pivot);
2. lists whose members are then still in different components are compared
   in full, but only the members outside the largest component against the
   rest, in blocks of bounded size.

A comparison first estimates the similarity from the sketch of the union and
then counts the exact overlap.  Equal sets are one node from the start, so
exact copies cost nothing, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.functions.lineage import cut_lineage
from mostrador.llm.arrays import Texts, mix, slices

RETAINED = 64
RUN = 4
BLOCK_SHINGLES = 1 << 20  # 8 MB of hashes: the most that a block of compared documents holds, but for one document


def shingle_sets(texts: Texts, width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``width`` words.

    A text with fewer words is one shingle; a text without words has none.
    """
    start, end, first = texts.words
    words = texts.hashes(start, end)
    joined = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        joined = mix(joined * np.uint64(31) + words[i : i + len(joined)])
    out = []
    for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
        if high - low >= width:
            out.append(np.unique(joined[low : high - width + 1]))
            continue
        short = np.zeros(min(1, high - low), np.uint64)
        for word in words[low:high]:
            short = mix(short * np.uint64(31) + word)
        out.append(mix(short + np.uint64(high - low)))
    return out


def _identity(hashes: np.ndarray) -> int:
    """A 64-bit name of a set."""
    return int(mix(np.array([mix(hashes).sum(dtype=np.uint64) + np.uint64(len(hashes))]))[0].view(np.int64))


def _runs(hashes: np.ndarray) -> np.ndarray:
    """Hashes of the runs of neighbouring retained values; a set of fewer than RUN can only have equal partners."""
    kept = hashes[:RETAINED]
    if len(kept) < RUN:
        return kept[:0]
    if len(hashes) <= RETAINED:
        kept = np.concatenate([kept, kept[: RUN - 1]])
    n = len(kept) - RUN + 1
    out = np.zeros(n, np.uint64)
    for i in range(RUN):
        out = mix(out * np.uint64(31) + kept[i : i + n])
    return np.unique(out)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    """An Arrow column with one array of integers per row."""
    ends = np.cumsum([0, *map(len, parts)])
    values = np.concatenate([*parts, np.zeros(0, np.uint64)]).astype(np.uint64).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def _sketched(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, runs = [], [], []
            for _, texts in slices(batch["text"]):
                for one in shingle_sets(texts, width):
                    sizes.append(len(one))
                    nodes.append(_identity(one) if len(one) else None)
                    runs.append(_runs(one))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), _lists(runs)],
                ["doc_id", "text_key", "n_shingles", "node", "runs"],
            )

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch["text"]):
                found = [x for x in shingle_sets(texts, width) if len(x)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(map(_identity, found), pa.int64()), pa.array([x.tobytes() for x in found], pa.binary())],
                    ["node", "hashes"],
                )

    return run


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union.

    The sketch of the union (the smallest hashes of both) rules out pairs that
    lie five standard errors below; the rest is counted.
    """
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    low_a, low_b = a[:RETAINED], b[:RETAINED]
    union = np.union1d(low_a, low_b)[:RETAINED]
    share = percent / 100
    shared = np.isin(union, low_a, assume_unique=True) & np.isin(union, low_b, assume_unique=True)
    if len(union) == RETAINED and shared.mean() < share - 5 * (share * (1 - share) / RETAINED) ** 0.5:
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["pivot_hashes"], batch["hashes"])
            hit = [similar(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64), percent) for a, b in pairs]
            yield batch.select(["a", "b"]).filter(pa.array(hit, pa.bool_()))

    return run


def _across(percent: int):
    """Links between a block's probes and its members in other components: one per probe and component."""

    def run(block: pa.Table) -> pa.Table:
        node, part = block["node"].to_numpy(), block["part"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in block["hashes"].to_pylist()]
        probe = block["probe"].to_numpy(zero_copy_only=False)
        members, probes = np.flatnonzero(~probe), np.flatnonzero(probe)
        found: list[tuple[int, int]] = []
        if len(members) and len(probes):
            size = np.array([len(sets[i]) for i in members])
            values, column = np.unique(np.concatenate([sets[i] for i in members]), return_inverse=True)
            begins = np.concatenate([[0], np.cumsum(size)[:-1]])
            for i in probes.tolist():
                held = np.zeros(len(values), np.int64)
                at = np.minimum(np.searchsorted(values, sets[i]), len(values) - 1)
                held[at[values[at] == sets[i]]] = 1
                both = np.add.reduceat(held[column], begins)
                near = (100 * both >= percent * (size + len(sets[i]) - both)) & (part[members] != part[i])
                _, once = np.unique(part[members[near]], return_index=True)
                found += [(int(node[i]), int(node[j])) for j in members[near][once]]
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    return run


def components(links: DataFrame) -> DataFrame:
    """(node, part): the smallest node that each node of ``links`` (a, b) reaches.

    Labels pass over links and then jump to their label's own label, so long
    chains take few rounds.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    both = cut_lineage(both.union(both.select("other", "node")).distinct())
    labels = both.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("part"))
    while True:
        near = both.join(labels.select(F.col("node").alias("other"), "part"), "other").groupBy("node").agg(F.min("part").alias("near"))
        moved = labels.join(near, "node").select("node", F.col("part").alias("was"), F.least("part", "near").alias("via"))
        up = labels.select(F.col("node").alias("via"), F.col("part").alias("above"))
        labels = cut_lineage(moved.join(up, "via").select("node", F.least("via", "above").alias("part"), "was"))
        if labels.where(F.col("part") != F.col("was")).isEmpty():
            return labels.select("node", "part")
        labels = labels.select("node", "part")


def _links(docs: DataFrame, sketches: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, part) for every set that has a link."""
    nodes = sketches.where("node is not null").groupBy("node").agg(F.min("text_key").alias("text_key"), F.any_value("runs").alias("runs"))
    entries = nodes.select("node", F.explode("runs").alias("run"))
    pivots = entries.groupBy("run").agg(F.min("node").alias("pivot"), F.count("*").alias("n")).where("n > 1").select("run", "pivot")
    stars = cut_lineage(entries.join(pivots, "run").where("node <> pivot").select("pivot", "node").distinct())
    family = stars.union(stars.select("pivot", F.col("pivot").alias("node")).distinct())

    # Whole sets are rebuilt only for documents in some list of two or more.
    wanted = nodes.join(family.select("node").distinct(), "node", "left_semi").select("text_key")
    texts = docs.select("text", F.xxhash64("text").alias("text_key")).join(wanted, "text_key", "left_semi")
    sets = texts.select("text").mapInArrow(_sets(width), "node bigint, hashes binary")
    sets = cut_lineage(sets.groupBy("node").agg(F.any_value("hashes").alias("hashes")))

    pairs = stars.join(sets.select(F.col("node").alias("pivot"), F.col("hashes").alias("pivot_hashes")), "pivot").join(sets, "node")
    pairs = pairs.select(F.col("pivot").alias("a"), F.col("node").alias("b"), "pivot_hashes", "hashes")
    linked = cut_lineage(pairs.mapInArrow(_confirmed(percent), "a bigint, b bigint"))
    parts = components(linked)

    # Families of three or more that the pivots left in several components.
    family = family.join(parts, "node", "left").select("pivot", "node", F.coalesce("part", "node").alias("part"))
    family = family.join(sets.select("node", (F.length("hashes") / 8).alias("size")), "node")
    counts = family.groupBy("pivot", "part").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    open_ = counts.groupBy("pivot").agg(
        F.max_by("part", F.struct("n", "part")).alias("largest"),
        F.count("*").alias("n_parts"),
        F.sum("n").alias("n"),
        F.sum("size").alias("size"),
        F.max(F.struct("n", "part", "size"))["size"].alias("settled"),
    ).where("n_parts > 1 and n > 2")
    blocks = lambda size: F.ceil(size / BLOCK_SHINGLES).cast("int")
    open_ = open_.select("pivot", "largest", blocks(F.col("size")).alias("n_members"), blocks(F.col("size") - F.col("settled")).alias("n_probes"))
    both = family.join(open_, "pivot")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    place = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    cols = ["pivot", "node", "part"]
    members = both.select(*cols, F.lit(False).alias("probe"), place("n_members").alias("i"), spread("n_probes").alias("j"))
    probes = both.where("part <> largest").select(*cols, F.lit(True).alias("probe"), spread("n_members").alias("i"), place("n_probes").alias("j"))
    rest = members.unionByName(probes).join(sets, "node")
    more = cut_lineage(rest.groupBy("pivot", "i", "j").applyInArrow(_across(percent), "a bigint, b bigint"))
    if more.isEmpty():
        return parts
    return components(linked.union(more))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` of their union, directly or through others.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Letter
    case counts only outside A-Z.  Returns one row per input row: ``doc_id``,
    ``text_key`` (a hash of the text, to join rows back where ids repeat),
    ``n_shingles``, ``part`` (a name of the group; null without words),
    ``component_id`` (the group's smallest doc_id) and ``kept`` (whether the
    row has that id).  A null or blank text has no shingles and
    is a group of its own; rows with a null id are kept only if no row of
    their group has an id.
    """
    docs = docs.select("doc_id", "text")
    sketches = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        _sketched(shingle_words), "doc_id bigint, text_key bigint, n_shingles bigint, node bigint, runs array<bigint>"
    )
    sketches = cut_lineage(sketches)
    parts = _links(docs, sketches, shingle_words, percent)
    placed = sketches.select("doc_id", "text_key", "n_shingles", "node").join(parts, "node", "left").withColumn("part", F.coalesce("part", "node"))
    least = placed.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("least"))
    placed = placed.join(least, "part", "left")
    component = F.when(F.col("part").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return placed.select("doc_id", "text_key", "n_shingles", "part", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: one with the smallest doc_id."""
    found = near_duplicates(docs, shingle_words, percent)
    kept = found.where("kept").groupBy("part", "doc_id").agg(F.min("text_key").alias("_key")).select(F.col("doc_id").alias("_id"), "_key")
    rows = docs.withColumn("_text_key", F.xxhash64("text"))
    rows = rows.join(kept, rows["doc_id"].eqNullSafe(kept["_id"]) & (rows["_text_key"] == kept["_key"]), "left_semi")
    return rows.dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")
