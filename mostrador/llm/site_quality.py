"""Judge a document's quality by its text and by the site it comes from (hierarchical empirical Bayes).

A logistic classifier turns the shape of a text into evidence.  Grouped sums of
that evidence give each host a share of good documents, drawn to the share of
all documents, and each of its sections a share drawn to the host's.  How
strongly depends on how much sites really differ, so a site with few documents
says little.  A document's own evidence is then weighed against what its
section makes likely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mostrador.functions.lineage import cut_lineage, written
from mostrador.llm.arrays import Texts, slices
from mostrador.llm.learning import chance, fit_logistic, labelled_sample

PER_LABEL = 5000  # labelled documents of each kind used for training
LEAST_SCORE = 0.5

_BYTES = np.arange(256)
# Bytes by class; their shares of a text are features.
CLASSES = np.stack(
    [
        (_BYTES >= 65) & (_BYTES < 91),
        (_BYTES >= 48) & (_BYTES < 58),
        np.isin(_BYTES, list(b"#*$%&|<>=_~^{}[]\\/@+")),
        np.isin(_BYTES, list(b"!?")),
        np.isin(_BYTES, list(b".,;:'\"()-")),
        _BYTES == 10,
        _BYTES == 32,
    ]
)


def shape(texts: Texts) -> np.ndarray:
    """Features of each text: a constant, shares of kinds of characters, word lengths and repetition."""
    start, end, first = texts.words
    size = np.maximum(np.diff(texts.bounds), 1)
    words = np.maximum(np.diff(first), 1)

    def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    columns = [np.ones(len(texts))]
    columns += [np.sqrt(per_text(c[texts.data], texts.bounds) / size) for c in CLASSES]
    length = end - start
    mean = per_text(length, first) / words
    columns += [np.log1p(np.diff(first)), np.log1p(mean), np.sqrt(np.maximum(per_text(length**2, first) / words - mean**2, 0)) / 10]
    hashes = texts.hashes(start, end)
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first[:-1].tolist(), first[1:].tolist())])
    columns.append(distinct / words)
    line_start, line_end, line_first = texts.lines
    lines = texts.hashes(line_start, line_end)
    columns.append(np.array([len(np.unique(lines[a:b])) / (b - a) for a, b in zip(line_first[:-1].tolist(), line_first[1:].tolist())]))
    return np.stack(columns, axis=1)


def train(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> np.ndarray | None:
    """Weights of the features, from documents with a ``label`` (1: good, 0: not); None without both kinds."""
    texts, good, stands = labelled_sample(docs, labels, per_label)
    if len(set(good.tolist())) < 2:
        return None
    x = np.concatenate([shape(batch) for _, batch in slices(pa.array(texts, pa.large_string()))])
    return fit_logistic(x, good.astype(float), stands, np.zeros(x.shape[1]), strength=0.1)


def with_evidence(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """``docs`` with the classifier's chance of a good text as ``evidence``."""
    docs = docs.drop("evidence")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.ones(len(t)) if weights is None else chance(shape(t) @ weights) for _, t in slices(batch["text"])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([*found, np.zeros(0)]))], [*batch.schema.names, "evidence"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("evidence", T.DoubleType())]))


def _logit(p: Column) -> Column:
    p = F.least(F.lit(0.999), F.greatest(F.lit(0.001), p))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, towards: Column) -> float:
    """How many documents the prior is worth: more, the less the groups' shares differ beyond chance."""
    share = F.col("good") / F.col("n")
    row = groups.agg(
        F.sum("n").alias("n"), F.count("*").alias("groups"), F.sum(F.col("n") * F.pow(share - towards, 2)).alias("spread"), F.sum(towards * (1 - towards) * F.col("n")).alias("chance")
    ).first()
    if not row["n"] or not row["chance"]:
        return 1e6
    variance = row["chance"] / row["n"]
    between = (row["spread"] - row["groups"] * variance) / row["n"]
    return float(min(1e6, max(1.0, variance / between - 1))) if between > 0 else 1e6


def judge_quality(docs: DataFrame, weights: np.ndarray | None, host: str = "source", section: str = "lang", least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` with ``evidence``, ``host_share``, ``section_share``, ``score`` and ``kept`` (replacing columns of these names).

    ``host`` and ``section`` name the columns that say where a document comes
    from; nulls form groups of their own.  Null and empty texts are judged as
    texts without words.  Without a trained classifier (``weights`` None)
    everything is kept.  Texts are judged twice, once for the sites and once
    for the result, which is cheaper than moving them.
    """
    docs = docs.drop("evidence", "host_share", "section_share", "score", "kept")
    sites = [F.col(host).cast("string"), F.col(section).cast("string")]
    judged = with_evidence(docs.select(sites[0].alias("_host"), sites[1].alias("_section"), "text"), weights)
    sections = cut_lineage(judged.groupBy("_host", "_section").agg(F.count("*").alias("n"), F.sum("evidence").alias("good")))
    hosts = sections.groupBy("_host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = hosts.agg(F.sum("n"), F.sum("good")).first()
    overall = F.lit(total[1] / total[0] if total[0] else 1.0)
    pull = _strength(hosts, overall)
    hosts = hosts.select(F.col("_host").alias("_of"), ((F.col("good") + overall * pull) / (F.col("n") + pull)).alias("host_share"))
    sections = sections.join(hosts, F.col("_host").eqNullSafe(F.col("_of"))).drop("_of")
    pull = _strength(sections, F.col("host_share"))
    section_share = (F.col("good") + F.col("host_share") * pull) / (F.col("n") + pull)
    # Written, so that Spark knows their size: few sections go to every task, and texts move only for many.
    sections = written(sections.select("_host", "_section", "host_share", section_share.alias("section_share")))
    here = sites[0].eqNullSafe(F.col("_host")) & sites[1].eqNullSafe(F.col("_section"))
    joined = with_evidence(docs, weights).join(sections, here).drop("_host", "_section")
    logit = _logit(F.col("evidence")) + _logit(F.col("section_share")) - _logit(overall)
    score = 1 / (1 + F.exp(-logit))
    return joined.withColumns({"score": score, "kept": F.lit(True) if weights is None else score >= least_score})
