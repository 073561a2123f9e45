"""Training samples of bounded size and a small logistic regression."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOST_CHARS = 16_000_000  # characters of each label's training texts together


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, most_chars: int = MOST_CHARS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct texts, their labels, and how many labelled documents each stands for.

    ``labels`` has ``doc_id`` and ``label``; about ``per_label`` documents of
    each label are taken, by a hash of their ids, so a rerun takes the same.
    Texts of every length serve; once a label's texts reach ``most_chars``
    characters, the last one is cut there and the rest are left out.  Of equal
    texts with different labels the most frequent label counts, of these the
    smallest.  Only this sample reaches the driver.
    """
    labels = labels.where("doc_id is not null and label is not null")
    counts = {r["label"]: r["n"] for r in labels.groupBy("label").agg(F.count("*").alias("n")).collect()}
    share = F.lit(1.0)
    for label, n in counts.items():
        share = F.when(F.col("label") == label, min(1.0, per_label / n)).otherwise(share)
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("sample")), 11) / F.lit(float(2**53))
    sample = labels.withColumn("drawn", drawn).where(F.col("drawn") < share).dropDuplicates(["doc_id"])
    # The sample's size is bounded by per_label, so it can go to every task.
    texts = docs.select("doc_id", F.left("text", F.lit(most_chars)).alias("text")).where("text <> ''").join(F.broadcast(sample), "doc_id")
    earlier = Window.partitionBy("label").orderBy("drawn", "doc_id", "text").rowsBetween(Window.unboundedPreceding, -1)
    room = most_chars - F.coalesce(F.sum(F.length("text")).over(earlier), F.lit(0))
    texts = texts.withColumn("room", room).where("room > 0").select(F.left("text", F.col("room").cast("int")).alias("text"), "label")
    votes: dict[str, Counter] = defaultdict(Counter)
    for text, label in texts.toLocalIterator():
        votes[text][label] += 1
    order = sorted(votes)
    taken = [min(votes[t], key=lambda label: (-votes[t][label], label)) for t in order]
    return order, np.array(taken), np.array([max(1.0, counts[label] / per_label) for label in taken])


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, prior: np.ndarray, strength: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of the columns of ``x`` for the chance of ``y``, by Newton's method, drawn to ``prior`` where data are few."""
    beta = prior.astype(float).copy()
    for _ in range(steps):
        p = chance(x @ beta)
        gradient = x.T @ (weight * (y - p)) - strength * (beta - prior)
        curvature = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + strength * np.eye(len(beta))
        step = np.linalg.solve(curvature, gradient)
        beta += step * min(1.0, 3.0 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return beta


def chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
