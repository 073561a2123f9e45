"""Label the language of every word with a linear-chain conditional random field.

A word's features are the word itself (the lexicon), its beginnings and
endings (affixes) and all letter groups inside it, hashed into one table of
weights per language.  Scripts without spaces have runs of letters instead of
words; a long run counts as several words, so that it weighs by its length.  Learned transitions say how readily a text changes
language.  Forward-backward gives each word's probabilities in its context, so
a passage in another language does not decide for the whole text; the
document's language is the one with most words.

Training documents name one language each, though some also hold passages in
another.  Training therefore compares what the field expects of a text with
what it expects when told that text's main language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.llm.arrays import NOT_LETTERS, Texts, mix, slices
from mostrador.llm.learning import labelled_sample

PER_LABEL = 1500  # documents of each language used for training
TABLE = 1 << 18
LONG_RUN = 24  # bytes of letters without a break that count as one word
MAIN = 3.0  # how much a training document's own language is favoured, as a logarithm
PASSES = 4
STEP_WORDS = 30_000


def words_of(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``texts.words``, with runs of more than ``LONG_RUN`` bytes cut into several words."""
    start, end, first = texts.words
    parts = np.maximum(1, -(-(end - start) // LONG_RUN))
    before = np.concatenate([[0], np.cumsum(parts)])
    start, end = np.repeat(start, parts), np.repeat(end, parts)
    start = start + LONG_RUN * (np.arange(len(start)) - np.repeat(before[:-1], parts))
    return start, np.minimum(start + LONG_RUN, end), before[first]


@dataclass
class Features:
    """Rows of the weight table for each distinct word, and each word's place among the distinct ones."""

    outer: np.ndarray  # the word, its beginnings and endings: one row of these for each distinct word
    inner: np.ndarray  # the letter groups of all distinct words, one after the other
    begins: np.ndarray  # where each distinct word's groups begin in ``inner``
    place: np.ndarray

    @classmethod
    def of(cls, texts: Texts, start: np.ndarray, end: np.ndarray) -> Features:
        _, first, place = np.unique(texts.hashes(start, end), return_index=True, return_inverse=True)
        start, end = start[first], end[first]
        spans = [(start, end)]
        for n in (2, 3, 4):
            spans += [(start, np.minimum(start + n, end)), (np.maximum(start, end - n), end)]
        row = lambda kind, a, b: (mix(texts.hashes(a, b) + np.uint64(kind)) & np.uint64(TABLE - 1)).astype(np.int64)
        outer = np.stack([row(kind, *span) for kind, span in zip((0, 1, 2, 1, 2, 1, 2), spans)], axis=1)
        groups = np.maximum(end - start - 2, 1)
        begins = np.cumsum(groups) - groups
        low = np.repeat(start - begins, groups) + np.arange(groups.sum())
        return cls(outer, row(3, low, np.minimum(low + 3, np.repeat(end, groups))), begins, place)

    def weights(self, table: np.ndarray) -> np.ndarray:
        return table[self.outer].sum(axis=1) + np.add.reduceat(table[self.inner], self.begins, axis=0)

    def gradient(self, by_word: np.ndarray) -> np.ndarray:
        out = np.zeros((TABLE, by_word.shape[1]))
        for column in self.outer.T:
            np.add.at(out, column, by_word)
        np.add.at(out, self.inner, np.repeat(by_word, np.diff(np.append(self.begins, len(self.inner))), axis=0))
        return out


def forward_backward(emit: np.ndarray, new: np.ndarray, move: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Messages from before (with the word itself) and from after each word; their product is its probabilities.

    All texts form one chain in which the words marked ``new`` begin a text.
    The chain is cut into blocks of about the square root of its length, and
    all blocks advance together: once to get each block's effect, then from
    what enters it on either side.
    """
    n, k = emit.shape
    length = int(np.ceil(np.sqrt(n)))
    blocks = -(-n // length)
    pad = blocks * length - n
    emit = np.concatenate([emit, np.ones((pad, k))]).reshape(blocks, length, k)
    new = np.concatenate([new, np.ones(pad, bool)]).reshape(blocks, length)
    fresh = np.broadcast_to(begin, (k, k))
    steps = [np.where(new[:, t, None, None], fresh, move) * emit[:, t, None, :] for t in range(length)]

    effect = np.broadcast_to(np.eye(k), (blocks, k, k))
    for step in steps:
        effect = effect @ step
        effect = effect / effect.sum(axis=(1, 2), keepdims=True)
    ahead, behind = np.ones((blocks, k)) / k, np.ones((blocks, k)) / k
    for b in range(1, blocks):
        ahead[b] = ahead[b - 1] @ effect[b - 1]
        ahead[b] /= ahead[b].sum()
        c = blocks - b
        behind[c - 1] = effect[c] @ behind[c]
        behind[c - 1] /= behind[c - 1].sum()
    before, after = np.empty((blocks, length, k)), np.empty((blocks, length, k))
    for t, step in enumerate(steps):
        ahead = (ahead[:, None, :] @ step)[:, 0]
        ahead /= ahead.sum(axis=1, keepdims=True)
        before[:, t] = ahead
    for t in reversed(range(length)):
        after[:, t] = behind
        behind = (steps[t] @ behind[:, :, None])[:, :, 0]
        behind /= behind.sum(axis=1, keepdims=True)
    return before.reshape(-1, k)[:n], after.reshape(-1, k)[:n]


def _expected(emit: np.ndarray, new: np.ndarray, move: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probabilities, and the expected number of moves between languages."""
    before, after = forward_backward(emit, new, move, begin)
    each = before * after
    each /= each.sum(axis=1, keepdims=True)
    inner = np.flatnonzero(~new[1:]) + 1
    left, right = before[inner - 1], emit[inner] * after[inner]
    total = np.einsum("ni,ij,nj->n", left, move, right)
    return each, move * ((left / total[:, None]).T @ right)


@dataclass
class Field:
    languages: list[str]
    table: np.ndarray
    move: np.ndarray

    def emissions(self, features: Features) -> np.ndarray:
        """exp(weights) of each word."""
        logit = features.weights(self.table)
        return np.exp(np.maximum(logit - logit.max(axis=1, keepdims=True), -20))[features.place]

    def shares(self, texts: Texts) -> np.ndarray:
        """The expected share of each language among each text's words; zeros without words."""
        k = len(self.languages)
        start, end, first = words_of(texts)
        if not len(start):
            return np.zeros((len(texts), k))
        emit = self.emissions(Features.of(texts, start, end))
        before, after = forward_backward(emit, _begins_text(first), self.move, np.full(k, 1 / k))
        each = before * after
        sums = np.concatenate([np.zeros((1, k)), np.cumsum(each / each.sum(axis=1, keepdims=True), axis=0)])
        return np.maximum(sums[first[1:]] - sums[first[:-1]], 0) / np.maximum(np.diff(first), 1)[:, None]


def _begins_text(first: np.ndarray) -> np.ndarray:
    new = np.zeros(first[-1], bool)
    new[first[:-1][first[:-1] < len(new)]] = True
    return new


def train(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> Field:
    """Learn from documents with a language as ``label`` in ``labels``."""
    texts, labels_, _ = labelled_sample(docs, labels, per_label)
    languages = sorted(set(labels_.tolist()))
    k = len(languages)
    field = Field(languages, np.zeros((TABLE, k)), np.full((k, k), 0.02 / max(k - 1, 1)) + np.eye(k) * 0.98)
    if k < 2:
        return field
    label = np.searchsorted(languages, labels_)
    order = np.random.default_rng(7).permutation(len(texts))
    squares, moves = np.full((TABLE, k), 1e-3), np.full((k, k), 1.0) + np.eye(k) * 50
    begin = np.full(k, 1 / k)
    groups, group, words = [], [], 0
    for i in order.tolist():
        group.append(i)
        words += len(texts[i]) // 6
        if words >= STEP_WORDS:
            groups.append(group)
            group, words = [], 0
    groups += [group] if group else []
    for _ in range(PASSES):
        seen = np.zeros((k, k))
        for group in groups:
            for low, batch in slices(pa.array([texts[i] for i in group], pa.large_string()), gaps=NOT_LETTERS):
                start, end, first = words_of(batch)
                if not len(start):
                    continue
                features, new = Features.of(batch, start, end), _begins_text(first)
                emit = field.emissions(features)
                own = np.repeat(label[group[low : low + len(batch)]], np.diff(first))
                told = emit.copy()
                told[np.arange(len(own)), own] *= np.exp(MAIN)
                free, _ = _expected(emit, new, field.move, begin)
                right, found = _expected(told, new, field.move, begin)
                seen += found
                by_word = np.zeros((len(features.outer), k))
                np.add.at(by_word, features.place, (right - free) / len(own))
                gradient = features.gradient(by_word)
                squares += gradient**2 * 1e4
                field.table += 10 * gradient / np.sqrt(squares) - 1e-5 * field.table
        field.move = (moves + seen) / (moves + seen).sum(axis=1, keepdims=True)
    return field


def predict_languages(docs: DataFrame, field: Field) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the language's share of the words) of every row.

    A null text and one without letters get ``und`` and 0, and so does every
    text if no language could be learned.
    """
    if not field.languages:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    names = np.array([*field.languages, "und"], object)
    table = np.ascontiguousarray(field.table, np.float32)
    slim = Field(field.languages, table, field.move)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = np.concatenate([*(slim.shares(t) for _, t in slices(batch["text"], gaps=NOT_LETTERS)), np.zeros((0, len(names) - 1))])
            lettered = batch["lettered"].to_numpy(zero_copy_only=False).astype(bool)
            best = np.where(lettered, shares.argmax(axis=1) if len(names) > 1 else 0, len(names) - 1)
            score = np.where(lettered, shares.max(axis=1, initial=0), 0.0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names[best], pa.string()), pa.array(np.minimum(score, 1.0))], ["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias("lettered")
    return docs.select("doc_id", "text", lettered).mapInArrow(run, "doc_id bigint, lang_pred string, score double")
