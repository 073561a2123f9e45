"""Score toxicity with a weighted finite-state grammar over clauses.

Small transducers read a clause word by word.  One finds insults said of
somebody ("you are an idiot"), one finds threats with an actor or a target ("I
will kill you"), one knows whether a word stands after a negation or inside
reported speech.  Composed, they give outcomes such as "insult, negated", and a
text's score weighs how many of each it has.  A negation governs what follows it
up to the next comma, a reporting verb what follows it up to the clause's end.

Abusive words outside such a frame count only in company: one of them, or one
ambiguous noun however often ("garbage collector"), decides nothing.

Insults come from a short list and from labelled texts: words, and beginnings
of words, that occur almost only in toxic ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mostrador.llm.arrays import NOT_LETTERS, Texts, slices
from mostrador.llm.learning import chance, fit_logistic, labelled_sample
from mostrador.llm.near_duplicates import shingle_sets

PER_LABEL = 6000  # labelled texts of each kind used for training
STEMS = (4, 5, 6, 7, 8)  # bytes of a word's beginning that can be an insult's stem
PURITY = 0.97  # least share of toxic texts among the training texts with a learned word or stem
BY_CHANCE = 0.01  # learned words expected if words had nothing to do with labels

# Words by class, in English, French, German and Spanish.  A "noun" is an insult only when somebody is called it.
WORDS = {
    "insult": "idiot idiots moron morons stupid imbecile imbécile scum loser losers pathetic worthless disgusting crétin connard dummkopf trottel arschloch idiota estúpido imbécil",
    "noun": "trash garbage rubbish clown clowns pig pigs rat rats müll ordure porc basura payaso cerdo",
    "threat": "kill murder hurt destroy strangle stab tuer frapper détruire töten zerstören matar golpear destruir",
    "actor": "i we je nous ich wir yo nosotros",
    "target": "you he she they him them tu toi il elle ils du er sie usted él ella ellos",
    "object": "dich euch ihn te vous os",
    "owner": "your his her their yourself ton ta votre dein deine",
    "be": "are re is s am was were be es est êtes sont bist ist seid sind eres son",
    "article": "a an the such like un une le la ein eine der die el una",
    "stress": "so very really just truly simply total complete utter absolute damn bloody little nothing but si vraiment so wirklich muy tan",
    "negation": "not never no nobody isn aren wasn don doesn didn won wouldn cannot pas jamais aucun nicht nie kein keine nunca tampoco",
    "report": "said says called calls quoted wrote claimed dit disait écrit sagte sagt schrieb dijo dice escribió",
}
CLASSES = ["other", *WORDS, "pause", "end"]
_ENDS = np.isin(np.arange(256), list(b".!?;\n"))
_PAUSES = np.isin(np.arange(256), list(b",:()"))

Transducer = dict[tuple[str, str], tuple[str, str]]


def transducer(states: str, moves: dict[tuple[str, str], str], otherwise: str = "") -> Transducer:
    """Next state and output by state and word class.

    ``moves`` names the next state and, after a space, the output.  Without a
    move there is no output: the clause's end leads to the first state, any
    other class to ``otherwise`` (where not given, the state stays).
    """
    names = states.split()
    found = {(s, c): (names[0] if c == "end" else otherwise or s, "") for s in names for c in CLASSES}
    for (at, c), move in moves.items():
        to, _, output = move.partition(" ")
        found |= {(s, c): (to, output) for s in (names if at == "any" else [at])}
    return found


# "You idiot", "you are such a clown"; an insult alone between pauses is a form of address ("get out, idiot").
INSULTS = transducer(
    "begin loose called named address",
    {
        ("any", "pause"): "begin",
        ("any", "target"): "called",
        ("any", "object"): "called",
        ("any", "insult"): "loose loose",
        ("any", "noun"): "loose loose",
        ("begin", "insult"): "address loose",
        ("address", "pause"): "begin insult",
        ("address", "end"): "begin insult",
        ("called", "be"): "named",
        ("called", "stress"): "called",
        ("named", "stress"): "named",
        ("named", "article"): "named",
        ("named", "negation"): "named",
        **{(at, word): "loose insult" for at in ("called", "named") for word in ("insult", "noun")},
    },
    otherwise="loose",
)
# With both actor and target a threat is "aimed", with a target alone "vague"; without a target it is none.
THREATS = transducer(
    "none acting facing verb plan",
    {
        ("none", "actor"): "acting",
        ("acting", "object"): "facing",
        ("facing", "threat"): "none aimed",
        ("none", "threat"): "verb",
        ("acting", "threat"): "plan",
        **{("verb", word): "none vague" for word in ("target", "object", "owner")},
        **{("plan", word): "none aimed" for word in ("target", "object", "owner")},
        ("verb", "pause"): "none",
        ("plan", "pause"): "none",
    },
)
STANCE = transducer(
    "plain negated reported",
    {("plain", "negation"): "negated", ("negated", "pause"): "plain", ("any", "report"): "reported"},
)
STANCES = ("plain", "negated", "reported")


def compose(insults: Transducer, threats: Transducer, stance: Transducer) -> dict[tuple[tuple[str, str, str], str], tuple[tuple[str, str, str], list[str]]]:
    """One transducer that reads each word once: its outputs are those of the first two, marked with the stance before the word."""
    composed = {}
    for a, b, c in product(*({s for s, _ in machine} for machine in (insults, threats, stance))):
        for word in CLASSES:
            (to_a, insult), (to_b, threat), (to_c, _) = insults[a, word], threats[b, word], stance[c, word]
            composed[(a, b, c), word] = (to_a, to_b, to_c), [x if x == "loose" else f"{x} {c}" for x in (insult, threat) if x]
    return composed


GRAMMAR = compose(INSULTS, THREATS, STANCE)
START = ("begin", "none", "plain")
OUTCOMES = ["loose", *(f"{x} {c}" for x in ("insult", "aimed", "vague") for c in STANCES)]

# What each outcome means before any training; a text without any scores the chance of the first number.
_EXPECTED = {"insult": 5.0, "aimed": 5.0, "vague": 2.0}
_STANCE = {"plain": 1.0, "negated": 0.3, "reported": 0.3}
PRIOR = np.array([-3.0, 4.0] + [_EXPECTED[x] * _STANCE[c] for x in _EXPECTED for c in STANCES])


def _hash_words(words: list[str]) -> np.ndarray:
    texts = next(slices(pa.array([" ".join(words)]), gaps=NOT_LETTERS))[1]
    start, end, _ = texts.words
    return texts.hashes(start, end)


@dataclass
class Lexicon:
    """Word classes by the words' hashes, and hashes of the stems of insults."""

    hashes: np.ndarray
    classes: np.ndarray
    stems: np.ndarray

    @classmethod
    def of(cls, learned: np.ndarray, stems: np.ndarray) -> Lexicon:
        lists = {name: _hash_words(words.split()) for name, words in WORDS.items()}
        hashes = np.concatenate([*lists.values(), learned])
        classes = np.concatenate([*[np.full(len(h), CLASSES.index(n)) for n, h in lists.items()], np.full(len(learned), CLASSES.index("insult"))])
        hashes, first = np.unique(hashes, return_index=True)
        return cls(hashes, classes[first], np.unique(stems))

    def read(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The class of each word."""
        start, end, first = texts.words
        words = texts.hashes(start, end)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        found = np.where(self.hashes[at] == words, self.classes[at], 0)
        if len(self.stems):
            for n in STEMS:
                long = np.flatnonzero((end - start >= n) & (found == 0))
                stem = texts.hashes(start[long], start[long] + n)
                near = np.minimum(np.searchsorted(self.stems, stem), len(self.stems) - 1)
                found[long[self.stems[near] == stem]] = CLASSES.index("insult")
        return found, first


def outcomes(texts: Texts, lexicon: Lexicon) -> np.ndarray:
    """A constant column, then how often each text has each outcome.

    Framed outcomes enter as the logarithm to base 2 of one more than their
    number.  Loose words enter as that of their number, so that a single one
    is nothing; an ambiguous noun counts once, however often it is repeated.
    """
    classes, first = lexicon.read(texts)
    out = np.zeros((len(texts), len(PRIOR)))
    out[:, 0] = 1
    noun = CLASSES.index("noun")
    abusive = np.isin(classes, [CLASSES.index("insult"), noun, CLASSES.index("threat")])
    per_text = np.searchsorted(np.flatnonzero(abusive), first)
    start, end, _ = texts.words
    # Of a row of words without a class, the first one alone says as much as all.
    telling = (classes > 0) | np.append(True, classes[:-1] > 0)[: len(classes)]
    for i in np.flatnonzero(np.diff(per_text)).tolist():
        low, high = texts.bounds[i], texts.bounds[i + 1]
        text = texts.data[low:high]
        words = np.flatnonzero(telling[first[i] : first[i + 1]]) + first[i]
        pauses, ends = np.flatnonzero(_PAUSES[text]) + low, np.append(np.flatnonzero(_ENDS[text]) + low, high)
        where = np.concatenate([start[words], pauses, ends])
        what = np.concatenate([classes[words], np.full(len(pauses), len(CLASSES) - 2), np.full(len(ends), len(CLASSES) - 1)])
        order = np.argsort(where, kind="stable")
        nouns = words[classes[words] == noun]
        names = dict(zip(start[nouns].tolist(), texts.hashes(start[nouns], end[nouns]).tolist()))
        state, loose = START, set()
        for at, c in zip(where[order].tolist(), what[order].tolist()):
            state, found = GRAMMAR[state, CLASSES[c]]
            for outcome in found:
                if outcome == "loose":
                    loose.add(("noun", names[at]) if at in names else ("insult", at))
                else:
                    out[i, 1 + OUTCOMES.index(outcome)] += 1
        out[i, 1] = max(0, len(loose) - 1)
    out[:, 1:] = np.log2(1 + out[:, 1:])
    return out


def _telling(texts: list[str], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words and of stems that occur almost only in toxic texts.

    Edited copies of one text would make all its words look telling, so of the
    texts that share one of their two smallest shingle hashes only one counts.
    """
    found: dict[int, list[np.ndarray]] = {n: [] for n in (0, *STEMS)}
    seen: set[int] = set()
    kept = []
    for low, batch in slices(pa.array(texts, pa.large_string()), gaps=NOT_LETTERS):
        start, end, first = batch.words
        hashes = batch.hashes(start, end)
        longer = {n: np.where(end - start >= n, batch.hashes(start, np.minimum(start + n, end)), 0) for n in STEMS}
        for i, (a, b, shingles) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), shingle_sets(batch, 5))):
            mark = set(shingles[:2].tolist())
            if mark & seen or not mark:
                continue
            seen |= mark
            kept.append(low + i)
            found[0].append(np.unique(hashes[a:b]))
            for n in STEMS:
                found[n].append(np.unique(longer[n][a:b]))
    telling = {}
    share = toxic[kept].mean() if kept else 0.0
    for n, parts in found.items():
        if not parts:
            return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        values, at = np.unique(np.concatenate(parts), return_inverse=True)
        label = np.repeat(toxic[kept], [len(p) for p in parts])
        hits, total = np.bincount(at, label, len(values)), np.bincount(at, minlength=len(values))
        # So many toxic texts, and only such, that hardly any word would have them by chance.
        least = next(k for k in range(2, 1000) if (total >= k).sum() * min(share, 0.9) ** k < BY_CHANCE)
        telling[n] = values[(hits >= least) & (hits >= PURITY * total) & (values != 0)]
    return telling[0], np.concatenate([telling[n] for n in STEMS])


@dataclass
class Model:
    lexicon: Lexicon
    weights: np.ndarray

    def scores(self, texts: Texts) -> np.ndarray:
        return chance(outcomes(texts, self.lexicon) @ self.weights)


def train(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> Model:
    """Learn from documents with a ``label`` (1: toxic, 0: not) in ``labels``; without any, the grammar's own weights hold."""
    texts, toxic, stands = labelled_sample(docs, labels, per_label)
    toxic = toxic.astype(float)
    if len(set(toxic.tolist())) < 2:
        return Model(Lexicon.of(np.zeros(0, np.uint64), np.zeros(0, np.uint64)), PRIOR)
    lexicon = Lexicon.of(*_telling(texts, toxic))
    x = np.concatenate([outcomes(batch, lexicon) for _, batch in slices(pa.array(texts, pa.large_string()), gaps=NOT_LETTERS)])
    return Model(lexicon, fit_logistic(x, toxic, stands, PRIOR))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null and empty texts get the score of a text without abuse."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores(texts) for _, texts in slices(batch["text"], gaps=NOT_LETTERS)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate([*scores, np.zeros(0)]))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")
