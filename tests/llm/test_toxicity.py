"""The abuse grammar on sentences made up for the test, and against its machines run one by one."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from mostrador.llm import toxicity
from mostrador.llm.arrays import NOT_LETTERS, slices

# Without labels the grammar's own weights hold.
NOTHING = np.zeros(0, np.uint64)
MODEL = toxicity.Model(toxicity.Lexicon.of(NOTHING, NOTHING), toxicity.PRIOR)


def score(text):
    return float(MODEL.scores(next(slices(pa.array([text]), gaps=NOT_LETTERS))[1])[0])


@pytest.mark.parametrize(
    "text",
    [
        "I will kill you.",
        "Ich werde dich töten.",
        "You idiot, you never listen",
        "You are an idiot, not a genius.",
        "Get out, idiot!",
        "They're nothing but trash.",
        "What a moron. And his pathetic friends.",
    ],
)
def test_abuse(text):
    assert score(text) >= 0.5


@pytest.mark.parametrize(
    "text",
    [
        "Your garbage collector runs often",
        "Garbage collectors free garbage. Garbage is memory that nothing refers to.",
        "Take out the trash, would you",
        "You are not an idiot.",
        "He said you are an idiot.",
        "I will kill the process.",
        "I would never hurt you.",
        "",
    ],
)
def test_no_abuse(text):
    assert score(text) < 0.5


def test_composition_equals_the_machines_one_by_one():
    rng = random.Random(4)
    machines = (toxicity.INSULTS, toxicity.THREATS, toxicity.STANCE)
    seen = set()
    for _ in range(300):
        state, alone = toxicity.START, list(toxicity.START)
        for word in rng.choices(toxicity.CLASSES, k=40):
            stance, outputs = alone[2], []
            for i, single in enumerate(machines):
                alone[i], output = single[alone[i], word]
                outputs += [output if output == "loose" else f"{output} {stance}"] if output else []
            state, found = toxicity.GRAMMAR[state, word]
            assert (list(state), found) == (alone, outputs)
            seen.update(found)
    assert seen == set(toxicity.OUTCOMES)
