"""The comparison of sources against exact sums over plain counters."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from mostrador.llm import source_terms

SCHEMA = "doc_id bigint, text string, lang string, source string, term string, n int"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: sources with words of their own, a language without frequent terms, nulls and repeated rows."""
    rng = random.Random(2)
    words = ["the", "The", "É", "é", "naïve", "don't", "x1y", "漢字", "end.", *(f"{a}{b}" for a in "pqrs" for b in "tuvw")]
    rows = []
    for i in range(240):
        source = rng.choice(["a", "b", "B", "é", None])
        own = words[ord(source or "z") % 7 :]
        rows.append((i, " ".join(rng.choices(own, k=rng.randint(0, 60))), rng.choice(["en", None]), source, "clash", 1))
    rows += [(300, "rare words only", "fr", "a", None, None), (301, None, "fr", "c", None, None), (302, "123 !", "de", None, None, None)]
    return rows + rows[:5] + [(303, "the " * 400_000, "en", "a", None, None)]


def expected(rows, min_docs, top):
    by_group, in_docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))
        by_group[lang or "", source or ""].update(found)
        in_docs[lang or ""].update(found.keys())
    for lang in {lang for lang, _ in by_group}:
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]
        sources = [s for other, s in by_group if other == lang]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = shares(sum((by_group[lang, s] for s in sources), Counter()))
        own = {s: shares(by_group[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(whole[t] - own[s][t], t.encode()) for t in kept if by_group[lang, s][t] and own[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                yield from ((lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1))


def test_shares_and_distances_are_exact(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = [tuple(r) for r in source_terms.audit_sources(docs, min_docs=30, top=6).collect()]
    want = list(expected(rows, 30, 6))
    assert sorted(got) == sorted(want)
    assert {r[0] for r in got} == {"", "en", "fr"} and any(r[5] == 6 for r in got if r[2] == "term")


def test_no_documents(spark):
    assert source_terms.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_counts_do_not_depend_on_how_much_a_task_holds(rows, monkeypatch):
    text = " ".join(r[1] or "" for r in rows).encode()
    whole = source_terms.terms(text)
    monkeypatch.setattr(source_terms, "PART_BYTES", 10)
    assert source_terms.terms(text) == whole == Counter(t.encode() for t in TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text.decode())))
