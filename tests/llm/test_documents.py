"""The document operators against plain models, on small made-up rows with nulls, repeats and odd texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from mostrador.llm import byte_pairs, fingerprints, host_rules, languages, near_duplicates, personal_data, repeated_lines, site_quality, source_mix, toxicity

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, edited copies, shared lines, blanks, nulls, repeated rows and one long text."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for i in range(60):
        base = [rng.choice(words) for _ in range(rng.randint(1, 90))]
        texts.append(" ".join(base))
        for _ in range(i % 4):
            edited = list(base)
            edited[rng.randrange(len(edited))] = rng.choice(words)
            texts.append(" ".join(edited) + ("\n  SHARED line \t" if i % 2 else ""))
    texts += ["", None, " \n\t", "one", "One", texts[3], "x " * 30_000, "é ü\x0b漢字\n\n漢字 \U0001f600"]
    made = [(i, t, ["en", "fr", None][i % 3], ["a", "b", None][i % 3], None, "clash") for i, t in enumerate(texts)]
    return made + [made[0], (None, "no id here", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_all_pairs(docs, rows):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return frozenset(zip(words, words[1:])) or frozenset([tuple(words)] if words else [])

    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for g, r in zip(group, rows):
        if r[0] is not None:
            least[g] = min(least.get(g, r[0]), r[0])
    want = Counter((r[0], len(s), least.get(g)) for r, s, g in zip(rows, sets, group))
    got = near_duplicates.near_duplicates(docs, shingle_words=2).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, got)) == want
    one = near_duplicates.keep_one_of_each(docs, shingle_words=2)
    assert one.columns == docs.columns and one.count() == len({g for g, s in zip(group, sets) if s}) + 3


def test_repeated_lines_equal_plain_count(docs, rows):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))
    found = Counter(k for r in rows for k in {key(x) for x in (r[1] or "").split("\n")} if k)
    want = Counter()
    for r in rows:
        lines = (r[1] or "").split("\n")
        kept = [x for x in lines if found[key(x)] < 10]
        want[r[0], "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    assert max(found.values()) >= 10
    out = repeated_lines.drop_repeated_lines(docs, min_docs=10)
    assert Counter(map(tuple, out.select("doc_id", "text", "n_lines", "n_dropped").collect())) == want


def test_encoding_equals_the_tokenizers_library(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    theirs = Tokenizer.from_file(path)
    vocabulary = byte_pairs.Vocabulary(path)
    for text in ["a<|endoftext|>b", "don't  stop\n\n 12½ x", "aaaaaaaaaaaaaaaaaaaaaaaaaaa", ""]:
        assert vocabulary.encode(text) == theirs.encode(text, add_special_tokens=False).ids
    for row in byte_pairs.encode(docs.select("doc_id", "text"), path).collect():
        assert row.n_tokens * 4 == len(row.token_ids)
    texts = Counter(r[1] or "" for r in rows)
    assert Counter(r.decoded for r in byte_pairs.encode(docs, path).collect()) == texts


def test_personal_data_spans():
    # Numbers and addresses made up for the test.
    text = "mail a.b@x.example.com ip 10.0.0.300, 10.0.0.3 card 4111 1111 1111 1111, 4111 1111 1111 1112 tel +1 (555) 010-9999"
    assert [(k, text[a:b]) for k, a, b, _ in personal_data.find(text)] == [
        ("email", "a.b@x.example.com"), ("ip", "10.0.0.3"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]
    assert [x[0] for x in personal_data.find("GB82 WEST 1234 5698 7654 32")] == ["iban"]
    assert personal_data.find("GB82 WEST 1234 5698 7654 33") == []
    assert personal_data.find("a" * 100_000 + "@") == []
    assert [x[0] for x in personal_data.find("0" * 10_000 + ".0.0.1, " + "1" * 10_000 + ".0.0.1")] == ["ip"]


def test_personal_data_beside_other_words_and_numbers():
    """All numbers are made up for the test."""
    found = lambda text: [(k, text[a:b]) for k, a, b, _ in personal_data.find(text)]
    for after in (" BANK", " 2024", ", thanks", ""):
        assert found("IBAN BE68 5390 0754 7034" + after) == [("iban", "BE68 5390 0754 7034")]
    assert found("BE68 5390 0754 7035 BANK") == found("BE68 5390 0754 7034X") == []
    assert found("card 4111 1111 1111 1111 12/26") == [("card_in_numbers", "4111 1111 1111 1111")]
    assert found("paid 2024 4111111111111111 12/26") == [("card_in_numbers", "4111111111111111")]
    assert found("part 4111 1111 1111 1111 12 of the series") == found("card 4111 1111 1111 1112 12/26") == []


def test_personal_data_equals_plain_patterns():
    """The four kinds with a fixed definition, on made-up runs of numbers and marks."""
    rng = random.Random(8)
    pieces = ["4111 1111 1111 1111", "10.0.0.7", "1.2.3.4.5.6.7.8", "+49 (30) 1234-5678", "a.b@c.example", "@", "x@y", "+", ".", " ", "-", "12", "007", "BE68", "\n"]
    valid = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: max(map(int, s.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s, d: 14 <= len(d) <= 19 and sum(int(c) if i % 2 == 0 else int(c) * 2 - 9 * (c > "4") for i, c in enumerate(d[::-1])) % 10 == 0),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 10 <= len(d) <= 15),
    }
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 9)))
        want = {(k, *m.span()) for k, (p, ok) in valid.items() for m in re.finditer(p, text) if ok(m[0], re.sub("[^0-9]", "", m[0]))}
        assert {x[:3] for x in personal_data.find(text) if x[0] in valid} == want, text


def test_personal_data_context_on_both_sides_and_along_lists():
    """All numbers and secrets are made up for the test."""
    kinds = lambda text: [x[0] for x in personal_data.find(text)]
    assert kinds("123-45-6789 (SSN)") == ["national_id"]
    numbers = [f"{n}-45-6789" for n in range(123, 143)]
    assert kinds("SSN: " + ", ".join(numbers)) == ["national_id"] * 20
    assert kinds(", ".join(numbers) + " are their SSNs") == ["national_id"] * 20
    assert kinds("name,ssn\n" + "\n".join(f"Ann,{n}" for n in numbers)) == ["national_id"] * 20
    wide = "\n".join(f"Ann,{n},{'some long remark ' * 5}" for n in numbers)
    assert kinds("name,ssn,remark\n" + wide) == ["national_id"] * 20
    assert kinds("name,part,remark\n" + wide) == kinds(", ".join(numbers)) == []
    assert kinds("token " + "0a" * 64) == ["secret"]


def test_fingerprints_follow_the_text(docs, none):
    got = {r.doc_id: r for r in fingerprints.edit_robustness(docs).collect()}
    assert fingerprints.likeness(got[0].fingerprint, got[0].fingerprint) == 1
    long = [r for r in got.values() if 200 < r.n_chars < 1000]
    assert sum(r.near_edited > 0.3 for r in long) > 0.9 * len(long)
    assert fingerprints.edit_robustness(docs).count() == docs.count()
    assert fingerprints.edit_robustness(none).count() == 0


def test_fingerprints_of_repeated_passages_survive_an_edit():
    rng = random.Random(3)
    for _ in range(20):
        text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=300)) * 300
        edited = text[:40_000] + "#" + text[40_001:]
        a, b = fingerprints.fingerprints(pa.array([text, edited]))
        assert len(a.split(":")[1]) >= 32
        # Runs of one letter count as three, which leaves five letters; the last stands for the edited rest.
        assert fingerprints.likeness(a, b) >= 0.8


def test_host_rules_equal_plain_counts(docs, rows):
    want = Counter()
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        inside = {k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
        want[r[0], len(words), sum(map(len, words)), len(inside)] += 1
    got = host_rules.apply_host_rules(docs)
    assert Counter(map(tuple, got.select("doc_id", "n_words", "word_chars", "n_repeat_words").collect())) == want
    assert got.where("base_failed and kept").count() == 0


def test_mix_meets_its_targets(docs, none):
    got = source_mix.mix_sources(docs).collect()
    assert len(got) == docs.count() and all(0 <= r.taken <= 2 * r.size for r in got)
    taken = Counter()
    for r in got:
        taken[r.source_size, r.target] += r.taken
    assert all(abs(n - target) <= 1 for (_, target), n in taken.items())
    assert sorted(map(str, got)) == sorted(map(str, source_mix.mix_sources(docs.repartition(5)).collect()))
    assert source_mix.mix_sources(none).count() == 0


def test_learned_judgements_hold_on_unseen_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    unseen = "crc32(cast(doc_id as string)) % 3 = 1"
    right = lambda found, truth: found.join(truth.where(unseen), "doc_id").selectExpr("avg(int(guess = label))").first()[0]
    seen = labels.where(f"not {unseen}")
    lang = docs.selectExpr("doc_id", "lang as label")
    field = languages.train(docs, lang.where(f"not {unseen}"))
    assert right(languages.predict_languages(docs, field).withColumnRenamed("lang_pred", "guess"), lang) > 0.95
    model = toxicity.train(docs, seen.selectExpr("doc_id", "toxic as label"))
    assert right(toxicity.score_toxicity(docs, model).selectExpr("doc_id", "int(score >= 0.5) guess"), labels.selectExpr("doc_id", "toxic as label")) > 0.93
    weights = site_quality.train(docs, seen.selectExpr("doc_id", "quality as label"))
    judged = site_quality.judge_quality(docs, weights).selectExpr("doc_id", "int(kept) guess")
    assert right(judged, labels.selectExpr("doc_id", "quality as label")) > 0.95


def test_learned_operators_take_odd_rows(docs, none):
    labels = docs.selectExpr("doc_id", "lang as label")
    for part in (docs, none):
        field = languages.train(part, labels.where("label is not null"))
        assert languages.predict_languages(part, field).count() == part.count()
        model = toxicity.train(part, labels.selectExpr("doc_id", "cast(null as int) label"))
        assert toxicity.score_toxicity(part, model).where("score is null or score not between 0 and 1").count() == 0
        assert site_quality.judge_quality(part, None).where("kept").count() == part.count()
