"""What the learned operators and the host rules do with odd training rows and planted hosts; all texts are made up."""

from __future__ import annotations

import random
from itertools import product

import numpy as np

from mostrador.llm import host_rules, languages, learning, queries

SCHEMA = "doc_id bigint, text string, lang string, source string"


def test_sample_takes_long_texts_and_the_most_frequent_label(spark):
    rows = [(i, "same text", None, None) for i in range(5)] + [(9, "long " * 10_000, None, None), (10, "more", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 0), (3, 1), (4, 0), (9, 1), (10, 1)], "doc_id bigint, label int")
    texts, found, _ = learning.labelled_sample(docs, labels, 100)
    assert dict(zip(texts, found.tolist())) == {"same text": 0, "long " * 10_000: 1, "more": 1}
    bounded, _, _ = learning.labelled_sample(docs, labels, 100, most_chars=12)
    assert 0 < sum(map(len, bounded)) <= 2 * 12


def test_languages_known_from_long_texts_and_scripts_without_spaces(spark):
    rng = random.Random(1)
    letters = {"zh": "的一是不了人我在有他这中大来上国个到说们", "ja": "のにはをたがでてとしれさるいもなことう", "en": ["the", "and", "of", "house", "was", "there"]}
    text = lambda lang, n: ("" if lang != "en" else " ").join(rng.choices(letters[lang], k=n))
    rows = [(i, text(lang, 9_000 if lang != "en" else 40), lang, None) for i, lang in enumerate(["zh", "ja", "en"] * 12)]
    docs = spark.createDataFrame(rows, SCHEMA)
    field = languages.train(docs, docs.selectExpr("doc_id", "lang as label"))
    # A few words of another language do not outweigh a long stretch without spaces.
    new = [(100, text("zh", 200) + " the house was there", None, None), (101, text("ja", 60), None, None), (102, text("en", 9), None, None)]
    got = {r.doc_id: r.lang_pred for r in languages.predict_languages(spark.createDataFrame(new, SCHEMA), field).collect()}
    assert got == {100: "zh", 101: "ja", 102: "en"}


def test_no_learnable_language(spark, tmp_path):
    spark.createDataFrame([(1, "some words", None, "a"), (2, None, None, None)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.identify_languages(spark, str(tmp_path)).select("lang_pred", "score").collect()
    assert [tuple(r) for r in got] == [("und", 0.0)] * 2


def test_word_probabilities_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(3)
    emit, move, begin = rng.random((7, 3)) + 0.1, rng.random((3, 3)) + 0.1, np.full(3, 1 / 3)
    new = np.array([1, 0, 0, 1, 0, 0, 0], bool)
    want = np.zeros((7, 3))
    for path in product(range(3), repeat=7):
        weight = np.prod([emit[i, s] * (begin[s] if new[i] else move[path[i - 1], s]) for i, s in enumerate(path)])
        want[range(7), path] += weight
    before, after = languages.forward_backward(emit, new, move, begin)
    each = before * after
    assert np.allclose(each / each.sum(axis=1, keepdims=True), want / want.sum(axis=1, keepdims=True))


def test_a_bad_host_loses_its_documents_and_a_small_unlucky_one_does_not(spark):
    words = lambda i: " ".join(f"w{i}x{j}" for j in range(30))
    rows = []
    for host in range(20):
        rows += [(1000 * host + i, "short" if i % 25 == host else words(i), None, f"host{host}") for i in range(200)]
    rows += [(50_000 + i, "short" if i < 160 else words(i), None, "bad") for i in range(200)]
    rows += [(60_000 + i, " ".join(f"#{j}" for j in range(27)) + words(i) if i < 190 else words(i), None, "marks") for i in range(200)]
    rows += [(70_000, "short", None, "small"), (70_001, words(1), None, "small"), (70_002, words(2), None, None)]
    got = host_rules.apply_host_rules(spark.createDataFrame(rows, SCHEMA)).collect()
    lost = {r.doc_id // 10_000 for r in got if not r.base_failed and not r.kept}
    assert lost == {5, 6} and all(r.kept != r.base_failed for r in got if r.doc_id < 50_000 or r.doc_id >= 70_000)
    assert {tuple(r.failing_rules) for r in got if r.doc_id // 10_000 in (5, 6)} == {("words",), ("symbols",)}
    assert host_rules.apply_host_rules(spark.createDataFrame([], SCHEMA)).count() == 0
