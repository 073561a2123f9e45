"""The whole corpus pipeline on small made-up documents: copies, shared lines, junk, blanks, nulls and repeated rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string"


@pytest.fixture(scope="module")
def made():
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(600)]
    prose = lambda: ". ".join(" ".join(rng.choice(words) for _ in range(9)) for _ in range(8)) + "."
    good = [prose() + ("\nAll rights reserved" if i < 15 else "") for i in range(60)]
    junk = ["$$$ ### " * rng.randint(20, 60) + str(i) for i in range(20)]
    texts = [*good, *junk, good[20], good[21] + " End", "", None, " \n", good[22] * 300]
    rows = [(i, t, "en", ["a", "b", None][i % 3], len(t or ""), "x") for i, t in enumerate(texts)]
    labels = [(i, int(i < 60), 0) for i in range(80)]
    return rows + [rows[30], (None, prose(), None, None, None, None)], labels


def stored(spark, rows, labels, folder):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_keeps_good_documents_once(spark, made, tmp_path):
    rows, labels = made
    location = stored(spark, rows, labels, tmp_path)
    docs = spark.read.parquet(f"{location}/documents.parquet")
    after = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, location)
        assert result.columns == docs.columns
        result.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        after[name] = docs.collect()
    good = set(range(60))
    ids = lambda name: {r.doc_id for r in after[name]}
    assert good <= ids("quality") and not ids("quality") & set(range(60, 80))
    assert len(after["repeated_lines"]) == len(after["quality"])
    assert not any("All rights reserved" in r.text for r in after["repeated_lines"])
    assert all(r.n_chars == len(r.text) for r in after["repeated_lines"])
    # Documents 80 and 81 are copies of 20 and 21; row 30 is stored twice.
    assert good <= ids("near_duplicates") and not ids("near_duplicates") & {80, 81}
    assert sum(r.doc_id == 30 for r in after["near_duplicates"]) == 1
    assert None in ids("near_duplicates")
    assert ids("mix") <= ids("near_duplicates")


def test_run_encodes_every_kept_text(spark, made, tmp_path):
    found = corpus_pipeline.run(spark, stored(spark, *made, tmp_path)).collect()
    assert len(found) > 60 and all(r.intact and len(r.token_ids) == 4 * r.n_tokens for r in found)


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, stored(spark, [], [], tmp_path)).count() == 0
