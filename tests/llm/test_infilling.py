"""Texts rewritten for infilling, against slices of the text as characters."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from mostrador.llm import infilling, queries

SCHEMA = "doc_id bigint, text string, form string, other int"
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with wide characters, blanks at both ends, sentinels, broken sentinels, one long text and repeated rows."""
    rng = random.Random(9)
    pieces = ["word", "é", "漢字", "\U0001f600", " ", "\n\n", "\t ", "<P", "S>", "\xa0", "<"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(300)]
    texts += ["", None, " ", " \n", "a", "has <P> inside", "<M>", "<S>" * 3, "long words " * 200_000]
    made = [(i, t, "clash", i) for i, t in enumerate(texts)]
    return made + [made[4], (None, "no id, two parts", None, None)]


def expected(doc_id, text):
    text = text or ""
    ends = [0, *(m.end() for m in UNIT.finditer(text))]
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, form, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or form % 100 >= 50:
        return len(ends) - 1, "plain", None, None, text
    a, b = sorted((ends[one % len(ends)], ends[two % len(ends)]))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < 80:
        return len(ends) - 1, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(ends) - 1, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_joined_slices_and_restore(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = [(r[0], *(w := expected(r[0], r[1]))[:4], sha(w[4]), sha(r[1] or "")) for r in rows]
    got = [tuple(r) for r in queries.rewrite_for_infilling(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_other_columns_stay(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    out = infilling.fill_in_middle(docs, share=100)
    assert out.columns == ["doc_id", "text", "other", "n_units", "form", "prefix_chars", "middle_chars"]
    assert out.where("doc_id <=> other").count() == len(rows)
    assert infilling.restore_texts(infilling.fill_in_middle(docs.where("false"))).count() == 0


def test_rotation_exchanges_blocks():
    for cut in range(8):
        text = bytearray(b"[abcdefg]")
        infilling.rotate(text, 1, 1 + cut, 8)
        inner = b"abcdefg"
        assert bytes(text) == b"[" + inner[cut:] + inner[:cut] + b"]"
