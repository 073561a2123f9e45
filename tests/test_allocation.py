"""Stock allocation against the sequential rule on random made-up orders, with small blocks
so that a busy product spans many blocks of the running sums."""

from __future__ import annotations

import random

import pytest

from mostrador.operators import payments
from tests import models


def _case(seed: int, n_cands: int, n_products: int):
    rng = random.Random(seed)
    stock = {p: rng.choice([0, 1, 3, 5, 10, 20, None]) for p in range(1, n_products + 1)}
    lines = {}
    for c in range(1, n_cands + 1):
        # Product 1 is in most orders; some orders list a product twice.
        prods = [1] if rng.random() < 0.7 else []
        prods += rng.sample(range(1, n_products + 1), rng.randint(0, 3))
        if prods and rng.random() < 0.1:
            prods.append(prods[0])
        lines[c] = [(p, rng.randint(1, 4)) for p in prods]
    ranks = list(range(1, n_cands + 1))
    rng.shuffle(ranks)
    return stock, lines, dict(zip(range(1, n_cands + 1), ranks))


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("block", [30, 10**6])
def test_random_allocations_match_sequential_rule(spark, monkeypatch, seed, block):
    monkeypatch.setattr(payments, "ALLOCATION_BLOCK", block)
    stock, lines, rank = _case(seed, 60, 6)
    cands = spark.createDataFrame([(c, r * 10) for c, r in rank.items()], "cand bigint, rank bigint")
    line_df = spark.createDataFrame(
        [(c, p, q) for c, ls in lines.items() for p, q in ls] or [(0, 0, 0)],
        "cand bigint, product_id bigint, quantity int",
    )
    stock_df = spark.createDataFrame(list(stock.items()), "product_id bigint, stock int")
    got = {r.cand: (r.accepted, r.short_product_id) for r in payments.allocate(cands, line_df, stock_df).collect()}
    order = sorted(rank, key=lambda c: rank[c])
    expected = models.allocate_sequential(order, lines, {p: (s or 0) for p, s in stock.items()})
    assert got == expected
