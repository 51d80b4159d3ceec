"""Baskets, returns, projected spend and repurchase chances against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random
import tracemalloc
from collections import Counter
from decimal import Decimal
from itertools import combinations
from math import lgamma, log

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from shopsight.operators.itemsets import set_counter
from shopsight.plans import loyalty, products
from shopsight.sources.invoices import RAW_LINE_SCHEMA

START = dt.datetime(2010, 12, 1, 9)


def _table(spark, rows):
    """Lines from (invoice_no, customer_id, stock_code, quantity, days after the start)."""
    full = [
        (i, inv, code, "ITEM", q, START + dt.timedelta(days=day), Decimal("2.50"), cust, "UK", START)
        for i, (inv, cust, code, q, day) in enumerate(rows)
    ]
    return spark.createDataFrame(full + full[:3], RAW_LINE_SCHEMA)


def test_basket_rules(spark):
    rng = np.random.default_rng(3)
    baskets = [{c for c in "ABCDE" if rng.random() < p} | ({"X", "Y"} if i % 70 == 0 else {"Z"})
               for i, p in enumerate(rng.uniform(0.1, 0.8, 700))]
    rows = [(str(i), 1, code, 1, 0) for i, basket in enumerate(baskets) for code in basket]
    got = products.basket_rules(_table(spark, rows + [("C9", 1, "A", -1, 0), ("900", 1, "B", 0, 0)])).collect()
    held = Counter(s for b in baskets for n in range(1, len(b) + 1) for s in combinations(sorted(b), n))
    expected = {}
    for items, n in held.items():
        for code in items if len(items) > 1 and 100 * n >= len(baskets) else ():
            rest = tuple(c for c in items if c != code)
            if 2 * n >= held[rest]:
                expected[rest, code] = (n, n / held[rest] / (held[code,] / len(baskets)))
    assert {(tuple(r.antecedent), r.consequent): (r.baskets, pytest.approx(r.lift)) for r in got} == expected
    assert products.basket_rules(_table(spark, [("C1", 1, "A", -1, 0)])).count() == 0


def test_counting_baskets_needs_no_more_memory_for_more_of_them():
    baskets = pa.record_batch({"items": pa.array([["A", "B"], ["B", "C", "other"], ["A", "B", "C"]] * 3000)})

    def peak(n: int) -> int:
        tracemalloc.start()
        (found,) = set_counter(["A", "B", "C"], np.array([(0, 1), (1, 2), (0, 2)]))(baskets for _ in range(n))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert found.to_pydict() == {"place": [0, 1, 2], "n": [6000 * n, 6000 * n, 3000 * n]}
        return most

    assert peak(20) < 1.5 * peak(2)


def test_match_cancellations(spark):
    rows = [
        ("1", 1, "A", 5, 0), ("2", 1, "A", 3, 2), ("C1", 1, "A", -4, 3),  # only the first sale has 4 units
        ("C2", 1, "A", -3, 3.5), ("C3", 1, "A", -1, 4), ("C4", 1, "A", -1, 5),  # all are returned after C3
        ("3", 2, "A", 1, 6), ("C5", 2, "A", -1, 6), ("C6", 2, "B", -1, 7), ("C7", None, "A", -1, 8),
        ("4", 2, "B", 1, 9), ("5", 3, "A", 2, 1), ("6", 3, "A", 2, 1), ("C8", 3, "A", -2, 2.9),
    ]
    got = {r.cancel_line_id: (r.units, r.purchase_line_id, r.days_between)
           for r in products.match_cancellations(_table(spark, rows)).collect()}
    assert got == {
        2: (4, 0, 3), 3: (3, 1, 1), 4: (1, 0, 4), 5: (1, None, None), 7: (1, 6, 0),
        8: (1, None, None), 9: (1, None, None), 13: (2, 12, 1),
    }


def test_lifetime_value_is_the_likeliest_fit(spark, scratch):
    rng = np.random.default_rng(5)
    rows = []
    for customer in range(300):
        first = int(rng.integers(0, 370))
        n = rng.poisson(rng.gamma(0.8, 1 / 60) * (374 - first))
        days = [first, *rng.integers(first, 374, n)]
        rows += [(f"{customer}-{k}", customer, "A", 2, int(day)) for k, day in enumerate(days)]
    got = loyalty.customer_lifetime_value(spark, _table(spark, rows), scratch).toPandas()
    x, t = got["purchases"] - 1, got["tenure_days"]
    # Two customers' estimates give back the shape and the rate.
    i, j = t.idxmin(), (x / t).where(x > 3).idxmax()
    e = got["expected_purchases"] / 365
    a = ((x[j] - e[j] * t[j]) - (x[i] - e[i] * t[i])) / (e[j] - e[i])
    r = e[i] * (a + t[i]) - x[i]

    def likelihood(r, a):
        return sum(lgamma(r + n) - lgamma(r) + r * log(a) - (r + n) * log(a + d) for n, d in zip(x, t))

    best = likelihood(r, a)
    for step in (1e-3, -1e-3):
        assert likelihood(r * (1 + step), a) < best
        assert likelihood(r, a * (1 + step)) < best
        assert likelihood(r * (1 + step), a * (1 + step)) < best
    assert np.allclose(got["projected_spend"], got["expected_purchases"] * 5)


def test_lifetime_value_without_variation(spark, scratch):
    rows = [(f"{c}-{k}", c, "A", 1, 10 * k) for c in range(4) for k in range(3)]
    got = loyalty.customer_lifetime_value(spark, _table(spark, rows), scratch).toPandas()
    assert np.allclose(got["expected_purchases"], 365 * 2 / got["tenure_days"])


def test_repurchase_probability_is_the_penalised_optimum(spark, scratch):
    rng = np.random.default_rng(7)
    rows = [(f"{c}-{k}", c, "A", int(rng.integers(1, 9)), int(day))
            for c in range(200) for k, day in enumerate(rng.integers(0, 374, 1 + c % 6))]
    got = loyalty.repurchase_probability(spark, _table(spark, rows), scratch).toPandas()
    assert len(got) == 200 and got["probability"].between(0, 1).all()
    known = spark.read.parquet(f"{scratch}/training").toPandas()
    model = spark.read.parquet(f"{scratch}/model").toPandas().set_index("feature")
    z = np.stack([(known[f"log_{c}"] - model["mean"][c]) / model["deviation"][c] for c in loyalty.ATTRIBUTES], 1)
    w = model["weight"][loyalty.ATTRIBUTES].to_numpy()
    p = 1 / (1 + np.exp(-z @ w - model["weight"]["intercept"]))
    # At the optimum the gradient is zero.
    assert abs((known["label"] - p).mean()) < 1e-6
    assert np.abs(z.T @ (known["label"] - p) / len(z) - 0.01 * w).max() < 1e-6
    with pytest.raises(ValueError):
        loyalty.repurchase_probability(spark, _table(spark, [("1", 1, "A", 1, 0)]), scratch)


def test_many_open_purchases_match_like_a_search_through_all():
    r = random.Random(7)
    rows = [(i, 1, "cup", r.random() < 0.45, r.randrange(1, 9), i) for i in range(3000)]
    columns = ["index_no", "customer_id", "stock_code", "returned", "units", "at"]
    batches = (pd.DataFrame(rows[i : i + 700], columns=columns) for i in range(0, len(rows), 700))
    found = pd.concat(products._matched(batches))
    left, expected = {}, []
    for line, _, _, returned, units, _ in rows:
        if returned:
            bought = max((k for k, n in left.items() if n >= units), default=None)
            expected.append((line, bought))
            if bought is not None:
                left[bought] -= units
        else:
            left[line] = units
    assert [(a, None if pd.isna(b) else b) for a, b in zip(found.cancel_line_id, found.purchase_line_id)] == expected
