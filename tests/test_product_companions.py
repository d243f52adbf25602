"""Products bought together: one shuffle by order, and results on odd lines."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import permutations

import pytest

from ledgerlens.plans.sales_planning import product_companions
from test_plans import plan_of

SCHEMA = "order_number string, product_name string"

# Lines made up for the test: repeated ones, lines without an order or a product, an order with one product, an empty name.
LINES = [
    ("1", "lamp"), ("1", "lamp"), ("1", "desk"), ("1", "Lamp"), ("2", "desk"), ("2", "lamp"), ("2", None),
    ("3", "chair"), ("4", None), (None, "lamp"), (None, "desk"), (None, "lamp"), (None, None), ("", "desk"), ("", "chair"),
    ("5", ""), ("5", "lamp"), *[("6", name) for name in ("a", "b", "c", "d", "e", "f", "g")] * 2,
]


def expected(lines, k=5):
    baskets = defaultdict(set)
    for order, product in lines:
        if product is not None:
            baskets[order].add(product)
    sizes = Counter(product for products in baskets.values() for product in products)
    orders = [products for order, products in baskets.items() if order is not None]
    shared = defaultdict(Counter)
    for products in orders:
        for product, companion in permutations(products, 2):
            shared[product][companion] += 1
    return {
        (product, rank): (companion, n, n / sizes[product] * 100, n * len(orders) / (sizes[product] * sizes[companion]))
        for product, found in shared.items()
        for rank, (companion, n) in enumerate(sorted(found.items(), key=lambda pair: (-pair[1], pair[0]))[:k], 1)
    }


@pytest.mark.parametrize("lines", [LINES, [], [(None, "lamp"), (None, "desk")]])
def test_companions_of_odd_lines(spark, lines):
    rows = product_companions(spark.createDataFrame(lines, SCHEMA)).collect()
    found = {(r["product_name"], r["rank"]): (r["companion"], r["n_orders"], r["share_pct"], r["lift"]) for r in rows}
    assert len(rows) == len(found)
    assert found == {key: (*value[:2], *map(pytest.approx, value[2:])) for key, value in expected(lines).items()}


def test_baskets_are_not_shuffled_again(spark):
    plan = plan_of(product_companions(spark.createDataFrame(LINES, SCHEMA)))
    assert "hashpartitioning(product_name" in plan
    assert "hashpartitioning(order_number" not in plan
