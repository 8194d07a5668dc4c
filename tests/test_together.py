"""Products viewed together against brute force.  All views are made up for the test."""

import random
from collections import Counter
from itertools import permutations

import pytest

from clickstar.operators import together


@pytest.mark.parametrize("block", [1000, 60])
def test_partners_equal_brute_force_with_a_device_that_saw_everything(spark, monkeypatch, block):
    monkeypatch.setattr(together, "BLOCK", block)  # the smaller one gives several blocks
    pick = random.Random(4)
    seen = {(f"d{pick.randint(0, 60)}", f"p{int(pick.paretovariate(0.7)) % 250}") for _ in range(900)}
    seen |= {(monitor, f"p{i}") for monitor in ("all", "too") for i in range(250) if monitor == "all" or i % 3}
    rows = [*seen, *list(seen)[:50], (None, "p1"), ("d1", None), ("alone", "only")]
    devices = {}
    for device, product in seen:
        devices.setdefault(device, []).append(product)
    counts = Counter(pair for products in devices.values() for pair in permutations(products, 2))
    expected = {}
    for (product, other), n in sorted(counts.items(), key=lambda item: (item[0][0], -item[1], item[0][1])):
        ranks = expected.setdefault(product, [])
        if len(ranks) < 4:
            ranks.append((len(ranks) + 1, other, n))
    got = {}
    for row in together.products_viewed_together(spark.createDataFrame(rows, "device_id string, product_id string"), k=4).collect():
        got.setdefault(row.product_id, []).append((row.rank, row.other_product_id, row.devices))
    assert {product: sorted(ranks) for product, ranks in got.items()} == expected


def test_no_views(spark):
    assert together.products_viewed_together(spark.createDataFrame([], "device_id string, product_id string")).count() == 0
