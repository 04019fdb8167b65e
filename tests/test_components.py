"""Connected components against a plain search."""

from __future__ import annotations

import random

import pytest

from riverlake.operators.components import connected_components
from riverlake.session import run_folder


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(60)], [(30, i) for i in range(60)], [(1, 1)], [],
    [(random.Random(k).randrange(200), random.Random(-k - 7).randrange(200)) for k in range(150)]])
def test_components_equal_a_plain_search(spark, links):
    smallest = {n: n for link in links if link[0] != link[1] for n in link}
    for _ in smallest:
        for a, b in links:
            if a != b:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long"), run_folder(spark, "test-components")).collect()
    assert len(found) == len(smallest) and {r["node"]: r["component"] for r in found} == smallest
