"""Connected components against union-find."""

import random

import pytest
from pyspark.sql import functions as F

from hirescope.operators import components
from hirescope.operators.components import connected_components


@pytest.mark.parametrize("popular", [500, 3])
def test_components_equal_union_find(spark, monkeypatch, popular):
    monkeypatch.setattr(components, "POPULAR_LINKS", popular)
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(200)]
    rng.shuffle(chain)
    chain += [(i * 7, 1000 + i) for i in range(40)] + [(2000, 2001 + i) for i in range(100)]
    edges = chain + [(300 + rng.randrange(60), 300 + rng.randrange(60)) for _ in range(40)] + [(5, 5), (None, 3), (900, 900)]
    parent = {x: x for e in edges if None not in e for x in e}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and find(a) != find(b):
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    linked = {x for a, b in edges if None not in (a, b) and a != b for x in (a, b)}
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted((x, find(x)) for x in linked)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_popular_node_fills_no_task(spark):
    # A third of all nodes hangs on one; its links must stay spread over the partitions they are in.
    edges = spark.range(6000).selectExpr("id a", "if(id % 3 = 0, 0, id - id % 2) b").repartition(16)
    joined = components._with_lowest(edges.unionAll(edges.select("b", "a")), 500)
    sizes = [r["count"] for r in joined.where("a = 0").groupBy(F.spark_partition_id()).count().collect()]
    assert joined.count() == 12000 and sum(sizes) >= 2000 and max(sizes) <= 400
    found = components.connected_components(edges)
    assert found.where("component = 0").count() >= 2000
