"""Connected components on shapes that need many hops."""

import random

from tickstream.operators.components import connected_components


def labels(spark, edges, kind="string"):
    return {r["vertex"]: r["component"] for r in connected_components(spark.createDataFrame(edges, f"a {kind}, b {kind}")).collect()}


def test_smallest_member_names_the_component(spark):
    got = labels(spark, [("b", "c"), ("c", "d"), ("x", "y"), ("a", "d"), ("q", "q"), (None, "z")])
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x"}


def test_long_chain_is_one_component(spark):
    order = list(range(300))
    random.Random(5).shuffle(order)
    got = labels(spark, list(zip(order, order[1:])), "long")
    assert len(got) == 300 and set(got.values()) == {0}


def test_no_links(spark):
    assert labels(spark, []) == {}
