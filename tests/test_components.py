"""Connected components of links in any order."""

import random

from curul.operators.components import connected_components


def test_components_of_a_long_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    random.Random(1).shuffle(links)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(1, 41), 0) | dict.fromkeys(range(101, 160), 100) | {201: 200, 202: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
