import random

import pytest

from matinee.operators.components import connected_components
from tests.rows import values


@pytest.mark.usefixtures("as_on_a_cluster")
def test_chain_hub_and_clique_nodes_map_to_component_minimum(spark):
    chain = random.Random(1).sample(range(-40, 0), 40)
    spokes = range(500)
    clique = range(600, 606)
    edges = [*zip(chain, chain[1:]), *((n, 500) for n in spokes)]
    edges += [(a, b) for a in clique for b in clique if a != b]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node bigint, root bigint"
    )
    assert values(connected_components(edges_df)) == [
        *((node, -40) for node in range(-39, 0)),
        *((node, 0) for node in range(1, 501)),
        *((node, 600) for node in range(601, 606)),
    ]


def test_empty_graph_returns_no_rows(spark):
    assert connected_components(
        spark.createDataFrame([], "node bigint, root bigint")
    ).isEmpty()
