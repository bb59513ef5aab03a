import random

import pytest

from helpside.distributed.components import connected_components
from tests.metering import metered


def chain_graph(spark):
    nodes = random.Random(0).sample(range(-1000, 1000), 300)
    components = [nodes[:200], nodes[200:298], nodes[298:]]
    edges = [edge for component in components for edge in zip(component, component[1:])]
    return spark.createDataFrame(edges, "a long, b long"), components


@pytest.mark.parametrize("last_links", [0, 50, 1000])
def test_components_are_independent_of_iteration_cutoff(spark, last_links):
    edges_df, components = chain_graph(spark)
    labels = dict(connected_components(edges_df, last_links).collect())
    assert len(labels) == 300
    for component in components:
        (label,) = {labels[node] for node in component}
        assert label in component


def test_small_graph_runs_in_few_stages(spark):
    with metered(spark) as stages:
        connected_components(chain_graph(spark)[0]).collect()
    assert len(stages) < 15
