"""Groups of embeddings against a comparison of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadwright.llm import similar_vectors
from loadwright.llm.cover_tree import CoverTree, connect, near_pairs

SCHEMA = "vec_id long, embedding array<float>, id string, n string, component string"


def cloud(seed, groups, size, width, spread):
    """Groups of vectors around random directions, some tight and some so wide that members are not all near."""
    draw = np.random.default_rng(seed)
    middles = draw.normal(size=(groups, 1, width))
    return (middles + spread * draw.normal(size=(groups, size, width)) * draw.random((groups, 1, 1))).reshape(-1, width)


def plain_groups(vectors, cosine):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= cosine
    group = np.arange(len(units))
    while (new := np.array([group[row].min() for row in near])).tolist() != group.tolist():
        group = new
    return near.sum(axis=1) - 1, group


@pytest.mark.parametrize("width,spread,cosine", [(3, 0.4, 0.9), (16, 0.5, 0.9), (64, 0.6, 0.8), (2, 3, 0.99)])
def test_trees_find_all_near_pairs(width, spread, cosine):
    vectors = cloud(width, 12, 40, width, spread)
    vectors[7] = vectors[3]
    right = plain_groups(vectors, cosine)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(len(units))
    halves = [CoverTree.grow(units[ids % 2 == k], ids[ids % 2 == k], np.ones(len(units) // 2, np.int64)) for k in (0, 1)]
    near = np.zeros(len(units), np.int64)
    for tree in halves:
        connect(tree, cosine)
    halves = [CoverTree.load(tree.save()) for tree in halves]
    graph = np.eye(len(units), dtype=bool)
    for one in halves:
        graph[one.ids, one.ids[one.group]] = True
        for other in halves:
            weight, a, b = near_pairs(one, other, cosine)
            near[one.ids] += weight
            graph[one.ids[a], other.ids[b]] = True
    assert (near - 1).tolist() == right[0].tolist()
    graph |= graph.T
    group = ids
    while (new := np.array([group[row].min() for row in graph])).tolist() != group.tolist():
        group = new
    assert group.tolist() == right[1].tolist()


def test_groups_of_a_table(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "TREE_VECTORS", 50)
    vectors = np.concatenate([cloud(1, 30, 12, 8, 0.5), np.repeat(cloud(2, 1, 1, 8, 0), 150, axis=0)]).astype(np.float32)
    vectors[5], vectors[6] = vectors[400] * 3, vectors[400] * -1
    odd = [None, [], [0.0] * 8, [1.0, None], [float("nan")] * 8, [float("inf")] + [1.0] * 7]
    rows = [(k, v, "x", "y", "z") for k, v in enumerate([*vectors.tolist(), *odd])]
    table = spark.createDataFrame([*rows, (None, [1.0] * 8, "", "", "")], SCHEMA)
    found = similar_vectors.similar_directions(table).where("vec_id is not null").toPandas().sort_values("vec_id")
    links, group = plain_groups(vectors.astype(float), 0.9)
    assert found.n_links.tolist() == [*links.tolist(), *[0] * len(odd)]
    assert found.component_id.tolist() == [*group.tolist(), *range(len(vectors), len(rows))]


def test_nothing_to_compare(spark):
    rows = spark.createDataFrame([(3, None, "", "", ""), (4, [0.0], "", "", "")], SCHEMA)
    assert sorted(map(tuple, similar_vectors.similar_directions(rows).collect())) == [(3, 0, 3), (4, 0, 4)]
    assert similar_vectors.similar_directions(rows.where(F.lit(False))).collect() == []
