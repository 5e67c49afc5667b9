"""Linked vectors against all pairs, near the threshold, and on odd rows."""

import numpy as np
import pytest

from riskloom.llm import vector_links

SCHEMA = "vec_id long, embedding array<double>, label int, links long, node string"


def expected(rows, similarity):
    """Links and smallest reachable id of every row, from all pairs."""
    near = {i: {i} for i in range(len(rows))}
    links = [0] * len(rows)
    for i, (_, a, kind) in enumerate(rows):
        for j, (_, b, other) in enumerate(rows):
            if i != j and kind is not None and kind == other and len(a) == len(b):
                a_, b_ = np.array(a), np.array(b)
                if a_ @ b_ / np.linalg.norm(a_) / np.linalg.norm(b_) >= similarity:
                    links[i] += 1
                    near[i].add(j)
    lowest = [row[0] for row in rows]
    for _ in rows:
        lowest = [min(lowest[j] for j in near[i]) for i in range(len(rows))]
    return {row[0]: (n, low) for row, n, low in zip(rows, links, lowest)}


@pytest.mark.parametrize("block_rows", [4096, 16])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", block_rows)
    chance = np.random.default_rng(5)
    centres = chance.normal(size=(12, 24))
    # Cosines of about 0.93 among the vectors around a centre.
    vectors = np.repeat(centres, 10, axis=0) + chance.normal(size=(120, 24)) * 0.27
    vectors[7:11] = vectors[3]
    vectors[50] = vectors[51] * 40
    rows = [(int(i), v.tolist(), [0, 1, None][int(k)]) for i, v, k in zip(chance.permutation(120), vectors, np.arange(120) // 50)]
    rows += [(200 + i, v[:5].tolist(), 0) for i, v in enumerate(vectors[:6])]
    table = spark.createDataFrame([(*row, 0, "x") for row in rows], SCHEMA)
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.link_vectors(table).collect()}
    assert found == expected(rows, 0.93)
    assert len({n for n, _ in found.values()}) > 4


def test_bounds_hold_the_cosine():
    chance = np.random.default_rng(6)
    units = vector_links.directions(chance.normal(size=(300, 40)) ** 3)
    codes, steps, errors = vector_links.quantise(units)
    rounded = codes * steps[:, None]
    assert (np.abs(units @ units.T - rounded @ rounded.T) <= (1 + errors[:, None]) * (1 + errors) - 1 + 1e-12).all()


def test_vectors_without_a_direction_stay_alone(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0], [1.0, 2.0], [1.0, 2.0]]
    rows = [(i, v, 1, 0, "x") for i, v in enumerate(odd) for _ in range(2)] + [(None, [3.0, 1.0], 1, 0, "x"), (9, [1.0, 2.0], None, 0, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = sorted((-1 if r.vec_id is None else r.vec_id, r.n_links, r.component_id) for r in vector_links.link_vectors(table).collect())
    assert found == [(-1, 0, None), *[(i, 0, i) for i in (0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5)], *[(i, 3, 6) for i in (6, 6, 7, 7)], (9, 0, 9)]
    assert vector_links.link_vectors(table.limit(0)).count() == 0
